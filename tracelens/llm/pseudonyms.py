"""Personal data replaced by pseudonyms of the same format.

Account numbers, phone numbers, social security numbers, IP addresses and
dates are validated and then permuted within their format by a keyed Feistel
network: a card number with a right check digit becomes another one, a date
another date.  E-mail addresses and access tokens become keyed digests of the
same shape.  Equal values get equal pseudonyms in every document, so links
survive, and different numbers of a format never collide.

Everything is DataFrame expressions on whole texts, inside one scan.  Texts
without a digit or an at sign are passed on after a single look.

Defined results: null texts stay null; numbers and dates that do not validate
(a month 13, an octet 300, an order number without a right check digit) are left
as they are.  Only what is laid out as a bank account number of 13 digits or more
is replaced even if its check number is wrong, by another wrong one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
TOKEN = (r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,}|[0-9A-F]{32,}|AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|"
         r"sk-[0-9A-Za-z_-]{20,})(?![\p{L}\p{N}])")
ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d]|\.\d)"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
DATE = r"(?<![\d-])(?:19|20)\d{2}-\d{2}-\d{2}(?![\d-])"
ACCOUNT = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"

#: Day, month and year, or month first where the day cannot be.
DAY_FIRST = r"(?<![\d./-])\d{1,2}(?:\.\d{1,2}\.|/\d{1,2}/|-\d{1,2}-)(?:19|20)\d{2}(?!\d|[./-]\d)"

#: With a country code, or with a leading zero and an area code or pairs of digits.
WORLD_PHONE = (r"(?<![\d+])(?:\+[1-9](?:[ ./-]?\(?\d\)?){7,14}|0\d{2,4}[ /-]\d{6,8}|0\d(?:[ .]\d{2}){4})(?!\d)")

#: International bank account number, in one piece or in groups of four.
IBAN = (r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2} ?[0-9A-Z]{4}(?: ?(?=[A-Z]{0,3}\d)[0-9A-Z]{4}){1,6}(?: ?\d{1,3})?"
        r"(?![\p{L}\p{N}])")

ANY = "|".join((EMAIL, TOKEN, IBAN, ADDRESS, DATE, DAY_FIRST, SOCIAL, PHONE, WORLD_PHONE, ACCOUNT))

ROUNDS = 8

#: Days from 1900-01-01 that dates are permuted among, as a product of two numbers.
DAYS = (250, 292)


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def _shift(key: str, size: Column, *parts: Column) -> Column:
    """A keyed number from 0 to size - 1."""
    return F.conv(F.substring(_digest(key, *parts), 1, 15), 16, 10).cast("long") % size


def feistel(key: str, kind: str, left: Column, right: Column, left_size: Column, right_size: Column) -> Column:
    """A keyed permutation of all pairs with left < left_size and right < right_size."""
    def turn(state: Column, i: Column) -> Column:
        here = [F.lit(kind), left_size, right_size, i]
        new_left = (state["left"] + _shift(key, left_size, *here, state["right"])) % left_size
        new_right = (state["right"] + _shift(key, right_size, *here, state["left"])) % right_size
        return F.when(i % 2 == 0, F.struct(new_left.alias("left"), state["right"].alias("right"))).otherwise(
            F.struct(state["left"].alias("left"), new_right.alias("right")))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permute_digits(key: str, kind: str, digits: Column) -> Column:
    """A keyed permutation of all digit strings of one length (2 to 20 digits)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = [F.rpad(F.lit("1"), n + 1, "0").cast("long") for n in (half, rest)]
    moved = feistel(key, kind, digits.substr(F.lit(1), half), digits.substr(half + 1, rest), *power)
    # ``transform`` names the result once, so the network is not evaluated for each half.
    return F.transform(F.array(moved), lambda m: F.concat(
        F.lpad(m["left"].cast("string"), half, "0"), F.lpad(m["right"].cast("string"), rest, "0")))[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _refill(layout: Column, digits: Column) -> Column:
    """``layout`` with its digits replaced by ``digits`` in order."""
    signs = F.filter(F.split(layout, ""), lambda c: c != "")
    return F.array_join(F.transform(signs, lambda c, i: F.when(
        c.rlike("[0-9]"), digits.substr(F.length(_digits(layout.substr(F.lit(1), i + 1))), F.lit(1))).otherwise(c)), "")


def check_digit(digits: Column) -> Column:
    """The digit that makes ``digits`` and itself pass the Luhn test."""
    values = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), lambda c, i: F.when(
        i % 2 == 0, 2 * c.cast("int") - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    return ((10 - F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10) % 10).cast("string")


def _account(key: str, value: Column) -> Column:
    digits = _digits(value)
    body = digits.substr(F.lit(1), F.length(digits) - 1)
    valid = F.substring(digits, -1, 1) == check_digit(body)
    checked = F.transform(F.array(permute_digits(key, "card", body)), lambda b: F.concat(b, check_digit(b)))[0]
    return F.when(valid, _refill(value, checked)).otherwise(value)


def _phone(key: str, value: Column) -> Column:
    digits = _digits(value)
    code = digits.substr(F.lit(1), F.length(digits) - 10)
    return _refill(value, F.concat(code, permute_digits(key, "phone", F.substring(digits, -10, 10))))


def _world_phone(key: str, value: Column) -> Column:
    """The country code, or the leading zero, stays."""
    digits = _digits(value)
    code = F.when(~value.startswith("+") | digits.rlike("^[17]"), 1).otherwise(2)
    kept = F.greatest(code, F.length(digits) - 10)
    rest = digits.substr(kept + 1, F.length(digits) - kept)
    return _refill(value, F.concat(digits.substr(F.lit(1), kept), permute_digits(key, "phone", rest)))


def iban_check(country: Column, account: Column) -> Column:
    """The check number, 2 to 98, of an international bank account number."""
    signs = F.filter(F.split(F.concat(account, country, F.lit("00")), ""), lambda c: c != "")
    return 98 - F.aggregate(signs, F.lit(0), lambda a, c: F.when(
        c.rlike("[0-9]"), (a * 10 + c.try_cast("int")) % 97).otherwise((a * 100 + F.ascii(c) - 55) % 97))


def _iban(key: str, value: Column) -> Column:
    """Country and letters stay; a right check number becomes the right one of the new account, a wrong one a wrong one."""
    country, given = F.substring(value, 1, 2), F.substring(value, 3, 2)
    account = F.regexp_replace(value.substr(F.lit(5), F.length(value)), " ", "")
    off = given.try_cast("int") - iban_check(country, account)
    moved = F.transform(F.array(permute_digits(key, "iban", _digits(account))), lambda d: F.struct(
        d.alias("digits"), iban_check(country, _refill(account, d)).alias("check")))
    new = F.transform(moved, lambda m: _refill(value, F.concat(
        F.lpad((2 + F.pmod(m["check"] - 2 + off, F.lit(97))).cast("string"), 2, "0"), m["digits"])))[0]
    return F.when((off == 0) | (F.length(_digits(value)) >= 13), new).otherwise(value)


def _address(key: str, value: Column) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    size = F.lit(1 << 16)
    moved = feistel(key, "address", octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], size, size)
    text = F.transform(F.array(moved), lambda m: F.concat_ws(
        ".", *[x.cast("string") for half in (m["left"], m["right"]) for x in (F.floor(half / 256), half % 256)]))[0]
    return F.when(F.exists(octets, lambda x: x > 255), value).otherwise(text)


def _date(key: str, value: Column) -> Column:
    first = F.lit("1900-01-01").cast("date")
    day = F.datediff(value.try_cast("date"), first)
    size = [F.lit(n) for n in DAYS]
    moved = feistel(key, "date", F.floor(day / DAYS[1]), day % DAYS[1], *size)
    days = F.transform(F.array(moved), lambda m: m["left"] * DAYS[1] + m["right"])[0]
    return F.when(day.isNull() | (day >= DAYS[0] * DAYS[1]), value).otherwise(
        F.date_format(F.date_add(first, days.cast("int")), "yyyy-MM-dd"))


def _day_first(key: str, value: Column) -> Column:
    parts = F.transform(F.split(value, "[./-]"), lambda x: F.lpad(x, F.greatest(F.length(x), F.lit(2)), "0"))
    sign = F.regexp_extract(value, "[./-]", 0)

    def moved(day: int, month: int) -> Column:
        iso = F.concat_ws("-", parts[2], parts[month], parts[day])
        new = F.transform(F.array(_date(key, iso)), lambda d: F.split(d, "-"))[0]
        order = (new[2], new[1]) if day == 0 else (new[1], new[2])
        return F.when(iso.try_cast("date").isNotNull(), F.concat(order[0], sign, order[1], sign, new[0]))

    return F.coalesce(moved(0, 1), moved(1, 0), value)


def _email(key: str, value: Column) -> Column:
    return F.concat(F.lit("user-"), F.substring(_digest(key, F.lit("email"), F.lower(value)), 1, 16),
                    F.lit("@mail.invalid"))


def _token(key: str, value: Column) -> Column:
    digest = F.concat(*[_digest(key, F.lit(f"token{i}"), F.lower(value)) for i in range(2)])
    stand_in = F.rpad(F.substring(digest, 1, 128), F.length(value), "0")
    return F.when(value == F.upper(value), F.upper(stand_in)).otherwise(stand_in)


def pseudonym(key: str, value: Column) -> Column:
    """The pseudonym of one value that ``ANY`` has found."""
    whole = lambda pattern: value.rlike(rf"^(?:{pattern})$")
    return (F.when(F.contains(value, F.lit("@")), _email(key, value)).when(whole(TOKEN), _token(key, value))
            .when(whole(IBAN), _iban(key, value)).when(whole(DAY_FIRST), _day_first(key, value))
            .when(whole(ADDRESS), _address(key, value)).when(whole(DATE), _date(key, value))
            .when(whole(SOCIAL), _refill(value, permute_digits(key, "social", _digits(value))))
            .when(whole(PHONE), _phone(key, value)).when(whole(WORLD_PHONE), _world_phone(key, value))
            .otherwise(_account(key, value)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in text replaced, and n_replaced, the number of candidates looked at.

    ``key`` decides the pseudonyms: keep it secret, and the same for all parts of a corpus.
    """
    text = F.col("text").cast("string")
    between = F.split(text, ANY, -1)
    found = F.concat(F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: pseudonym(key, v)),
                     F.array(F.lit("")))
    pieces = F.flatten(F.zip_with(between, found, lambda a, b: F.array(a, b)))
    replaced = F.struct(F.array_join(pieces, "").alias("text"), (F.size(between) - 1).cast("long").alias("n"))
    unchanged = F.struct(text.alias("text"), F.lit(0).cast("long").alias("n"))
    result = F.when(text.rlike("[0-9@]"), replaced).otherwise(unchanged)
    kept = [c for c in docs.columns if c != "n_replaced"]
    return docs.withColumn("__new", result).select(
        *[F.col("__new.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in kept],
        F.col("__new.n").alias("n_replaced"))


def corpus_key(docs: DataFrame) -> str:
    """A key for a corpus that has none: a digest of all its texts.

    It is the same in every run over the same documents, and only who has all
    the original texts can compute it.  Pseudonyms that must stay linked when
    documents are added need a secret key instead.
    """
    digest = F.sha2(F.concat_ws("|", F.col("doc_id").cast("string"), "text"), 256)
    parts = [F.sum(F.conv(F.substring(digest, i, 15), 16, 10).cast("decimal(20,0)")) for i in (1, 16, 31, 46)]
    return "-".join(map(str, docs.agg(*parts).first()))


def document_pseudonyms(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document of ``folder`` with personal data replaced by pseudonyms."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pseudonymise(docs, key or corpus_key(docs))
