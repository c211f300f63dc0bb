"""Document operators against brute force, on small made-up texts with odd rows."""

import hashlib
import random
import re
import textwrap
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tracelens.llm import cleaning, fingerprints, neardup, phrases
from tracelens.llm.pseudonyms import check_digit, corpus_key, permute_digits, pseudonymise
from tracelens.llm.quality import Training, is_held_out, score_quality, train_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_words(generator, n):
    return ["".join(generator.choices("abcdefghijéß", k=5)) for _ in range(n)]


def made_up_texts():
    """Invented texts: copies, near copies, shared passages, null, empty, blank, short and very long ones."""
    generator = random.Random(5)
    passage, base = made_up_words(generator, 30), made_up_words(generator, 80)
    texts = [None, "", " \n\t ", "one two", "one  two", "ONE two", " ".join(base), "\n".join(base)]
    for _ in range(30):
        edited = list(base)
        edited[generator.randrange(80)] = "changed"
        texts.append(" ".join(edited))
    for n in (0, 5, 40):
        texts.append(" ".join(made_up_words(generator, n) + passage + made_up_words(generator, n)))
    texts.append(" ".join(made_up_words(generator, 30_000)))
    texts.append("again " * 400)
    texts += ["again " * 90, "again " * 13, "\n ".join(base), " " + " ".join(base), " " + " ".join(base), "one two", texts[-3]]
    return list(enumerate(texts, start=3))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "extra", 1) for i, text in made_up_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, posted int").repartition(4)


def shingles(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicate_groups_equal_brute_force(docs):
    sets = {i: shingles(text) for i, text in made_up_texts()}
    root = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    found = {r.doc_id: (r.component_id, r.n_shingles) for r in neardup.near_duplicate_groups(docs).collect()}
    assert found == {i: (root[i], len(sets[i])) for i in sets}


def test_large_groups_are_linked_through_their_typical_member(spark):
    generator = random.Random(9)
    base, longer = made_up_words(generator, 62), made_up_words(generator, 200)
    rows = [(i, " ".join(base[:i % 62] + [f"new{i}"] + base[i % 62 + 1:])) for i in range(150)]
    rows.append((150, " ".join(base)))
    rows += [(i, " ".join(longer[:i - 100])) for i in range(160, 300)]
    found = neardup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found if r.doc_id <= 150} == {0}
    assert {r.component_id for r in found if r.doc_id >= 160} == {160}


def test_near_copies_are_found_among_texts_of_one_template(spark):
    generator = random.Random(3)
    template, rows = made_up_words(generator, 118), []
    for i in range(300):
        own = made_up_words(generator, 22)
        rows += [(i, " ".join(template + own)), (i + 300, " ".join(template + own[:5] + made_up_words(generator, 17)))]
    found = neardup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 300 for i in range(600)}


def test_a_large_group_is_not_paired_with_every_text_that_resembles_it(spark, monkeypatch):
    generator = random.Random(4)
    base, rows, compared = made_up_words(generator, 150), [], []
    for i in range(330):
        edited = list(base)
        for place in generator.sample(range(150), 1 if i < 300 else 4):
            edited[place] = f"new{i}at{place}"
        rows.append((i, " ".join(edited)))
    confirm = neardup.near_pairs
    monkeypatch.setattr(neardup, "near_pairs", lambda pairs, sets: compared.append(pairs.count()) or confirm(pairs, sets))
    found = neardup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sets, root = [shingles(text) for _, text in rows], list(range(330))
    for a, b in combinations(range(330), 2):
        if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))
    assert sum(compared) < 10 * len(rows), compared


@pytest.mark.parametrize("crowded", [20_000, 1])
def test_repeated_passages_equal_brute_force(docs, monkeypatch, crowded):
    monkeypatch.setattr(phrases, "CROWDED_ANCHOR", crowded)
    owner, expected = {}, {}
    for i, text in made_up_texts():
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 12):
            if owner.setdefault(tuple(words[k:k + 13]), i) < i:
                gone.update(range(k, k + 13))
        expected[i] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    rows = phrases.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in rows} == expected
    assert rows[0].posted == 1


def test_digests_are_of_the_words_that_stay(spark, tmp_path):
    again = " ".join("abcdefghijklm")
    rows = [(1, again), (2, f"\tÄ\u00a0x \n {again}\r\n  end\x0b\x1cz "), (3, None), (4, " \n")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digest = {r.doc_id: r.kept_sha256 for r in phrases.document_repeats(spark, str(tmp_path)).collect()}
    kept = {1: again, 2: "Ä\u00a0x end \x1cz", 3: "", 4: ""}
    assert digest == {i: hashlib.sha256(text.encode()).hexdigest() for i, text in kept.items()}


def test_fingerprints_follow_edits_and_equal_texts(docs):
    texts = {i: text or "" for i, text in made_up_texts()}
    ids = sorted(texts)
    rows = {r.doc_id: r for r in fingerprints.compare_with_next(docs.select("doc_id", "text")).collect()}
    assert sorted(rows) == ids
    for i, after in zip(ids, ids[1:] + ids[:1]):
        half = len(texts[i]) // 2
        edited = texts[i][:len(texts[i]) - half] + texts[after][:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        union = shingles(texts[i]) | shingles(edited)
        share = len(shingles(texts[i]) & shingles(edited)) / len(union) if union else 1
        assert abs(rows[i].near_edited - share) < 0.2
        assert rows[i].near_next == fingerprints.likeness(rows[i].fingerprint, rows[after].fingerprint)
    assert rows[9].fingerprint == rows[10].fingerprint


def test_similar_documents_are_confirmed_pairs(docs):
    pairs = {(r.a, r.b) for r in fingerprints.similar_documents(docs).collect()}
    assert (9, 10) in pairs and not any(a < 9 < b < 47 for a, b in pairs)


def test_line_rules_measure_and_judge(spark):
    clean = "\n".join(" ".join(["plain", f"word{i}", "and", f"more{i}", "text", f"here{i}."]) for i in range(12))
    menu = "\n".join(f"Home{i} | Shop{i} | About{i} | Contact{i} | Help{i}" for i in range(12))
    rows = [(1, clean), (2, menu), (3, clean + "\nAll rights reserved.\n" + clean.split("\n")[0]), (4, None), (5, "")]
    found = {r.doc_id: r for r in cleaning.clean_by_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].kept for i in range(1, 6)] == [True, False, True, False, False]
    assert (found[3].n_dup_lines, found[3].n_lost_words, found[3].n_repeat_words) == (1, 3, 12)
    assert found[3].clean_text == clean + "\n" + clean.split("\n")[0] and found[2].clean_text == ""
    assert (found[2].n_words, found[2].n_symbols, found[2].base_failed) == (108, 48, False)


def test_prose_broken_to_a_page_width_stays(spark):
    generator = random.Random(8)
    prose = " ".join(" ".join(made_up_words(generator, 23)) + " end." for _ in range(6))
    wrapped = "\n".join(textwrap.wrap(prose, 70))
    links = "\n".join(" ".join(made_up_words(generator, n)) for n in (2, 9, 3, 1, 8, 2) * 3)
    rows = [(1, wrapped), (2, wrapped + "\n\nRead more here\n\n" + "\n".join(textwrap.wrap(prose, 55))), (3, links)]
    found = {r.doc_id: r for r in cleaning.clean_by_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_lost_words, found[1].kept, found[1].clean_text) == (0, True, wrapped)
    assert found[2].n_lost_words == 3 and not found[3].kept


def test_classifier_holds_on_unseen_documents(spark):
    generator = random.Random(2)
    rows = [(i, " ".join(w + ("!!" if i % 3 == 0 else "") for w in made_up_words(generator, 40)), int(i % 3 > 0))
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = train_quality(docs.drop("label"), docs.where(~is_held_out()).select("doc_id", "label"), Training(bits=14))
    unseen = score_quality(docs.where(is_held_out()), model)
    assert unseen.where((F.col("score") >= 0.5).cast("int") != F.col("label")).count() <= 2
    odd = score_quality(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert odd[0].score == odd[1].score and 0 <= odd[0].score <= 1
    untrained = train_quality(docs, docs.select("doc_id", "label").limit(0))
    assert {r.score for r in score_quality(docs, untrained).collect()} == {0.5}


def test_digit_permutation_is_one_to_one(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    assert numbers.select(permute_digits("k", "x", F.col("n")).alias("p")).where("length(p) = 3").distinct().count() == 1000


def test_pseudonyms_keep_format_links_and_clean_texts(spark):
    # Made-up personal data for this test.
    card, text = "4111 1111 1111 1111", "born 1984-03-02, card {0}, call +1 (017) 555-7713 or 10.1.2.3, a.b@mail.example"
    rows = [(1, text.format(card)), (2, "Card: " + card), (3, "clean text."), (4, None), (5, ""), (6, "on 1999-02-30")]
    found = {r.doc_id: r for r in pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    new_card = found[2].text.removeprefix("Card: ")
    assert new_card != card and new_card in found[1].text and re.fullmatch(r"\d{4}( \d{4}){3}", new_card)
    digits = new_card.replace(" ", "")
    assert spark.range(1).select(check_digit(F.lit(digits[:-1]))).first()[0] == digits[-1]
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d, card [\d ]{19}, call \+1 \(\d{3}\) \d{3}-\d{4} or [\d.]+, \S+@\S+", found[1].text)
    assert not any(x in found[1].text for x in ("1984-03-02", "555-7713", "10.1.2.3", "a.b@"))
    assert [found[i].text for i in (3, 4, 5, 6)] == ["clean text.", None, "", "on 1999-02-30"]


def test_numbers_without_a_right_check_digit_stay(spark):
    # Made-up order number and build stamp, and a book number.
    rows = [(1, "order 1234567890123456"), (2, "build 20240131123045"), (3, "ISBN 978-3-16-148410-0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in pseudonymise(docs, "key").collect()) == rows
    assert pseudonymise(docs.limit(0), "key").collect() == []


def test_a_corpus_without_a_key_gets_its_own(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (2, None), (3, "b")], "doc_id long, text string")
    assert corpus_key(docs) == corpus_key(docs.repartition(3)) != corpus_key(docs.where("doc_id < 3"))
    assert corpus_key(docs.limit(0))


def test_pseudonyms_cover_international_layouts(spark):
    # Made-up or published sample values.
    values = ["+44 20 7946 0958", "+33 6 12 34 56 78", "030 12345678", "02.03.1984", "03/14/1987",
              "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19"]
    rows = spark.createDataFrame([(i, f"see {v}, thanks") for i, v in enumerate(values)], "doc_id long, text string")
    found = {r.doc_id: r.text[4:-8] for r in pseudonymise(rows, "key").collect()}
    for i, value in enumerate(values):
        assert found[i] != value and re.sub(r"\d", "0", found[i]) == re.sub(r"\d", "0", value)
    assert found[5] == found[6].replace(" ", "")
    for iban in (found[5], found[7].replace(" ", "")):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_operators_accept_an_empty_table(docs):
    none = docs.limit(0)
    for operator in (neardup.near_duplicate_groups, phrases.remove_repeated_passages, cleaning.clean_by_lines,
                     fingerprints.compare_with_next, fingerprints.similar_documents):
        assert operator(none).collect() == []
