"""Tokens, chat logs and web pages: exact round trips and hand-written cases."""

import os
import random
import re
from collections import Counter

import pytest
import tiktoken

from tracelens.llm import bpe, chat, extraction, packing

ODD_TEXTS = ["", None, " ", "don't 's they'll", "a  b \n\n c  ", "ÀÉ 12½ x y", "ab " * 3000, "ab " * 3000, "</s>"]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def texts():
    generator = random.Random(4)
    made = ["".join(generator.choices(" '\nstrelvmdé1.", k=generator.randrange(60))) for _ in range(300)]
    return dict(enumerate(ODD_TEXTS + made))


def test_encoding_equals_the_library_and_decodes_back(spark, ranks, texts):
    table = bpe.token_bytes(ranks)
    library = tiktoken.Encoding("check", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={token: i for i, token in enumerate(table)})
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(3)
    found = {r.doc_id: r.ids for r in bpe.encode_corpus(docs, ranks).collect()}
    assert found == {i: library.encode_ordinary(text or "") for i, text in texts.items()}
    assert all(b"".join(table[k] for k in found[i]).decode() == (text or "") for i, text in texts.items())
    assert bpe.encode_corpus(docs.limit(0), ranks).collect() == []


def test_packed_sequences_hold_every_piece_once(spark, ranks, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(3)
    placed = packing.pack_documents(docs, ranks).checkpoint()
    sequences = {r.sequence_id: r.ids for r in packing.token_sequences(docs, placed, ranks).collect()}
    whole = {r.doc_id: [*r.ids, packing.END_TOKEN] for r in bpe.encode_corpus(docs, ranks).collect()}
    rebuilt = {}
    for r in sorted(placed.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.piece == 0 or r.length == packing.SEQUENCE_TOKENS
        assert r.start == len(rebuilt.setdefault(r.doc_id, []))
        rebuilt[r.doc_id] += sequences[r.sequence_id][r.offset:r.offset + r.length]
    assert rebuilt == whole
    assert sum(map(len, sequences.values())) == sum(map(len, whole.values()))
    assert packing.pack_documents(docs.limit(0), ranks).collect() == []


def test_plan_fills_gaps_exactly_where_lengths_allow():
    plan = packing.plan_sequences({60: 2, 40: 1, 25: 1, 15: 1, 100: 3, 70: 1, 10: 3}, 100)
    assert sum(times for _, times in plan) == 6 and all(sum(parts) == 100 for parts, _ in plan)
    assert sum(times for _, times in packing.plan_sequences({60: 5}, 100)) == 5


def best_fit_decreasing(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - length)
    return len(gaps)


@pytest.mark.parametrize("longest", [30, 100, 250])
def test_plans_need_no_more_sequences_than_best_fit_decreasing(longest):
    generator = random.Random(longest)
    for n in (1, 40, 400):
        lengths = [min(generator.randrange(1, longest + 1), 100) for _ in range(n)]
        plan = packing.plan_sequences(Counter(lengths), 100)
        assert sorted(x for parts, times in plan for x in parts * times) == sorted(lengths)
        assert all(sum(parts) <= 100 for parts, _ in plan)
        assert sum(times for _, times in plan) <= best_fit_decreasing(lengths, 100)


def test_documents_of_a_table_need_no_more_sequences_than_best_fit_decreasing(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    placed = packing.pack_documents(docs).select("length", "sequence_id").collect()
    assert len({r.sequence_id for r in placed}) <= best_fit_decreasing([r.length for r in placed], 1024)


def test_chat_log_folds_deltas_edits_and_regenerations(spark):
    # A made-up log.
    log = [(1, 0, 0, "message", "user", "Hi"), (1, 1, 1, "delta", "assistant", "Hel"), (1, 2, 1, "delta", "assistant", "lo"),
           (1, 3, 2, "message", "user", "typo"), (1, 4, 1, "regenerate", "assistant", "Good "),
           (1, 5, 1, "delta", "assistant", "day"), (1, 6, 2, "delta", "user", "x"), (1, 7, 2, "edit", "user", "Bye"),
           (1, 8, 2, "delta", "user", "!"), (2, 0, 0, None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, sequence long, message long, kind string, role string, text string")
    rows = chat.rebuild_messages(events).orderBy("conv_id", "message").collect()
    assert [(r.conv_id, r.role, r.text) for r in rows] == [
        (1, "user", "Hi"), (1, "assistant", "Good day"), (1, "user", "Bye!"), (2, "", "")]


def test_parts_after_complete_messages_change_them(spark):
    # A made-up log.
    log = [(1, 0, 0, "message", "user", "first"), (1, 1, 0, "edit", "user", "second"),
           (1, 2, 1, "message", "assistant", "One"), (1, 3, 1, "delta", "assistant", " two"),
           (1, 4, 2, "delta", "user", "par"), (1, 5, 2, "message", "user", "part"), (1, 6, 3, "message", "user", "twice"),
           (1, 6, 3, "message", "user", "twice"), (2, 0, 0, "message", "user", "a"), (2, 1, 3, "regenerate", "user", "b"),
           (2, 2, 1, "regenerate", "user", "c"), (None, 0, None, "message", "user", "d"), (None, 1, None, "delta", "user", "e")]
    events = spark.createDataFrame(log, "conv_id long, sequence long, message long, kind string, role string, text string")
    rows = chat.rebuild_messages(events).orderBy("conv_id", "message").collect()
    assert [(r.conv_id, r.text) for r in rows] == [
        (None, "de"), (1, "second"), (1, "One two"), (1, "part"), (1, "twice"), (1, "twice"), (2, "a"), (2, "c")]
    assert chat.render(chat.rebuild_messages(events.limit(0))).collect() == []


def test_control_strings_in_texts_are_read_back(spark):
    # Made-up texts full of template marks.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|><\\|im_end|>", "<<SYS>> [\\\\INST] <s", "<|im_sep|>user\\", None]
    rows = [(1, i, "assistant" if i % 2 else "user<|im_sep|>", text) for i, text in enumerate(texts)]
    messages = chat.rebuild_messages(spark.createDataFrame(
        [(c, i, i, "message", r, t) for c, i, r, t in rows],
        "conv_id long, sequence long, message long, kind string, role string, text string"))
    rendered = chat.render(messages)
    row = rendered.select("formatted", "segments", chat.read_turns(rendered["formatted"]).alias("turns")).first()
    assert [(t.role, t.text) for t in row.turns] == [(r, t or "") for _, _, r, t in rows]
    assert row.formatted.count("<|im_end|>") == len(texts) and "[INST]" not in row.formatted
    assert sum(s.loss for s in row.segments) == 2


def test_pages_lose_their_site_template(spark):
    # Made-up pages: one site whose teaser box recurs, an article copied many times, broken markup.
    page = ("<html><head><title>t</title></head><body><nav><p>menu</p></nav>{0}<div class='box'><p>Our teaser</p></div>"
            "<div class='cookie-notice'>ok?</div><script>var a='<p>no</p>'</script></body></html>")
    rows = [(i, f"http://a.example/{i}", page.format(f"<p>Text &amp; more {i}<p>second\n  line")) for i in range(6)]
    rows += [(10 + i, "http://b.example/", "<article><div>Copied</div><p>text</p></article>") for i in range(8)]
    rows += [(20, None, None), (21, "x", ""), (22, "x", "<p>a<b>b</p> c<br>d<!-- no --><ul><li>e<li>f"), (22, "x", "<p>a")]
    found = extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {(r.page_id, r.text) for r in found}
    assert texts == ({(i, f"Text & more {i}\nsecond line") for i in range(6)} | {(10 + i, "Copied\ntext") for i in range(8)}
                     | {(20, ""), (21, ""), (22, "ab\nc d\ne\nf"), (22, "a")})
    assert not re.search("teaser", str(texts))


def test_recurring_parts_of_articles_and_of_few_pages_stay(spark):
    # Made-up pages: a table inside articles, and a text that 6 of a site's 80 pages have.
    rows = [(i, f"http://a.example/{i}", f"<article><p>Own {i}</p><div>Same table</div></article>") for i in range(8)]
    rows += [(i, f"http://b.example/{i}", f"<h1>Title {i}</h1>" + "<div>Shared report</div>" * (i < 106))
             for i in range(100, 180)]
    found = extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[3] == "Own 3\nSame table" and texts[103] == "Title 103\nShared report"


@pytest.mark.parametrize("inside, text", [
    ("<p class='share-price'>Up</p>", "Up"), ("<p class='menu-planning'>Plan</p>", "Plan"), ("<p class=notice>Mind</p>", "Mind"),
    ("<div class='comments-on-law'>Law</div>", "Law"), ("<p class=lead data-x=share>Lead</p>", "Lead"),
    ("<div data-x='a' class=\"share buttons\">Send</div>", ""), ("<div class=cookie-notice>Ok?</div>", ""),
    ("<div id='topMenu'>Go</div>", ""), ("<div class='ad-300x250'>Buy</div>", ""),
    ("<article class='comment'><p>Nice</p></article>", ""), ("<section class=comments><p>Nice</p></section>", ""),
])
def test_class_names_count_whole(inside, text):
    page = f"<body><article class='post has-sidebar'><p>Own</p>{inside}</article></body>"
    assert extraction._blocks(page, *extraction._read(page), set()) == "\n".join(filter(None, ["Own", text]))


def test_an_empty_table_of_pages_has_no_texts(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extraction.extract_main_text(pages).collect() == []
