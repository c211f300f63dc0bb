"""Search, mixing and clustering against plain versions, on small made-up rows and on whole sample tables."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tracelens.llm import clustering, mixing, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def terms(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def plain_search(docs, queries, k=10):
    """Every document scored for every query by the formula itself."""
    counts = [(i, Counter(terms(text))) for i, text in docs]
    held = Counter(t for _, c in counts for t in c)
    documents, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    found = []
    for item in {i for i, _ in queries}:
        wanted = {t for i, text in queries if i == item for t in terms(text)}
        scores = []
        for i, c in counts:
            damping = 10 + 90 * c.total() * documents // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * damping)) for t in wanted & set(c))
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        found += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores)[:k], 1)]
    return found


def in_order(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.fixture(scope="module")
def made_up_docs():
    """Invented texts with ties, copies, a repeated id, null, empty and very long ones."""
    generator = random.Random(7)
    common = ["the", "of", "Straße", "naïve", "x1"] + [f"w{i}" for i in range(200)]
    chances = [1 / (i + 1) for i in range(len(common))]
    texts = [" ".join(generator.choices(common, chances, k=generator.randrange(1, 60))) for _ in range(300)]
    rows = list(enumerate(texts + texts[:30] + [None, "", " .,! ", "THE-of_The", "rare " + "the " * 50_000]))
    return rows + [(5, texts[5]), (None, texts[6]), (400, "the w7"), (399, "the w7")]


def test_search_equals_plain_scoring(spark, made_up_docs, monkeypatch):
    queries = [(1, "the of w3 w150"), (2, "w7"), (3, None), (4, ""), (5, "absent"), (6, "The the THE x1 rare"), (7, "w1"),
               (7, "w199 w20"), (None, "naïve straße Straße"), (8, " ".join(f"w{i}" for i in range(200)))]
    docs = spark.createDataFrame([(i, t, "made up", 1.5) for i, t in made_up_docs],
                                 "doc_id long, text string, item_id string, score double").repartition(3)
    table = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, doc_id int")
    expected = in_order(plain_search(made_up_docs, queries))
    assert in_order(search.search(docs, table).collect()) == expected
    monkeypatch.setattr(search, "PORTION_CHARS", 400)
    assert in_order(search.search(docs, table).collect()) == expected


def test_no_accumulator_is_opened_once_bounds_are_too_small():
    statistics = search.Statistics(1000, 10_000, np.array([20, 900]))
    weights = statistics.weights()
    rare, frequent = np.arange(20), np.arange(1000)
    part = (search.pa.array(range(1000)), np.repeat([0, 1], [20, 1000]), np.concatenate([rare, frequent]),
            np.ones(1020, np.int64), np.full(1000, 10))
    block = search.Block([part], 2, statistics, weights)
    gains, block.gains = block.gains, block.gains.copy()
    block.gains[block.bounds[1] + 20:] = 10 ** 15  # would win if documents without the rare term were still opened
    best, scores = block.best(np.array([0, 1]), 10)
    assert best.tolist() == list(range(10)) and set(scores) == {gains[0] + gains[-1]}


def test_search_without_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search.search(docs, queries).count() == 1
    assert search.search(docs.limit(0), queries).count() == 0
    assert search.search(docs, queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_benchmark_matches_equal_plain_scoring(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet").select(i, "text").collect()
                   for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert in_order(search.benchmark_matches(spark, folder).collect()) == in_order(plain_search(docs, items))


def plain_targets(sizes, share, most, weights):
    """Hand out by weight, cut what is above a limit, and hand out the excess again until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, targets = set(), {}
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        targets = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in order}
        above = {s for s in order if s not in full and targets[s] > most * sizes[s]}
        if not above:
            return targets
        full |= above


MIX_SCHEMA = "doc_id long, source string, size long, weight double, taken string"


@pytest.fixture(scope="module")
def made_up_sizes():
    generator = random.Random(3)
    rows = [(i, generator.choice(["a", "b", "B", "é", "", None, "tiny"] + ["big"] * 4), generator.randrange(200),
             generator.random(), "") for i in range(3000)]
    odd = [(9000, "huge", 500_000, 0.5, ""), (9001, "huge", 3, 0.5, ""), (9002, "blank", 0, 1.0, ""),
           (9003, "a", None, None, ""), (None, "a", 7, float("nan"), ""), (9004, "b", 70, -1.0, "")]
    return rows + odd + rows[:5]


def test_mix_meets_the_target_of_every_source(spark, made_up_sizes):
    docs = spark.createDataFrame(made_up_sizes, MIX_SCHEMA)
    found = mixing.mix_sources(docs.repartition(5)).collect()
    assert len(found) == len(made_up_sizes)
    sizes, taken = Counter(), Counter()
    for _, source, size, _, _ in made_up_sizes:
        sizes[source] += size or 0
    targets = plain_targets(sizes, 1.5, 2, (5, 2, 1))
    cut = Counter()
    for row in found:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(targets[row.source])
        least = row.size * (math.floor(row.target / row.source_size) if row.source_size else 0)
        assert least <= row.taken <= min(2 * row.size, least + row.size)  # complete epochs come first
        taken[row.source] += row.taken
        cut[row.source] += row.taken not in (least, least + row.size)
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes) and max(cut.values()) <= 1
    assert in_order(found) == in_order(mixing.mix_sources(docs.repartition(2)).collect())


def test_better_documents_are_likelier_and_taken_in_the_order_of_their_keys(spark):
    docs = spark.createDataFrame([(i, "s", 10, 1.0 if i % 2 else 0.25, "") for i in range(20_000)], MIX_SCHEMA)
    taken = mixing.mix_sources(docs, share=0.2).where("taken > 0").collect()
    better = sum(row.doc_id % 2 for row in taken)
    # Without replacement at a fifth: 1 - exp(-t) and 1 - exp(-t / 4) average to 0.2 at t = 0.3693.
    assert len(taken) == 4000 and better / len(taken) == pytest.approx(0.7719, abs=0.03)
    keys = docs.select("doc_id", mixing.exponential_key(mixing.F.col("doc_id"), mixing.F.col("weight"), 1).alias("key"))
    assert {r.doc_id for r in keys.orderBy("key").limit(4000).collect()} == {r.doc_id for r in taken}


def test_mixed_texts_hold_the_words_taken(spark):
    made_up = [(i, f" wörd{i}\n" * 9 + "end ", "a" if i % 3 else None, None) for i in range(60)] + [(60, None, "a", 1.0), (61, " ", "a", 1.0)]
    docs = spark.createDataFrame(made_up, "doc_id long, text string, source string, weight double")
    mix = mixing.mix_sources(mixing.count_words(docs, ["doc_id", "source", "weight"])).cache()
    expected = {r.doc_id: r.taken for r in mix.collect() if r.taken}
    copies, texts = Counter(), {i: t for i, t, _, _ in made_up}
    for row in mixing.mixed_texts(docs, mix).collect():
        copies[row.doc_id] += len(WORD.findall(row.text))
        assert texts[row.doc_id].startswith(row.text)
    assert copies == expected


def test_mixing_no_documents(spark):
    assert mixing.mix_sources(spark.createDataFrame([], MIX_SCHEMA)).count() == 0


def test_document_mix_covers_the_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    sizes = {r.doc_id: len(WORD.findall(r.text or "")) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = mixing.document_mix(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in found} == sizes
    assert sum(r.taken for r in found) == pytest.approx(1.5 * sum(sizes.values()), abs=20)


def plain_clusters(rows, clusters, rounds, size, scale):
    """Compare every vector with every centroid in Python's own whole numbers."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in start[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), number) for number, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        groups = defaultdict(list)
        for (_, v), (_, number) in zip(kept, assign()):
            groups[number].append(v)
        for number, own in groups.items():
            centroids[number] = [sum(x) // len(own) for x in zip(*own)]
    return [(i, number, distance) for (i, _), (distance, number) in zip(kept, assign())], centroids


def test_clusters_equal_plain_comparison(spark):
    generator = random.Random(1)
    centres = [[generator.uniform(-2, 2) for _ in range(8)] for _ in range(5)]
    rows = [(i, [x + generator.gauss(0, 0.3) for x in generator.choice(centres)]) for i in range(600)]
    rows += [(600 + i, [1.0] * 8) for i in range(200)]  # one very common vector
    rows += [(900, None), (901, []), (902, [1.0] * 7), (903, [None] + [1.0] * 7), (904, [float("nan")] * 8),
             (905, [float("inf")] * 8), (906, [0.0] * 8), (907, [1e5] * 8), (None, [0.5] * 8), rows[0], rows[0]]
    table = spark.createDataFrame([(i, v, "made up") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    found, centroids = clustering.cluster(table.repartition(3), clusters=7, size=8)
    expected, final = plain_clusters(rows, 7, 3, 8, 64)
    assert in_order(found.collect()) == in_order(expected) and centroids.tolist() == final


def test_fewer_vectors_than_clusters_and_none(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 5.0])], "vec_id int, embedding array<float>")
    found, centroids = clustering.cluster(table, size=2)
    assert len(centroids) == 3 and {r.vec_id: r.distance for r in found.collect()} == {1: 0, 2: 0, 3: 0}
    assert clustering.cluster(table.limit(0), size=2)[0].count() == 0


def test_bounds_leave_out_no_nearest_centroid():
    generator = np.random.default_rng(2)
    vectors, centroids = generator.integers(-10 ** 6, 10 ** 6, (3000, 3)), generator.integers(-10 ** 6, 10 ** 6, (40, 3))
    vectors[:40] = centroids
    pivots = clustering.choose_pivots(centroids)
    best, distance = clustering.nearest(vectors, clustering._distances(vectors, pivots), pivots, centroids)
    squares = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (best == squares.argmin(axis=1)).all() and (distance == squares.min(axis=1)).all()


def test_embedding_clusters_equal_plain_comparison(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    expected, centroids = plain_clusters(rows, 16, 3, 64, 64)
    own = Counter()
    for _, number, distance in expected:
        own[number] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert in_order(clustering.embedding_clusters(spark, folder).collect()) == in_order(
        (i, n, d, own[n], own.total(), digests[n]) for i, n, d in expected)
