import random
from itertools import combinations

from pyspark.sql import functions as F

from hirelake.llm import components, near_duplicates
from tests.llm.rows import ODD_TEXTS, documents

RNG = random.Random(5)


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_classes_equal_those_of_all_pairs(spark):
    texts = list(ODD_TEXTS)
    for _ in range(25):
        words = [f"w{RNG.randrange(4000)}" for _ in range(RNG.randrange(60, 200))]
        texts += [" ".join(words)] * RNG.randrange(1, 4)
        for _ in range(RNG.randrange(4)):
            copy = list(words)
            copy[RNG.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
        texts.append(" ".join(words[:len(words) // 2] + [f"v{RNG.randrange(4000)}" for _ in words]))
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def top(i):
        return i if root[i] == i else top(root[i])

    for i, j in combinations(range(len(texts)), 2):
        same = texts[i] is not None and texts[i] == texts[j]
        if same or (sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])):
            a, b = sorted((top(i), top(j)))
            root[b] = a
    docs = documents(spark, texts).withColumn("node", F.lit(1)).withColumn("band", F.lit("x"))
    rows = near_duplicates.duplicate_classes(docs).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r.class_id for r in rows} == {i: top(i) for i in range(len(texts))}
    kept = near_duplicates.keep_one_of_each(docs.unionAll(docs))
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.collect())
    assert ids == sorted([top(i) for i in range(len(texts)) if top(i) == i] + [0])  # the null text of row 0 comes twice


def test_chains_of_edits_stay_in_one_class(spark):
    """Every text is similar to the one before it, but not to the one before that."""
    rng, texts = random.Random(8), []
    for chain in range(40):
        words = [f"c{chain}w{i}" for i in range(150)]
        places = rng.sample(range(5, 145, 6), 22)
        for k in range(12):
            texts.append(" ".join(words))
            for at in places[2 * k:2 * k + 2]:
                words[at] = f"edit{rng.randrange(10**9)}"
    rows = near_duplicates.duplicate_classes(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i - i % 12 for i in range(len(texts))}


def test_near_copies_of_a_text_that_a_third_of_all_rows_hold(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join(words)] * 700
    for _ in range(150):
        copy = list(words)
        for at in rng.sample(range(5, 115, 6), 2):
            copy[at] = f"edit{rng.randrange(10**9)}"
        texts.append(" ".join(copy))
    texts += [" ".join(f"u{rng.randrange(10**9)}" for _ in range(120)) for _ in range(1250)]
    rows = near_duplicates.duplicate_classes(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: 0 if i < 850 else i for i in range(len(texts))}


def test_samples_agree_as_often_as_the_weighted_jaccard_similarity():
    import numpy as np
    hashes = np.arange(1, 301, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    one, two = np.random.default_rng(1).uniform(0.3, 3, (2, 300))
    drawn = [near_duplicates.samples(np.zeros(300, np.int64), hashes, w, 3000)[0] for w in (one, two)]
    expected = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert abs((drawn[0] == drawn[1]).mean() - expected) < 0.04


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (300, 200)]
    found = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = {i: 0 for i in range(61)} | {i: 100 for i in range(100, 150)} | {300: 200, 200: 200}
    assert {r.node: r.root for r in found} == want and len(found) == len(want)


def test_no_rows(spark):
    assert near_duplicates.duplicate_classes(documents(spark, [])).count() == 0
    assert near_duplicates.keep_one_of_each(documents(spark, [None, None])).count() == 2
