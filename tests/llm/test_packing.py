import random
from collections import defaultdict

from pyspark.sql import functions as F

from hirelake.llm import packing
from tests.llm.rows import ODD_TEXTS, documents


def test_every_word_is_in_one_bin_and_no_bin_holds_a_conflict(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + [" ".join(["w"] * rng.randrange(1, 260)) for _ in range(400)]
    sources = [rng.choice([None, "hot", "hot", *map(str, range(30))]) for _ in texts]
    docs = documents(spark, texts, source=sources).withColumn("bin", F.lit("x"))
    rows = packing.pack_documents(docs, capacity=100, words_per_task=9000).collect()
    bins, seen = defaultdict(list), defaultdict(list)
    for r in rows:
        seen[r.doc_id].append((r.start, r.length))
        if r.bin is not None:
            bins[r.bin].append(r)
    for i, text in enumerate(texts):
        at = 0
        for start, length in sorted(seen[i]):
            assert start == at
            at += length
        assert at == len((text or "").encode().split())
    for rows in bins.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 100
        named = [sources[r.doc_id] for r in rows if sources[r.doc_id] is not None]
        assert len(set(named)) == len(named) and len({texts[r.doc_id] for r in rows}) == len(rows)


def test_the_tightest_compatible_bin_is_chosen():
    bins = packing.Bins(10)
    assert [bins.place(7, 1, -1), bins.place(6, 2, -1), bins.place(3, 1, -1), bins.place(3, 3, -1), bins.place(1, 4, -1)] == [(0, 0), (1, 0), (1, 6), (0, 7), (1, 9)]


def test_no_rows(spark):
    assert packing.pack_documents(documents(spark, [])).count() == 0
