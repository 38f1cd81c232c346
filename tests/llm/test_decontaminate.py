import random

from pyspark.sql import functions as F

from hirelake.llm import decontaminate
from tests.llm.rows import ODD_TEXTS, documents

RNG = random.Random(8)
WORDS = ["".join(RNG.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(900)]


def prose(n):
    return [RNG.choice(WORDS) for _ in range(n)]


def changed(words, every):
    return [f"new{i}" if i % every == every - 1 else w for i, w in enumerate(words)]


def test_passages_are_found_despite_replaced_words(spark):
    items = [prose(30) for _ in range(5)] + [prose(10)]
    texts = ODD_TEXTS + [" ".join(x) for x in (
        prose(200), prose(50) + items[0] + prose(50), prose(9) + changed(items[1], 7), [w.upper() + "," for w in items[2][4:26]] + prose(500),
        prose(20) + items[3][:9] + prose(90), changed(items[4], 3), prose(4) + items[5] + prose(4) + items[0])]
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items)), (90, None), (91, ""), (92, "the"), (0, " ".join(items[0]))], "item_id long, text string")
    base = len(ODD_TEXTS)
    docs = documents(spark, texts).withColumn("item", F.lit("x")).withColumn("tokens", F.lit(1))
    rows = decontaminate.benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id - base, r.item_id) for r in rows} == {(1, 0), (2, 1), (3, 2), (6, 5), (6, 0)}
    assert [(r.start, r.words, r.equal) for r in rows if r.doc_id == base + 1] == [(50, 20, 20)]
    clean = decontaminate.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {*range(base), base, base + 4, base + 5}


def test_no_rows(spark):
    some, none = documents(spark, ["a b c"]), spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.benchmark_passages(some, none).count() == 0
    assert decontaminate.drop_contaminated(some, none).count() == 1
    assert decontaminate.drop_contaminated(some.limit(0), some.selectExpr("doc_id item_id", "text")).count() == 0
