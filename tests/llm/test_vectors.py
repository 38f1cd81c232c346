import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.llm import hard_negatives, nearest_vectors
from hirelake.llm.vector_blocks import comparable_vectors

ODD = [(1000, None, 1), (1001, [1.0, None], 1), (1002, [float("nan")], 1), (1003, [float("inf")], 1), (None, [1.0], 1), (1004, [0.0, 0.0], 2),
       (1005, [], 2), (1006, [3.0], 3), (1007, [0.5] * 9, None), (1, [9e9], 0)]


def vectors(spark, n=300, width=6):
    """Made-up rows: groups of close vectors, equal ones, repeated rows and odd ones."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, width))
    rows = [(i, (centres[i % 4] * (i % 3 > 0) + rng.normal(size=width) * 0.4).astype(np.float32).tolist(), i % 4) for i in range(n)]
    rows += [(n + i, rows[5][1], i % 3) for i in range(60)] + rows[:20] + ODD
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("id", F.lit("x")).repartition(4)


def usable(df, labelled):
    """id -> (vector, label) as the operators should see them."""
    out = {}
    for r in sorted(df.where("vec_id is not null and embedding is not null").collect(), key=lambda r: (r.vec_id, len(r.embedding), str(r.embedding))):
        if all(x is not None and np.isfinite(x) for x in r.embedding) and (r.label is not None or not labelled):
            value = (list(r.embedding), r.label)
            out[r.vec_id] = min(out.get(r.vec_id, value), value)
    return out


def padded(vectors):
    width = max(map(len, vectors))
    return np.array([[*v, *[0.0] * (width - len(v))] for v in vectors])


@pytest.mark.parametrize("width,size", [(64, 300), (700, 300), (3, 2**30), (64, 1), (0, 1)])
def test_products_are_exact(width, size):
    rng = np.random.default_rng(width)
    a, b = (rng.integers(-size, size, (n, width)) for n in (7, 9))
    assert (hard_negatives.exact_products(a, b) == a @ b.T).all()


def test_hard_negatives_equal_a_plain_search(spark):
    df = vectors(spark)
    rows = usable(df, labelled=True)
    rows = {i: v for i, v in rows.items() if i != 1 or v[0] != [9e9]}
    ids = sorted(rows)
    whole = np.floor(padded([rows[i][0] for i in ids]) * 256).astype(np.int64)
    want = set()
    for a, anchor in enumerate(ids):
        if anchor % 5:
            continue
        scores = whole @ whole[a]
        order = sorted(range(len(ids)), key=lambda j: (-scores[j], ids[j]))
        for p in [j for j in order if rows[ids[j]][1] == rows[anchor][1] and j != a][:5]:
            fitting = [j for j in order if rows[ids[j]][1] != rows[anchor][1] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            want |= {(anchor, ids[p], n, ids[j], scores[p], scores[j]) for n, j in enumerate(fitting[:10], 1)}
    got = hard_negatives.mine_hard_negatives(df, F.col("id") % 5 == 0, anchor_block=20, row_block=100).collect()
    assert len(got) == len(want) > 500 and {tuple(r) for r in got} == want


def nearest(df, **options):
    rows = usable(df, labelled=False)
    ids = [i for i in sorted(rows) if any(rows[i][0])]
    matrix = padded([rows[i][0] for i in ids])
    want = {}
    for q, query in enumerate(ids):
        if query % 4 == 0:
            scores = np.einsum("ij,j->i", matrix, matrix[q])
            want[query] = [(ids[j], scores[j]) for j in sorted(range(len(ids)), key=lambda j: (-scores[j], ids[j])) if j != q][:7]
    got = {}
    for r in sorted(nearest_vectors.nearest_vectors(df, F.col("id") % 4 == 0, k=7, leaf=8, query_block=30, shard=100, **options).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    assert got.keys() == want.keys()
    return got, want


def test_factor_one_is_exact(spark):
    got, want = nearest(vectors(spark), relax=1.0)
    for query, rows in want.items():
        assert [i for i, _ in got[query]] == [i for i, _ in rows]
        assert np.allclose([s for _, s in got[query]], [s for _, s in rows], rtol=1e-12)


def test_relaxed_search_finds_nearly_all(spark):
    got, want = nearest(vectors(spark))
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in rows}) for q, rows in want.items())
    assert hits >= 0.9 * sum(map(len, want.values()))


def test_few_rows(spark):
    df = vectors(spark)
    assert nearest_vectors.nearest_vectors(df.limit(0), F.col("id") % 4 == 0).count() == 0
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.col("id") % 4 == 0).count() == 0
    assert nearest_vectors.nearest_vectors(df.where("vec_id = 4").limit(1), F.col("id") % 4 == 0).count() == 0
    assert comparable_vectors(df.where("vec_id = 1007"), "vec_id", "embedding", "label").count() == 0
