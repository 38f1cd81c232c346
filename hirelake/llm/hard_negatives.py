"""Hard negatives for contrastive training: close rows of another label, but not too close.

Vectors are rounded down to whole numbers, so that scores are exact and equal on every machine. Their
products are taken in a residue number system: one float32 matrix product for each of a few small
primes, small enough to be exact, from which the Chinese remainder theorem gives back the signed
score. A first pass finds each anchor's positives; a second one finds, for each positive, the best
rows of another label whose score lies in a window set by the positive's.
"""

from __future__ import annotations

from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from hirelake.llm.shared import saved
from hirelake.llm.vector_blocks import comparable_vectors, compare_in_blocks, leading, matrices

#: Their product exceeds 2**70, so any 64-bit score can be told from its remainders.
PRIMES = (509, 503, 499, 491, 487, 479, 467, 463)
#: So many products of remainders of up to 254 either side of zero add up to under 2**24, where float32 is exact.
WIDTH = 256


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    """Remainders modulo the odd number ``p`` between -(p-1)/2 and (p-1)/2."""
    return (x + p // 2) % p - p // 2


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner products of the rows of two matrices of whole numbers, exact where norms stay under 2**31."""
    longest = [np.sqrt((m.astype(float) ** 2).sum(axis=1)).max(initial=0) for m in (a, b)]
    needed, count = 2 * longest[0] * longest[1] * 1.001 + 2, 1
    while prod(PRIMES[:count]) < needed:
        count += 1
    out, base = np.zeros((len(a), len(b)), np.int64), 1
    for p in PRIMES[:count]:
        left, right = (_centred(m, p).astype(np.float32) for m in (a, b))
        rest = -out
        for k in range(0, a.shape[1], WIDTH):
            rest += (left[:, k:k + WIDTH] @ right[:, k:k + WIDTH].T).astype(np.int64)
        out += base * _centred(_centred(rest, p) * pow(base, -1, p), p)
        base *= p
    return out


def _first(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, highest first; of equal ones the earlier."""
    if len(scores) <= k:
        return np.argsort(-scores, kind="stable")
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
    chosen = np.concatenate([above, equal[:k - len(above)]])
    return chosen[np.argsort(-scores[chosen], kind="stable")]


def mine_hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                        positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256,
                        anchor_block: int = 512, row_block: int = 4096) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchors`` selects.

    ``anchors`` is a condition on ``id``. A component x counts as floor(``scale`` * x); a score is the
    inner product of two rows. An anchor's positives are the ``positives`` highest other rows of its
    label. For each of them, the ``negatives`` highest rows of other labels are returned whose score is
    ``window`` percent of the positive's, bounds included; fewer if there are no more. Equal scores go
    by the smaller id. Rows with a null id, label, vector or component, with a component that isn't
    finite, or so long that scores could pass 64 bits, take no part; rows that repeat an id count once;
    shorter vectors are compared as if they ended in zeros.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.abs(x.cast("double")) * scale + 1, F.lit(2.0)))
    rows = comparable_vectors(vectors, id_col, vector_col, label_col).where(length < 2.0 ** 61)
    chosen = rows.where(anchors)
    id_type = rows.schema["id"].dataType.simpleString()

    def scored(left: pa.Table, right: pa.Table):
        """For each anchor: its place, id, label and scores with all rows."""
        a, b = (np.floor(m * scale).astype(np.int64) for m in matrices(left, right))
        ids, labels = left["id"].to_pylist(), left["label"].to_pylist()
        for k in range(0, len(a), 64):
            for i, scores in enumerate(exact_products(a[k:k + 64], b), k):
                yield i, ids[i], labels[i], scores

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, labels = np.asarray(right["id"]), np.asarray(right["label"])
        found = []
        for _, id_, label, scores in scored(left, right):
            alike = np.flatnonzero((labels == label) & (ids != id_))
            at = alike[_first(scores[alike], positives)]
            found += zip([id_] * len(at), ids[at].tolist(), scores[at].tolist())
        return _table(found, names[:3], left["id"].type)

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, labels, wanted = np.asarray(right["id"]), np.asarray(right["label"]), left["positives"].to_pylist()
        found = []
        for i, id_, label, scores in scored(left, right):
            others = np.flatnonzero(labels != label)
            near = scores[others]
            for p in wanted[i]:
                least, most = -(-window[0] * p["score"] // 100), window[1] * p["score"] // 100
                inside = np.flatnonzero((near >= least) & (near <= most))
                inside = inside[_first(near[inside], negatives)]
                found += zip([id_] * len(inside), [p["id"]] * len(inside), [p["score"]] * len(inside), ids[others[inside]].tolist(), near[inside].tolist())
        return _table(found, names, left["id"].type)

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    schema = [f"{n} {'long' if n.endswith('score') else id_type}" for n in names]
    pairs = compare_in_blocks(chosen, rows, find_positives, ", ".join(schema[:3]), anchor_block, row_block)
    best = leading(pairs, ["anchor_id"], [F.desc("positive_score"), F.col("positive_id")], positives)
    listed = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    hard = compare_in_blocks(saved(chosen.join(listed, "id")), rows, find_negatives, ", ".join(schema), anchor_block, row_block)
    ranked = leading(hard, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.col("negative_id")], negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(rows: list[tuple], names: list[str], id_type: pa.DataType) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table([pa.array(c, pa.int64() if n.endswith("score") else id_type) for c, n in zip(columns, names)], names)
