"""Near-duplicate documents by consistent weighted sampling.

A document is the weighted set of its five-word shingles; a shingle weighs how often it occurs
there times its inverse document frequency. Consistent weighted samples agree between two
documents with a probability equal to their weighted Jaccard similarity, so documents that share a
whole band of samples are compared exactly, and those alike enough are linked into classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F, types as T

from hirelake.llm import words as W
from hirelake.llm.components import components
from hirelake.llm.shared import saved, saved_compactly, text_key


@dataclass(frozen=True)
class NearDuplicates:
    """``bands`` of ``rows`` samples; with 12 of 3, a pair at the threshold is missed once in 3,000.

    A common shingle weighs at least ``least_idf`` beside 1 for an ordinary one. The shingles that a
    large group of copies shares are common too, and if they weighed next to nothing, its members' few
    own shingles would hide that they are copies. Samples are drawn by the same weights as texts are
    compared by, or else such copies would share a band less often than their similarity promises.
    """

    shingle: int = 5
    threshold: float = 0.8
    bands: int = 12
    rows: int = 3
    least_idf: float = 0.8


#: Document frequencies are counted per slot of a fixed-size table, in blocks of this many slots.
_SLOTS, _BLOCK = 1 << 20, 1 << 12
#: How often the texts of a band are compared with a centre before the rest are compared with each other.
_CENTRES = 2
#: Texts of a band that one block holds, about.
_TEXTS = 256
#: Entries of the tables of random draws, few enough for a processor's nearest cache.
_DRAWS = 1 << 12
#: Sets the salts of samples far apart, so that evenly spaced hashes don't share draws either.
_APART = 0x5851F42D4C957F2D
#: Shingles that are sampled at once, for the same reason; those of one text stay together.
_SHINGLES = 1 << 16


def shingles(words: W.Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text as (text index, hash, occurrences), sorted by text.

    A text of fewer than ``size`` words is one shingle of all its words; an empty one has none.
    """
    owner = words.owners()
    hashes = W.windows(words.hash, size)
    here = owner[:len(hashes)]
    whole = here == owner[size - 1:]
    here, hashes = here[whole], hashes[whole]
    lengths = np.diff(words.first)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    if len(short):
        few = np.array([W.windows(words.hash[words.first[i]:words.first[i + 1]], int(lengths[i]))[0] for i in short], np.uint64)
        here, hashes = np.concatenate([here, short]), np.concatenate([hashes, few])
    # Text and first bits of the hash in one number sort much faster than two columns, and nearly always suffice.
    bits = np.uint64(len(lengths).bit_length())
    order = np.argsort((here.astype(np.uint64) << (np.uint64(64) - bits)) | (hashes >> bits))
    if ((np.diff(here[order]) == 0) & (hashes[order][1:] < hashes[order][:-1])).any():
        order = np.lexsort((hashes, here))
    here, hashes = here[order], hashes[order]
    new = np.ones(len(here), bool)
    new[1:] = (here[1:] != here[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return here[at], hashes[at], np.diff(np.append(at, len(here)))


def document_frequencies(texts: DataFrame, size: int) -> tuple[int, np.ndarray]:
    """How many texts have a shingle in each slot of a table of fixed size, and how many there are.

    Shingles that share a slot add up, which raises all counts alike: on any corpus an ordinary
    slot holds (shingles per text / slots) of the texts, and only truly common shingles stand out.
    Tasks add up their own counts first, so each sends at most one table (4 MB).
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, n = np.zeros(_SLOTS, np.uint32), 0
        for batch in batches:
            for piece in W.pieces(batch, 0):
                words = W.split(piece.column(0))
                table += np.bincount((shingles(words, size)[1] % np.uint64(_SLOTS)).astype(np.int64), minlength=_SLOTS).astype(np.uint32)
                n += len(piece)
        blocks = table.reshape(-1, _BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array([-1, *used.tolist()], pa.int32()),
                                          pa.array([np.array([n], np.uint32).tobytes(), *(blocks[i].tobytes() for i in used)], pa.binary())], ["block", "counts"])

    def add(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in tables:
            for counts in batch.column("counts"):
                total = total + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["block", "counts"])

    kind = "block int, counts binary"
    table, n = np.zeros((_SLOTS // _BLOCK, _BLOCK), np.int64), 0
    for block, counts in texts.mapInArrow(count, kind).groupBy("block").applyInArrow(add, kind).toLocalIterator():
        values = np.frombuffer(counts, np.int64)
        if block < 0:
            n = int(values[0])
        else:
            table[block] = values
    return n, table.ravel()


def slot_weights(n: int, frequencies: np.ndarray, least: float) -> np.ndarray:
    """Inverse document frequency per slot, from ``least`` for common shingles to 1 for ordinary ones."""
    used = frequencies[frequencies > 0]
    ordinary = np.log((n + 1) / np.median(used)) if len(used) else 0
    if ordinary <= 0:
        return np.ones(_SLOTS, np.float32)
    return np.clip(np.log((n + 1) / np.maximum(frequencies, 1)) / ordinary, least, 1).astype(np.float32)


@cache
def _draws() -> tuple[np.ndarray, np.ndarray]:
    """Values of a gamma(2, 1) variable at even steps of probability, and of its logarithm, each the mean of its step."""
    steps = np.sort(np.random.Generator(np.random.PCG64(20)).gamma(2, 1, (_DRAWS * 256))).reshape(_DRAWS, 256)
    return steps.mean(axis=1).astype(np.float32), np.log(steps).mean(axis=1).astype(np.float32)


def samples(owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """``count`` consistent weighted samples of every text, in order of text, one column each.

    For every shingle, r and c are gamma(2, 1) and b is uniform, all drawn from the shingle's hash:
    t = floor(ln w / r + b), ln y = r (t - b), ln a = ln c - ln y - r. The sample is the (shingle, t)
    of least a.
    """
    gamma, log_gamma = _draws()
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    ends = np.append(first, len(owner))
    found = np.empty((len(first), count), np.uint64)
    low, i = np.uint32(_DRAWS - 1), 0
    while i < len(first):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + _SHINGLES, "right")) - 1)
        mine, starts, sizes = hashes[ends[i]:ends[j]], first[i:j] - ends[i], np.diff(ends[i:j + 1])
        # Most shingles weigh 1, for which t is 0.
        other = np.flatnonzero(weights[ends[i]:ends[j]] != 1)
        log_w = np.log(weights[ends[i]:ends[j]][other]).astype(np.float32)
        t = np.zeros(len(mine), np.int64)
        for k in range(count):
            if k % 2 == 0:  # 32 bits are enough for the three draws of a sample
                halves = W.mix(mine, _APART * (k + 1)).view(np.uint32).reshape(-1, 2)
            bits = halves[:, k % 2]
            r, a = gamma.take(bits & low), log_gamma.take((bits >> np.uint32(12)) & low)
            b = (bits >> np.uint32(24)).astype(np.float32) / np.float32(256)
            steps = np.floor(log_w / r[other] + b[other])
            b -= 1
            b[other] -= steps
            a += r * b
            at = np.flatnonzero(a == np.repeat(np.minimum.reduceat(a, starts), sizes))
            at = at[np.searchsorted(at, starts)]
            t[other] = steps.astype(np.int64)
            found[i:j, k] = W.mix(mine[at] ^ t[at].astype(np.uint64), k)
        i = j
    return found


def band_keys(texts: DataFrame, slots: Broadcast, options: NearDuplicates) -> DataFrame:
    """(node, text) to (node, band): one row per text and band, texts without words left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch, 1):
                owner, hashes, times = shingles(W.split(piece.column(1)), options.shingle)
                if not len(owner):
                    continue
                weights = times * slots.value[hashes % np.uint64(_SLOTS)]
                drawn = samples(owner, hashes, weights, options.bands * options.rows)
                nodes = piece.column(0).take(pa.array(np.unique(owner)))
                for band in range(options.bands):
                    keys = W.mix(drawn[:, band * options.rows], 1000 + band)
                    for row in range(1, options.rows):
                        keys = W.mix(keys ^ drawn[:, band * options.rows + row], row)
                    yield pa.RecordBatch.from_arrays([nodes, pa.array(keys.view(np.int64))], ["node", "band"])

    return texts.mapInArrow(run, "node binary, band long")


def similar_pairs(pairs: DataFrame, slots: Broadcast, options: NearDuplicates) -> DataFrame:
    """The pairs (a, b) of (a, b, text_a, text_b) with a weighted Jaccard similarity of the threshold or more."""
    def weigh(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        words = W.split(texts)
        owner, hashes, times = shingles(words, options.shingle)
        cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
        weights = times * slots.value[hashes % np.uint64(_SLOTS)]
        return [(hashes[i:j], weights[i:j]) for i, j in zip(cuts, cuts[1:])]

    def alike(one, two) -> bool:
        _, i, j = np.intersect1d(one[0], two[0], assume_unique=True, return_indices=True)
        both = np.minimum(one[1][i], two[1][j]).sum()
        return both >= (options.threshold - 1e-6) * (one[1].sum() + two[1].sum() - both)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch, "text_a"):
                hubs = piece.column("text_b").dictionary_encode()
                known = weigh(hubs.dictionary)
                good = [alike(x, known[k]) for x, k in zip(weigh(piece.column("text_a")), hubs.indices.to_pylist())]
                yield piece.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return pairs.mapInArrow(run, "a binary, b binary")


def _compared(pairs: DataFrame, texts: DataFrame, slots: Broadcast, options: NearDuplicates) -> DataFrame:
    one = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return similar_pairs(pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b"), slots, options)


def _links_between(members: DataFrame, texts: DataFrame, slots: Broadcast, options: NearDuplicates) -> DataFrame:
    """Links (a, b) between texts of one band in different classes, for ``members`` (band, node, root).

    The texts outside a band's largest class are compared with all texts of the band, block by block,
    so a large band is spread over many tasks and each text is sent once per block, not per pair. A
    text gets one link per class and block.
    """
    sizes = members.groupBy("band", "root").agg(F.count("*").alias("n"))
    split = sizes.groupBy("band").agg(F.max(F.struct("n", "root")).alias("top"), F.sum("n").alias("all"), F.count("*").alias("classes"))
    split = split.where("classes > 1 and all > 2")  # a pair was compared as centre and member
    split = split.select("band", F.col("top.root").alias("top"), F.ceil(F.col("all") / _TEXTS).alias("across"), F.ceil((F.col("all") - F.col("top.n")) / _TEXTS).alias("down"))
    placed = saved_compactly(members.join(split, "band"))
    one = placed.where("root <> top").selectExpr("band", "pmod(xxhash64(node), down) i", "explode(sequence(0, across - 1)) j", "true outside", "node", "root")
    two = placed.selectExpr("band", "explode(sequence(0, down - 1)) i", "pmod(xxhash64(node, 1), across) j", "false outside", "node", "root")

    def compare(rows: list[tuple]) -> Iterator[tuple[bytes, bytes]]:
        nodes, roots = [r[4] for r in rows], np.unique([r[5].hex() for r in rows], return_inverse=True)[1]
        owner, hashes, times = shingles(W.split(pa.array([r[6] for r in rows], pa.string())), options.shingle)
        weights = times * slots.value[hashes % np.uint64(_SLOTS)]
        cuts = np.searchsorted(owner, np.arange(len(rows) + 1))
        total = np.bincount(owner, weights, len(rows))
        n = sum(r[3] for r in rows)  # the outside ones come first
        owner, others, theirs = owner[cuts[n]:] - n, hashes[cuts[n]:], weights[cuts[n]:]
        for k in range(n):
            mine, w = hashes[cuts[k]:cuts[k + 1]], weights[cuts[k]:cuts[k + 1]]
            at = np.minimum(np.searchsorted(mine, others), len(mine) - 1)
            hit = np.flatnonzero(mine[at] == others)
            both = np.bincount(owner[hit], np.minimum(theirs[hit], w[at[hit]]), len(rows) - n)
            good = np.flatnonzero((both >= (options.threshold - 1e-6) * (total[k] + total[n:] - both)) & (roots[n:] != roots[k]))
            for x in good[np.unique(roots[n:][good], return_index=True)[1]]:
                yield nodes[k], nodes[n + x]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, block in groupby(rows, lambda r: r[:3]):
            found = list(compare(list(block)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*found)], ["a", "b"])

    blocks = one.unionAll(two).join(texts, "node").select("band", "i", "j", "outside", "node", "root", "text")
    return blocks.repartition("band", "i", "j").sortWithinPartitions("band", "i", "j", F.desc("outside")).mapInArrow(run, "a binary, b binary")


def duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      options: NearDuplicates = NearDuplicates()) -> DataFrame:
    """Every document with its class: (id, text_key, class_key, class_id, n_copies).

    ``class_id`` is the smallest id among all documents linked by exact copies and by similarities
    of the threshold or more; ``n_copies`` counts the class's documents. One row comes back per
    input row. Null, empty and blank texts, which have no words, are never linked by similarity;
    those equal to each other are copies like any others, but a null text is a class of its own
    with a null ``class_key``, and ``class_id`` equal to its id.

    Exact copies are compared once. In every band the texts are compared with its centre, the text
    that shares most bands with others; among copies of one original that is the original or the
    copy nearest to it. The texts that are then not in the centre's class are compared with a centre
    of their own. That joins most copies at a cost in proportion to a band's size. Texts of a band
    that are then still in different classes are all compared with each other, so no two similar
    texts that share a band stay apart.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    keyed = rows.where("text is not null").select("id", text_key(F.col("text")).alias("node"), "text")
    slots = spark.sparkContext.broadcast(slot_weights(*document_frequencies(rows.select("text"), options.shingle), options.least_idf))
    texts = keyed.select("node", "text")
    bands = saved(band_keys(texts, slots, options).distinct())
    left = bands.join(bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band")
    left = saved_compactly(left.join(left.groupBy("node").agg(F.sum("n").alias("shared")), "node").select("band", "node", "shared"))
    candidates = left.select("band", "node")
    some = saved(texts.join(left.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text")))
    tried = links = spark.createDataFrame([], "a binary, b binary")
    groups = spark.createDataFrame([], "node binary, root binary")
    for _ in range(_CENTRES):
        centres = left.groupBy("band").agg(F.max(F.struct("shared", "node")).alias("c"), F.count("*").alias("n")).where("n > 1")
        left = left.join(centres.select("band", F.col("c.node").alias("b")), "band").where("node <> b").withColumnRenamed("node", "a")
        left = saved_compactly(left)
        pairs = saved_compactly(left.select("a", "b").distinct().join(tried, ["a", "b"], "left_anti"))
        found = saved_compactly(_compared(pairs, some, slots, options))
        if found.isEmpty():
            break
        tried, links = tried.unionAll(pairs), links.unionAll(found)
        groups = components(links)
        of = lambda end: groups.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
        apart = F.coalesce("root_a", "a") != F.coalesce("root_b", "b")
        left = left.join(of("a"), "a", "left").join(of("b"), "b", "left").where(apart).select("band", F.col("a").alias("node"), "shared")
    members = candidates.join(groups, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    late = saved_compactly(_links_between(members, some, slots, options))
    if not late.isEmpty():
        groups = components(links.unionAll(late))
    members = keyed.select("id", "node").join(groups, "node", "left").select("id", "node", F.coalesce("root", "node").alias("class_key"))
    members = saved(members)
    heads = members.groupBy("class_key").agg(F.min("id").alias("class_id"), F.count("*").alias("n_copies"))
    nulls = rows.where("text is null").selectExpr("id", "cast(null as binary) text_key", "cast(null as binary) class_key", "id class_id", "1L n_copies")
    classes = members.withColumnRenamed("node", "text_key").join(heads, "class_key").select(nulls.columns)
    return classes.unionAll(nulls).withColumnRenamed("id", id_col)


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     options: NearDuplicates = NearDuplicates()) -> DataFrame:
    """One document of every class, the one of smallest id, with all its columns; null texts all stay."""
    classes = duplicate_classes(docs, id_col, text_col, options).where("class_key is not null")
    row_key = lambda id_, key: F.sha2(F.concat(key, F.coalesce(id_.cast("string"), F.lit("")).cast("binary")), 256)
    heads = classes.groupBy("class_key").agg(F.min_by(F.struct(id_col, "text_key"), F.struct(F.col(id_col).isNull(), id_col, "text_key")).alias("h"))
    heads = heads.select(row_key(F.col(f"h.{id_col}"), F.col("h.text_key")).alias("__key"))
    keyed = docs.where(F.col(text_col).isNotNull()).withColumn("__key", row_key(F.col(id_col), text_key(F.col(text_col))))
    kept = keyed.join(heads, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key")
    return kept.unionAll(docs.where(F.col(text_col).isNull()))
