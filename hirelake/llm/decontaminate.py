"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over a short run of words: the hash covers only the words under the mask, so
a copy still matches when words at the ignored positions were replaced. Documents and benchmark
items meet on equal seed hashes; around each hit the aligned words are then compared, and a passage
counts when enough of them agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from hirelake.llm import words as W
from hirelake.llm.shared import saved, text_key


@dataclass(frozen=True)
class SeedSearch:
    """Word masks (1 counts, 0 is ignored), and what makes a passage: ``passage`` aligned words, or
    the whole item if it is shorter, of which a share of ``agreement`` are equal. Items of fewer
    than ``least_words`` words are left out: they could be found anywhere."""

    masks: tuple[str, ...] = ("11111", "1101011", "1011001101")
    passage: int = 20
    agreement: float = 0.8
    least_words: int = 8


#: Bits of the filter that keeps most of the documents' seeds from being shuffled (2 MB).
_FILTER_BITS = 1 << 24


def _words(texts: pa.Array) -> W.Words:
    return W.split(pc.utf8_lower(texts), W.NOT_ALPHANUMERIC)


def _seeds(hashes: np.ndarray, owner: np.ndarray, mask: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the mask fits into one text, and the hash of the words under it."""
    n = len(hashes) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.full(n, number, np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    fits = np.flatnonzero(owner[:n] == owner[len(mask) - 1:])
    return fits, W.mix(total[fits])


def item_seeds(items: DataFrame, options: SeedSearch) -> tuple[DataFrame, DataFrame]:
    """(item, text) to the item words (item, tokens) and the item seeds (seed, item, place)."""
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch, 1):
                words = _words(piece.column(1))
                lists = pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pa.array(words.hash.view(np.int64)))
                yield pa.RecordBatch.from_arrays([piece.column(0), lists], ["item", "tokens"])

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, tokens in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes = np.asarray(tokens.values, np.int64).view(np.uint64)
                for number, mask in enumerate(options.masks):
                    at, found = _seeds(hashes, np.zeros(len(hashes)), mask, number)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array([item] * len(at), pa.int64()), pa.array(at, pa.int32())], ["seed", "item", "place"])

    known = saved(items.mapInArrow(tokens, "item long, tokens array<long>").where(F.size("tokens") >= options.least_words))
    return known, saved(known.mapInArrow(seeds, "seed long, item long, place int"))


def _filter_of(seeds: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit for every seed; it is built from 4 kB blocks."""
    slots = seeds.select(F.pmod("seed", F.lit(_FILTER_BITS)).cast("int").alias("slot")).distinct()
    blocks = slots.groupBy(F.expr("slot div 4096").alias("block")).agg(F.collect_set(F.expr("cast(slot % 4096 as smallint)")).alias("bits"))
    table = np.zeros(_FILTER_BITS, bool)
    for block, bits in blocks.toLocalIterator():
        table[block * 4096 + np.array(bits)] = True
    return np.packbits(table)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", options: SeedSearch = SeedSearch()) -> DataFrame:
    """Benchmark items found in documents: (id, item, start, words, equal).

    One row per document id and item, for the best passage: it starts at word ``start`` of the
    document, and ``equal`` of its ``words`` aligned words agree. Words are letters and digits
    without regard to case. Null and empty texts on either side match nothing; rows that repeat an
    id are searched each, and their best passage is returned once.
    """
    spark = docs.sparkSession
    items, seeds = item_seeds(benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")), options)
    bits = spark.sparkContext.broadcast(_filter_of(seeds))
    longest = items.agg(F.max(F.size("tokens"))).first()[0] or 0
    spread = min(longest, 4 * options.passage)

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of words around possible hits, each with the seeds in it."""
        for batch in batches:
            for piece in W.pieces(batch, 1):
                words = _words(piece.column(1))
                owner = words.owners()
                places, hits = [], []
                for number, mask in enumerate(options.masks):
                    at, found = _seeds(words.hash, owner, mask, number)
                    slot = (found.view(np.int64) % _FILTER_BITS)
                    good = (bits.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 > 0
                    places.append(at[good])
                    hits.append(found[good])
                at, found = np.concatenate(places), np.concatenate(hits)
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                at, found = at[order], found[order]
                cut = np.flatnonzero((np.diff(at) > spread) | (np.diff(owner[at]) > 0)) + 1
                first, last = np.append(0, cut), np.append(cut, len(at))
                low = np.maximum(at[first] - spread, words.first[owner[at[first]]])
                high = np.minimum(at[last - 1] + spread, words.first[owner[at[first]] + 1])
                yield pa.RecordBatch.from_arrays([
                    piece.column(0).take(pa.array(owner[at[first]])),
                    pa.array(low - words.first[owner[at[first]]], pa.int32()),
                    pa.array([words.hash[a:b].view(np.int64) for a, b in zip(low, high)], pa.list_(pa.int64())),
                    pa.array([at[a:b] - c for a, b, c in zip(first, last, low)], pa.list_(pa.int32())),
                    pa.array([found[a:b].view(np.int64) for a, b in zip(first, last)], pa.list_(pa.int64()))],
                    ["id", "start", "tokens", "places", "seeds"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best stretch of every alignment of a region with an item."""
        for batch in batches:
            out = []
            for id_, start, here, item, there, shift in zip(*(batch.column(c).to_pylist() for c in ("id", "start", "tokens", "item", "item_tokens", "shift"))):
                low, high = max(0, shift), min(len(here), shift + len(there))
                same = np.array(here[low:high]) == np.array(there[low - shift:high - shift])
                size = min(options.passage, len(there))
                if len(same) < size:
                    continue
                sums = np.concatenate([[0], np.cumsum(same)])
                counts = sums[size:] - sums[:-size]
                best = int(counts.argmax())
                if counts[best] >= options.agreement * size:
                    out.append((id_, item, start + low + best, size, int(counts[best])))
            kinds = [batch.schema.field("id").type, pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], ["id", "item", "start", "words", "equal"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        regions, f"id {kind}, start int, tokens array<long>, places array<int>, seeds array<long>")
    found = saved(found.withColumn("region", F.monotonically_increasing_id()))
    hits = found.select("region", F.explode(F.arrays_zip("places", "seeds")).alias("h")).select("region", "h.places", F.col("h.seeds").alias("seed"))
    aligned = hits.join(seeds, "seed").select("region", "item", (F.col("places") - F.col("place")).alias("shift")).distinct()
    pairs = aligned.join(found.select("region", "id", "start", "tokens"), "region").join(items.withColumnRenamed("tokens", "item_tokens"), "item")
    passages = pairs.select("id", "start", "tokens", "item", "item_tokens", "shift").mapInArrow(compare, f"id {kind}, item long, start long, words long, equal long")
    best = passages.groupBy("id", "item").agg(F.max_by(F.struct("start", "words", "equal"), F.struct("equal", -F.col("start"))).alias("b"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "b.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", options: SeedSearch = SeedSearch()) -> DataFrame:
    """The documents, all columns kept, in which no benchmark passage is found; null texts stay."""
    key = F.hex(text_key(F.col(text_col)))
    bad = benchmark_passages(docs.select(key.alias("key"), F.col(text_col).alias("text")), benchmark, "key", "text", options=options)
    found = bad.select(F.col("key").alias("__found")).distinct()
    return docs.join(found, key == F.col("__found"), "left_anti")
