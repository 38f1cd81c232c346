"""Packing documents into training sequences of fixed length.

Best fit under conflicts: bins are ordered by the room left in them and carry bitmaps of the sources
and duplicate clusters they hold. A document goes to the tightest bin that has room and shares
neither with it; the search runs on to the next larger room until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from hirelake.llm.shared import saved, text_key

#: Bits of the bitmaps. Two sources with the same bit are kept apart needlessly, never put together wrongly.
_SOURCE_BITS, _CLUSTER_BITS = 256, 1024


class Bins:
    """Open bins of one task. Bins without room for ``least`` more words are closed."""

    def __init__(self, capacity: int, least: int = 1):
        self.capacity, self.least, self.count = capacity, least, 0
        self.open: list[tuple[int, int, int, int]] = []

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """The bin for a piece of ``size`` words and the piece's offset there; -1 conflicts with nothing."""
        sources, clusters = 1 << source if source >= 0 else 0, 1 << cluster if cluster >= 0 else 0
        at = bisect_left(self.open, (size,))
        while at < len(self.open) and (self.open[at][2] & sources or self.open[at][3] & clusters):
            at += 1
        if at < len(self.open):
            room, number, held, copies = self.open.pop(at)
        else:
            room, number, held, copies, self.count = self.capacity, self.count, 0, 0, self.count + 1
        if room - size >= self.least:
            insort(self.open, (room - size, number, held | sources, copies | clusters))
        return number, self.capacity - room


def n_words(text: Column) -> Column:
    """Words between ASCII white space; null and blank texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def pack_documents(docs: DataFrame, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", cluster: Column | None = None, words_per_task: int = 4_000_000) -> DataFrame:
    """Pack documents into bins of ``capacity`` words: (bin, offset, id, start, length).

    A row is a piece of a document: ``length`` words from word ``start``, put at ``offset`` of its
    bin. Longer documents fill whole bins and leave one rest to pack with others, so every word is
    in exactly one bin. No bin holds two documents of one source or of one duplicate cluster
    (``cluster``, by default equal texts); a null source or cluster conflicts with nothing. Null and
    blank texts come back with a null bin and length 0. Rows are dealt at random into groups of about
    ``words_per_task`` words, each packed by one task from the largest piece down, so a task's
    memory doesn't grow with the corpus, and only ids and lengths are shuffled.
    """
    key = cluster if cluster is not None else F.hex(text_key(F.col(text_col)))
    slot = lambda column, bits: F.coalesce(F.pmod(F.xxhash64(column), F.lit(bits)).cast("int"), F.lit(-1))
    sizes = docs.select(
        F.col(id_col).alias("id"), n_words(F.col(text_col)).alias("size"),
        F.when(F.col(source_col).isNotNull(), slot(F.col(source_col), _SOURCE_BITS)).otherwise(-1).alias("source"),
        F.when(key.isNotNull(), slot(key, _CLUSTER_BITS)).otherwise(-1).alias("cluster"),
        F.monotonically_increasing_id().alias("row"))
    sizes = saved(sizes)
    total = sizes.agg(F.sum("size")).first()[0] or 0
    groups = max(1, -(-total // words_per_task))
    full = F.expr(f"if(size >= {capacity}, sequence(0L, size div {capacity} - 1), array())")
    whole = sizes.select("id", F.explode(full).alias("k"), "row").select(
        F.format_string("%d-%d", "row", "k").alias("bin"), F.lit(0).cast("long").alias("offset"), "id",
        (F.col("k") * capacity).alias("start"), F.lit(capacity).cast("long").alias("length"))
    empty = sizes.where("size = 0").selectExpr("cast(null as string) bin", "0L offset", "id", "0L start", "0L length")
    rest = sizes.where(f"size % {capacity} > 0").select(
        F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int").alias("deal"), (F.col("size") % capacity).alias("length"), "row", "id",
        (F.col("size") - F.col("size") % capacity).alias("start"), "source", "cluster")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deal, bins = None, None
        for batch in batches:
            names, offsets = [], []
            for d, size, source, twin in zip(*(batch.column(c).to_pylist() for c in ("deal", "length", "source", "cluster"))):
                if d != deal:
                    deal, bins = d, Bins(capacity)
                number, offset = bins.place(size, source, twin)
                names.append(f"{d}:{number}")
                offsets.append(offset)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(offsets, pa.int64()), *(batch.column(c) for c in ("id", "start", "length"))],
                                             ["bin", "offset", "id", "start", "length"])

    ordered = rest.repartition(groups, "deal").sortWithinPartitions("deal", F.desc("length"), "row")
    packed = ordered.mapInArrow(pack, whole.schema)
    return packed.unionAll(whole).unionAll(empty).withColumnRenamed("id", id_col)
