"""Long passages that occur more than once, by a sparse suffix array.

Only suffixes that begin at an anchor, the run of words with the least hash in some window, are
kept. Spark sorts them, which brings suffixes with long common beginnings together. Neighbours are
compared to the right and, from the anchor back, to the left; what they share is a repeated passage
if it is long enough. Where an anchor has more suffixes than are compared with each other, equal
passages can lie far apart in that order; there the windows of the least length are counted too.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hirelake.llm.recurring import excerpts, recurring_anchors, recurring_windows, versioned
from hirelake.llm.shared import saved


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50,
                      run: int = 10, neighbours: int = 6) -> DataFrame:
    """Passages of ``least_words`` or more that occur elsewhere too: (id, start, words, other).

    Every occurrence is returned, the first included, as ``words`` words from word ``start`` of its
    document; overlapping ones of a document are one passage. ``other`` is the id of a document that
    holds part of it, possibly the same. A suffix is compared with the ``neighbours`` before it in
    sorted order, and those of anchors with more suffixes are also searched by window, so every passage
    is found and memory doesn't depend on how often one occurs. Null, blank and short texts have no
    passages; rows that repeat an id and its text return theirs once.
    """
    rows = versioned(docs, id_col, text_col)
    bits = docs.sparkSession.sparkContext.broadcast(recurring_anchors(rows.select("text"), least_words, run))
    found = excerpts(rows, bits, least_words, run)
    suffixes = found.withColumn("suffix", F.expr("substring(text, anchor + 1)")).withColumn("before", F.expr("substring(text, 1, anchor)"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, near, n, waiting = None, deque(maxlen=neighbours), 0, []
        for batch in batches:
            out, crowded = [], []
            for key_, id_, version, start, stop, copied, other, suffix, before in zip(*(c.to_pylist() for c in batch.columns)):
                if suffix is None:
                    out.append((id_, version, start, stop, other))
                    continue
                if copied:
                    out.append((id_, version, start, stop, other))
                if key_ != key:
                    key, n, waiting = key_, 0, []
                    near.clear()
                left, right = before.split()[::-1], suffix.split()
                n += 1
                if (left, right) not in [x[3:] for x in near]:  # an equal one stands for it
                    waiting.append((id_, version, start, stop, None, key, before + suffix))
                if n > neighbours + 1:  # some were not compared with each other
                    crowded += waiting
                    waiting = []
                for id2, version2, start2, left2, right2 in near:
                    back, on = len(commonprefix([left, left2])), len(commonprefix([right, right2]))
                    if back + on >= least_words:
                        at, at2 = start + len(left), start2 + len(left2)
                        out += [(id_, version, at - back, at + on, id2), (id2, version2, at2 - back, at2 + on, id_)]
                near.append((id_, version, start, left, right))
            out = [(*x, None, None) for x in dict.fromkeys(out)] + crowded
            id_type = batch.schema.field("id").type
            columns = list(zip(*out)) or [()] * 7
            kinds = [id_type, pa.int64(), pa.int32(), pa.int32(), id_type, pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["id", "version", "start", "stop", "other", "key", "text"])

    kind = docs.schema[id_col].dataType.simpleString()
    ordered = suffixes.select("key", "id", "version", "start", "stop", "copied", "other", "suffix", "before") \
        .repartition("key").sortWithinPartitions("key", "suffix", "id", "start")
    compared = saved(ordered.mapInArrow(compare, f"id {kind}, version long, start int, stop int, other {kind}, key long, text binary"))
    here = F.struct("id", "version", "start", "rows")
    other = F.when(F.col("first").eqNullSafe(here), F.col("last.id")).otherwise(F.col("first.id"))
    counted = recurring_windows(compared.where("text is not null"), least_words).select("id", "version", "start", "stop", other.alias("other"))
    marks = compared.where("text is null").select(counted.columns).unionAll(counted)

    joined = F.aggregate(F.array_sort(F.collect_list(F.struct("start", "stop", "other"))), F.array().cast(f"array<struct<start:int,stop:int,other:{kind}>>"),
                         lambda have, x: F.when((F.size(have) > 0) & (x["start"] <= F.element_at(have, -1)["stop"]), F.concat(
                             F.slice(have, 1, F.size(have) - 1), F.array(F.struct(
                                 F.element_at(have, -1)["start"].alias("start"), F.greatest(F.element_at(have, -1)["stop"], x["stop"]).alias("stop"),
                                 F.element_at(have, -1)["other"].alias("other"))))).otherwise(F.array_append(have, x)))
    passages = marks.groupBy("id", "version").agg(joined.alias("p")).select("id", F.explode("p").alias("p"))
    return passages.select(F.col("id").alias(id_col), F.col("p.start").cast("long").alias("start"), (F.col("p.stop") - F.col("p.start")).cast("long").alias("words"), F.col("p.other").alias("other"))
