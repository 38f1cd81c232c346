"""Text that may occur more than once in a corpus, cut out so that equal text meets in one place.

Every window of a fixed number of words has one anchor: the short run of words in it with the least
hash. Equal windows have equal anchors, so only windows whose anchor occurs at least twice can
recur. For each such anchor the words of all its windows make one excerpt, keyed by the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from hirelake.llm import words as W
from hirelake.llm.shared import saved

#: Slots of the table that tells which anchors recur (16 MB as bits), and slots per block of it.
_SLOTS, _BLOCK = 1 << 27, 1 << 16


@dataclass
class Anchors:
    """Windows ``first[i]`` to ``last[i]`` (by their first word) have the anchor at word ``at[i]``."""

    key: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray


def anchors(words: W.Words, window: int, run: int) -> Anchors:
    """The anchors of all windows of ``window`` words; an anchor is a run of ``run`` words."""
    hashes = W.windows(words.hash, run)
    n = len(words.hash) - window + 1
    if n <= 0:
        return Anchors(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    at = np.empty(n, np.int64)
    view = sliding_window_view(hashes, window - run + 1)
    for low in range(0, n, 1 << 16):
        at[low:low + (1 << 16)] = view[low:low + (1 << 16)].argmin(axis=1)
    at += np.arange(n)
    owner = words.owners()
    inside = np.flatnonzero(owner[:n] == owner[window - 1:])
    at = at[inside]
    new = np.flatnonzero(np.diff(at, prepend=-1) | (np.diff(inside, prepend=-2) > 1))
    return Anchors(hashes[at[new]], at[new], inside[new], inside[np.append(new[1:], len(at)) - 1] if len(at) else at)


def recurring_anchors(texts: DataFrame, window: int, run: int) -> np.ndarray:
    """A bitmap of fixed size with a bit for every anchor that occurs at least twice.

    Different anchors can share a slot. That only lets text through which turns out to be unique.
    A task sends two bytes per anchor.
    """
    def list_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = np.sort(np.concatenate([(anchors(W.split(p.column(0)), window, run).key % np.uint64(_SLOTS)).astype(np.uint32) for p in W.pieces(batch, 0)] or [np.zeros(0, np.uint32)]))
            same = np.ones(len(slots), bool)
            same[2:] = slots[2:] != slots[:-2]  # two of a kind say as much as more
            slots = slots[same]
            cuts = np.searchsorted(slots, np.arange(0, _SLOTS + 1, _BLOCK))
            used = np.flatnonzero(np.diff(cuts))
            low = (slots % _BLOCK).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([low[cuts[i]:cuts[i + 1]].tobytes() for i in used], pa.binary())], ["block", "slots"])

    def count(key: tuple, lists: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BLOCK, np.uint8)
        for batch in lists:
            for slots in batch.column("slots"):
                total = np.minimum(total + np.minimum(np.bincount(np.frombuffer(slots.as_buffer(), np.uint16), minlength=_BLOCK), 2).astype(np.uint8), 2)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(total > 1).tobytes()], pa.binary())], ["block", "slots"])

    table = np.zeros((_SLOTS // _BLOCK, _BLOCK // 8), np.uint8)
    for block, bits in texts.mapInArrow(list_slots, "block int, slots binary").groupBy("block").applyInArrow(count, "block int, slots binary").toLocalIterator():
        table[block] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def excerpts(docs: DataFrame, bits: Broadcast, window: int, run: int) -> DataFrame:
    """(id, version, text) to excerpts around recurring anchors.

    Columns: ``key`` of the anchor, ``id`` and ``version`` of the document, its words ``start`` to
    ``stop``, their ``text`` and the byte in it at which the ``anchor`` begins. An excerpt that equals an
    earlier one of the same batch has no text but the ``other`` document's id, and neighbouring ones
    are joined; ``copied`` marks those it was compared with, whose ``other`` is a copy. So text that a large share of all
    documents hold is sent on once per batch.
    """
    kind = docs.schema["id"].dataType.simpleString()

    def run_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column(0)))
            seen: dict[bytes, int] = {}
            rows: list[list] = []
            for piece in W.pieces(batch, 2):
                words = W.split(piece.column(2))
                found = anchors(words, window, run)
                slot = (found.key % np.uint64(_SLOTS)).astype(np.int64)
                good = np.flatnonzero((bits.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1)
                first, stop = found.first[good], found.last[good] + window
                owner = np.searchsorted(words.first, first, side="right") - 1
                base = words.first[owner]
                begin, end, data = words.start[first], words.end[stop - 1], words.data.tobytes()
                ids, versions = piece.column(0).to_pylist(), piece.column(1).to_pylist()
                for key, doc, a, b, anchor, x, y in zip(found.key[good].view(np.int64).tolist(), owner.tolist(), (first - base).tolist(), (stop - base).tolist(),
                                                        (words.start[found.at[good]] - begin).tolist(), begin.tolist(), end.tolist()):
                    text = data[x:y]
                    earlier = seen.setdefault(text, len(rows))
                    if earlier == len(rows):
                        rows.append([key, ids[doc], versions[doc], a, b, anchor, text, False, None])
                        continue
                    rows[earlier][7:] = True, ids[doc]
                    last = rows[-1]
                    if last[6] is None and last[1] == ids[doc] and last[2] == versions[doc] and last[3] <= a <= last[4]:
                        last[4] = max(last[4], b)
                    else:
                        rows.append([versions[doc], ids[doc], versions[doc], a, b, 0, None, False, rows[earlier][1]])
            for low in range(0, len(rows), 20_000):
                columns = zip(*rows[low:low + 20_000])
                id_type = batch.schema.field(0).type
                kinds = [pa.int64(), id_type, pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.bool_(), id_type]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["key", "id", "version", "start", "stop", "anchor", "text", "copied", "other"])

    return docs.mapInArrow(run_, f"key long, id {kind}, version long, start int, stop int, anchor int, text binary, copied boolean, other {kind}")


def recurring_windows(found: DataFrame, window: int) -> DataFrame:
    """The windows that occur more than once in excerpts (key, id, version, start, text).

    One row per place: (id, version, start, stop), how many ``rows`` hold the window there (more than one
    if rows repeat an id and its text), and ``first`` and ``last``, the least and greatest place (id,
    version, start, rows) of the same window. Windows are counted by hash and combined before the
    shuffle, so excerpts around one anchor are spread over all tasks and none holds them at once.
    """
    kind = found.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.pieces(batch, "text"):
                words = W.split(piece.column("text").cast(pa.string()))
                hashes, owner = W.windows(words.hash, window), words.owners()
                at = np.flatnonzero(owner[:len(hashes)] == owner[window - 1:]) if len(hashes) else np.zeros(0, np.int64)
                of = pa.array(owner[at])
                start = np.asarray(piece.column("start"))[owner[at]] + at - words.first[owner[at]]
                yield pa.RecordBatch.from_arrays([piece.column("key").take(of), pa.array(hashes[at].view(np.int64)), piece.column("id").take(of), piece.column("version").take(of),
                                                  pa.array(start, pa.int32())], ["key", "hash", "id", "version", "start"])

    windows = found.select("key", "id", "version", "start", "text").mapInArrow(cut, f"key long, hash long, id {kind}, version long, start int")
    places = saved(windows.groupBy("key", "hash", "id", "version", "start").agg(F.count("*").alias("rows")))
    place = F.struct("id", "version", "start", "rows")
    times = places.groupBy("key", "hash").agg(F.sum("rows").alias("n"), F.min(place).alias("first"), F.max(place).alias("last")).where("n > 1")
    return places.join(times, ["key", "hash"]).select("id", "version", "start", (F.col("start") + window).alias("stop"), "rows", "first", "last")


def versioned(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, version, text): the version tells texts of a repeated id apart; nulls become empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
