"""Removing repeated phrases: words of any run of 20 that occurred before.

Recurring phrases are confirmed and compiled into Aho-Corasick automata, one per shard of anchors,
and all text of documents that may hold a shard's phrases is streamed through its automaton, which
finds every occurrence. All but the first are removed. An anchor with more excerpts than an automaton
is built for has its phrases counted by hash instead, spread over all tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hirelake.llm.recurring import excerpts, recurring_anchors, recurring_windows, versioned
from hirelake.llm.shared import saved

#: Excerpts that one automaton is built for, and the most of one anchor that a task holds.
_SHARD = 20_000


def repeated_runs(shard: list[tuple], window: int) -> Iterator[tuple[int, int, int]]:
    """For excerpts (key, anchor order, text) in order of document: (place in ``shard``, first, stop)
    of the runs of words whose every window occurred in an earlier excerpt."""
    texts = [text.split() for text in shard]
    times = Counter(word for words in texts for word in words)
    letters: dict[bytes, str] = {}
    for word, n in times.items():
        if n > 1:  # a word that occurs once is in no repeated phrase
            letters[word] = chr(len(letters) + 1 if len(letters) < 0xD7FF else len(letters) + 0x801)
    lines = ["".join([letters.get(word, "\0") for word in words]) for words in texts]
    phrases = Counter(phrase for line in lines for i in range(len(line) - window + 1) if "\0" not in (phrase := line[i:i + window]))
    automaton = ahocorasick.Automaton()
    for number, (phrase, n) in enumerate(phrases.items()):
        if n > 1:
            automaton.add_word(phrase, number)
    if not len(automaton):
        return
    automaton.make_automaton()
    seen: set[int] = set()
    for place, line in enumerate(lines):
        first = stop = -1
        for last, phrase in automaton.iter(line):
            if phrase not in seen:
                seen.add(phrase)
                continue
            begin = last - window + 1
            if begin > stop:
                if stop >= 0:
                    yield place, first, stop
                first = begin
            stop = last + 1
        if stop >= 0:
            yield place, first, stop


def repeated_words(docs: DataFrame, window: int = 20, run: int = 8, most: int = _SHARD) -> DataFrame:
    """(id, version, text) to (id, version, start, stop): runs of words to remove, possibly overlapping."""
    bits = docs.sparkSession.sparkContext.broadcast(recurring_anchors(docs.select("text"), window, run))
    found = excerpts(docs, bits, window, run).select("key", "id", "version", "start", "stop", "text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 6
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["id", "version", "start", "stop", "key", "text"])

        def searched(shard: list[tuple]) -> pa.RecordBatch:
            return result([(*shard[i][1:3], shard[i][3] + a, shard[i][3] + b, None, None) for i, a, b in repeated_runs([x[4] for x in shard], window)])

        shard, group, kinds, last, crowded = [], [], None, None, False
        for batch in batches:
            kinds = [batch.schema.field("id").type, pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
            done = []
            for key, id_, version, start, stop, text in zip(*(c.to_pylist() for c in batch.columns)):
                if text is None:
                    done.append((id_, version, start, stop, None, None))
                    continue
                if key != last:
                    if len(group) > 1:  # an anchor that occurs once was let through by chance
                        shard += group
                    group, last, crowded = [], key, False
                    if len(shard) >= most:
                        yield searched(shard)
                        shard = []
                group.append((key, id_, version, start, text))
                if crowded or len(group) > most:
                    done += [(*x[1:4], None, x[0], x[4]) for x in group]
                    group, crowded = [], True
            yield result(done)
        if len(group) > 1:
            shard += group
        if shard:
            yield searched(shard)

    kind = docs.schema["id"].dataType.simpleString()
    ordered = found.repartition("key").sortWithinPartitions("key", "id", "version", "start")
    searched = saved(ordered.mapInArrow(search, f"id {kind}, version long, start int, stop int, key long, text binary"))
    counted = recurring_windows(searched.where("text is not null"), window)
    first = F.col("first").eqNullSafe(F.struct("id", "version", "start", "rows")) & (F.col("rows") == 1)
    columns = ["id", "version", "start", "stop"]
    return searched.where("text is null").select(columns).unionAll(counted.where(~first).select(columns))


def remove_repeated_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20,
                            most: int = _SHARD) -> DataFrame:
    """Every document without the words of phrases that occurred before: (id, n_words, n_removed, kept_text).

    A phrase is ``window`` consecutive words between ASCII white space. It occurred before if it
    starts in a document of smaller id, or earlier in the same one; this is judged on the texts as
    given. ``kept_text`` joins the words left by single spaces. One row comes back per input row:
    null and blank texts have no words, null ids come first, and rows that repeat an id and its text
    get the same result. A task holds at most about twice ``most`` excerpts of text at once.
    """
    rows = versioned(docs, id_col, text_col)
    runs = repeated_words(rows, window, most=most).groupBy("id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part, out = batch.slice(low, 500), []
                for text, gone in zip(part.column("text").to_pylist(), part.column("runs").to_pylist()):
                    words = text.encode().split()
                    kept, at = [], 0
                    for run in sorted((r["start"], r["stop"]) for r in gone or ()):
                        kept += words[at:run[0]]
                        at = max(at, run[1])
                    kept += words[at:]
                    out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, zip(*out), [pa.int64(), pa.int64(), pa.string()])], ["id", "n_words", "n_removed", "kept_text"])

    kind = docs.schema[id_col].dataType.simpleString()
    runs = runs.select(F.col("id").alias("run_id"), F.col("version").alias("run_version"), "runs")
    joined = rows.join(runs, (F.col("version") == F.col("run_version")) & F.col("id").eqNullSafe(F.col("run_id")), "left").select("id", "text", "runs")
    return joined.mapInArrow(cut, f"id {kind}, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)
