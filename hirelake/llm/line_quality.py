"""Line-first cleaning of text documents.

Every line is judged on its own: too many symbols or repeated exclamation and question marks, menus
and link bars, and boilerplate phrases. Failing lines are removed, and a document that loses too
much of its text that way is rejected whole.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

#: Phrases that mark page furniture when a short line holds one.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "accept cookies", "enable javascript", "sign up for our newsletter", "subscribe to our",
    "share this", "read more", "click here", "skip to content", "back to top", "lorem ipsum",
)

_SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\v\f\r"
_SHOUT = re.compile(r"!(?:[!?]+)|\?(?:[!?]+)")
_MENU = re.compile(r"[|>»•·/]+")


def _count(text: str, characters: str) -> int:
    return sum(map(text.count, characters))


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the loss that a document may take.

    ``symbols`` and ``shouts`` are shares of a line's words; ``separators`` is the share of a
    line's words that are menu separators, ``stutters`` that of words equal to the one before; boilerplate phrases count in lines of up to
    ``furniture_words`` words; ``loss`` is the share of a document's word characters.
    """

    symbols: float = 0.2
    shouts: float = 0.2
    separators: float = 0.2
    stutters: float = 0.3
    furniture_words: int = 20
    loss: float = 0.3
    min_words: int = 10
    max_repeated_percent: int = 20


def failed_rule(line: str, rules: LineRules) -> str | None:
    """The rule that a line breaks: ``navigation``, ``punctuation``, ``boilerplate`` or None.

    A line that keeps repeating its last word counts as boilerplate.
    """
    words = line.split()
    n = len(words)
    if n > 2 and _MENU.search(line) and sum(map(bool, map(_MENU.fullmatch, words))) > rules.separators * n:
        return "navigation"
    if _count(line, _SYMBOLS) > max(1, rules.symbols * n) or len(_SHOUT.findall(line)) > max(1, rules.shouts * n):
        return "punctuation"
    if n <= rules.furniture_words and any(map(line.lower().__contains__, BOILERPLATE)):
        return "boilerplate"
    if n > 4 and sum(map(str.__eq__, words, words[1:])) > rules.stutters * n:
        return "boilerplate"
    return None


def repeated_window_words(words: list[bytes], size: int = 5) -> int:
    """How many words lie in a run of ``size`` words that occurs at least twice."""
    if len(words) <= size:
        return 0
    numbers = defaultdict(count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    runs, length = ids, 1
    while length < size:  # number the distinct runs of twice the length, overlapping at the end
        step = min(length, size - length)
        pairs = runs[:-step] * len(words) + runs[step:]
        runs, length = np.unique(pairs, return_inverse=True)[1], length + step
    repeated = np.bincount(runs)[runs] > 1
    change = np.zeros(len(words) + 1, np.int64)
    change[:len(repeated)] += repeated
    change[size:] -= repeated
    return int((np.cumsum(change) > 0).sum())


REPORT = T.StructType([
    *(T.StructField(c, T.LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType()),
    *(T.StructField(c, T.LongType()) for c in ("navigation_lines", "punctuation_lines", "boilerplate_lines", "lost_chars")),
    T.StructField("clean_text", T.StringType()),
])


def judge(text: str | None, rules: LineRules = LineRules()) -> tuple:
    """The ``REPORT`` values of one text; a null text counts as empty and is not kept."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    broken = {"navigation": 0, "punctuation": 0, "boilerplate": 0}
    good, seen, repeats, lost = [], set(), 0, 0
    for line in text.split("\n"):
        size = len(line) - _count(line, _BLANKS)
        rule = None
        if size:
            repeats += line in seen
            seen.add(line)
            rule = failed_rule(line, rules)
        if rule:
            broken[rule] += 1
            lost += size
        else:
            good.append(line)
    chars = len(text) - _count(text, _BLANKS)
    repeated = repeated_window_words(words)
    failed = len(words) < rules.min_words or 100 * repeated > rules.max_repeated_percent * len(words)
    return (len(words), chars, _count(text, _SYMBOLS), repeats, repeated, failed,
            not failed and lost <= rules.loss * chars, *broken.values(), lost, "\n".join(good))


def line_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: LineRules = LineRules()) -> DataFrame:
    """Judge every document: its id, counts, verdict ``kept`` and ``clean_text`` without bad lines.

    One row per input row, repeated and null ids included. Null and empty texts have zero counts,
    fail for having too few words and get an empty ``clean_text``. Other columns are not read.
    """
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *REPORT])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                values = list(zip(*(judge(t.as_py(), rules) for t in part.column(1))))
                kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.int64()] * 4 + [pa.string()]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, values, kinds)], schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


def keep_good_documents(docs: DataFrame, text_col: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, with all their columns and without their bad lines."""
    names, place = docs.columns, docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                verdicts = [judge(t.as_py(), rules) for t in part.column(place)]
                columns = part.columns
                columns[place] = pa.array([v[-1] for v in verdicts], pa.string())
                yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array([v[6] for v in verdicts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
