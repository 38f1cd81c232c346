"""Credentials in text, told apart from published examples by who else uses them.

Patterns find candidate spans. Each candidate value is then counted over the whole corpus by the
distinct repositories and owners that hold it: a value that many owners share is an example copied
from documentation, one that stays with its owner looks live. Only built-in Spark expressions run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from hirelake.llm.shared import saved


@dataclass(frozen=True)
class Pattern:
    """Matches of ``regex`` whose ``group`` has at least ``least`` characters; the group is the secret value."""

    kind: str
    regex: str
    group: int
    least: int


#: Assignments, cloud access keys and long hexadecimal strings.
PATTERNS = (
    Pattern("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Pattern("access", "AKIA[A-Z0-9]+", 0, 16),
    Pattern("hex", "[0-9a-f]{32,}", 0, 32),
)
#: Credentials with a recognisable form of their own.
FURTHER_PATTERNS = (
    Pattern("github", "gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    Pattern("slack", "xox[abprs]-[A-Za-z0-9-]{10,}", 0, 15),
    Pattern("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 30),
    Pattern("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 20),
)


#: Entries that a running total passes at a time, and characters per piece of a text to be cut.
_STEP, _PIECE = 64, 4096


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each entry of an array of counts, all entries before it combined, starting from 0.

    Entries are combined in steps first, so a long array isn't passed once for each of its entries.
    """
    fold = lambda part: F.aggregate(part, F.lit(0), combine)
    steps = F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / _STEP).cast("int")), lambda i: F.slice(numbers, i * _STEP + 1, _STEP))
    within = lambda step, before: F.transform(step, lambda x, i: combine(before, fold(F.slice(step, 1, i))))
    return bound(steps, lambda parts: bound(F.transform(parts, fold), lambda totals: F.flatten(
        F.transform(parts, lambda step, i: bound(fold(F.slice(totals, 1, i)), lambda before: within(step, before))))))


def spans(text: Column, pattern: Pattern) -> Column:
    """Leftmost non-overlapping matches as structs (start, kind, end, value), in code points.

    Splitting at the pattern gives the text between matches, so a running sum of lengths gives the
    positions. Matches that are too short are dropped only after they have taken up their text.
    """
    regex = F.lit(pattern.regex)
    whole, value = F.regexp_extract_all(text, regex, F.lit(0)), F.regexp_extract_all(text, regex, F.lit(pattern.group))
    hits = F.zip_with(whole, value, lambda hit, v: F.struct(F.length(hit).alias("length"), v.alias("value")))
    steps = F.filter(F.zip_with(F.split(text, pattern.regex), hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit"))), lambda x: x["hit"].isNotNull())
    placed = lambda steps: F.zip_with(steps, bound(F.transform(steps, lambda x: x["gap"] + x["hit"]["length"]), lambda n: running(n, lambda a, b: a + b)), lambda x, at: F.struct(
        (at + x["gap"]).alias("start"), F.lit(pattern.kind).alias("kind"), (at + x["gap"] + x["hit"]["length"]).alias("end"), x["hit"]["value"].alias("value")))
    none = F.array().cast("array<struct<start:int,kind:string,end:int,value:string>>")
    return F.when(F.regexp_like(text, regex), F.filter(bound(steps, placed), lambda x: F.length(x["value"]) >= pattern.least)).otherwise(none)


def without_spans(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with ``mask`` in place of each of the ``spans`` (start, end), which are sorted by start and may overlap."""
    def between(pieces: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / _PIECE).cast("int")
        near = F.array_join(F.slice(pieces, first + 1, F.floor(end / _PIECE).cast("int") - first + 1), "")
        return F.when(end > start, F.substring(near, start - first * _PIECE + 1, end - start)).otherwise("")

    def cut(pieces: Column) -> Column:
        covered = bound(F.transform(spans, lambda s: s["end"]), lambda ends: running(ends, lambda a, b: F.greatest(a, b)))
        kept = F.zip_with(spans, covered, lambda s, at: F.when(s["end"] <= at, "").otherwise(F.concat(between(pieces, at, s["start"]), F.lit(mask))))
        return F.concat(F.array_join(kept, ""), between(pieces, F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text)))

    return bound(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0)), cut)


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id",
                    owner_col: str = "source", patterns: tuple[Pattern, ...] = PATTERNS + FURTHER_PATTERNS) -> DataFrame:
    """Every document with the spans found in it: (row, id, repository, owner, spans), without its text.

    ``spans`` is sorted by start, then by the order of ``patterns``; ``row`` tells repeated ids apart.
    """
    kinds = [p.kind for p in patterns]
    text = F.coalesce(F.col("text"), F.lit(""))
    order = {k: i for i, k in enumerate(kinds)}
    rank = F.create_map(*[F.lit(x) for k in kinds for x in (k, order[k])])
    found = F.flatten(F.array(*[spans(text, p) for p in patterns]))
    ranked = F.array_sort(F.transform(found, lambda x: F.struct(x["start"].alias("start"), rank[x["kind"]].alias("rank"), x["kind"].alias("kind"),
                                                                  x["end"].alias("end"), F.sha2(x["value"], 256).alias("value"))))
    rows = docs.select(F.col(id_col).alias("id"), F.col(repository_col).cast("string").alias("repository"),
                       F.col(owner_col).cast("string").alias("owner"), F.col(text_col).alias("text"))
    return rows.select(F.monotonically_increasing_id().alias("row"), "id", "repository", "owner", ranked.alias("spans"))


def value_ownership(candidates: DataFrame) -> DataFrame:
    """How many distinct repositories and owners hold each value: (value, repositories, owners).

    Counted in steps that each combine before their shuffle, so a value in a third of all documents
    is no heavier than any other. A null owner or repository counts as one like any other.
    """
    held = candidates.select(F.explode("spans.value").alias("value"), "owner", "repository").distinct()
    per_owner = held.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    return per_owner.groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id",
                 owner_col: str = "source", example_owners: int = 3,
                 patterns: tuple[Pattern, ...] = PATTERNS + FURTHER_PATTERNS) -> DataFrame:
    """Every document with its spans, each marked ``live`` or not: (id, spans).

    ``spans`` is an array of (start, rank, kind, end, value, repositories, owners, live) sorted by
    start and pattern; ``value`` is the SHA-256 of the secret. A value held by ``example_owners`` or
    more owners is an example. One row per input row; null and empty texts have no spans.
    """
    found = saved(find_candidates(docs, id_col, text_col, repository_col, owner_col, patterns))
    hits = found.where(F.size("spans") > 0).select("row", F.explode("spans").alias("s"))
    judged = hits.withColumn("value", F.col("s.value")).join(value_ownership(found), "value").select("row", F.struct(
        "s.*", "repositories", "owners", (F.col("owners") < example_owners).alias("live")).alias("s"))
    marked = judged.groupBy("row").agg(F.array_sort(F.collect_list("s")).alias("marked"))
    empty = F.array().cast(marked.schema["marked"].dataType)
    return found.select("row", "id").join(marked, "row", "left").select(F.col("id").alias(id_col), F.coalesce("marked", empty).alias("spans"))


def mask_secrets(docs: DataFrame, text_col: str = "text", owner_col: str = "source", repository_col: str = "doc_id",
                 example_owners: int = 3, patterns: tuple[Pattern, ...] = PATTERNS + FURTHER_PATTERNS,
                 mask: str = "[removed]") -> DataFrame:
    """The documents, all columns kept, with ``mask`` in place of every span that looks live.

    A span is all that its pattern matches: of an assignment, the keyword goes too. Examples stay.
    """
    names = docs.columns
    rows = saved(docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc")).withColumn("row", F.monotonically_increasing_id()))
    flat = rows.select("row", F.col(f"doc.`{text_col}`").alias("text"), F.col(f"doc.`{owner_col}`").alias("source"), F.col(f"doc.`{repository_col}`").alias("repository"))
    spans_of = scan_secrets(flat, "row", "text", "repository", "source", example_owners, patterns)
    live = spans_of.select("row", F.filter("spans", lambda s: s["live"]).alias("spans")).where(F.size("spans") > 0)
    text = F.col(f"doc.`{text_col}`")
    clean = F.when(F.col("spans").isNull(), text).otherwise(without_spans(text, F.col("spans"), mask))
    changed = rows.join(live, "row", "left").withColumn("clean", clean)
    return changed.select(*[F.col("clean").alias(c) if c == text_col else F.col(f"doc.`{c}`").alias(c) for c in names])
