"""Conversations rendered by a chat template, with the span of every turn and the loss mask.

The template is a black box: a function from a list of (role, text) turns to a string. Rendering
successive prefixes of a conversation and comparing each with the one before shows where each turn
lies and whether the template rewrites what it had written earlier. Rendering a turn with its text
left out shows where the text lies within it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

Turns = list[tuple[str, str]]

OPEN, MIDDLE, CLOSE = "<|turn|>", "<|says|>", "<|end|>"


def escape(text: str) -> str:
    """Add a bar after every ``<|``, so that a text never holds a control string."""
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def marked_turns(turns: Turns) -> str:
    """The default template: role and text of every turn between control strings."""
    return "".join(f"{OPEN}{role}{MIDDLE}{text}{CLOSE}" for role, text in turns)


@dataclass(frozen=True)
class ChatFormat:
    """``render`` gets escaped turns. Roles in ``trained`` are under the loss mask.

    Every turn is rendered together with all turns before it, since a template may number turns or
    look back any distance; the cost then grows with the square of a conversation's length, and a task
    holds a conversation. For a template that renders each turn by no more than the ``looks_back``
    turns before it, only these are rendered and held.
    """

    render: Callable[[Turns], str]
    trained: tuple[str, ...] = ("assistant",)
    looks_back: int | None = None


#: The default template renders each turn by itself; the turn before it shows where a new one begins.
MARKED_TURNS = ChatFormat(marked_turns, looks_back=1)


def shared_length(a: str, b: str) -> int:
    """The length of the longest common beginning."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def text_place(turn: str, without: str, text: str) -> tuple[int, int] | None:
    """From where to where ``text`` lies in a rendered turn, given the same turn rendered without text.

    Templates may trim a text; None if it can't be found either way.
    """
    for shown in (text, text.strip()):
        at = turn.find(shown) if len(turn) - len(without) == len(shown) else -1
        while at >= 0:
            if turn.startswith(without[:at]) and turn.endswith(without[at:]):
                return at, at + len(shown)
            at = turn.find(shown, at + 1)
    return None


FORMATTED = T.StructType([
    T.StructField("turn_no", T.LongType()), T.StructField("role", T.StringType()), T.StructField("start", T.LongType()), T.StructField("formatted", T.StringType()),
    T.StructField("loss_start", T.LongType()), T.StructField("loss_end", T.LongType()), T.StructField("rewrites", T.BooleanType()),
    T.StructField("unplaced", T.BooleanType())])


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", form: ChatFormat = MARKED_TURNS) -> DataFrame:
    """The rendered turns: (conversation, turn_no, role, start, formatted, loss_start, loss_end, rewrites, unplaced).

    Up to a turn, the formatted text of a conversation is what it was before that turn, up to
    ``start``, and then ``formatted``. The mask covers ``loss_start`` to ``loss_end``, both null for
    turns that aren't trained on. ``rewrites`` marks turns at which the template changed earlier
    output, ``unplaced`` those to train on whose text isn't to be found in the output. Turns go by
    ``turn_col``, nulls first, then by role and text; null roles and texts count as empty, and a null
    conversation id is a conversation. Rows are partitioned by conversation and sorted, and each task
    passes through them, holding only the turns that the template looks back at.
    """
    schema = T.StructType([T.StructField(conv_col, turns.schema[conv_col].dataType), *FORMATTED])
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, number, length, before, earlier = None, 0, 0, [], ""
        for batch in batches:
            out = []
            for conv, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if (conv,) != current:
                    current, number, length, before, earlier = (conv,), 0, 0, [], ""
                turn = (escape(role), escape(text))
                now = form.render([*before, turn])
                kept = shared_length(earlier, now)
                start, piece, place = length - len(earlier) + kept, now[kept:], None
                if role in form.trained:
                    bare = form.render([*before, (turn[0], "")])
                    place = text_place(piece, bare[kept:], turn[1])
                low, high = (start + place[0], start + place[1]) if place else (None, None)
                out.append((number, role, start, piece, low, high, kept < len(earlier), role in form.trained and not place))
                number, length, earlier = number + 1, start + len(piece), now
                before.append(turn)
                if form.looks_back is not None and len(before) > form.looks_back:
                    del before[0]
                    earlier = form.render(before)
            columns = list(zip(*out)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], schema.names)

    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), text(role_col).alias("role"), text(text_col).alias("text"))
    return rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").mapInArrow(run, schema)


_TURN = re.compile(f"{re.escape(OPEN)}(.*?){re.escape(MIDDLE)}(.*?){re.escape(CLOSE)}", re.S)


def read_back(formatted: str) -> Turns:
    """The turns in text that the default template made."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from what ``format_conversations`` returned for the default template.

    ``turns_sha256`` is the digest of role, line feed, text and line feed of every turn,
    ``loss_sha256`` that of all text under the loss mask, ``loss_chars`` its length, and
    ``formatted_chars`` the length of the formatted text. Must directly follow
    ``format_conversations``, whose order of rows it needs.
    """
    conv = formatted.columns[0]
    schema = T.StructType([formatted.schema[conv], *(T.StructField(n, k) for n, k in (
        ("n_turns", T.LongType()), ("turns_sha256", T.StringType()), ("loss_chars", T.LongType()), ("loss_sha256", T.StringType()), ("formatted_chars", T.LongType())))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(rows, kind):
            columns = list(zip(*rows)) or [()] * 6
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()])], schema.names)

        state, kind = None, None
        for batch in batches:
            rows, kind = [], batch.schema.field(0).type
            for id_, start, piece, low, high in zip(*(batch.column(c).to_pylist() for c in (conv, "start", "formatted", "loss_start", "loss_end"))):
                if state is None or state[0] != id_:
                    if state:
                        rows.append((state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]))
                    state = [id_, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_back(piece):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                if low is not None:
                    text = unescape(piece[low - start:high - start])
                    state[3] += len(text)
                    state[4].update(text.encode())
                state[5] += len(piece)
            yield done(rows, kind)
        if state:
            yield done([(state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5])], kind)

    return formatted.mapInArrow(run, schema)
