import hashlib
import random
from functools import cache
from itertools import groupby

from hirelake.llm import conversation_repair as C

# All turns in this file are made up.
TEXTS = ["Yes.", "Why?", "No!  \n", "and then", "", " \t", "Ünd.", "word. x", "\x1c.", "\xa0", None]
SCHEMA = "conv_id long, turn long, role string, text string"


def faults(rows):
    """The first fault of each (role, text)."""
    out = []
    for i, (role, text) in enumerate(rows):
        end = text.strip(" \t\n\v\f\r")[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in rows[:i] else None if end in ".!?" else "truncated")
    return out


def cheapest(rows):
    """(cost, edits, repaired turns) by plain recursion over rows, turns made and inserted turns left."""
    bad = faults(rows)

    @cache
    def after(at, made, inserts):
        """``made`` is the initials so far, cut to what matters: "", "s", "u" or "a"."""
        ways = [(0, "", ())] if at == len(rows) and made in ("", "a") else []

        def add(edit, cost, at, role, text=""):
            if role is not None and (made + (role[:1] or "?") not in ("s", "u", "su", "ua", "au")):
                return
            rest = after(at, made if role is None else role[0], inserts - (edit == "I"))
            if rest:
                ways.append((cost + rest[0], edit + rest[1], ((() if role is None else ((role, text),)) + rest[2])))

        if inserts:
            add("I", 2, at, "user")
            add("I", 2, at, "assistant")
        if at < len(rows):
            role, text = rows[at]
            add("D", 3, at + 1, None)
            if bad[at] not in ("blank", "duplicate"):
                flaw = bad[at] == "truncated"
                add("K", flaw, at + 1, role, text)
                add("R", 2 + flaw, at + 1, "user", text)
                add("R", 2 + flaw, at + 1, "assistant", text)
        return min(ways, default=None)

    return after(0, "", len(rows) + 2)


def test_repairs_are_the_cheapest(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(conv, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "assistant", "user", "system", "other", "", None]), rng.choice(TEXTS))
            for conv in [None, *range(150)] for _ in range(rng.randrange(1, 12))]
    rows += [(200, t, "user", f"{t}.") for t in range(40)] + [(201, t, ["assistant", "user"][t % 2], f"{t}") for t in range(0, 60, 2)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    numbered = C.numbered_turns(turns, "conv_id", "turn", "role", "text")
    for stretch in (2, 64):
        plans = C.plan_repairs(numbered, stretch)
        repaired = {}
        for r in C.apply_repairs(numbered, plans).collect():
            repaired.setdefault(r.conv, []).append((r.position, r.role, r.text))
        found = {r.conv: r for r in plans.collect()}
        order = lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", (r[3] or "").encode())
        groups = {k: list(g) for k, g in groupby(sorted(rows, key=order), key=lambda r: r[0])}
        assert found.keys() == groups.keys()
        for conv, mine in groups.items():
            said = [(r[2] or "", r[3] or "") for r in mine]
            cost, edits, result = cheapest(said)
            got, bad = found[conv], faults(said)
            assert (got.cost, got.audit) == (cost, edits), said
            assert repaired.get(conv, []) == [(i, *x) for i, x in enumerate(result)]
            assert [got.blank, got.duplicate, got.truncated] == [bad.count(f) for f in ("blank", "duplicate", "truncated")]
            numbers = {r[1] for r in mine} - {None}
            assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
            initials = [r[:1] for r, _ in said]
            assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_digests_cover_conversations_without_turns(spark):
    turns = spark.createDataFrame([(1, 0, "system", "Hello."), (1, 1, "user", "Why?")], SCHEMA)
    ids = spark.createDataFrame([(1,), (1,), (2,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in C.repair_digests(turns, ids).collect()}
    text = "system:Hello.\nuser:Why?\nassistant:"
    assert len(got) == 3 and tuple(got[1])[1:] == (0, 0, 0, 0, 0, 2, "KKI", hashlib.sha256(text.encode()).hexdigest())
    assert tuple(got[2])[1:] == tuple(got[None])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert C.repair_digests(turns.limit(0), ids.limit(0)).count() == 0
