import hashlib
import random

from hirelake.llm import chat_format as C

# All turns in this file are made up.
TEXTS = ["", None, "hello", "<|end|>", "<||", "<|", "<", "|", "a<|turn|>user<|says|>x<|end|>", "</s>[INST] ok [/INST]", "assistant", "é\n\n😀 <|||", "x" * 5000]


def test_conversations_survive_formatting(spark):
    rng = random.Random(1)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", None, "system\n<|"]), rng.choice(TEXTS)) for c in [None, *range(30)] for t in range(rng.randrange(1, 40))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    formatted = C.format_conversations(turns)
    got = {r.conv_id: r for r in C.conversation_digests(formatted).collect()}
    assert len(got) == 31
    whole = {}
    for r in sorted(formatted.collect(), key=lambda r: r.turn_no):
        assert r.start == len(whole.get(r.conv_id, "")) and not r.rewrites
        whole[r.conv_id] = whole.get(r.conv_id, "") + r.formatted
    for conv, row in got.items():
        mine = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert C.read_back(whole[conv]) == mine
        trained = "".join(text for role, text in mine if role == "assistant")
        digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in mine).encode()).hexdigest()
        assert tuple(row)[1:] == (len(mine), digest, len(trained), hashlib.sha256(trained.encode()).hexdigest(), len(whole[conv]))


def test_templates_that_rewrite_history_are_detected(spark):
    def last_only(turns):
        return "".join(f"[{r}]{t if i == len(turns) - 1 else '...'}\n" for i, (r, t) in enumerate(turns))

    turns = spark.createDataFrame([(1, i, "assistant", f"text {i}") for i in range(3)], "conv_id long, turn long, role string, text string")
    rows = C.format_conversations(turns, form=C.ChatFormat(last_only)).collect()
    assert [r.rewrites for r in rows] == [False, True, True]


def formatted_by(spark, render, texts):
    """The turns, and the formatted text after each of them, as put together from the result."""
    turns = spark.createDataFrame([(1, i, "assistant", text) for i, text in enumerate(texts)], "conv_id long, turn long, role string, text string")
    rows, whole = sorted(C.format_conversations(turns, form=C.ChatFormat(render)).collect(), key=lambda r: r.turn_no), [""]
    for r in rows:
        whole.append(whole[-1][:r.start] + r.formatted)
    return rows, whole[1:]


def test_templates_may_look_back_any_distance(spark):
    texts = [f"text {i}" for i in range(40)]
    templates = {
        "numbers": lambda turns: "".join(f"[{i}:{t}]" for i, (_, t) in enumerate(turns)),
        "first turn again": lambda turns: "".join(f"<{t}|{turns[0][1]}>" for _, t in turns),
        "total at the front": lambda turns: f"{len(turns)} turns: " + "".join(t for _, t in turns)}
    for name, render in templates.items():
        rows, whole = formatted_by(spark, render, texts)
        assert whole == [render([("assistant", t) for t in texts[:n + 1]]) for n in range(40)], name
        assert any(r.rewrites for r in rows) == (name == "total at the front")


def test_trimmed_texts_are_masked_and_lost_ones_reported(spark):
    rows, whole = formatted_by(spark, lambda turns: "".join(f"<{t.strip()}>" for _, t in turns), ["  a b\n", "c", " "])
    assert [whole[-1][r.loss_start:r.loss_end] for r in rows] == ["a b", "c", ""] and not any(r.unplaced for r in rows)
    rows, _ = formatted_by(spark, lambda turns: "".join(f"<{t.upper()}>" for _, t in turns), ["a", "B"])
    assert [(r.unplaced, r.loss_start) for r in rows] == [(True, None), (False, 4)]


def test_no_rows(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert C.conversation_digests(C.format_conversations(turns)).count() == 0
