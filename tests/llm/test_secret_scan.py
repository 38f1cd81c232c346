import random
import re

from pyspark.sql import functions as F

from hirelake.llm import secret_scan
from tests.llm.rows import ODD_TEXTS, documents

# All credentials in this file are made up.
KEY = "AKIA" + "Z9" * 8
TEXTS = ODD_TEXTS + [
    f'é password = "abcdefgh1" and {KEY}', "token: secret: abcdefghij", "token=secret=abcdefgh", "API_KEY='short' apikey:longenough1",
    "0" * 31, "f" * 32 + "g" + "1" * 40, "AKIA123", "token=" + "ab12" * 10, f"😀 {KEY} {KEY}"]


def by_hand(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def test_spans_equal_a_plain_search(spark):
    rows = secret_scan.scan_secrets(documents(spark, TEXTS), patterns=secret_scan.PATTERNS).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert [(s.start, s.rank, s.end) for s in r.spans] == by_hand(TEXTS[r.doc_id]), TEXTS[r.doc_id]


def test_a_value_of_many_owners_is_an_example_and_others_are_masked(spark):
    docs = documents(spark, ["password=changeme99"] * 4 + ["x password=onlymine77 y"] * 2 + [None], source=["a", "b", "c", "a", "d", "d", "e"])
    live = {r.doc_id: [s.live for s in r.spans] for r in secret_scan.scan_secrets(docs).collect()}
    assert live == {0: [False], 1: [False], 2: [False], 3: [False], 4: [True], 5: [True], 6: []}
    clean = secret_scan.mask_secrets(docs)
    assert clean.columns == docs.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {**{i: "password=changeme99" for i in range(4)}, 4: "x [removed] y", 5: "x [removed] y", 6: None}


def test_no_python_runs_and_other_columns_do_not_clash(spark):
    docs = documents(spark, TEXTS).withColumn("row", F.lit(1)).withColumn("spans", F.lit("x")).withColumn("value", F.lit(None).cast("string"))
    assert secret_scan.scan_secrets(docs).count() == len(TEXTS)
    assert secret_scan.mask_secrets(docs).columns == docs.columns
    assert "Python" not in secret_scan.find_candidates(docs)._jdf.queryExecution().toString()
    assert secret_scan.scan_secrets(docs.limit(0)).count() == 0


def test_many_secrets_in_one_text(spark):
    rng = random.Random(3)
    parts = [rng.choice(["é 😀", "\n", "x" * 5000, "word "]) + f" password=only{i:06}mine " for i in range(3000)]
    text = "".join(parts)
    docs = documents(spark, [text, "".join(parts[:130]), "".join(parts[:64])])
    for r in secret_scan.scan_secrets(docs, patterns=secret_scan.PATTERNS).collect():
        assert [(s.start, s.rank, s.end) for s in r.spans] == by_hand("".join(parts[:[3000, 130, 64][r.doc_id]]))
    clean = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert clean[0] == re.sub(r"password=\w+", "[removed]", text)


def test_overlapping_spans_are_masked_together(spark):
    text = "é token=" + "ab12" * 10 + f"{KEY} end"
    assert [r.text for r in secret_scan.mask_secrets(documents(spark, [text])).collect()] == ["é [removed] end"]
