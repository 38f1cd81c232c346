import re
import textwrap

from pyspark.sql import functions as F

from hirelake.llm import license_scan
from tests.llm.rows import ODD_TEXTS, documents


def pairs(text):
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return set(zip(words, words[1:]))


def by_hand(text):
    """All runs of lines against all templates, less those that a better one overlaps."""
    lines = [(n, line) for n, line in enumerate((text or "").split("\n")) if re.search(r"[^\W_]", line)]
    known = [pairs(t) for _, t in license_scan.TEMPLATES]
    found = []
    for i in range(len(lines)):
        best = (0,)
        for j in range(i, min(len(lines), i + 60)):
            mine = pairs(" ".join(line for _, line in lines[i:j + 1]))
            best = max(best, *((2 * len(mine & t) / (len(mine) + len(t) or 1), i - j, -k) for k, t in enumerate(known)))
        if best[0] >= 0.8:
            found.append((best[0], -i, i - best[1], -best[2]))
    kept = [x for x in found if not any(y[:2] > x[:2] and -y[1] <= x[2] and -x[1] <= y[2] for y in found)]
    return sorted((lines[-i][0], lines[j][0], license_scan.TEMPLATES[k][0], round(dice, 9)) for dice, i, j, k in kept)


def wrapped_notices():
    """Every template as a comment of narrow and wide lines, alone, repeated and among other text."""
    for _, notice in license_scan.TEMPLATES:
        for width in (25, 72):
            comment = "\n".join(f" * {line}" for line in textwrap.wrap(notice, width))
            yield f"/*\n *\n{comment}\n */\nint main() {{}}"
            yield f"See below.\n{comment}\n\n{comment}\nLicensed under the Apache License,\nVersion 2.0."


def test_matches_equal_a_comparison_with_every_template(spark):
    long = license_scan.TEMPLATES[6][1]
    texts = ODD_TEXTS + [
        "Some text.\nReleased under the MIT License.\nMore text.", "released UNDER the -- mit license", "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.",
        long, long.replace("either", "in either"), long[:90], "word " * 5000, "This work is licensed under the GNU General Public License, version 3 or later.",
        "The licence was released under pressure.", *wrapped_notices()]
    docs = documents(spark, texts).withColumn("line", F.lit("x")).withColumn("pairs", F.lit(1))
    rows = license_scan.find_licenses(docs).collect()
    for i, text in enumerate(texts):
        assert sorted((r.line, r.last_line, r.license, round(r.dice, 9)) for r in rows if r.doc_id == i) == by_hand(text), text
    assert license_scan.find_licenses(docs.limit(0)).count() == 0


def test_wrapped_notices_are_found(spark):
    texts = list(wrapped_notices())
    names = [name for name, _ in license_scan.TEMPLATES for _ in range(4)]
    found = {(r.doc_id, r.license) for r in license_scan.find_licenses(documents(spark, texts)).where("dice > 0.95").collect()}
    assert found >= set(enumerate(names))
