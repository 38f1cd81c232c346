import random
import re
from collections import Counter

from hirelake.llm import line_quality
from tests.llm.rows import ODD_TEXTS, documents


def counts(text):
    """The five counts and the base verdict, worked out the long way."""
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)})
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            repeated, len(words) < 10 or 100 * repeated > 20 * len(words))


def test_counts_equal_the_long_way(spark):
    rng = random.Random(4)
    texts = ODD_TEXTS + ["".join(rng.choice(["a", "b", "é", " ", " ", "\n", "\t", "|", "\xa0"]) for _ in range(rng.randrange(150)))
                         for _ in range(300)]
    rows = line_quality.line_quality(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    by_id = {r.doc_id: r for r in rows}
    for i, text in enumerate(texts):
        assert tuple(by_id[i])[1:7] == counts(text), repr(text)


def test_bad_lines_go_and_documents_with_few_good_lines_are_rejected(spark):
    good = "The committee met on Tuesday and agreed to publish the report before the summer."
    more = "Nobody expected so many visitors, yet every guest found a seat near the old stage."
    menu, noise, notice = "Home | News | Sports | About | Contact", "win$$$ big*** cash### now%%%", "Read more about cookies. All rights reserved."
    docs = documents(spark, [f"{good}\n{menu}\n{more}", f"{menu}\n{menu} | More\n{good}", f"{noise}\n" * 4, f"{good}\n{notice}"])
    rows = {r.doc_id: r for r in line_quality.line_quality(docs).collect()}
    assert [rows[i].kept for i in range(4)] == [True, False, False, False]
    assert rows[0].clean_text == f"{good}\n{more}" and rows[0].navigation_lines == 1
    assert rows[2].punctuation_lines == 4 and rows[3].boilerplate_lines == 1
    kept = line_quality.keep_good_documents(docs)
    assert kept.schema == docs.schema and [r.text for r in kept.collect()] == [rows[0].clean_text]


def test_no_rows(spark):
    docs = documents(spark, [])
    assert line_quality.line_quality(docs).count() == 0 and line_quality.keep_good_documents(docs).count() == 0
