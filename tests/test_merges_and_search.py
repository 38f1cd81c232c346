"""Merged posting exports and full-text search, compared with plain Python over the same rows."""

import math
import os
import re
import unicodedata
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from hirelake.plans import merges, search
from tests.conftest import data_root
from tests.test_safe_loads import lines


def test_later_records_replace_earlier_ones_whole(spark):
    """Made-up exports: b.csv corrects a.csv, and a.csv repeats an id itself."""
    a = lines(spark, "job_postings/a.csv", "job_id,title,views\n1,first,1\n2,kept,2\n1,second,3\n,nobody,4")
    b = lines(spark, "job_postings/b.csv", 'views,job_id\n,1\n5,3\n6,""')
    want = {"1": (None, None), "2": ("kept", 2), "3": (None, 5), "": (None, 6)}
    table = merges.merge_each_file(b.unionAll(a), "merged")
    state = lambda: {r.job_id: (r.title, r.views) for r in spark.table("merged.current_postings").collect()}
    assert state() == want and table.count() == 4
    merges.merge_postings(b, "merged")
    assert state() == want
    merges.merge_postings(a.unionAll(b), "merged")  # both at once
    assert state() == want
    merges.merge_postings(a, "merged")
    assert state() == want | {"1": ("second", 3)}


def words(text):
    """Runs of letters and numbers, told apart by their Unicode category."""
    plain = "".join(c if unicodedata.category(c)[0] in "LN" else " " for c in text)
    return [w.lower() for w in re.split(" +", plain) if w]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_search_ranks_by_score(spark, folder):
    postings = spark.read.parquet(os.path.join(data_root(), folder, "job_postings.parquet"))
    texts = ["registered nurse night shift", "data engineer", "ingénieur logiciel", "Nurse, nurse!", "nosuchword", ""]
    search.store_index(postings, "searched")
    rows = search.search(spark, texts, "searched").collect()
    documents = [(d, Counter(words(f"{d[1] or ''} {d[2] or ''}"))) for d in {(r.job_id, r.title, r.description) for r in postings.collect()}]
    mean = sum(c.total() for _, c in documents) / len(documents)
    for text in texts:
        scores = {}
        for word in set(words(text)):
            holding = [(d, c) for d, c in documents if word in c]
            rarity = math.log(1 + (len(documents) - len(holding) + 0.5) / (len(holding) + 0.5))
            for d, c in holding:
                scores[d] = scores.get(d, 0) + rarity * 2.2 * c[word] / (c[word] + 0.3 + 0.9 * c.total() / mean)
        best = sorted(scores.values(), reverse=True)[:10]
        got = sorted((r for r in rows if r.search == text), key=lambda r: r["rank"])
        assert [r["rank"] for r in got] == list(range(1, len(best) + 1))
        assert all(math.isclose(r.score, s, rel_tol=1e-9) for r, s in zip(got, best))
        named = {(d[0], d[1], round(s, 6)) for d, s in scores.items()}
        assert all((r.job_id, r.title, round(r.score, 6)) in named for r in got)
    assert any(r.search == "ingénieur logiciel" for r in rows)


def test_search_without_postings(spark):
    none = spark.createDataFrame([], "job_id string, title string, description string")
    search.store_index(none, "searched", "nothing")
    assert search.search(spark, ["nurse"], "searched", "nothing").count() == 0


def test_many_exports_take_few_merges(spark, monkeypatch):
    """Made-up exports: each has an id of its own and corrects the one they share."""
    exports = [lines(spark, f"job_postings/{i:02}.csv", f"job_id,title\nown{i},{i}\nshared,{i}") for i in range(12)]
    merged, merge = [], merges.merge_postings
    monkeypatch.setattr(merges, "merge_postings", lambda *given: merged.append(given) or merge(*given))
    table = merges.merge_each_file(reduce(DataFrame.unionAll, exports), "merged")
    assert {r.job_id: r.title for r in table.collect()} == {f"own{i}": str(i) for i in range(12)} | {"shared": "11"}
    assert len(merged) == 5


def test_word_index_is_sorted_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(search, "PART_ROWS", 20)
    texts = [" ".join(f"w{i % k}" for i in range(30)) for k in range(1, 12)] + [""]
    search.store_index(spark.createDataFrame([(str(i), None, t) for i, t in enumerate(texts)], "job_id string, title string, description string"), "searched", "parts")
    index = spark.table("searched.parts_words")
    stored = index.join(spark.table("searched.parts_documents").select("document", "job_id"), "document")
    assert {(r.job_id, r.word): (r.times, r.length) for r in stored.collect()} == {
        (str(i), w): (n, 30) for i, t in enumerate(texts) for w, n in Counter(t.split()).items()}
    assert len(index.inputFiles()) > 2
