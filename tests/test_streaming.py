"""Streams: files picked up as they arrive, restarts resume, a replayed micro-batch is not counted twice."""

import os
import tempfile
from collections import Counter

from hirelake import schemas
from hirelake.streaming import counts, ingest


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def _drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _multiset(df):
    return Counter(map(repr, (tuple(r) for r in df.collect())))


def test_postings_ingest_resumes_and_replays_once(spark):
    root = tempfile.mkdtemp(prefix="stream-postings-")
    src, table, ck = f"{root}/in", f"{root}/table", f"{root}/ck"
    # Made-up posting exports with two header layouts and a quoted line feed.
    files = {
        "a.csv": 'job_id,title,max_salary\n1,"Nurse\nnight",10\n2,Chef,\n',
        "b.csv": " TITLE ,Job_Id,sponsored\nClerk,3,1\nClerk,3,1\n",
        "c.csv": "job_id,views\n4,12.0\n",
    }
    for name in sorted(files):
        _write(src, name, files[name])
        ingest.start_postings_ingest(spark, src, table, ck).awaitTermination()
    _drop_last_commit(ck)
    ingest.start_postings_ingest(spark, src, table, ck).awaitTermination()
    ingest.start_postings_ingest(spark, src, table, ck).awaitTermination()
    got = ingest.read_appended(spark, table, schemas.JOB_POSTINGS)
    assert sorted(tuple(r) for r in got.select("job_id", "title", "max_salary", "sponsored", "views").collect()) == [
        ("1", "Nurse\nnight", 10.0, None, None), ("2", "Chef", None, None, None),
        ("3", "Clerk", None, True, None), ("3", "Clerk", None, True, None), ("4", None, None, None, 12)]


def test_headcount_latest_ignores_late_rows(spark):
    root = tempfile.mkdtemp(prefix="stream-headcount-")
    src, table, ck = f"{root}/in", f"{root}/latest", f"{root}/ck"
    header = "company_id,employee_count,follower_count,time_recorded\n"
    deliveries = [("f1.csv", "c1,10,5,100\nc2,7,1,100\n"), ("f2.csv", "c1,12,6,200\n"),
                  ("f3.csv", "c1,99,9,150\nc2,8,2,100\nc2,8,2,100\n")]
    deliveries.append(("f4.csv", "c3,1,1,50\nc1,13,6,200\n"))
    for name, body in deliveries:
        _write(src, name, header + body)
        ingest.start_headcount_latest(spark, src, table, ck, compact_every=2, view="default.latest_headcounts").awaitTermination()
        shown = spark.table("default.latest_headcounts")
        assert _multiset(shown) == _multiset(ingest.read_headcount_state(spark, table)) and shown.count() == (3 if name == "f4.csv" else 2)
        if name == "f3.csv":
            _drop_last_commit(ck)
            ingest.start_headcount_latest(spark, src, table, ck, compact_every=2).awaitTermination()
    got = sorted(tuple(r) for r in ingest.read_headcount_state(spark, table).collect())
    assert [(c, int(t), e, f) for c, t, e, f in got] == [("c1", 200, 13, 6), ("c2", 100, 8, 2), ("c3", 50, 1, 1)]
    assert any(n.startswith("base=") for n in os.listdir(table))


def test_json_ingest_quarantines_bad_lines(spark):
    root = tempfile.mkdtemp(prefix="stream-json-")
    src, table, bad, ck = f"{root}/in", f"{root}/table", f"{root}/bad", f"{root}/ck"
    # Made-up posting-industry documents, one of them cut short.
    _write(src, "a.json", '[{"job_id": "1", "industry_id": "IND001"}, {"job_id": 2}]\n[{"job_id": "3"\n')
    ingest.start_json_ingest(spark, src, table, bad, ck).awaitTermination()
    _write(src, "b.json", 'null\n{"x": 1}\n')
    ingest.start_json_ingest(spark, src, table, bad, ck).awaitTermination()
    rows = sorted(map(repr, (tuple(r) for r in ingest.read_appended(spark, table, schemas.JOB_INDUSTRIES).collect())))
    assert rows == sorted(map(repr, [("1", "IND001"), ("2", None), (None, None)]))
    rejected = spark.read.parquet(f"{bad}/*").collect()
    assert [(r.file_name, r.line_no) for r in rejected] == [("job_industries/a.json", 2)]
