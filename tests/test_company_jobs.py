"""Jobs that match postings to companies, industries and salaries, compared with plain Python over the same rows."""

import datetime
import math
import os
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F
from hirelake.plans import company_names, filter_cube, jobs, links, pages, relations, salaries
from hirelake.sources.tables import TableSet
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, spark):
    return TableSet(spark, os.path.join(data_root(), request.param))


def norm(name):
    return None if name is None else name.strip(" ").lower()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def nearest_names(posted, known):
    """{(name, suggestion): (distance, count)} by comparing all pairs."""
    known, out = {norm(n) for n in known} - {None}, {}
    for name, count in Counter(map(norm, posted)).items():
        if name is not None and name not in known:
            near = {k: edits(name, k) for k in known if abs(len(k) - len(name)) <= 2}
            least = min(near.values(), default=9)
            out |= {(name, k): (least, count) for k, d in near.items() if d == least <= 2}
    return out


def test_company_name_suggestions(spark):
    long = "the quite remarkably long name of a made up company in springfield"
    known = ["Acme", "acne ", "", "ab", "élan 😀", None, long, long[:49], long[:50], long[:46], "aaaaaaaa"]
    posted = ["acmee", "acmee", " ACME", "acm", "a", "abcd", "elan", "élan x😀", None, "aaaaaaaaaa", "aaaaaa", "aaaaa", long[1:-1], long[:20] + "xx" + long[22:], "x" + long + "x", long[:47], long[:51],
              long[:48][::-1], long[3:], long[:10] + long[11:40] + long[41:], long[:49] + "zz", "b" + long[:50]]
    frame = lambda names, c: spark.createDataFrame([(n,) for n in names], f"{c} string")
    got = company_names.company_name_suggestions(frame(posted, "company_name"), frame(known, "name")).collect()
    want = nearest_names(posted, known)
    assert {(r.company, r.suggestion): (r.distance, r.cnt) for r in got} == want and len(got) == len(want) > 12


def test_company_name_suggestions_over_the_tables(tables):
    got = company_names.company_name_suggestions(tables["job_postings"], tables["companies"]).collect()
    posted, known = ([r[0] for r in tables[t].select(c).collect()] for t, c in (("job_postings", "company_name"), ("companies", "name")))
    assert {(r.company, r.suggestion): (r.distance, r.cnt) for r in got} == nearest_names(posted, known)


def industries_of(tables):
    out = defaultdict(set)
    for r in tables["job_industries"].collect():
        if r.job_id is not None and r.industry_id is not None:
            out[r.job_id].add(r.industry_id)
    return out


def test_filter_cube(tables):
    industries, want = industries_of(tables), defaultdict(lambda: [0, 0, 0])
    for r in tables["job_postings"].collect():
        for industry in [(True, None), *((False, i) for i in industries.get(r.job_id, {None}))]:
            for work_type in [(True, None), (False, r.formatted_work_type)]:
                for level in [(True, None), (False, r.formatted_experience_level)]:
                    entry = want[industry, work_type, level]
                    entry[0], entry[1], entry[2] = entry[0] + 1, entry[1] + (r.max_salary is not None), entry[2] + (r.views or 0)
    rows = filter_cube.filter_cube(tables["job_postings"], tables["job_industries"]).collect()
    got = {((r.all_industries, r.industry), (r.all_work_types, r.work_type), (r.all_levels, r.experience_level)): [r.postings, r.salaried, r.views_total] for r in rows}
    assert got == want and len(rows) == len(want)


def test_stored_filter_cube_agrees_with_the_work_type_chart(spark):
    base = os.path.join(data_root(), "odd")
    jobs.dashboard_filter_cube(spark, base)
    stored = spark.table("hirelake.dashboard_filter_cube").where("all_industries and all_levels and not all_work_types")
    assert {(r.work_type, r.postings) for r in stored.collect()} == set(map(tuple, jobs.postings_by_work_type(spark, base).collect()))


def test_relation_audit(spark, tables):
    frames = {name: tables[name] for link in relations.LINKS for name in link[::2] if name != "industries"}
    frames["industries"] = spark.createDataFrame([(f"IND{i:03}",) for i in range(1, 11)] + [("unused",)], "industry_id string")
    got = {(r.child_table, r.id_column): tuple(r)[2:] for r in relations.relation_audit(frames).collect()}
    assert len(got) == 7
    for child, column, parent in relations.LINKS:
        mine, known = ([r[0] for r in frames[t].select(column).collect()] for t in (child, parent))
        orphans = [i for i in mine if i is not None and i not in set(known)]
        assert got[child, column] == (parent, len(mine), mine.count(None), len(orphans), len(set(orphans)), len(set(known) - set(mine) - {None}))
    empty = relations.relation_audit({name: df.limit(0) for name, df in frames.items()}).collect()
    assert [sum(tuple(r)[3:]) for r in empty] == [0] * 7


def test_salary_estimates_help_and_never_use_their_own_posting(spark):
    t = TableSet(spark, os.path.join(data_root(), "sf0.1"))
    rows = salaries.salary_estimates(t["job_postings"], t["job_industries"]).collect()
    known = [r for r in rows if r.known_salary is not None]
    middle = median(r.known_salary for r in known)
    error = median(abs(r.estimated_salary - r.known_salary) for r in known)
    assert len(rows) == t["job_postings"].count() and len(known) > 1000 and all(0 < r.estimated_salary < math.inf for r in rows)
    assert error <= 1.02 * median(abs(middle - r.known_salary) for r in known)

    few = t["job_postings"].where("job_id is not null").limit(300).cache()
    chosen = few.where("max_salary > 0 and currency = 'USD'").first().job_id
    changed = few.withColumn("max_salary", F.when(F.col("job_id") == chosen, 1e9).otherwise(F.col("max_salary")))
    estimates = [{r.job_id: r.estimated_salary for r in salaries.salary_estimates(p, t["job_industries"]).collect()} for p in (few, changed)]
    assert estimates[0][chosen] == estimates[1][chosen] and estimates[0] != estimates[1]


def test_salaries_learn_what_groups_pay(spark):
    """Made-up postings whose title and level decide the salary."""
    pay = {("cook", "entry"): 30_000.0, ("cook", "lead"): 60_000.0, ("pilot", "entry"): 120_000.0, ("pilot", "lead"): 240_000.0}
    rows = [(f"{t}{l}{i}", t, l, None if i % 5 == 0 else p / 12, " monthly", "usd ") for (t, l), p in pay.items() for i in range(200)]
    postings = spark.createDataFrame(rows, "job_id string, title string, formatted_experience_level string, max_salary double, pay_period string, currency string")
    postings = postings.withColumn("location", F.lit(None).cast("string")).withColumn("formatted_work_type", F.lit("x"))
    none = spark.createDataFrame([], "job_id string, industry_id string")
    for r in salaries.salary_estimates(postings, none).join(postings, "job_id").collect():
        assert math.isclose(r.estimated_salary, pay[r.title, r.formatted_experience_level], rel_tol=0.25)
    alone = salaries.salary_estimates(postings.limit(1).withColumn("max_salary", F.lit(5.0)), none).first()
    assert alone.known_salary == 60 and math.isclose(alone.estimated_salary, salaries.UNKNOWN)


def test_posting_company_links(tables):
    records = defaultdict(lambda: defaultdict(set))
    for r in tables["companies"].where("name is not null and company_id is not null").collect():
        records[norm(r.name)][r.company_id].add((norm(r.city), norm(r.state)))
    want = Counter()
    for r in tables["job_postings"].collect():
        city, comma, state = (r.location or "").rpartition(",")
        fits = {}
        for company, places in records.get(norm(r.company_name), {}).items():
            in_state = {p[0] for p in places if comma and p[1] == norm(state)}
            fits[company] = 2 if norm(city) in in_state else int(bool(in_state))
        best = min(fits, key=lambda c: (-fits[c], c), default=None)
        want[r.job_id, r.company_name, r.location, len(fits), best, fits.get(best)] += 1
    got = links.posting_company_links(tables["job_postings"], tables["companies"]).collect()
    assert Counter(map(tuple, got)) == want and len({key[5] for key in want}) > 2


def day(text):
    whole = (text or "").partition(".")[0]
    return datetime.date(1970, 1, 1) + datetime.timedelta(int(whole) // 86_400_000) if whole.isdigit() else None


def test_pages_tile_the_ordered_list(spark, monkeypatch):
    monkeypatch.setattr(pages, "FOLDER", 70)
    order = ["a", "b"]
    rows = [(x, y) for x in [None, "", "a", "B", "é", "b"] for y in [None, 1, 1, 1, 2]] * 3 + [("same", 0)] * 90
    df = spark.createDataFrame(rows, "a string, b int").repartition(5)
    directory = pages.store_pages(df, order, "page_test", "things", size=25).orderBy("page").collect()
    want = sorted(rows, key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))
    assert [tuple(r) for r in directory] == [(p, 25 * p + 1, min(25, len(rows) - 25 * p), *want[25 * p]) for p in range(8)]
    for p in range(9):
        assert [tuple(r) for r in pages.read_page(spark, "page_test", "things", p).collect()] == [(*r, i) for i, r in enumerate(want[25 * p:25 * p + 25], 25 * p + 1)]
    assert pages.store_pages(df.limit(0), order, "page_test", "things").count() == 0 == pages.read_page(spark, "page_test", "things", 0).count()


def test_page_directory_agrees_with_paging(spark):
    base = os.path.join(data_root(), "odd")
    directory = {r.page: r for r in jobs.posting_page_directory(spark, base).collect()}
    assert sum(r["rows"] for r in directory.values()) == spark.read.parquet(f"{base}/job_postings.parquet").count()
    page = jobs.paginate_postings(spark, base).orderBy("position").collect()
    assert tuple(page[0]) == tuple(directory[3])[1:2] + tuple(directory[3])[3:]
    assert [tuple(r)[:4] for r in pages.read_page(spark, "hirelake", "postings_list", 3).collect()] == [tuple(r)[1:] for r in page]
