"""Dashboard figures over whole tables agree with plain counting in Python."""

import math
import os
from collections import Counter, defaultdict

import pytest

from hirelake import schemas
from hirelake.plans import jobs
from hirelake.sources.tables import TableSet
from tests.conftest import data_root
from tests.helpers import close_rows, sort_key

LABELS = dict(schemas.INDUSTRY_SEED)


def nulls_last(values):
    return tuple((v is None, v or "") for v in values)


def ranked(counts, k=None):
    """Rows (*key, value) from the largest value down, ties by key."""
    return [(*key, value) for key, value in sorted(counts.items(), key=lambda kv: (-kv[1], nulls_last(kv[0])))[:k]]


def best_of_each(counts, k=10):
    """Rows (group, rank, name, value) of keys (group, name)."""
    groups = defaultdict(dict)
    for (group, name), value in counts.items():
        groups[group][(name,)] = value
    return [(group, rank, *row) for group, names in groups.items() for rank, row in enumerate(ranked(names, k), 1)]


def means(pairs):
    sums = defaultdict(list)
    for key, value in pairs:
        sums[key].append(value)
    return {key: (len(v), math.fsum(v) / len(v)) for key, v in sums.items()}


def company(name):
    return name.strip(" ").lower()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def expected(request, spark):
    folder = os.path.join(data_root(), request.param)
    tables = TableSet(spark, folder)
    read = lambda name, *columns: [tuple(r) for r in tables[name].select(*columns).collect()]
    posts = read("job_postings", "job_id", "title", "max_salary", "company_name", "formatted_work_type")
    industries = defaultdict(list)
    for job, industry in read("job_industries", "job_id", "industry_id"):
        industries[job].append(industry)
    pairs = [(title, industry, salary) for job, title, salary, *_ in posts if job is not None for industry in industries.get(job, ())]
    paid = means(((title, industry), salary) for title, industry, salary in pairs if salary is not None)
    paid_labelled = means(((title, LABELS[i]), salary) for title, i, salary in pairs if salary is not None and i in LABELS)
    titles = Counter((title, industry) for title, industry, _ in pairs)
    by_company = Counter((company(name),) for *_, name, _ in posts if name is not None)
    by_type = Counter((kind, company(name)) for *_, name, kind in posts if None not in (name, kind))
    bins = Counter(salary // 10_000 * 10_000.0 for _, _, salary, *_ in posts if salary is not None and 0 <= salary <= 300_000)
    with_id = Counter(company(name) for job, _, _, name, _ in posts if None not in (job, name))  # a posting counts by its id
    same_name = defaultdict(int)
    for id_, name in read("companies", "company_id", "name"):
        if None not in (id_, name):
            same_name[id_] += with_id[company(name)]
    sizes = Counter()
    for id_, size in read("employee_counts", "company_id", "employee_count"):
        sizes[size] += same_name.get(id_, 0)
    swap = lambda counts: {(industry, title): value for (title, industry), value in counts.items()}
    mean = lambda found: {key: value for key, (_, value) in found.items()}
    return folder, {
        jobs.top_titles: ranked(titles, 10),
        jobs.top_paid_titles: ranked(mean(paid), 10),
        jobs.postings_by_headcount: sorted(sizes.items(), key=lambda kv: (kv[0] is None, kv[0] or 0)),
        jobs.postings_by_industry: ranked(Counter((industry,) for _, industry, _ in pairs)),
        jobs.postings_by_work_type: ranked(Counter((kind,) for *_, kind in posts)),
        jobs.work_type_total: [(len(posts),)],
        jobs.salary_histogram: sorted(bins.items()),
        jobs.top_companies: ranked(by_company, 10),
        jobs.postings_by_company: ranked(by_company),
        jobs.postings_by_industry_name: ranked(Counter((LABELS[i],) for _, i, _ in pairs if i in LABELS)),
        jobs.top_titles_labelled: ranked(Counter((title, LABELS[i]) for title, i, _ in pairs if i in LABELS), 10),
        jobs.top_paid_titles_labelled: ranked(mean(paid_labelled), 10),
    }, {
        jobs.postings_by_title_industry: ranked(titles),
        jobs.salary_by_title_industry: [(*key, *value) for key, value in paid.items()],
        jobs.top_titles_per_industry: best_of_each(swap(titles)),
        jobs.top_paid_titles_per_industry: best_of_each(swap(mean(paid))),
        jobs.top_companies_by_work_type: best_of_each(by_type),
    }


def test_figures_match_plain_counts(spark, expected):
    folder, in_order, in_any_order = expected
    for job, want in in_order.items():
        assert close_rows([tuple(r) for r in job(spark, folder).collect()], want), job.__name__
    for job, want in in_any_order.items():
        got = [tuple(r) for r in job(spark, folder).collect()]
        assert close_rows(sorted(got, key=sort_key), sorted(want, key=sort_key)), job.__name__
