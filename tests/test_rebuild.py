"""The rebuild and the dashboard refresh store the same tables on every run."""

import os

import pytest

from hirelake.plans import rebuild, sql
from tests.conftest import data_root


def test_refresh_from_rebuilt_database(spark):
    base = os.path.join(data_root(), "sf0.001")
    rebuild.rebuild_all_tables(spark, base, "chain_test")
    got = {r.kpi: r.row_count for r in rebuild.dashboard_refresh(spark, None, "chain_test").collect()}
    posted = spark.table("chain_test.job_postings").count()
    assert sum(r.cnt for r in spark.table("chain_test.kpi_postings_by_work_type").collect()) == posted
    assert got["kpi_postings_by_work_type"] == spark.table("chain_test.kpi_postings_by_work_type").count()


def test_dashboard_refresh_stores_lowercase_results(spark):
    base = os.path.join(data_root(), "sf0.01")
    got = {r.kpi: r.row_count for r in rebuild.dashboard_refresh(spark, base, "refresh_test").collect()}
    assert set(got) == set(rebuild.DASHBOARD) and got["kpi_top_titles"] == 10
    assert spark.table("refresh_test.kpi_postings_by_work_type").columns == ["work_type", "cnt"]


def test_sql_lowercases_columns(spark):
    base = os.path.join(data_root(), "sf0.01")
    df = sql.run_sql(spark, sql.WORK_TYPE_QUERY, base)
    assert df.columns == ["work_type", "cnt"]
    labelled = sql.run_sql(spark, "SELECT industry_name AS Industry_Name, COUNT(*) AS CNT FROM job_postings "
                                  "JOIN job_industries USING (job_id) JOIN industries USING (industry_id) "
                                  "GROUP BY industry_name", base)
    assert labelled.columns == ["industry_name", "cnt"] and labelled.count() == 10


def test_rebuild_from_raw_files_matches_line_tables(spark, tmp_path):
    import duckdb

    base = os.path.join(data_root(), "odd")
    for table in ("csv_exports", "json_exports"):
        rows = duckdb.connect().execute(
            f"SELECT file_name, line FROM '{base}/{table}.parquet' ORDER BY file_name, line_no").fetchall()
        texts = {}
        for name, line in rows:
            texts.setdefault(name, []).append(line + "\n")
        for name, parts in texts.items():
            path = tmp_path / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text("".join(parts), encoding="utf-8")
    from_tables = {r.table_name: r.row_count for r in rebuild.rebuild_all_tables(spark, base, "odd_tables").collect()}
    from_files = {r.table_name: r.row_count for r in rebuild.rebuild_from_files(spark, str(tmp_path), "odd_files").collect()}
    assert from_tables == from_files
    for t in ("job_postings", "companies", "json_rejected_lines"):
        a = sorted(map(repr, spark.table(f"odd_tables.{t}").collect()))
        b = sorted(map(repr, spark.table(f"odd_files.{t}").collect()))
        assert a == b


def test_flat_folder_and_single_files(spark, tmp_path):
    texts = {  # made up for the test
        "job_postings.csv": "job_id,title,max_salary\nj1,Nurse,10\nj2,Chef,\n", "benefits.csv": "job_id,inferred,type\nj1,true,Dental\n",
        "employee_counts.csv": "company_id,employee_count,follower_count,time_recorded\nc1,10,20,5\n", "job_skills.csv": "job_id,skill_abr\nj1,MED\nj2,FOOD\n",
        "companies.json": '[{"company_id": "c1", "name": "Acme"}]\n', "company_industries.json": '[{"company_id": "c1", "industry": "Food"}]\n',
        "company_specialities.json": '[{"company_id": "c1", "speciality": "Soup"}]\n', "job_industries.json": '[{"job_id": "j1", "industry_id": "IND002"}]\n',
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    counts = {r.table_name: r.row_count for r in rebuild.rebuild_from_files(spark, str(tmp_path), "flat_test").collect()}
    assert len(counts) == 13 and counts == {**dict.fromkeys(counts, 1), "job_postings": 2, "job_skills": 2, "industries": 10}
    assert spark.table("flat_test.companies").select("company_id", "name").collect() == [("c1", "Acme")]
    for name in texts:
        table = name.split(".")[0]
        got = rebuild.load_file(spark, str(tmp_path / name), table, "single_test")
        assert got.count() and sorted(map(repr, got.collect())) == sorted(map(repr, spark.table(f"flat_test.{table}").collect()))
    with pytest.raises(ValueError, match="no export file"):
        rebuild.load_file(spark, str(tmp_path / "benefits.csv"), "industries", "single_test")
