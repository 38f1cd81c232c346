"""Result comparison between Spark and DuckDB."""

import datetime
import decimal
import math

import duckdb

TABLES = ["job_postings", "job_industries", "companies", "employee_counts", "benefits", "job_skills",
          "company_industries", "company_specialities", "csv_exports", "json_exports"]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm_value(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


def norm_rows(rows):
    return [tuple(norm_value(x) for x in r) for r in rows]


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def close_rows(a, b, rel=1e-9):
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-6):
                    return False
            elif x != y:
                return False
    return True


def compare(spark_df, con, sql, ordered=False):
    got = norm_rows([tuple(r) for r in spark_df.collect()])
    want = norm_rows(con.execute(sql).fetchall())
    if not ordered:
        got = sorted(got, key=sort_key)
        want = sorted(want, key=sort_key)
    assert close_rows(got, want), f"\nspark ({len(got)}): {got[:8]}\nduckdb ({len(want)}): {want[:8]}"
