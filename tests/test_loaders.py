"""Export loaders against brute-force parses of the same files with Python's csv and json modules."""

import csv
import decimal
import io
import json
import os
from collections import Counter

import duckdb
import pytest

from hirelake import schemas
from hirelake.sources import  exports
from tests.conftest import data_root
from tests.helpers import compare, duck

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _files(tables_dir, table):
    con = duckdb.connect()
    rows = con.execute(f"SELECT file_name, line_no, line FROM '{tables_dir}/{table}.parquet' ORDER BY 1, 2").fetchall()
    files = {}
    for f, _, line in rows:
        files.setdefault(f, []).append(line)
    return files


def _csv_records(lines):
    text = "".join(x + "\n" for x in lines)
    return list(csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL))


def _int(v):
    return None if v is None else int(decimal.Decimal(v).to_integral_value(decimal.ROUND_HALF_UP))


def _bool(v):
    return None if v is None else v.lower() in ("1", "true")


def _convert(field, v):
    t = field.dataType.simpleString()
    if v is None:
        return None
    if t == "double":
        return float(v)
    if t == "bigint":
        return _int(v)
    if t == "boolean":
        return _bool(v)
    if t.startswith("decimal"):
        return decimal.Decimal(_int(v))
    return v


def _expected_postings(files):
    cols = [f.name for f in schemas.JOB_POSTINGS.fields]
    out = []
    for name, lines in files.items():
        if not name.startswith("job_postings/"):
            continue
        recs = _csv_records(lines)
        header = [(h or "").strip(" ").lower() for h in recs[0]]
        pos = {c: header.index(c) for c in cols if c in header}
        for r in recs[1:]:
            out.append(tuple(_convert(f, r[pos[f.name]] if f.name in pos and pos[f.name] < len(r) else None)
                             for f in schemas.JOB_POSTINGS.fields))
    return out


def _expected_positional(files, kind, schema):
    out = []
    for name, lines in files.items():
        if name.split("/")[0] != kind:
            continue
        for r in _csv_records(lines)[1:]:
            assert len(r) == len(schema.fields)
            out.append(tuple(_convert(f, v) for f, v in zip(schema.fields, r)))
    return out


def _same(got, want):
    assert Counter(map(repr, got)) == Counter(map(repr, want))


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, schemas.EXPORT_LINES)


# JSON: brute force with the standard library.
def _json_ok(line):
    try:
        json.loads(line, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        return True
    except ValueError:
        return False


def _doc_type(doc):
    if isinstance(doc, list):
        return "array"
    if isinstance(doc, dict):
        return "object"
    if isinstance(doc, str):
        return "string"
    if isinstance(doc, bool):
        return "boolean"
    if doc is None:
        return "null"
    return "number"


def _json_lines(d):
    return [(f, n, line) for f, ls in _files(d, "json_exports").items() for n, line in enumerate(ls, 1)]


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    return json.dumps(v) if isinstance(v, (list, dict)) else repr(v)


def _as_size(v):
    if v is None:
        return None
    return int(decimal.Decimal(str(v)).to_integral_value(decimal.ROUND_HALF_UP))


@pytest.mark.parametrize("folder", FOLDERS)
def test_inventory_matches_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    inv = exports.file_inventory(spark.read.parquet(f"{d}/csv_exports.parquet"),
                                 spark.read.parquet(f"{d}/json_exports.parquet"))
    compare(inv, duck(d), exports.EXPORT_FILE_INVENTORY_SQL)
