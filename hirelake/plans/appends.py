"""Add export files to stored tables, one file at a time, and keep a ledger of the loads.

A file's rows are written to a folder of their own first. Only when that has succeeded does one catalog
call add the folder to the table, as the partition named for the file. A load therefore adds all of its
rows or none, readers never see half a file, and a load that is repeated after a crash doesn't add a
file twice. CSV kinds go to the typed table of their name, JSON kinds to its landing table.
"""

from __future__ import annotations

import datetime
from threading import Lock

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, functions as F

from hirelake import schemas
from hirelake.plans.rebuild import DEFAULT_DATABASE, run_concurrently
from hirelake.sources import json_docs
from hirelake.sources.csv_loaders import POSITIONAL, load_positional, load_postings
from hirelake.sources.exports import kind_of
from hirelake.sources.files import number_lines, text_scan
from hirelake.sources.tables import create_empty_table, ensure_database, fresh_subdir, insert_rows, table_location

#: The partition column of a table that files are added to.
SOURCE = "loaded_from"
LEDGER = "load_ledger"
#: Files of one kind whose rows are written before the first of them is added.
TOGETHER = 16
LEDGER_SCHEMA = "file_name string, table_name string, status string, added_rows long, table_rows long, error string, loaded_at timestamp"

#: The table that each kind of export file is added to, with its columns.
TARGETS = {kind: (kind, schemas.TYPED_TABLES[kind]) for kind in ("job_postings", *POSITIONAL)} | {
    kind: (f"{kind}_json", schemas.LANDING) for kind in json_docs.CLEANERS}
_ledger_lock = Lock()


def _rows_of(lines: DataFrame, kind: str) -> DataFrame:
    if kind == "job_postings":
        return load_postings(lines)
    return load_positional(lines, kind, POSITIONAL[kind]) if kind in POSITIONAL else json_docs.landing_table(lines, kind)


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def open_table(spark: SparkSession, database: str, kind: str, empty: bool = False) -> str:
    """The qualified name of the table that files of ``kind`` are added to; it is created if it doesn't exist.

    A table that a rebuild has stored keeps its rows: its folder becomes the first partition. ``empty``
    starts with a table without rows instead.
    """
    name, schema = TARGETS[kind]
    qualified = f"`{database}`.`{name}`"
    earlier = None
    if not empty and spark.catalog.tableExists(qualified):
        if SOURCE in spark.table(qualified).columns:
            return qualified
        earlier = next(r.data_type for r in spark.sql(f"DESCRIBE FORMATTED {qualified}").collect() if r.col_name == "Location")
    create_empty_table(spark, database, name, schema, partition_by=(SOURCE, "string"))
    if earlier:
        spark.sql(f"ALTER TABLE {qualified} ADD PARTITION ({SOURCE} = 'rebuild') LOCATION {_quoted(earlier)}")
    return qualified


def append_files(files: dict[str, DataFrame], kind: str, database: str = DEFAULT_DATABASE) -> list[dict]:
    """Add export files of one kind, each given as its name and ``(file_name, line_no, line)``, to the table of that kind.

    The folders of several files are written at the same time; then the files are added one by one, in
    the given order. Returns the ledger's entries. A file's status is ``loaded``, ``failed`` if it breaks
    the rules of its kind, or ``skipped`` if it was loaded before; the last two leave the table as it was.
    """
    spark = next(iter(files.values())).sparkSession
    ensure_database(spark, database)
    table, (name, schema) = open_table(spark, database, kind), TARGETS[kind]
    stored = spark.table(table)
    before = {r[0] for r in stored.where(F.col(SOURCE).isin(*files)).select(SOURCE).distinct().collect()}
    location, table_rows = table_location(spark, database, name), stored.count()
    entries = {file: {"file_name": file, "table_name": name, "status": "skipped", "added_rows": 0, "error": None} for file in files}
    folders = {file: fresh_subdir(location, "load") for file in files if file not in before}

    def write(file: str) -> None:
        try:
            _rows_of(files[file], kind).write.parquet(folders[file])
        except PySparkException as problem:
            entries[file] |= {"status": "failed", "error": str(problem).partition("\n")[0][:1000]}
        else:
            entries[file] |= {"status": "loaded", "added_rows": spark.read.schema(schema).parquet(folders[file]).count()}

    run_concurrently([lambda file=file: write(file) for file in folders], workers=4)
    for file, entry in entries.items():
        if entry["status"] == "loaded":
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({SOURCE} = {_quoted(file)}) LOCATION {_quoted(folders[file])}")
        table_rows += entry["added_rows"]
        entry |= {"table_rows": table_rows, "loaded_at": datetime.datetime.now()}
    with _ledger_lock:  # writers of one table would remove each other's unfinished files
        if not spark.catalog.tableExists(f"`{database}`.`{LEDGER}`"):
            create_empty_table(spark, database, LEDGER, LEDGER_SCHEMA)
        insert_rows(spark, database, LEDGER, [tuple(e.values()) for e in entries.values()], list(next(iter(entries.values()))))
    return list(entries.values())


def append_lines(lines: DataFrame, file_name: str, kind: str, database: str = DEFAULT_DATABASE) -> dict:
    """``append_files`` for one file; returns its entry in the ledger."""
    return append_files({file_name: lines}, kind, database)[0]


def append_file(spark: SparkSession, path: str, kind: str, database: str = DEFAULT_DATABASE) -> dict:
    """``append_lines`` for one file on storage, whatever its name; ``kind`` says what it holds."""
    lines = number_lines(text_scan(spark.read, path, F.concat(F.lit(f"{kind}/"), F.col("_metadata.file_name"))))
    return append_lines(lines, f"{kind}/{path.rstrip('/').rpartition('/')[2]}", kind, database)


def append_exports(csv_lines: DataFrame, json_lines: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Start with empty tables, add every export file in order of its name, and return the ledger.

    Files of one kind are added one after another, different kinds at the same time.
    The ledger has (file_name, table_name, status, added_rows, table_rows, error, loaded_at). Files of
    unknown kinds are passed over.
    """
    spark = csv_lines.sparkSession
    ensure_database(spark, database)
    run_concurrently([lambda kind=kind: open_table(spark, database, kind, empty=True) for kind in TARGETS])
    create_empty_table(spark, database, LEDGER, LEDGER_SCHEMA)
    names = [frame.select("file_name", kind_of("file_name").alias("kind"), F.lit(i).alias("side")).distinct() for i, frame in enumerate((csv_lines, json_lines))]
    known = names[0].unionAll(names[1]).where(F.col("kind").isin(*TARGETS))
    waiting: dict[tuple[str, int], list[str]] = {}
    for name, kind, side in known.orderBy("file_name").toLocalIterator():
        waiting.setdefault((kind, side), []).append(name)

    def load(kind: str, side: int, names: list[str]) -> None:
        lines = (csv_lines, json_lines)[side]
        for i in range(0, len(names), TOGETHER):
            append_files({name: lines.where(F.col("file_name") == name) for name in names[i:i + TOGETHER]}, kind, database)

    run_concurrently([lambda key=key, names=names: load(*key, names) for key, names in waiting.items()])
    return spark.table(f"`{database}`.`{LEDGER}`")
