"""One current table of postings, kept from exports that repeat and correct each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from hirelake import schemas
from hirelake.plans.rebuild import DEFAULT_DATABASE
from hirelake.sources.csv_loaders import postings_from_records
from hirelake.sources.csv_records import parsed_records
from hirelake.sources.exports import lines_of_kind
from hirelake.sources.tables import NewVersions, create_empty_table, ensure_database, remove_folder

CURRENT = "current_postings"
_PLACE = ("file_name", "record_no")


def merge_postings(lines: DataFrame, database: str = DEFAULT_DATABASE, table: str = CURRENT) -> str:
    """Merge the posting exports in ``lines`` into ``table``, which holds each ``job_id`` once; return the new version's folder.

    A record replaces the stored row of its id whole, or is added; later records win, and files count
    in order of their names. Records without an id are left out. Merging several files at once gives
    the same table as merging one after another. One shuffle by id brings stored rows and records
    together, and each task passes on only the last record of an id.
    """
    spark = lines.sparkSession
    ensure_database(spark, database)
    rows = postings_from_records(parsed_records(lines_of_kind(lines, "job_postings")), keep=_PLACE)
    if spark.catalog.tableExists(f"`{database}`.`{table}`"):
        rows = rows.unionByName(spark.table(f"`{database}`.`{table}`"), allowMissingColumns=True)
    latest = Window.partitionBy("job_id").orderBy(*[F.col(c).desc_nulls_last() for c in _PLACE])
    newest = rows.where("job_id is not null").withColumn("_n", F.row_number().over(latest)).where("_n = 1").drop("_n", *_PLACE)
    version = NewVersions(spark, database)
    version.write(newest, table)
    version.publish()
    return version.written[table]


def merge_each_file(lines: DataFrame, database: str = DEFAULT_DATABASE, table: str = CURRENT) -> DataFrame:
    """Start with no rows, merge the posting exports in order of their names, and return the table.

    Each merge takes as many files as all merges before it, so however many files there are, stored
    rows are written again a few times only.
    Versions that a later merge has replaced are removed, but for the last one, which may still be read.
    """
    spark = lines.sparkSession
    ensure_database(spark, database)
    create_empty_table(spark, database, table, schemas.JOB_POSTINGS)
    merged: list[str] = []
    names = [name for name, in lines_of_kind(lines, "job_postings").select("file_name").distinct().orderBy("file_name").toLocalIterator()]
    done = 0
    while done < len(names):
        some = names[done:max(2 * done, 1)]
        merged.append(merge_postings(lines.where(F.col("file_name").between(some[0], some[-1])), database, table))
        done += len(some)
        while len(merged) > 2:
            remove_folder(spark, merged.pop(0))
    return spark.table(f"`{database}`.`{table}`")
