"""Raw export files held as lines: ``(file_name, line_no, line)``.

A file's text is its lines in ``line_no`` order, each followed by a line
feed; the folder before the first ``/`` of ``file_name`` is its kind
(``job_postings``, ``benefits``, ``companies``, ...). Every loader starts
from such a line table, so files of any size spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def kind_of(col="file_name"):
    """The text before the first ``/``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, "/", 1)


def lines_of_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Lines of files whose kind is ``kind``; the prefix test is pushed down to the Parquet scan."""
    return lines.where(F.col("file_name").startswith(f"{kind}/")).select("file_name", "line_no", "line")


def file_inventory(csv_lines: DataFrame, json_lines: DataFrame) -> DataFrame:
    """One row per export file: kind, format, line count and UTF-8 byte size (line feeds included)."""
    def per_file(lines: DataFrame, fmt: str) -> DataFrame:
        return (lines.groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("line_count"),
                     F.sum(F.octet_length("line") + F.lit(1)).cast("long").alias("byte_count"))
                .select("file_name", kind_of("file_name").alias("kind"), F.lit(fmt).alias("format"),
                        "line_count", "byte_count"))
    return per_file(csv_lines, "csv").unionByName(per_file(json_lines, "json"))


EXPORT_FILE_INVENTORY_SQL = """
SELECT file_name, split_part(file_name, '/', 1) AS kind, fmt AS format, COUNT(*) AS line_count,
       CAST(SUM(octet_length(encode(line)) + 1) AS BIGINT) AS byte_count
FROM (SELECT file_name, line, 'csv' AS fmt FROM csv_exports
      UNION ALL SELECT file_name, line, 'json' AS fmt FROM json_exports) f
GROUP BY file_name, fmt
"""
