"""Structured Streaming jobs: continuous ingest of export files and running dashboard counts."""

from hirelake.streaming.counts import start_industry_counts, start_work_type_counts
from hirelake.streaming.ingest import (
    read_appended, read_headcount_state, read_latest_version, start_headcount_latest, start_json_ingest,
    start_postings_ingest,
)

__all__ = [
    "start_postings_ingest", "start_json_ingest", "start_headcount_latest", "start_work_type_counts",
    "start_industry_counts", "read_appended", "read_headcount_state", "read_latest_version",
]
