"""hirelake: job-market analytics on Spark.

Loads messy CSV and JSON exports of job postings, companies, skills, benefits
and headcount snapshots into typed tables, sets malformed input aside for
inspection, and computes the job-market dashboard figures (most-posted and
best-paid titles, salary distributions, leading employers, postings by
industry, company size and work type) as lazy Spark DataFrames.

Sub-packages:

* ``functions`` - column expressions (name normalisation, loose numbers, ...).
* ``sources``   - table I/O and the export-file loaders (CSV and JSON).
* ``operators`` - reusable DataFrame operators (pairs, top-k, paging, ...).
* ``plans``     - the analytics, the table rebuild and the named jobs.
* ``streaming`` - Structured Streaming ingest and running counts.
"""

__version__ = "0.1.0"
