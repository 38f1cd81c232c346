"""Analytics, data-quality reports, the table rebuild and the named jobs."""
