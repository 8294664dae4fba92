"""Jobs: each reads the exported tables under a folder and returns one result DataFrame.

A job function takes ``(spark, tables_dir)``; ``tables_dir`` holds one Parquet table per
export (``registrations_wide``, ``growth_quarterly``, ``growth_monthly``,
``filter_views``). Jobs over the filtered panel also take an optional ``selection``
(default: the 15 largest makers, no negative rows). Where a result can be stated in SQL, the job's module carries that
SQL as a constant, written for DuckDB over the same tables registered as views.
"""
