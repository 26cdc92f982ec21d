"""dayfeed: daily file feeds into clean, typed tables, on Spark.

Raw feeds arrive as dated folders of delimited (CSV, TSV, comma-separated
``.txt``) or fixed-width files, possibly gzip-compressed and in legacy charsets
such as Shift-JIS.  dayfeed reads one business day (or many), matches columns
by header, trims values, drops a trailing dot, types decimals and dates, and
writes compressed Parquet per feed-day; it exports curated tables as quoted CSV
for checking by eye, and offers the checks and reports a landing zone needs.

Subpackages:

``sources``    readers: delimited, fixed-width, dated, Parquet, catalog, JDBC
``functions``  column expressions: cleansing, typing, charsets, byte cutting
``operators``  table-level operators, data-quality checks and run reports
``sinks``      Parquet folders, CSV folders, single named CSV files
``plans``      feed-day ingestion, daily runs, backfills, export, configured jobs
``streaming``  continuous ingestion of files as they land
"""

__version__ = "0.1.0"
