"""Jobs: one feed-day, many feed-days, whole feeds, exports, configured jobs and reports.

``ingest``      plan and write one feed-day
``batch``       daily runs, backfills, resumed and targeted reruns
``recovery``    days rejected for differing headers, read file by file
``totals``      fixed-width files whose trailer states their totals
``feeds``       feed configuration from tables; every date of a feed
``export``      quoted CSV copies for checking by eye
``pipeline``    configured jobs: sources, a transform or SQL, sinks
``reports``     reports over a folder of control tables
``snapshot``    jobs over a curated snapshot table
``history``     versions of each member's record over time
``catalog``     curated feeds as catalog tables
"""
