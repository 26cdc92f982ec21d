"""Table-level operators, data-quality checks, run-log reports and sketches.

``tables``   views, caching, emptiness and previews
``quality``  layouts, headers, parse failures, row reconciliation, duplicates, bad bytes
``inputs``   presence and emptiness of dated inputs per feed-day
``runs``     delivery calendars, missing inputs, pending reruns, latest runs
``changes``  rows lost or gained, unusual volumes, totals around periods
``sketches`` approximate distinct counts and quantiles
"""
