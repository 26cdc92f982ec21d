"""Approximate statistics of ingested feeds: distinct counts and quantiles.

Both are mergeable sketches (HyperLogLog++ and Greenwald-Khanna summaries):
each task builds a partial sketch of its rows, only the sketches are
shuffled, so a business date or column holding a large share of rows costs no
more than its rows' scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayfeed.functions.cleanse import q

#: Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
#: Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(rows: DataFrame, key: str, by: str = "action_date", rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL ``key`` values per ``by`` value."""
    return rows.groupBy(q(by).alias(by)).agg(F.approx_count_distinct(q(key), rsd).cast("bigint").alias("approx_ids"))


def approx_quantiles(
    frames: dict[str, DataFrame],
    columns: dict[str, list[str]],
    probabilities: tuple[float, ...] = (0.5, 0.95),
    names: tuple[str, ...] = ("p50", "p95"),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Quantiles of every listed decimal column of every named table, pooled over all rows.

    ``frames`` maps a table name to its rows and ``columns`` to its decimal
    columns.  The result has one row per table and column:
    ``feed_code, column_name`` and one column per probability.
    """
    stacked = None
    for name, df in frames.items():
        cols = columns[name]
        if not cols:
            continue
        found = [F.percentile_approx(q(c).cast("decimal(15,2)"), list(probabilities), accuracy) for c in cols]
        named = [F.struct(F.lit(c).alias("column_name"), x.alias("q")) for c, x in zip(cols, found, strict=True)]
        part = df.agg(F.array(*named).alias("columns")).select(F.lit(name).alias("feed_code"), F.inline("columns"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.where("q is not null").select("feed_code", "column_name", *[F.col("q")[i].cast("decimal(15,2)").alias(n) for i, n in enumerate(names)])
