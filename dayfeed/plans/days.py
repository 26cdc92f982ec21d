"""Write a table as one folder per business day, replacing the folders of an earlier run.

Days without a folder are written by one job, partitioned by day into a private
staging folder, and then moved to their places.  A day whose folder exists is
replaced by an overwrite job of its own, so nothing else is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayfeed.functions.cleanse import q
from dayfeed.sources.files import exists, list_folders, mark_complete, move_new, remove_own

#: Folders of a partition; names that start with an underscore would be hidden.
_DAY_PART = "dayfolder"

#: Writes a table to a folder, split by a column if one is given.
Writer = Callable[[DataFrame, str, str | None], None]


def replace_days(
    rows: DataFrame, day: str, folders: dict[str, str], write: Writer, empty_too: bool = True, max_workers: int = 8
) -> list[str]:
    """Write the rows of each day in ``folders`` to its folder, without the column ``day``; return the days written.

    ``rows`` is read once for all new folders and once for each that exists: pass
    a table that is cheap to read by day.  A new day without rows gets an
    empty table, or no folder unless ``empty_too``.
    """
    spark = rows.sparkSession
    existing = [d for d, folder in folders.items() if exists(spark, folder)]
    fresh = [d for d in folders if d not in existing]

    def write_one(d: str) -> None:
        write(rows.where(q(day) == d).drop(day), folders[d], None)
        mark_complete(spark, folders[d])

    if fresh:
        root = folders[fresh[0]].rstrip("/").rsplit("/", 1)[0]
        staging = f"{root}/_staging-{uuid.uuid4().hex}"
        try:
            write(rows.where(q(day).isin(fresh)).withColumnRenamed(day, _DAY_PART), staging, _DAY_PART)
            filled = {x.split("=", 1)[1] for x in list_folders(spark, staging)}
            for d in filled:
                move_new(spark, f"{staging}/{_DAY_PART}={d}", folders[d])
                mark_complete(spark, folders[d])
        finally:
            remove_own(spark, staging)
        existing += [d for d in fresh if empty_too and d not in filled]
        fresh = sorted(filled)
    with ThreadPoolExecutor(max_workers=max(1, max_workers)) as pool:
        list(pool.map(write_one, existing))
    return sorted([*fresh, *existing])
