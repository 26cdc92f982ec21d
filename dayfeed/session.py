"""Session-level helpers: the shared work folder and legacy charset decoding.

Two things need the session rather than a DataFrame:

* A shared folder for job state (streaming checkpoints, staging of single-file
  exports, run ledgers).  On a cluster that is the folder named by
  ``spark.checkpoint.dir``; it must be reachable from every executor, so a
  machine-local temporary folder is only used when the setting is absent, as in
  local tests.
* Decoding in charsets such as Shift-JIS.  Spark's ``decode`` accepts them only
  when ``spark.sql.legacy.javaCharsets`` is on, and replaces malformed bytes
  with U+FFFD only when ``spark.sql.legacy.codingErrorAction`` is on.  Both
  settings are captured when the expression is analysed, so they are switched
  on just for the analysis and restored afterwards.
"""

from __future__ import annotations

import contextlib
import os
import re
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

_CONF_LOCK = threading.RLock()


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for job state, as a URI or local path.

    Uses ``spark.checkpoint.dir`` from the session.  Only when it is unset (a
    local session) a fresh local folder is created and registered as the
    checkpoint folder, so later calls agree on it.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="dayfeed-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused sub-folder of :func:`work_dir` for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Set SQL settings for the duration of a block, then restore them."""
    with _CONF_LOCK:
        previous = {}
        for key, value in settings.items():
            previous[key] = spark.conf.get(key, None)
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def listing_many(spark: SparkSession):
    """Context in which a reader given many files by name looks them up in few tasks.

    By default each file of such a list has a task of its own.
    """
    tasks = spark.sparkContext.defaultParallelism * 2
    return session_conf(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(tasks)})


def legacy_charsets(spark: SparkSession, lenient: bool = True):
    """Context in which ``decode``/``encode`` accept every JVM charset.

    With ``lenient`` malformed input decodes to U+FFFD; otherwise it raises
    ``MALFORMED_CHARACTER_CODING`` when the row is evaluated.
    """
    return session_conf(
        spark,
        {
            "spark.sql.legacy.javaCharsets": "true",
            "spark.sql.legacy.codingErrorAction": "true" if lenient else "false",
        },
    )


def local_path(uri: str) -> str | None:
    """The local file-system path of a ``file:`` URI or plain path, else None."""
    if uri.startswith("file:"):
        rest = uri[len("file:"):]
        while rest.startswith("//"):
            rest = rest[1:]
        return rest
    if "://" in uri:
        return None
    return os.path.abspath(uri)
