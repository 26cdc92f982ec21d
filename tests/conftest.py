import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from pyspark import cloudpickle
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Python workers of a local session do not share the test's import path.
    import dayfeed.sources.delimited
    import dayfeed.session

    for module in (dayfeed.sources.delimited, dayfeed.session):
        cloudpickle.register_pickle_by_value(module)
    yield session


@pytest.fixture
def tmp(tmp_path):
    return str(tmp_path)
