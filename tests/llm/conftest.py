import sys

import pytest


@pytest.fixture(scope="session", autouse=True)
def shipped_code():
    """Python workers of a local session do not share the test's import path."""
    from pyspark import cloudpickle

    import dayfeed.llm.queries as every_operator

    assert every_operator
    for name, module in list(sys.modules.items()):
        if name.startswith("dayfeed.llm"):
            cloudpickle.register_pickle_by_value(module)
