from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from sluicegate.operators.ordered import SPLIT_HOT_KEYS_CONF
from tests import awkward
from tests.support import sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with task retries and an unusual time zone that must not affect results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "2g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_conf(settings):
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)

    return override_conf


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, configured):
    """Yield the sample data directory, or the edge-case one with every key treated as a hot key."""
    if request.param == "sample":
        yield sample_dir()
    else:
        with configured({SPLIT_HOT_KEYS_CONF: "always"}):
            yield request.getfixturevalue("awkward_dir")
