import os

import pytest
from pyspark.sql import SparkSession

from cartage.session import settings
from cartage.sources import selection
from cartage.testing import LocalS3Store
from tests.support import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with one task retry and a large UTC offset to expose time zone bugs."""
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return LocalS3Store(spark, str(tmp_path / "store"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so small tables get the same plans as large ones."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def tiny_splits(spark):
    """Shrink input partitions so small files are split across tasks like large ones."""
    overrides = {
        "spark.sql.files.maxPartitionBytes": "64",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def tiny_memory(monkeypatch):
    """Simulate huge texts by forcing range reads, in 8-byte blocks, for texts over 64 bytes."""
    monkeypatch.setattr(selection, "WHOLE_TEXT_BYTES", 64)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.make_all_tables()
    )


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
