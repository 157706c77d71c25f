import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.rough_data import DirtyDataGenerator, write_datasets
from txrisk.operators.lookups import BROADCAST_BYTES_SETTING
from txrisk.operators.skew import MIN_SLICE_ROWS_SETTING
from txrisk.schema import TRANSACTION_KEYS
from txrisk.session import session_settings
from txrisk.sources.scratch import unique_name
from txrisk.sources.tables import open_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession with a large UTC offset, to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    return write_datasets(
        tmp_path_factory.mktemp("rough"), DirtyDataGenerator(seed=7).tables()
    )


@pytest.fixture(params=["data_dir", "rough_dir"])
def either_dir(request) -> str:
    """Parametrize a test over the gateway dataset and the generated dirty dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark, tmp_path):
    """A handle to a cleansed transactions table that has not been created yet."""
    name = f"db.{unique_name('transactions')}"
    return open_table(spark, name, TRANSACTION_KEYS, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths on small inputs: slicing, salting and no broadcast joins."""
    settings = {MIN_SLICE_ROWS_SETTING: "8", BROADCAST_BYTES_SETTING: "0"}
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Parametrize a test over the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
