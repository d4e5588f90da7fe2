import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from deedbook.limits import Limit

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the sample dataset path: about 20,000 generated sales with their updates, files and area lists."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def set_limit(spark):
    """Override a size limit for one test, so a small input exercises the plan used for large datasets."""
    overridden_settings = []

    def override_limit(limit: Limit, value: int) -> None:
        overridden_settings.append(limit.setting)
        spark.conf.set(limit.setting, value)

    yield override_limit
    for setting in overridden_settings:
        spark.conf.unset(setting)
