import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tempest-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tempest-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    path = root[len("file:"):] if root.startswith("file:") else root
    os.makedirs(path, exist_ok=True)
    return tempfile.mkdtemp(prefix="tempest-tests-", dir=path)


def data_dir(name: str) -> str:
    return f"{DATA_ROOT}/{name}"


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows table folder")
    return path
