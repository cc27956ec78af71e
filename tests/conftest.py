import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def data_root() -> str:
    # Folder holding sf0.001, sf0.01, sf0.1 and odd.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (SparkSession.builder.master("local[4]")
               .appName("volumecast-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Jobs keep their stored tables in a folder of this test run only.
    session.conf.set("spark.volumecast.workspace", work + "/workspace")
    if not session.sparkContext.getCheckpointDir():
        ckpt = session.sparkContext.getConf().get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(ckpt or work + "/checkpoints")
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
