import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from sabana.session import configure


@pytest.fixture(scope="session")
def spark():
    tmp = tempfile.mkdtemp(prefix="run-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("sabana-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", f"{tmp}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{tmp}/warehouse")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    configure(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the small odd copy)."""
    return os.environ["TEST_DATA_DIR"]
