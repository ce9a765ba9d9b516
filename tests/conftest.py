import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from dockflow.session import SESSION_CONF, configure


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("dockflow-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Tests own their checkpoint folder; a cluster names a shared one.
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="dockflow-test-"))
    )
    for k, v in SESSION_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session
