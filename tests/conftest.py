import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="obralens-test-")
    session = (SparkSession.builder.master("local[*]")
               .appName("obralens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "10g")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.ui.retainedExecutions", "20")
               .config("spark.ui.retainedJobs", "50")
               .config("spark.ui.retainedStages", "50")
               .config("spark.ui.retainedTasks", "2000")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", scratch)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch(spark):
    from obralens.sources.layers import new_run_dir
    return new_run_dir(spark, "test")
