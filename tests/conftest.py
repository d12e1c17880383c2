import os
from contextlib import chdir

import pytest

from emberlens.learning.boosting import BLOCK_ROWS_SETTING
from emberlens.operators.joins import ROWS_PER_TASK_SETTING
from emberlens.schema import TABLES
from emberlens.session import build_session
from emberlens.workspace import SMALL_TABLE_SETTING
from tests import made_up

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Start in a temp directory so that, as on a cluster, Python workers cannot import the package from the cwd.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """A session that treats every table as large, so that small inputs exercise the large-scale code paths."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_SETTING, "0")
    session.conf.set(ROWS_PER_TASK_SETTING, "5")
    session.conf.set(BLOCK_ROWS_SETTING, "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A data directory in which every table is empty except the saved views and the stored model."""
    tables = {name: [] for name in (*TABLES, "lineitem")}
    tables |= {
        "explore_views": made_up.make_edge_case_views(),
        "model_terms": made_up.make_edge_case_terms(),
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), **tables)
