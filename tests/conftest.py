import os
from functools import partial
from pathlib import Path

import pytest

from tallyhouse.operators.skew import ROWS_PER_SPLIT_CONF
from tallyhouse.session import SHARED_DIR_CONFIG_KEY, build_session, run_concurrently
from tallyhouse.sources import schemas
from tests.awkward import write_edge_case_tables
from tests.support import assert_matches_sql, append_input_rows

TEST_CHUNK_ROWS = "25"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A UTC+05:45 offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_DIR_CONFIG_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def small_pieces(spark):
    """Lower the skew threshold to a few dozen rows, so that small tables exercise the skew-handling code paths."""
    spark.conf.set(ROWS_PER_SPLIT_CONF, TEST_CHUNK_ROWS)
    yield
    spark.conf.unset(ROWS_PER_SPLIT_CONF)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in schemas.SCHEMAS_BY_TABLE:
        append_input_rows(data_dir, table, [])
    return str(data_dir)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize over the sample, edge-case and empty datasets. Skewed keys in the edge-case dataset are split."""
    if request.param == "awkward":
        request.getfixturevalue("small_pieces")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def compare_on_every_input(spark, sample_dir, awkward_dir, empty_dir):
    """Compare a job with its reference SQL on all three `data_dir` datasets, concurrently to save time."""
    skew_session = spark.newSession()
    skew_session.conf.set(ROWS_PER_SPLIT_CONF, TEST_CHUNK_ROWS)
    cases = [
        (spark, sample_dir),
        (skew_session, awkward_dir),
        (spark.newSession(), empty_dir),
    ]

    def assert_job_matches_sql(session, data_dir, job, query):
        try:
            assert_matches_sql(job(session, data_dir), query, data_dir)
        except Exception as exc:
            exc.add_note(f"on the tables in {data_dir}")
            raise

    return lambda job, query: run_concurrently(
        spark, *(partial(assert_job_matches_sql, *case, job, query) for case in cases)
    )
