from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from filmlake.session import build_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_local_session(
        settings={
            "spark.master": "local[*, 2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Fail any test whose join degenerates into a cross join.
            "spark.sql.crossJoin.enabled": "false",
            # A time zone with DST exposes implicit conversions of TIMESTAMP_NTZ values.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def wide_spark(spark):
    """Return a session that plans small tables like large ones: no partition coalescing or auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def pool(spark):
    with ThreadPoolExecutor(5) as executor:
        yield executor
        executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def started_cases():
    return {}


@pytest.fixture
def side_by_side(request, pool, started_cases):
    """Run ``case_fn(**params)`` concurrently for all selected cases of this test; return this case's result.

    On small tables, single-threaded query planning dominates the runtime, so this is several times faster.
    """

    def run(case_fn):
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in started_cases:
                started_cases[item.nodeid] = pool.submit(
                    case_fn, **item.callspec.params
                )
        return started_cases[request.node.nodeid].result()

    return run
