"""Test that streaming results match batch results regardless of file boundaries, late data or duplicate rows."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from filmlake.cli import discover_jobs
from filmlake.operators.parallel import run_concurrently
from filmlake.sources.scratch import materialize
from filmlake.sources.store import Store
from filmlake.sources.tables import SourceTables
from filmlake.streaming import queries
from filmlake.streaming.runner import start_stream
from filmlake.streaming.sessions import extend_sessions, filter_adjacent_sessions
from tests.support import add_file, get_executed_plan, make_df, write_tables

STREAMING_JOBS = [name for name in discover_jobs() if name.startswith("stream_")]


def call(call_id, func, minute=0, **fields):
    call_time = datetime(2025, 3, 9, 1 + minute // 60, minute % 60)
    return {
        "call_id": call_id,
        "call_time": call_time,
        "func": func,
        "user_id": 1,
        **fields,
    }


def test_scratch_tables_are_cleaned_up_between_micro_batches(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})
    for call_id in range(20):
        add_file(data_dir, "user_calls", [call(call_id, "rate")])
    written_paths, existing_file_counts = [], []

    def process_batch(_, batch):
        (files,) = run_concurrently(
            batch.sparkSession, lambda: materialize(batch).inputFiles()
        )
        written_paths.append(Path(urlparse(files[0]).path))
        existing_file_counts.append(sum(path.exists() for path in written_paths))

    start_stream(
        SourceTables(spark, data_dir).stream("user_calls", 1),
        Store(spark),
        "calls",
        process_batch,
    ).awaitTermination()
    assert existing_file_counts == [1] * 21


def test_reads_only_sessions_adjacent_to_batch(spark):
    store = Store(spark)
    calls = make_df(spark, [call(1, "rate", 0), call(2, "rate", 300)], "user_calls")
    with store.transaction() as tx:
        extend_sessions(tx, calls)
    adjacent_sessions = filter_adjacent_sessions(
        calls.filter("call_id = 2"), store.read("user_sessions")
    )
    assert (
        "GreaterThanOrEqual(session_end" in get_executed_plan(adjacent_sessions)
        and adjacent_sessions.count() == 1
    )


def test_empty_source_directory_returns_empty_table(spark, tmp_path):
    (tmp_path / "requests.parquet").mkdir()
    counts = queries.stream_request_status(spark, str(tmp_path))
    assert (counts.columns, counts.count()) == (
        ["hour_start", "status", "request_count"],
        0,
    )
