"""Tests for saving pipeline steps concurrently from multiple threads."""

import threading
from concurrent.futures import ThreadPoolExecutor

from barloom.llm import tables

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_concurrent_steps_enable_shuffle_cleanup_and_restore_config(spark, monkeypatch):
    first_started = threading.Event()
    release_first = threading.Event()

    def fake_materialize(_df, name: str) -> str | None:
        if name == "first":
            first_started.set()
            release_first.wait(30)
        else:
            release_first.set()
            first_future.result(30)
        return spark.conf.get(SHUFFLE_CLEANUP_KEY, None)

    monkeypatch.setattr(tables, "materialize", fake_materialize)
    original_value = spark.conf.get(SHUFFLE_CLEANUP_KEY, None)
    df = spark.range(1)
    with ThreadPoolExecutor(1) as pool:
        first_future = pool.submit(tables.save_step, df, "first")
        first_started.wait(30)
        assert tables.save_step(df, "second") == first_future.result() == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) == original_value
