"""Fault injection helpers that simulate job failures at critical points."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from starmart.sources.store import TableStore


class SimulatedCrash(RuntimeError):
    """Raised to simulate the job being killed."""


class CrashingStore(TableStore):
    """Table store that crashes after writing only the first row of the given table."""

    def __init__(self, spark, location, table):
        super().__init__(spark, location)
        self._table = table

    def write(self, spec, df, split_by=None):
        if spec.name != self._table:
            return super().write(spec, df, split_by)
        super().write(spec, df.limit(1), split_by)
        raise SimulatedCrash(f"stopped in {spec.name}")


@contextmanager
def stopped_at_publish(moment: str) -> Iterator[None]:
    """Inject a crash just 'before' or 'after' the first publish and assert that the enclosed job fails with it."""
    original_publish = TableStore.publish

    def crash_on_publish(store, tables, **metadata):
        if moment == "after":
            original_publish(store, tables, **metadata)
        raise SimulatedCrash("stopped at publish")

    with patch.object(TableStore, "publish", crash_on_publish), pytest.raises(
        Exception, match="stopped at publish"
    ):
        yield


@contextmanager
def losing_shuffles(spark: SparkSession, jobs_apart: int = 7) -> Iterator[None]:
    """Simulate executor loss by periodically unregistering all shuffle output while the block runs.

    Losses are at least `jobs_apart` jobs apart, and each waits for the previously affected jobs to finish,
    because Spark aborts a stage that fails repeatedly.
    """
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    done = Event()

    def inject_shuffle_losses() -> int:
        loss_count, affected_jobs = 0, set()
        while not done.wait(0.01):
            active_jobs = set(status_tracker.getActiveJobsIds())
            if (
                active_jobs
                and active_jobs.isdisjoint(affected_jobs)
                and max(active_jobs) >= max(affected_jobs, default=0) + jobs_apart
            ):
                map_output_tracker.removeOutputsOnExecutor("driver")
                loss_count = loss_count + 1
                affected_jobs = active_jobs
        return loss_count

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_losses)
        try:
            yield
        finally:
            done.set()
    assert future.result() > 0
