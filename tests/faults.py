"""Helpers for collecting job metrics and injecting faults such as crashes and shuffle data loss."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from threading import Event

import pytest
from pyspark.sql import SparkSession

from waybill.sources.files import Folder


@contextmanager
def stopped_before_publishing(
    table_name: str, after_versions: int = 0
) -> Iterator[None]:
    """Inject and expect a failure after a table version's files are written but before it is published."""
    create_text = Folder.create_text
    published = []

    def create_or_fail(folder: Folder, name: str, text: str) -> None:
        if name.startswith(f"{table_name}/"):
            if len(published) == after_versions:
                raise RuntimeError("stopped by the test")
            published.append(name)
        create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "create_text", create_or_fail)
        yield


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Unregister all shuffle output whenever a job starts in the block, forcing upstream stages to be recomputed."""
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    executor_id = spark.conf.get("spark.executor.id")
    stop_event = Event()

    def unregister_shuffle_output() -> None:
        seen_job_ids: set[int] = set()
        while not stop_event.wait(0.002):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids |= new_job_ids
                map_output_tracker.removeOutputsOnExecutor(executor_id)

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(unregister_shuffle_output)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


@dataclass
class SparkMetrics:
    """Spark metrics collected for a block of code."""

    rows_read: int = 0


@contextmanager
def counting_work(spark: SparkSession) -> Iterator[SparkMetrics]:
    """Count the rows read from files by the block's stages. The count is only available after the block exits."""
    context, metrics = spark._jsc.sc(), SparkMetrics()
    first_stage_id = context.dagScheduler().nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            metrics.rows_read += (
                context.statusStore().lastStageAttempt(stage_id).inputRecords()
            )


def count_table_versions(warehouse_dir: str) -> dict[str, int]:
    """Return the number of versions of each table in the warehouse."""
    return {
        path.parent.name: len(list(path.glob("*.json")))
        for path in Path(warehouse_dir).glob("*/_versions")
    }
