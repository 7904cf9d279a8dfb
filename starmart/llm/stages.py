"""Checkpointed pipeline stages, so that an interrupted run resumes after its last completed stage.

Each stage writes plain Parquet to a uniquely named folder, then a small commit marker that points to it. The marker is
keyed by the stage's input, so new documents or a rerun stage invalidate all downstream stages. Output without a
marker is never read, and nothing is overwritten or deleted.
"""

from collections.abc import Callable, Sequence
from hashlib import sha256
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.jobs import read_table
from starmart.sources.folders import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """A stage's output path and row count, and whether the output was reused from an earlier run."""

    name: str
    path: str
    rows: int
    reused: bool


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    folder: str,
    output_root: str,
) -> list[StageResult]:
    """Run named stages in order on the folder's `documents` table, writing each result under `output_root`.

    Stages are identified by name, so rename a stage when its configuration changes. Empty results are checkpointed
    like any other. Use a single writer per `output_root`.
    """
    source = Folder(spark, folder)
    target = Folder(spark, output_root)
    docs = read_table(spark, folder)
    dataset_id = f"{source.location} {source.stamp('documents.parquet')}"
    results = []
    for name, stage in stages:
        marker_path = f"_receipts/{name}-{sha256(dataset_id.encode()).hexdigest()}.json"
        if not (reused := bool(target.paths(marker_path))):
            output_dir = f"{name}-{uuid4().hex}"
            stage(spark, docs, folder).write.parquet(f"{target.location}/{output_dir}")
            target.create_json(marker_path, {"read": dataset_id, "wrote": output_dir})
        dataset_id = target.read_json(marker_path)["wrote"]
        path = f"{target.location}/{dataset_id}"
        docs = spark.read.parquet(path)
        results.append(StageResult(name, path, docs.count(), reused))
    return results
