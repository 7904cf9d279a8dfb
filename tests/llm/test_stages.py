import runpy

import pytest

from starmart.llm.stages import run_stages
from tests.llm.corpora import create_documents_df, generate_text


def make_filter_stage(condition: str):
    return lambda spark, docs_df, folder: docs_df.where(condition)


STAGES = [
    ("even", make_filter_stage("doc_id % 2 = 0")),
    ("small", make_filter_stage("doc_id < 5")),
    ("none", make_filter_stage("false")),
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    create_documents_df(
        spark, [(seed, generate_text(seed, 30)) for seed in range(10)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def run_and_summarize_stages(*args) -> list[tuple[int, bool]]:
    return [(result.rows, result.reused) for result in run_stages(*args)]


def test_resumes_after_last_completed_stage_when_write_fails(spark, folder, location):
    failing_stage = (
        "small",
        make_filter_stage("assert_true(doc_id < 8, 'stopped midway') is null"),
    )
    with pytest.raises(Exception, match="stopped midway"):
        run_stages(spark, [STAGES[0], failing_stage], folder, location)
    assert run_and_summarize_stages(spark, STAGES, folder, location) == [
        (5, True),
        (3, False),
        (0, False),
    ]
    assert run_and_summarize_stages(spark, STAGES, folder, location) == [
        (5, True),
        (3, True),
        (0, True),
    ]


def test_reruns_stage_when_input_changes(spark, folder, location):
    initial_results = run_stages(spark, STAGES[:2], folder, location)
    odd_stage = ("odd", make_filter_stage("doc_id % 2 = 1"))
    assert run_and_summarize_stages(
        spark, [odd_stage, STAGES[1]], folder, location
    ) == [(5, False), (2, False)]
    create_documents_df(spark, [(-2, "one more")]).write.mode("append").parquet(
        f"{folder}/documents.parquet"
    )
    assert run_and_summarize_stages(spark, STAGES[:2], folder, location) == [
        (6, False),
        (4, False),
    ]
    assert spark.read.parquet(initial_results[-1].path).count() == 3


def test_cli_runs_single_operator(spark, folder, location, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        [
            "starmart.llm",
            "document_fingerprints",
            "--folder",
            folder,
            "--output",
            location,
        ],
    )
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("starmart.llm", run_name="__main__")
    assert (
        spark.read.parquet(location).where("size(fingerprint.hashes) > 0").count() == 10
    )
