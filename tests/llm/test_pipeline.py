from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, main, run
from starmart.llm.jobs import read_table
from starmart.llm.tokens import read_tokenizer
from starmart.sources.folders import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpora import create_documents_df, generate_text
from tests.stopping import losing_shuffles


def test_stages_apply_in_order_and_tolerate_shuffle_loss(spark, tmp_path):
    passage = generate_text(100, 60)
    long_text = generate_text(101, 4000)
    # Synthetic defects: a too-short document, symbol noise, exact and near duplicates, and a repeated passage.
    bad_rows = [
        (40, "too short"),
        (41, generate_text(41, 90).replace(" ", "### ")),
        (42, long_text),
        (43, long_text),
    ]
    bad_rows += [
        (44, f"{long_text} end"),
        (45, f"{generate_text(45, 70)} {passage}"),
        (46, f"{passage} {generate_text(46, 70)}"),
    ]
    rows = [
        (seed, generate_text(seed, 100), "en", "books") for seed in range(40)
    ] + bad_rows
    create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) as n_chars"
    ).write.parquet(f"{tmp_path}/documents.parquet")

    results = [read_table(spark, str(tmp_path))]
    for _, stage in STAGES[:-1]:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == results[0].dtypes for result in results)
    _, filtered, deduped, span_deduped, mixed = (result.collect() for result in results)
    assert sorted(row.doc_id for row in filtered) == [*range(40), *range(42, 47)]
    assert sorted(row.doc_id for row in deduped) == [*range(40), 42, 45, 46]
    shortened = [
        (row.doc_id, row.text, row.n_chars) for row in set(span_deduped) - set(deduped)
    ]
    assert shortened == [(46, generate_text(46, 70), len(generate_text(46, 70)))]
    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) <= set(span_deduped) and all(
        copy_counts[seed] == 2 for seed in range(40)
    )

    with losing_shuffles(spark):
        packed = run(spark, str(tmp_path))
    assert (
        Counter(row.doc_id for row in packed.where("piece = 0").collect())
        == copy_counts
    )
    assert_same_rows(packed, STAGES[-1][1](spark, results[-1], str(tmp_path)).collect())


def test_cli_writes_sequences_that_decode_to_mixed_docs_and_reuses_them_on_rerun(
    spark, tmp_path, capsys
):
    create_documents_df(
        spark, [(seed, generate_text(seed % 10, 100)) for seed in range(12)]
    ).write.parquet(f"{tmp_path}/documents.parquet")

    def run_cli() -> list[list[str]]:
        main(["--folder", str(tmp_path), "--location", f"{tmp_path}/prepared"])
        return [line.split("\t") for line in capsys.readouterr().out.splitlines()]

    first_report = run_cli()
    tokenizer = Tokenizer.from_str(read_tokenizer())
    assert [row_count for _, _, row_count, _ in first_report[:3]] == ["12", "10", "10"]
    mixed, sequences = (
        spark.read.parquet(path).collect() for *_, path in first_report[-2:]
    )
    pieces = [
        ids
        for row in sequences
        for ids in np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
    ]
    assert sorted(tokenizer.decode(ids[:-1].tolist()) for ids in pieces) == sorted(
        row.text for row in mixed
    )
    assert run_cli() == [
        [name, "reused", row_count, path] for name, _, row_count, path in first_report
    ]


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, odd_docs, no_docs, name, stage
):
    result = stage(spark, odd_docs, "")
    assert result.collect() and (
        name == STAGES[-1][0] or result.dtypes == odd_docs.dtypes
    )
    assert stage(spark, no_docs, "").collect() == []
