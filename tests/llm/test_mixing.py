import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.errors import InvalidRequest
from starmart.llm import frames
from starmart.llm.jobs import source_mix
from starmart.llm.mixing import mix_sources, compute_source_rates, with_closest_seeds
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCS, read_texts
from tests.llm.stated import assert_matches_reference


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    rows = [("B", 10), ("a", 100), ("é", 1000), (None, 890), ("ü", None)]
    sizes = spark.createDataFrame(rows, "source string, n int")
    rates = compute_source_rates(sizes, (5, 2, 1), share=1.5, size=col("n")).select(
        "source", "weight", "target", "rate"
    )
    expected = [
        ("B", 5.0, 20.0, 2.0),
        ("a", 2.0, 200.0, 2.0),
        ("é", 1.0, 1000.0, 1.0),
        ("ü", 5.0, 0.0, 0.0),
    ]
    assert_same_rows(rates, [*expected, (None, 2.0, 1780.0, 2.0)])


def test_targets_are_clamped_when_share_exceeds_all_caps(spark):
    sizes = spark.createDataFrame(
        [("a", 10), ("b", 30), ("c", 5)], "source string, n int"
    )
    rates = compute_source_rates(sizes, {"a": 1, "b": 1}, share=9, size=col("n"))
    assert_same_rows(
        rates.select("source", "target"), [("a", 20.0), ("b", 60.0), ("c", 0.0)]
    )


def test_sampling_meets_targets_regardless_of_join_strategy(spark, monkeypatch):
    docs = spark.range(60_000).selectExpr(
        "id as doc_id", "array('a', 'b', null)[id % 3] as source", "id % 50 as n"
    )
    rates = compute_source_rates(docs, {"a": 6, "b": 1, None: 3}, size=col("n"))
    mixed = mix_sources(docs, rates)
    for row in mixed.groupBy("source").agg(F.sum("n").alias("taken")).collect():
        assert row.taken == pytest.approx(
            {"a": 0.6, "b": 0.1, None: 0.3}[row.source] * 1_470_000, rel=0.03
        )
    copy_counts = mixed.groupBy("source", "doc_id").count().drop("doc_id").distinct()
    assert_same_rows(copy_counts, [("a", 1), ("a", 2), ("b", 1), (None, 1)])
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    assert_same_rows(mix_sources(docs.repartition(5), rates), mixed.collect())
    assert not mix_sources(docs, rates, seed=1).exceptAll(mixed).isEmpty()


def test_selects_seed_with_smallest_error_per_source(spark):
    docs = spark.range(90).selectExpr(
        "id as doc_id", "array('a', 'b', null)[id % 3] as source", "id * id as n"
    )
    rates = compute_source_rates(docs, {"a": 5, "b": 2, None: 3}, size=col("n"))
    targets = dict(rates.select("source", "target").collect())

    def compute_errors(mixed) -> dict:
        return {
            source: abs(total - targets[source])
            for source, total in mixed.groupBy("source").sum("n").collect()
        }

    errors_by_seed = [
        compute_errors(mix_sources(docs, rates, seed)) for seed in range(4)
    ]
    seeded_rates = with_closest_seeds(
        docs.repartition(5), rates, range(4), size=col("n")
    )
    assert compute_errors(mix_sources(docs, seeded_rates)) == {
        source: min(errors[source] for errors in errors_by_seed) for source in targets
    }


def test_lowest_seed_breaks_ties(odd_docs):
    seeded_rates = with_closest_seeds(
        odd_docs, compute_source_rates(odd_docs, [1], share=2), [7, 3, 5]
    )
    assert_same_rows(
        seeded_rates.select("source", "seed"), [("books", 3), ("web", 3), (None, 3)]
    )


def test_sample_corpus_mix_matches_reference_targets(spark, medium):
    mix = source_mix(spark, medium)
    texts = read_texts(medium)
    assert_matches_reference(
        mix.select("source", "source_size", "target").distinct(),
        medium,
        "source_targets",
    )
    for row in mix.collect():
        rate = row.target / row.source_size
        assert row.size == len(
            re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        )
        assert row.taken in (rate // 1 * row.size, -(-rate // 1) * row.size)
    for _, target, sampled_size in (
        mix.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.05)


def test_two_epochs_duplicate_every_edge_case_row(odd_docs):
    mixed = mix_sources(odd_docs, compute_source_rates(odd_docs, [1], share=2))
    assert (
        mixed.dtypes == odd_docs.dtypes
        and mixed.exceptAll(odd_docs.union(odd_docs)).isEmpty()
    )
    assert Counter(row.doc_id for row in mixed.collect()) == Counter(
        row[0] for row in EDGE_CASE_DOCS * 2
    )


def test_empty_input_and_invalid_arguments(no_docs):
    assert mix_sources(no_docs, compute_source_rates(no_docs, [1])).count() == 0
    with pytest.raises(InvalidRequest):
        compute_source_rates(no_docs, {"a": -1})
    with pytest.raises(InvalidRequest):
        with_closest_seeds(no_docs, no_docs, seeds=[])
