from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from starmart.llm.winnowing import (
    HASH_BASE,
    MIX_MULTIPLIER,
    find_shared_hashes,
    jaccard_similarity,
    window_minima,
    winnow_fingerprint,
)
from tests.llm.corpora import create_documents_df, generate_text


def find_rightmost_minima(hashes: list[int], window: int) -> list[int]:
    windows = (
        range(start, start + window) for start in range(len(hashes) - window + 1)
    )
    return [
        min(indices, key=lambda index: (hashes[index], -index)) for indices in windows
    ]


def reference_fingerprint(
    text: str | None, ngram_size: int, window: int
) -> tuple[list[int], list[int]]:
    """Compute the winnowing fingerprint with a per-character rolling hash and a brute-force scan of each window."""
    if not text:
        return [], []
    ngram_size = min(ngram_size, len(text))
    rolling_hash = 0
    hashes = []
    for index, character in enumerate(text):
        outgoing_term = (
            ord(text[index - ngram_size]) * HASH_BASE**ngram_size
            if index >= ngram_size
            else 0
        )
        rolling_hash = (
            rolling_hash * HASH_BASE + ord(character) - outgoing_term
        ) % 2**64
        if index >= ngram_size - 1:
            hashes.append(
                ((rolling_hash ^ rolling_hash >> 32) * MIX_MULTIPLIER + 2**63) % 2**64
                - 2**63
            )
    positions = sorted(set(find_rightmost_minima(hashes, min(window, len(hashes)))))
    return [hashes[position] for position in positions], positions


@pytest.mark.parametrize("window", [1, 2, 5, 13])
def test_selects_rightmost_minimum_on_ties(window):
    hashes = Random(window).choices(range(6), k=400)
    expected_positions = find_rightmost_minima(hashes, window)
    positions, first_windows = window_minima(np.array(hashes), window)
    assert positions.tolist() == sorted(set(expected_positions))
    assert first_windows.tolist() == [
        expected_positions.index(position) for position in positions
    ]


def test_edge_case_rows_match_brute_force(odd_docs):
    for text, actual in odd_docs.select(
        "text", winnow_fingerprint("text", 7, 4)
    ).collect():
        assert tuple(actual) == reference_fingerprint(text, 7, 4)


def test_detects_shared_passages_at_guarantee_threshold(spark):
    passages = [generate_text(seed, 30)[:64] for seed in range(100)]
    rows = [
        ("Ω" * seed + passage + "!" * 70, "?" * 90 + passage + "Ж" * seed)
        for seed, passage in enumerate(passages)
    ]
    pairs_df = spark.createDataFrame(rows, "one string, other string")
    fingerprints_df = pairs_df.withColumns(
        {"a": winnow_fingerprint("one"), "b": winnow_fingerprint("other")}
    )
    for left, right, matches in fingerprints_df.select(
        "one", "other", find_shared_hashes(col("a"), col("b"))
    ).collect():
        assert matches and all(
            left[left_pos : left_pos + 16] == right[right_pos : right_pos + 16]
            for left_pos, right_pos in matches
        )


def test_returns_first_positions_of_each_shared_hash(spark):
    text = generate_text(1, 60_000)
    passage = generate_text(2, 40)
    rows = [
        (f"{passage} {text} {passage}", f"{text[999:]} {passage} {passage}"),
        (None, text),
        ("a", "b"),
    ]
    fingerprints_df = (
        spark.createDataFrame(rows, "a string, b string")
        .select(winnow_fingerprint("a"), winnow_fingerprint("b"))
        .toDF("a", "b")
    )
    for left, right, matches in fingerprints_df.withColumn(
        "found", find_shared_hashes(col("a"), col("b"))
    ).collect():
        left_positions, right_positions = (
            dict(zip(side.hashes[::-1], side.positions[::-1], strict=True))
            for side in (left, right)
        )
        assert matches == sorted(
            (left_positions[value], right_positions[value])
            for value in left_positions.keys() & right_positions.keys()
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 2000)
    pairs = [
        (text, text),
        (text, text[:8000] + other_text[8000:]),
        (text, other_text),
        (None, ""),
        ("", "a"),
    ]
    fingerprints_df = (
        spark.createDataFrame(pairs, "a string, b string")
        .select(winnow_fingerprint("a"), winnow_fingerprint("b"))
        .toDF("a", "b")
    )
    identical_score, edited_score, *other_scores = (
        row[0]
        for row in fingerprints_df.select(
            jaccard_similarity(col("a"), col("b"))
        ).collect()
    )
    assert (
        identical_score == 1 and 0.45 < edited_score < 0.7 and other_scores == [0, 1, 0]
    )


def test_handles_empty_input(spark):
    assert (
        create_documents_df(spark, []).select(winnow_fingerprint("text")).collect()
        == []
    )
