import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from starmart.errors import InvalidRequest
from starmart.llm import substrings
from starmart.llm.jobs import repeated_passage_removal
from starmart.llm.substrings import remove_repeated_spans, find_repeated_spans
from starmart.llm.winnowing import rolling_hashes
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    create_documents_df,
    generate_text,
    read_texts,
)


def deduplicate_brute_force(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[list[str], int]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words, removed = re.findall(r"[^\x20\x09-\x0D]+", texts[doc_id] or ""), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results[doc_id] = [
            word for index, word in enumerate(words) if index not in removed
        ], len(removed)
    return results


def generate_overlapping_texts(seed: int) -> dict[int, str]:
    """Generate texts from a two-word vocabulary plus shared passages, giving the graph many branches and cycles."""
    rng, texts = Random(seed), {}
    shared_words = rng.choices("abcdefgh", k=150)
    for doc_id in rng.sample(range(1000), 60):
        start = rng.randrange(100)
        words = (
            rng.choices("ab", k=rng.randrange(40))
            + shared_words[start : start + rng.randrange(60)]
        )
        texts[doc_id] = " ".join(words * rng.choice([1, 1, 3]))
    return texts


def run_substring_removal(
    spark, texts: dict[int, str], window: int
) -> dict[int, tuple[list[str], int]]:
    deduplicated_df = remove_repeated_spans(
        create_documents_df(spark, texts.items()), window, count_as="n"
    )
    return {row.doc_id: (row.text.split(), row.n) for row in deduplicated_df.collect()}


@pytest.mark.parametrize("window", [2, 9, 20])
def test_overlapping_texts_match_brute_force(spark, window):
    texts = generate_overlapping_texts(window)
    assert run_substring_removal(spark, texts, window) == deduplicate_brute_force(
        texts, window
    )


def test_node_and_minimizer_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(
        substrings,
        "rolling_hashes",
        lambda values, gram: rolling_hashes(values, gram) >> np.int64(57),
    )
    texts = generate_overlapping_texts(0)
    assert run_substring_removal(spark, texts, 20) == deduplicate_brute_force(texts, 20)


def test_sample_corpus_matches_brute_force(spark, medium):
    expected = [
        (
            doc_id,
            len(words) + removed_count,
            removed_count,
            sha256(" ".join(words).encode()).hexdigest(),
        )
        for doc_id, (words, removed_count) in deduplicate_brute_force(
            read_texts(medium), 20
        ).items()
    ]
    assert_same_rows(repeated_passage_removal(spark, medium), expected)


def test_long_repeated_passage_yields_one_span_with_source_location(spark):
    passage = " ".join(f"w{index}" for index in range(300))
    docs_df = create_documents_df(
        spark,
        [
            (1, f"a b {passage} c"),
            (2, f"d {passage} e f"),
            (3, " ".join(passage.split()[:19])),
        ],
    )
    spans_df = find_repeated_spans(docs_df).select(
        "doc_id", "start", "stop", "source_doc_id", "source_start"
    )
    assert_same_rows(spans_df, [(2, 1, 301, 1, 2)])


def test_preserves_whitespace_in_remaining_text(spark):
    passage = generate_text(1, 25)
    docs_df = create_documents_df(
        spark, [(1, f"  {passage}\n"), (2, f"Title\n\n{passage} and\tmore")]
    )
    assert_same_rows(
        remove_repeated_spans(docs_df).select("text"),
        [(f"  {passage}\n",), ("Title\n\nand\tmore",)],
    )


def test_preserves_edge_case_rows_and_schema(odd_docs):
    deduplicated_df = remove_repeated_spans(odd_docs)
    changed_texts = {7: "", 11: "again"}
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        deduplicated_df.drop("lang", "source"),
        [
            (row[0], changed_texts.get(row[0], row[1]), *CONFLICTING_COLUMNS)
            for row in EDGE_CASE_DOCS
        ],
    )


def test_null_ids_sort_last_and_rows_with_same_id_are_not_merged(spark):
    repeated_text = generate_text(1, 40)
    unique_text = generate_text(2, 90)
    docs_df = create_documents_df(
        spark,
        [
            (None, repeated_text),
            (5, repeated_text),
            (9, repeated_text),
            (9, unique_text),
        ],
    )
    assert_same_rows(
        remove_repeated_spans(docs_df).select("doc_id", "text"),
        [(None, ""), (5, repeated_text), (9, ""), (9, unique_text)],
    )


def test_handles_empty_input_and_rejects_invalid_window(no_docs):
    assert remove_repeated_spans(no_docs).count() == 0
    with pytest.raises(InvalidRequest):
        find_repeated_spans(no_docs, window=1)
