import os
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from starmart.errors import InvalidRequest
from starmart.llm.jobs import section_token_counts
from starmart.llm.token_counts import (
    CROSSING_RULES,
    count_section_tokens,
    concat_fields,
    prose_sections,
)
from starmart.llm.tokens import Encoder, read_tokenizer
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_documents_df,
    generate_text,
    read_texts,
)

# Synthetic fragments that exercise boundary cases in byte-level pre-tokenization.
TEXT_FRAGMENTS = [
    *"ab sdtZ'.,!1 9\n\t\r\x1c\x85\xa0 éàÅß×Жא中😀",
    "'ll",
    "  ",
    "\n\n",
    " the",
    "ing",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(file):
    tokenizer_json = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{file}")
    rng = Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(4000)
    ]
    texts += (
        [None] * 300
        + [row[1] for row in EDGE_CASE_DOCS[:7]]
        + ["one  <|endoftext|> two"]
    )
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    encoder = Encoder(tokenizer_json)
    assert [ids.tolist() for ids in encoder.ids(pa.array(texts))] == [
        encoding.ids for encoding in expected
    ]
    offsets = [
        list(zip(*spans, strict=True)) for spans in encoder.spans(pa.array(texts))
    ]
    assert offsets == [encoding.offsets for encoding in expected]
    assert [len(ids) for ids in encoder.ids(pa.array([None, ""]))] == [0, 0]


def reference_token_counts(offsets, sections, rule: str) -> list[tuple]:
    token_counts = Counter()
    crossing_counts = Counter()
    for token_start, token_stop in offsets:
        positions_by_rule = {
            "largest_overlap": range(token_start, token_stop),
            "first_character": [token_start],
            "last_character": [token_stop - 1],
        }
        overlaps = [
            sum(start <= position < stop for position in positions_by_rule[rule])
            for _, start, stop in sections
        ]
        section = (
            sections[overlaps.index(max(overlaps))]
            if any(overlaps)
            else (None, None, None)
        )
        token_counts[section] += 1
        crossing_counts[section] += any(overlaps) and (
            token_start < section[1] or token_stop > section[2]
        )
    return [
        (*section, token_counts[section], crossing_counts[section], len(offsets))
        for section in {*sections, *token_counts}
    ]


@pytest.mark.parametrize("rule", CROSSING_RULES)
def test_overlapping_sections_with_gaps_match_brute_force(spark, tokenizer, rule):
    rng, rows = Random(1), []
    for doc_id in range(60):
        starts = [rng.randrange(-5, 120) for _ in range(rng.randint(1, 6))]
        sections = [
            (f"part{index}", start, start + rng.randrange(40))
            for index, start in enumerate(starts)
        ]
        rows.append((doc_id, f"😀 naïve {generate_text(doc_id, 20)}", sections))
    sections_type = "array<struct<name: string, start: int, stop: int>>"
    docs_df = spark.createDataFrame(
        rows, f"doc_id bigint, text string, parts {sections_type}"
    )
    expected = [
        (doc_id, *counts)
        for doc_id, text, sections in rows
        for counts in reference_token_counts(
            tokenizer.encode(text, add_special_tokens=False).offsets, sections, rule
        )
    ]
    assert_same_rows(count_section_tokens(docs_df, col("parts"), rule=rule), expected)


def test_token_spanning_two_fields_is_counted_once(spark):
    docs_df = spark.createDataFrame(
        [(1, "inter", None, "national")], "doc_id bigint, a string, b string, c string"
    )
    text, sections = concat_fields(["a", "b", "c"], separator="")
    counts_df = count_section_tokens(docs_df, sections, text).select(
        "section", "n_tokens", "n_crossing"
    )
    assert_same_rows(counts_df, [("a", 0, 0), ("b", 0, 0), ("c", 1, 1)])


def test_prose_sections_cover_entire_text(spark):
    docs_df = create_documents_df(
        spark, [(1, "Hi there. More\nBye"), (2, "Hi. One line"), (3, "Only"), (4, None)]
    )
    end_offsets_df = docs_df.select("doc_id", prose_sections("text")["stop"])
    assert_same_rows(
        end_offsets_df,
        [(1, [10, 15, 18]), (2, [4, 12, 12]), (3, [4, 4, 4]), (4, [0, 0, 0])],
    )


def test_sample_corpus_section_counts_sum_to_document_totals(spark, medium, tokenizer):
    expected = [
        (doc_id, len(tokenizer.encode(text or "")))
        for doc_id, text in read_texts(medium).items()
    ]
    assert_same_rows(
        section_token_counts(spark, medium).groupBy("doc_id").sum("n_tokens"), expected
    )


def test_edge_case_docs_without_sections_yield_one_row_each(odd_docs, tokenizer):
    null_sections = lit(None).cast("array<struct<name: string, start: int, stop: int>>")
    counts_df = count_section_tokens(odd_docs, null_sections).select(
        "doc_id", "section", "n_tokens"
    )
    assert_same_rows(
        counts_df,
        [(row[0], None, len(tokenizer.encode(row[1] or ""))) for row in EDGE_CASE_DOCS],
    )
    assert count_section_tokens(odd_docs, prose_sections("text")).count() == 3 * len(
        EDGE_CASE_DOCS
    )


def test_handles_empty_input_and_rejects_unknown_rule(no_docs):
    assert count_section_tokens(no_docs, prose_sections("text")).count() == 0
    with pytest.raises(InvalidRequest):
        count_section_tokens(no_docs, prose_sections("text"), rule="halves")
