import re
from collections import Counter
from random import Random

from starmart.llm.jobs import quality_verdicts, read_table
from starmart.llm.quality_rules import (
    QualityRules,
    drop_low_quality,
    evaluate_quality,
    text_statistics,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    create_documents_df,
    generate_text,
)
from tests.llm.stated import assert_matches_reference


def reference_statistics(text: str | None) -> tuple[int, ...]:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = list(filter(word_pattern.search, (text or "").split("\n")))
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        len(lines),
    )


def generate_markup(seed: int) -> str:
    """Generate synthetic markup by appending a symbol to every other word."""
    return " ".join(
        word + "#" * (index % 2)
        for index, word in enumerate(generate_text(seed, 100).split())
    )


def test_statistics_match_brute_force(spark):
    rng = Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "<c>\n", "\n", "\r\n", "é"], k=size % 40))
        for size in range(400)
    ]
    docs_df = create_documents_df(spark, [*EDGE_CASE_DOCS, *enumerate(texts)])
    for text, actual in docs_df.select("text", text_statistics("text")).collect():
        assert tuple(actual) == reference_statistics(text)


def test_sample_corpus_verdicts_match_reference_and_quality_labels(spark, medium):
    verdicts_df = quality_verdicts(spark, medium)
    assert_matches_reference(verdicts_df, medium, "text_statistics")
    labelled_df = verdicts_df.where("not base_failed").join(
        read_table(spark, medium, "labels"), "doc_id"
    )
    assert (
        labelled_df.where("kept != (quality = 1)").count() <= 0.01 * labelled_df.count()
    )
    assert verdicts_df.where("kept and base_failed").isEmpty()


def test_thresholds_fall_back_from_source_to_language_to_corpus(spark):
    rows = [(seed, generate_text(seed, 100), "en", "news") for seed in range(200)]
    rows += [(seed, generate_markup(seed), None, "wiki") for seed in range(200, 230)]
    cases = {
        900: ("en", "news"),
        901: (None, "wiki"),
        902: (None, "rare"),
        903: ("en", None),
        904: ("xx", "wiki"),
    }
    rows += [
        (doc_id, generate_markup(doc_id), *group) for doc_id, group in cases.items()
    ]
    verdicts_df = evaluate_quality(
        create_documents_df(spark, rows), QualityRules(min_group=20)
    )
    rejected_df = verdicts_df.where("not kept").select("doc_id", "failed_signals")
    assert_same_rows(rejected_df, [(doc_id, ["symbols"]) for doc_id in (900, 903, 904)])


def test_edge_case_rows_are_kept_unchanged_or_dropped(odd_docs):
    filtered_df = drop_low_quality(odd_docs)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        filtered_df.drop("lang", "source"),
        [(*row[:2], *CONFLICTING_COLUMNS) for row in EDGE_CASE_DOCS[5:11]],
    )


def test_handles_input_without_data_for_thresholds(spark, no_docs):
    assert drop_low_quality(no_docs).count() == 0
    assert_same_rows(
        evaluate_quality(create_documents_df(spark, EDGE_CASE_DOCS[:2])).select(
            "doc_id", "kept"
        ),
        [(1, False), (2, False)],
    )
