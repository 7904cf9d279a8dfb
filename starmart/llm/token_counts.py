"""Token counts per field or section, from a single tokenization of the whole document.

Tokenizing sections separately would count tokens that the model never sees, because merges cross section boundaries.
Instead, each token's character span is interval-joined to its document's sections within the task that encoded it,
so the counts sum to the document total and no tokens are shuffled.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from starmart.errors import InvalidRequest
from starmart.llm.batches import Batches, iter_rows
from starmart.llm.tokens import Encoder, TokenSpans, read_tokenizer

SectionScorer = Callable[[np.ndarray, np.ndarray, int, int], np.ndarray]

# Each rule scores a section [`start`, `stop`) against the tokens it overlaps. The highest positive score wins.
CROSSING_RULES: dict[str, SectionScorer] = {
    "largest_overlap": lambda starts, stops, start, stop: np.minimum(stops, stop)
    - np.maximum(starts, start),
    "first_character": lambda starts, stops, start, stop: starts >= start,
    "last_character": lambda starts, stops, start, stop: stops <= stop,
}

_COUNTS_SCHEMA = pa.schema(
    [("section", pa.string())]
    + [
        (name, pa.int64())
        for name in ("start", "stop", "n_tokens", "n_crossing", "doc_tokens")
    ]
)


def section(name: str, start: Column, stop: Column) -> Column:
    """Build a named section struct for the zero-based code point range [`start`, `stop`)."""
    return struct(
        lit(name).alias("name"),
        start.cast("bigint").alias("start"),
        stop.cast("bigint").alias("stop"),
    )


def concat_fields(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate columns with `separator`, returning the text and one section per field. Nulls count as empty."""
    values = [coalesce(col(name).cast("string"), lit("")) for name in fields]
    sections = []
    start = lit(0)
    for name, value in zip(fields, values, strict=True):
        sections.append(section(name, start, start + F.length(value)))
        start = start + F.length(value) + len(separator)
    return concat_ws(separator, *values), array(*sections)


def prose_sections(text: Column | str) -> Column:
    """Split a text into `lead` (first sentence or line), `body` and `closing` (last line, if multiline) sections."""
    content = coalesce(text, lit(""))
    length = F.length(content)
    lead_end = F.length(regexp_extract(content, r"(?s)^.*?(?:[.!?] |\n|\z)", 0))
    last_line_start = length - F.length(substring_index(content, "\n", -1))
    body_end = when(last_line_start > 0, last_line_start).otherwise(length)
    return array(
        section("lead", lit(0), lead_end),
        section("body", lead_end, body_end),
        section("closing", body_end, length),
    )


def _assign_tokens_to_sections(
    tokens: TokenSpans, sections: Sequence[dict], scorer: SectionScorer
) -> list[tuple]:
    """Assign one document's tokens to their highest-scoring sections and return a row of counts per section."""
    starts, stops = tokens
    assignments = np.full(len(starts), -1)
    best_scores = np.zeros(len(starts), np.int64)
    overlaps = []
    for index, sec in enumerate(sections):
        start, stop = sec["start"], sec["stop"]
        is_empty = start is None or stop is None or start >= stop
        overlap = (
            slice(0)
            if is_empty
            else slice(stops.searchsorted(start, "right"), starts.searchsorted(stop))
        )
        overlaps.append(overlap)
        if not is_empty:
            scores = scorer(starts[overlap], stops[overlap], start, stop)
            assignments[overlap][scores > best_scores[overlap]] = index
            np.maximum(best_scores[overlap], scores, out=best_scores[overlap])

    rows = []
    for index, (sec, overlap) in enumerate(zip(sections, overlaps, strict=True)):
        is_assigned = assignments[overlap] == index
        is_crossing = is_assigned & (
            (starts[overlap] < (sec["start"] or 0))
            | (stops[overlap] > (sec["stop"] or 0))
        )
        counts = (
            np.count_nonzero(is_assigned),
            np.count_nonzero(is_crossing),
            len(starts),
        )
        rows.append((sec["name"], sec["start"], sec["stop"], *counts))
    if (n_unassigned := np.count_nonzero(assignments < 0)) or not rows:
        rows.append((None, None, None, n_unassigned, 0, len(starts)))
    return rows


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    text: Column | str = "text",
    rule: str = "largest_overlap",
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Count tokens per document and section.

    The output columns are `doc_id`, `section`, `start`, `stop`, `n_tokens`, `n_crossing` and `doc_tokens`.

    `sections` is an array of `section` structs, which may overlap or leave gaps. Each token is counted once, in the
    section chosen by `rule` (see `CROSSING_RULES`), with ties going to the section listed first. `n_crossing` is the
    number of a section's tokens that cross its boundaries. Unassigned tokens get a row with a null section, as does a
    document without sections. Null texts, empty sections and sections with a null bound have a count of 0. Duplicate
    rows and null ids are counted like any others, and long texts are not truncated. Other columns are ignored, and
    empty input gives empty output.
    """
    if rule not in CROSSING_RULES:
        raise InvalidRequest(f"the rule must be one of {', '.join(CROSSING_RULES)}")
    tokenizer_json = read_tokenizer(tokenizer_file)
    scorer = CROSSING_RULES[rule]

    def count_tokens(batches: Batches) -> Batches:
        encoder = Encoder(tokenizer_json)
        for batch in batches:
            documents = zip(
                encoder.spans(batch["text"]), iter_rows(batch["sections"]), strict=True
            )
            rows_per_doc = [
                _assign_tokens_to_sections(
                    tokens, list(filter(None, doc_sections or ())), scorer
                )
                for tokens, (doc_sections,) in documents
            ]
            doc_ids = batch["doc_id"].take(
                np.repeat(np.arange(len(rows_per_doc)), list(map(len, rows_per_doc)))
            )
            columns = zip(*(row for rows in rows_per_doc for row in rows), strict=True)
            yield pa.record_batch(
                list(map(list, columns)), schema=_COUNTS_SCHEMA
            ).add_column(0, "doc_id", doc_ids)

    content = coalesce(text, lit("")).alias("text")
    counts_ddl = ", ".join(f"{name} bigint" for name in _COUNTS_SCHEMA.names[1:])
    input_df = docs.select(
        col("doc_id").cast("bigint"), content, sections.alias("sections")
    )
    return input_df.mapInArrow(
        count_tokens, f"doc_id bigint, section string, {counts_ddl}"
    )
