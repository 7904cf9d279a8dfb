"""Exact substring deduplication using a compacted De Bruijn graph of the corpus.

A window of k words is an edge from the node of its first k - 1 words to that of its last k - 1, and a document
is a walk along these edges. A node is a junction if the walks through it differ in their incoming or outgoing edge.
Joining the junctions back to the walks splits them into maximal nonbranching paths (Minkin, Pham and Medvedev,
"TwoPaCo", 2017). Each edge lies on exactly one path, so a window occurred earlier if and only if its path did. Paths
are then compared by a digest of the words at their source offsets, not by the graph's 64-bit hashes.

Most windows are unique and can be left out of the graph. Identical windows have the same minimizer (their short
n-gram with the lowest hash), and about seven adjacent windows share one. A prefilter therefore shuffles only the
minimizers and keeps the passages whose minimizers repeat. It has no false negatives.
"""

from collections.abc import Sequence
from hashlib import sha256
from itertools import compress, pairwise
from re import findall

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    monotonically_increasing_id,
    when,
)
from xxhash import xxh3_64_intdigest

from starmart.errors import InvalidRequest
from starmart.llm.batches import Batches, iter_arrays, split_batches, iter_rows
from starmart.llm.frames import (
    DOCUMENT_KEY,
    document_order,
    freeing_shuffles,
    with_document_key,
    unnest_row,
    to_utf8,
)
from starmart.llm.winnowing import HASH_BASE, rolling_hashes, window_minima
from starmart.operators.combine import join_null_safe, join_skewed
from starmart.sources.folders import materialize, scratch_tables

_DIGEST_BYTES = 16


def _hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _collect_spans() -> Column:
    """Collect a document's distinct spans, packed as bigints with `start` in the high 32 bits and `stop` in the low."""
    return collect_set(expr("shiftleft(bigint(start), 32) + stop")).alias("spans")


def _coverage_mask(size: int, spans: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any packed span."""
    start_counts, stop_counts = (
        np.bincount(offsets, minlength=size)[:size]
        for offsets in np.divmod(spans, 1 << 32)
    )
    return np.cumsum(start_counts - stop_counts) > 0


def _compute_minimizers(texts: DataFrame, window: int, seed_words: int) -> DataFrame:
    """Return each minimizer `seed` with the range of windows [`start`, `stop`) that it covers.

    Seeds duplicated within a batch are flagged `repeated` before the shuffle, and all but one of their rows are salted.
    This limits skew: even a hot seed sends only one row per batch to its task.
    """

    def extract_minimizers(batches: Batches) -> Batches:
        for batch in batches:
            minimizers = []
            for doc_key, text in iter_rows(*batch.columns):
                if len(words := text.split()) >= window:
                    hashes = rolling_hashes(_hash_words(words), seed_words)
                    positions, starts = window_minima(hashes, window - seed_words + 1)
                    stops = np.append(starts[1:], len(words) - window + 1)
                    minimizers.append(
                        np.stack(
                            [
                                hashes[positions],
                                np.full(len(starts), doc_key),
                                starts,
                                stops,
                            ]
                        )
                    )
            if minimizers:
                seeds, doc_keys, starts, stops = np.concatenate(minimizers, axis=1)
                _, first_rows, counts = np.unique(
                    seeds, return_index=True, return_counts=True
                )
                is_repeated = np.ones(len(seeds), bool)
                salts = (doc_keys << 24) + starts + 1
                is_repeated[first_rows], salts[first_rows] = counts > 1, 0
                columns = [
                    seeds + salts,
                    doc_keys,
                    starts.astype(np.int32),
                    stops.astype(np.int32),
                    is_repeated,
                ]
                yield pa.record_batch(
                    columns, ["seed", "owner", "start", "stop", "repeated"]
                )

    schema = "seed bigint, owner bigint, start int, stop int, repeated boolean"
    return texts.select("owner", "text").mapInArrow(extract_minimizers, schema)


def _find_candidate_passages(
    docs: DataFrame, window: int, seed_words: int
) -> DataFrame:
    """Return the `words` and `start` offset of every maximal run of windows whose minimizers repeat."""
    doc_key = coalesce(*DOCUMENT_KEY).alias("owner")
    texts = with_document_key(docs).select(
        doc_key, *DOCUMENT_KEY, to_utf8("row.text").alias("text")
    )
    is_duplicate_seed = count("*").over(Window.partitionBy("seed")) > 1
    candidate_spans = (
        _compute_minimizers(texts, window, seed_words)
        .withColumn("repeated", col("repeated") | is_duplicate_seed)
        .where("repeated")
        .groupBy("owner")
        .agg(_collect_spans())
    )

    def extract_passages(batches: Batches) -> Batches:
        for batch in batches:
            row_indices, starts, passages = [], [], []
            documents = zip(
                iter_rows(batch["text"]), iter_arrays(batch["spans"]), strict=True
            )
            for row_index, ((text,), spans) in enumerate(documents):
                words = text.split()
                is_candidate = _coverage_mask(max(len(words) - window + 1, 0), spans)
                boundaries = np.flatnonzero(
                    np.diff(is_candidate, prepend=False, append=False)
                )
                for start, stop in boundaries.reshape(-1, 2).tolist():
                    row_indices.append(row_index)
                    starts.append(start)
                    passages.append(b" ".join(words[start : stop + window - 1]))
            keys = batch.select(DOCUMENT_KEY).take(pa.array(row_indices, pa.int32()))
            columns = [
                *keys.columns,
                pa.array(starts, pa.int32()),
                pa.array(passages, pa.binary()),
            ]
            yield pa.record_batch(columns, [*DOCUMENT_KEY, "start", "words"])

    schema = "doc_id bigint, text_hash bigint, start int, words binary"
    passages = join_skewed(texts, candidate_spans, ["owner"], "inner").mapInArrow(
        extract_passages, schema
    )
    return passages.withColumn("passage", monotonically_increasing_id())


def _build_node_visits(passages: DataFrame, window: int) -> DataFrame:
    """Return the `node` at each `step` of each passage, with a hash of its incoming and outgoing edges as `turn`."""

    def emit_visits(batches: Batches) -> Batches:
        for batch in split_batches(batches, "words"):
            walks = []
            for passage_id, words in iter_rows(*batch.columns):
                hashes = _hash_words(words.split())
                nodes = rolling_hashes(hashes, window - 1)
                # For a given node, an edge is identified by the one word it adds. Zero means no edge.
                padded = np.concatenate(
                    [np.zeros(1, np.uint64), hashes, np.zeros(1, np.uint64)]
                )
                edge_pair_hashes = (
                    padded[:-window] * np.uint64(HASH_BASE) + padded[window:]
                ).view(np.int64)
                walks.append(
                    np.stack(
                        [
                            nodes,
                            edge_pair_hashes,
                            np.full(len(nodes), passage_id),
                            np.arange(len(nodes)),
                        ]
                    )
                )
            yield pa.record_batch(
                list(np.concatenate(walks, axis=1)), ["node", "turn", "passage", "step"]
            )

    return passages.select("passage", "words").mapInArrow(
        emit_visits, "node bigint, turn bigint, passage bigint, step bigint"
    )


def _find_nonbranching_paths(passages: DataFrame, window: int) -> DataFrame:
    """Return every occurrence of a nonbranching path, with its word offsets and a digest of its words."""
    visits = _build_node_visits(passages, window)
    junctions = (
        visits.groupBy("node")
        .agg((F.min("turn") < F.max("turn")).alias("branches"))
        .where("branches")
    )
    junction_visits = join_skewed(
        visits, junctions.select("node"), ["node"], "left_semi"
    )
    split_points = junction_visits.groupBy("passage").agg(
        collect_list("step").alias("cuts")
    )

    def split_into_paths(batches: Batches) -> Batches:
        for batch in split_batches(batches, "words"):
            paths = []
            walks = zip(
                iter_rows(batch["start"], batch["words"]),
                iter_arrays(batch["cuts"]),
                strict=True,
            )
            for row_index, ((start, text), steps) in enumerate(walks):
                words = text.split()
                for first, last in pairwise(
                    sorted({0, *steps.tolist(), len(words) - window + 1})
                ):
                    digest = sha256(
                        b" ".join(words[first : last + window - 1])
                    ).digest()[:_DIGEST_BYTES]
                    paths.append(
                        (row_index, start + first, start + last + window - 1, digest)
                    )
            row_indices, starts, stops, digests = zip(*paths, strict=True)
            keys = batch.select(DOCUMENT_KEY).take(pa.array(row_indices))
            columns = [
                *keys.columns,
                pa.array(starts, pa.int32()),
                pa.array(stops, pa.int32()),
                pa.array(digests),
            ]
            yield pa.record_batch(columns, [*DOCUMENT_KEY, "start", "stop", "digest"])

    schema = "doc_id bigint, text_hash bigint, start int, stop int, digest binary"
    return passages.join(split_points, "passage", "left").mapInArrow(
        split_into_paths, schema
    )


def find_repeated_spans(
    docs: DataFrame, window: int = 20, seed_words: int = 8
) -> DataFrame:
    """Find spans of at least `window` words that also occur in a smaller `doc_id` or earlier in the same document.

    Each row has the document's `doc_id` and `text_hash`, the word range [`start`, `stop`), and the location of the
    first occurrence as `source_doc_id` and `source_start`. Spans may overlap, and together cover exactly the words of
    all repeated windows. `seed_words` is the minimizer length and only affects performance.
    """
    if window < 2 or seed_words < 1:
        raise InvalidRequest(
            "a window needs at least two words and a minimizer at least one"
        )
    with freeing_shuffles(docs.sparkSession), scratch_tables(
        docs.sparkSession
    ) as checkpoint:
        passages = checkpoint(
            _find_candidate_passages(docs, window, min(seed_words, window))
        )
        paths = checkpoint(_find_nonbranching_paths(passages, window))
        first_seen = paths.groupBy("digest").agg(
            F.min(document_order("start")).alias("origin"), count("*").alias("n")
        )
        repeated_paths = join_skewed(
            paths, first_seen.where("n > 1"), ["digest"], "inner"
        )
        source_cols = [
            col("origin.doc_id").alias("source_doc_id"),
            col("origin.start").alias("source_start"),
        ]
        duplicates = repeated_paths.where(document_order("start") > col("origin"))
        return materialize(
            duplicates.select(*DOCUMENT_KEY, "start", "stop", *source_cols)
        )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return a struct of the remaining `text` and the word count `n_removed`, or (null, 0) if there are no spans."""

    @arrow_udf("text binary, n_removed bigint")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned_texts, removed_counts = [], []
        for (content,), doc_spans in zip(
            iter_rows(texts), iter_arrays(span_lists), strict=True
        ):
            words = findall(rb"\S+\s*", content or b"")
            remaining_words = (
                list(compress(words, (~_coverage_mask(len(words), doc_spans)).tolist()))
                if words
                else []
            )
            cleaned_texts.append(content and b"".join(remaining_words).rstrip())
            removed_counts.append(len(words) - len(remaining_words))
        columns = [
            pa.array(cleaned_texts, pa.binary()),
            pa.array(removed_counts, pa.int64()),
        ]
        return pa.StructArray.from_arrays(columns, ["text", "n_removed"])

    return remove_spans_udf(when(spans.isNotNull(), to_utf8(text)), spans)


def remove_repeated_spans(
    docs: DataFrame, window: int = 20, count_as: str | None = None
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans`, keeping the first occurrence of each passage.

    All rows and columns are preserved, whatever the column names. `count_as` optionally names a column for the number
    of words removed. Texts without repeats, including null, empty and short texts, are unchanged. Other texts, of any
    length, keep the whitespace after each remaining word except the last, and may end up empty. Rows with the same id
    and text count as one document and get the same result. Null ids sort last, and the text hash breaks ties. Empty
    input gives empty output.
    """
    spans = (
        find_repeated_spans(docs, window).groupBy(*DOCUMENT_KEY).agg(_collect_spans())
    )
    with_spans = join_null_safe(with_document_key(docs), spans, DOCUMENT_KEY)
    cleaned = with_spans.withColumn("cut", _remove_spans(col("row.text"), col("spans")))
    extra_cols = {count_as: col("cut.n_removed")} if count_as else {}
    return unnest_row(
        cleaned, text=coalesce(col("cut.text").cast("string"), "row.text"), **extra_cols
    )
