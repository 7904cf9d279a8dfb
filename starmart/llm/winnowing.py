"""Document fingerprinting with the winnowing algorithm (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for every k-gram of code points, and the minimum of each sliding window is selected.
Two texts that share a substring of `gram_size + window_size - 1` code points are guaranteed to share a hash from
it, and the stored positions locate the match. Each text is processed independently, so no shuffle is needed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    concat,
    get,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from starmart.errors import InvalidRequest
from starmart.llm.batches import to_list_array, iter_rows
from starmart.llm.frames import bind

HASH_BASE = 0x9E3779B97F4A7C15
MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


def rolling_hashes(values: np.ndarray, gram_size: int) -> np.ndarray:
    """Return the Karp-Rabin hash (mod 2^64) of every `gram_size` consecutive unsigned values, bit-mixed, as int64.

    Hashes of adjacent k-grams are combined to double the k-gram length, vectorized over all positions.
    """
    hashes, size = values, 1
    for bit in f"{gram_size:b}"[1:]:
        hashes = (
            hashes[:-size] * np.uint64(pow(HASH_BASE, size, 1 << 64)) + hashes[size:]
        )
        size = 2 * size
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(HASH_BASE) + values[size:]
            size = size + 1
    return ((hashes ^ (hashes >> np.uint64(32))) * np.uint64(MIX_MULTIPLIER)).view(
        np.int64
    )


def window_minima(
    hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct positions of the windows' rightmost minima, and the first window that selects each."""
    minima, size = hashes, 1
    while size < window_size:
        step = min(size, window_size - size)
        minima = np.minimum(minima[:-step], minima[step:])
        size = size + step
    # The selection changes when the incoming hash is a minimum or the old one drops out. Only the latter needs a scan.
    incoming_is_min = hashes[window_size - 1 :] == minima
    first_windows = np.flatnonzero(
        incoming_is_min | np.concatenate(([True], minima[1:] != minima[:-1]))
    )
    positions = first_windows + (window_size - 1)
    needs_scan = ~incoming_is_min[first_windows]
    positions[needs_scan] -= hashes[
        positions[needs_scan, None] - np.arange(window_size)
    ].argmin(axis=1)
    return positions, first_windows


def winnow_fingerprint(
    text: Column | str, gram_size: int = 16, window_size: int = 49
) -> Column:
    """Return a text's fingerprint as a struct of the selected `hashes` and their zero-based code point `positions`.

    Null or empty text yields no hashes. Text shorter than a k-gram is hashed whole, and text shorter than a window
    is treated as one window, so non-empty text always has at least one hash. Ties go to the rightmost minimum. Long
    text is not truncated. The result depends only on the text, so duplicate texts get identical fingerprints.
    """
    if min(gram_size, window_size) < 1:
        raise InvalidRequest("gram and window must be positive")

    def select_hashes(content: str | None) -> tuple[np.ndarray, np.ndarray]:
        if not content:
            return np.empty(0, np.int64), np.empty(0, np.int32)
        code_points = np.frombuffer(content.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        hashes = rolling_hashes(code_points, min(gram_size, len(code_points)))
        positions, _ = window_minima(hashes, min(window_size, len(hashes)))
        return hashes[positions], positions.astype(np.int32)

    @arrow_udf("hashes array<bigint>, positions array<int>")
    def fingerprints(texts: pa.Array) -> pa.Array:
        selected = [select_hashes(content) for (content,) in iter_rows(texts)]
        hashes = to_list_array([row_hashes for row_hashes, _ in selected], np.int64)
        positions = to_list_array(
            [row_positions for _, row_positions in selected], np.int32
        )
        return pa.StructArray.from_arrays([hashes, positions], ["hashes", "positions"])

    return fingerprints(text)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    shared_count = F.size(array_intersect(left["hashes"], right["hashes"]))
    return coalesce(
        try_divide(shared_count, F.size(array_union(left["hashes"], right["hashes"]))),
        lit(1.0),
    )


def find_shared_hashes(left: Column, right: Column) -> Column:
    """Return the first occurrence of each shared hash, as `position` in `left` and `other_position` in `right`.

    Matches are ordered by position in `left` and found with a single sort regardless of text length: encoding the
    `left` positions as negative numbers makes a hash's first occurrences on both sides sort next to each other.
    """

    def make_entry(value: Column, pos: Column) -> Column:
        return struct(value.alias("hash"), pos.alias("place"))

    def extract_matches(entries: Column) -> Column:
        def match_previous(current: Column, index: Column) -> Column:
            previous = get(entries, index - 1)
            is_match = (
                (previous["hash"] == current["hash"])
                & (previous["place"] < 0)
                & (current["place"] >= 0)
            )
            position = (-1 - previous["place"]).alias("position")
            return when(
                is_match, struct(position, current["place"].alias("other_position"))
            )

        return sort_array(array_compact(transform(entries, match_previous)))

    negated = zip_with(
        left["hashes"],
        left["positions"],
        lambda value, pos: make_entry(value, -1 - pos),
    )
    return bind(
        sort_array(
            concat(negated, zip_with(right["hashes"], right["positions"], make_entry))
        ),
        extract_matches,
    )
