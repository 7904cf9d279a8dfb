"""Near-duplicate document detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. An inverted index from
(position, byte) to fingerprints counts the matching bytes of each pair, a count filter keeps the candidate pairs that
reach that minimum, and the exact Hamming distance verifies them.

A single global index would have only 2,048 posting lists, each holding 1/256 of the corpus. The index is therefore
sharded by the bytes at a few positions, using several masks so that any d differing bytes miss at least one mask.
Skewed shards are split into cells by parity bits, and only blocks of neighbouring cells are compared, pairwise. No
match is lost, no task holds an unbounded group, and tasks emit a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starmart.errors import InvalidRequest
from starmart.llm.batches import Batches, iter_rows
from starmart.llm.frames import (
    DOCUMENT_KEY,
    document_order,
    with_document_key,
    unnest_row,
    to_utf8,
)
from starmart.operators.combine import join_null_safe, join_skewed
from starmart.operators.components import connected_components
from starmart.sources.folders import Materializer, materialize, scratch_tables

HASH_SEED = 42

_FINGERPRINT_BYTES = 8
_TALLIES_AT_ONCE = 1 << 20


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a text as a bigint.

    A bit is set if it is set in the XXH64 hash of more than half the shingles, counting duplicates. ASCII letters are
    lower-cased. A text shorter than `shingle_words` forms a single shingle, and a text with no words hashes to 0.
    """

    def compute_fingerprint(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words)))),
            strict=False,
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(
                    compute_fingerprint(content) for (content,) in iter_rows(texts)
                ),
                "<i8",
            )
        )

    return simhash_udf(to_utf8(text))


def shard_masks(shard_bytes: int, max_distance: int) -> list[int]:
    """Greedily select signed masks of `shard_bytes` bytes so that any `max_distance` bytes miss at least one mask."""
    uncovered, masks = [
        set(changed)
        for changed in combinations(range(_FINGERPRINT_BYTES), max_distance)
    ], []
    while uncovered:
        candidates = combinations(range(_FINGERPRINT_BYTES), shard_bytes)
        best = max(
            candidates,
            key=lambda candidate: sum(
                changed.isdisjoint(candidate) for changed in uncovered
            ),
        )
        uncovered = [changed for changed in uncovered if not changed.isdisjoint(best)]
        masks.append(
            int.from_bytes(
                [255 * (position in best) for position in range(_FINGERPRINT_BYTES)],
                signed=True,
            )
        )
    return masks


def _tile_skewed_shards(
    sharded: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Assign each fingerprint in a skewed shard to one `tile` per block of that shard that could contain a match.

    XOR-folding a fingerprint down to a few `bits` gives its cell, so the cells of matching fingerprints differ in at
    most `max_distance` bits. At distance 3, a cell is compared with 176 of 1,024 cells, or 1,351 of a million.
    """
    fold_sql = "aggregate(sequence(0, 63, bits), 0L, (folded, shift) -> folded ^ shiftrightunsigned(fingerprint, shift))"
    with_bits = sharded.withColumn(
        "bits", ceil(log2(col("count") / block_size)).cast("int")
    )
    with_cell = with_bits.withColumn(
        "cell", expr(f"{fold_sql} & (shiftleft(1L, bits) - 1)")
    )
    cells = with_cell.groupBy("shard", "bits", "cell").agg(
        ceil(count("*") / block_size).alias("blocks")
    )

    flip_sql = f"transform(filter(near, one -> bit_count(one ^ cell) < {max_distance}), one -> one ^ shiftleft(1L, at))"
    nearby_cell = explode(
        expr(
            f"aggregate(sequence(0, bits - 1), array(cell), (near, at) -> near || {flip_sql})"
        )
    )
    other_cells = cells.toDF("shard", "bits", "other_cell", "other_blocks")
    cell_pairs = join_skewed(
        cells.withColumn("other_cell", nearby_cell),
        other_cells,
        ["shard", "bits", "other_cell"],
        "inner",
    )
    paired = join_skewed(with_cell, cell_pairs, ["shard", "bits", "cell"], "inner")
    paired = paired.withColumn(
        "other_block", explode(sequence(lit(0), col("other_blocks") - 1))
    )
    block_id = xxhash64("cell", pmod(xxhash64("fingerprint"), "blocks"))
    other_id = xxhash64("other_cell", "other_block")
    return paired.withColumn(
        "tile",
        xxhash64("shard", least(block_id, other_id), greatest(block_id, other_id)),
    )


def assign_index_tiles(
    fingerprints: DataFrame,
    shard_bytes: int,
    max_distance: int,
    block_size: int,
    keep: Materializer = materialize,
) -> DataFrame:
    """Return one row per fingerprint and index `tile`. A tile is a small shard or a block pair from a skewed shard."""
    masks = lit(shard_masks(shard_bytes, max_distance)).cast("array<bigint>")
    sharded = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    sharded = sharded.withColumn("shard", expr("xxhash64(mask, fingerprint & mask)"))
    with_counts = keep(
        join_skewed(
            sharded,
            sharded.groupBy("shard").count().where("count > 1"),
            ["shard"],
            "inner",
        )
    )
    is_small = col("count") <= block_size
    small_df = with_counts.where(is_small).selectExpr(
        "shard as tile", "mask", "fingerprint"
    )
    return small_df.union(
        _tile_skewed_shards(
            with_counts.where(~is_small), max_distance, block_size
        ).select(small_df.columns)
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch rows already sorted by tile into uint64 column arrays, so that no tile spans two batches."""
    buffer = np.empty((3, 0), np.uint64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [column.to_numpy().view(np.uint64) for column in batch.columns]]
        )
        if last_tile_start := np.count_nonzero(buffer[0] != buffer[0, -1]):
            yield buffer[:, :last_tile_start]
            buffer = buffer[:, last_tile_start:]
    if buffer.size:
        yield buffer


def _count_pair_collisions(
    tiles: np.ndarray, masks: np.ndarray, fingerprints: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded chunks of row pairs that share a posting list, with the number of lists each pair shares."""
    rows, positions = np.nonzero(
        masks.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) == 0
    )
    values = fingerprints.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)[
        rows, positions
    ]
    terms = (
        np.unique(tiles, return_inverse=True)[1][rows] * _FINGERPRINT_BYTES + positions
    ) * 256 + values
    sort_order = np.argsort(terms, kind="stable")
    first_match = np.argsort(sort_order) + 1
    match_counts = np.searchsorted(terms[sort_order], terms, "right") - first_match

    # Pairs are generated from their earlier row, so keeping a row's postings in one chunk keeps the counts complete.
    chunk_ids = (np.cumsum(match_counts) // _TALLIES_AT_ONCE)[
        np.searchsorted(rows, rows)
    ]
    for start, stop in pairwise(
        [*np.unique(chunk_ids, return_index=True)[1], len(rows)]
    ):
        counts = match_counts[start:stop]
        offsets = np.repeat(
            first_match[start:stop] - np.cumsum(counts) + counts, counts
        ) + np.arange(counts.sum())
        pairs = (
            np.repeat(rows[start:stop], counts) * len(fingerprints)
            + rows[sort_order[offsets]]
        )
        pairs, collisions = np.unique(pairs, return_counts=True)
        yield *np.divmod(pairs, len(fingerprints)), collisions


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given row pairs with union-find and return each row's root."""
    while not np.array_equal(left := roots[left], right := roots[right]):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    shard_bytes: int = 3,
    block_size: int = 1024,
    keep: Materializer = materialize,
) -> DataFrame:
    """Return edges (`one`, `other`) between distinct fingerprints that are near duplicates.

    The edges form the same connected components as the full set of pairs within `max_distance`.

    The other arguments only affect performance. With `shard_bytes=3`, each fingerprint is compared with about ten
    unrelated ones per billion in the corpus. Using 4 reduces that about 200-fold, for less than twice the shuffle.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise InvalidRequest(
            f"the distance must be below {_FINGERPRINT_BYTES}, or linked fingerprints need not share a byte"
        )
    min_matching_bytes = _FINGERPRINT_BYTES - max_distance
    shard_bytes = min(shard_bytes, min_matching_bytes - 1)

    def build_spanning_forest(batches: Batches) -> Batches:
        for tiles, masks, values in _rebatch_by_tile(batches):
            roots = np.arange(len(values))
            for left, right, collisions in _count_pair_collisions(tiles, masks, values):
                is_candidate = shard_bytes + collisions >= min_matching_bytes
                left = left[is_candidate]
                right = right[is_candidate]
                is_match = (
                    np.bitwise_count(values[left] ^ values[right]) <= max_distance
                )
                roots = _union_roots(roots, left[is_match], right[is_match])
            src = values.view(np.int64)
            dst = values.view(np.int64)[roots]
            yield pa.record_batch({"one": src[src != dst], "other": dst[src != dst]})

    tiled = assign_index_tiles(
        fingerprints, shard_bytes, max_distance, block_size, keep
    )
    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(build_spanning_forest, "one bigint, other bigint")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, shard_bytes: int = 3
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `text_hash`, `fingerprint`, `component_id` and `leads` for each row.

    A group is a connected component of fingerprints within Hamming distance `max_distance`. The document with the
    smallest id is canonical: it is flagged by `leads` and supplies the `component_id`. Null ids sort last, and the
    text hash breaks ties. Texts with no words have fingerprint 0 and are matched like any other, and long texts are
    not truncated. Rows with the same id and text get the same result. Other columns are ignored, and empty input
    gives empty output.
    """
    fingerprint = simhash("row.text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        with_document_key(docs).select(*DOCUMENT_KEY, fingerprint)
    )
    with scratch_tables(docs.sparkSession) as checkpoint:
        distinct = checkpoint(
            fingerprints.groupBy("fingerprint").agg(
                F.min(document_order()).alias("first")
            )
        )
        edges = link_fingerprints(distinct, max_distance, shard_bytes, keep=checkpoint)
        components = connected_components(edges, "one", "other").withColumnRenamed(
            "node", "fingerprint"
        )
        component = coalesce("component", "fingerprint")
        members = distinct.join(components, "fingerprint", "left").withColumn(
            "component", component
        )
        canonical = members.groupBy("component").agg(F.min("first").alias("leader"))
        canonical_lookup = materialize(
            join_skewed(members, canonical, ["component"]).select(
                "fingerprint", "leader"
            )
        )
    is_canonical = (document_order() == col("leader")).alias("leads")
    groups = join_skewed(fingerprints, canonical_lookup, ["fingerprint"])
    return groups.select(
        *DOCUMENT_KEY,
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        is_canonical,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the canonical document of each group from `find_near_duplicate_groups`.

    Returns exactly one row per group, even if that document is duplicated. All columns are preserved, whatever their
    names.
    """
    canonical = find_near_duplicate_groups(docs, shingle_words, max_distance).where(
        "leads"
    )
    matched = join_null_safe(
        with_document_key(docs),
        materialize(canonical.groupBy(*DOCUMENT_KEY).count()),
        DOCUMENT_KEY,
        "inner",
    )
    # Both sides of the union reuse the same shuffle of the texts; only duplicate rows are shuffled again.
    return unnest_row(
        matched.where("count = 1").unionByName(
            matched.where("count > 1").dropDuplicates(DOCUMENT_KEY)
        )
    )
