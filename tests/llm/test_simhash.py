import re
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from xxhash import xxh64_intdigest

from starmart.errors import InvalidRequest
from starmart.llm import simhash
from starmart.llm.jobs import simhash_components
from starmart.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
    shard_masks,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    create_documents_df,
    generate_text,
    read_texts,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_sample_corpus_matches_brute_force(spark, medium):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in read_texts(medium).items()
    }
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*map(fingerprints.get, pair)) <= 3
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(simhash_components(spark, medium), expected)


@pytest.mark.parametrize(
    ("shard_bytes", "max_distance"), [(0, 7), (2, 3), (3, 3), (4, 3), (3, 0)]
)
def test_at_least_one_shard_mask_excludes_all_changed_bytes(shard_bytes, max_distance):
    masks = shard_masks(shard_bytes, max_distance)
    for changed_bytes in combinations(range(8), max_distance):
        assert any(
            mask & sum(255 << 8 * position for position in changed_bytes) == 0
            for mask in masks
        )


@pytest.mark.parametrize(
    ("max_distance", "shard_bytes", "block_size"),
    [(3, 3, 1024), (3, 3, 7), (3, 4, 30), (5, 0, 200)],
)
def test_skewed_shards_preserve_components(
    spark, session_conf, monkeypatch, max_distance, shard_bytes, block_size
):
    session_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    monkeypatch.setattr(simhash, "_TALLIES_AT_ONCE", 500)
    rng = Random(block_size)
    fingerprints = [rng.getrandbits(64) for _ in range(4)]
    for _ in range(600):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6)))
        )
    fingerprints = sorted({value - 2**63 for value in fingerprints})
    fingerprints_df = spark.createDataFrame(zip(fingerprints), "fingerprint bigint")
    actual = collect_rows(
        link_fingerprints(fingerprints_df, max_distance, shard_bytes, block_size)
    )
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert reference_connected_components(
        fingerprints, actual
    ) == reference_connected_components(fingerprints, expected)


def test_skewed_shard_avoids_all_pairs_comparison(spark):
    fingerprints_df = spark.range(8192).select(xxhash64("id").alias("fingerprint"))
    tile_sizes_df = (
        simhash.assign_index_tiles(
            fingerprints_df, shard_bytes=0, max_distance=3, block_size=8
        )
        .groupBy("tile")
        .count()
    )
    max_tile_size, pair_count = tile_sizes_df.selectExpr(
        "max(count)", "sum(count * (count - 1) / 2)"
    ).first()
    assert max_tile_size <= 4 * 8 and pair_count < 0.4 * 8192 * 8191 / 2


def test_fingerprints_in_same_cell_are_split_into_blocks(spark):
    # Both 32-bit halves are equal, so every fingerprint maps to cell 0 of 16.
    fingerprints_df = spark.range(1024).selectExpr(
        "shiftleft(id, 32) + id as fingerprint"
    )
    tile_sizes_df = (
        simhash.assign_index_tiles(
            fingerprints_df, shard_bytes=0, max_distance=3, block_size=64
        )
        .groupBy("tile")
        .count()
    )
    assert tile_sizes_df.select(F.max("count")).first()[0] <= 3 * 64
    edges = collect_rows(
        link_fingerprints(fingerprints_df, shard_bytes=0, block_size=64)
    )
    assert set(
        reference_connected_components(
            [row[0] for row in fingerprints_df.collect()], edges
        ).values()
    ) == {0}


def test_assigns_fingerprints_and_components_to_edge_case_rows(odd_docs):
    groups_df = find_near_duplicate_groups(odd_docs).select(
        "doc_id", "fingerprint", "component_id"
    )
    canonical_ids = {2: 1, 3: 1, 7: 6}
    signed_hashes = [
        (reference_simhash(row[1]) + 2**63) % 2**64 - 2**63 for row in EDGE_CASE_DOCS
    ]
    expected = [
        (row[0], value, canonical_ids.get(row[0], row[0]))
        for row, value in zip(EDGE_CASE_DOCS, signed_hashes, strict=True)
    ]
    assert_same_rows(groups_df, expected)


def test_keeps_exactly_one_row_per_duplicate_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        deduplicated_df.drop("lang", "source"),
        {
            (*row[:2], *CONFLICTING_COLUMNS)
            for row in EDGE_CASE_DOCS
            if row[0] not in (2, 3, 7)
        },
    )


def test_drops_near_duplicates_and_prefers_non_null_ids(spark):
    text = generate_text(1, 4000)
    docs_df = create_documents_df(
        spark,
        [
            (None, text),
            (8, text.upper()),
            (5, f"{text} more"),
            (9, generate_text(2, 4000)),
        ],
    )
    assert_same_rows(drop_near_duplicates(docs_df).select("doc_id"), [(5,), (9,)])


def test_handles_empty_input_and_rejects_unsupported_distance(no_docs):
    assert drop_near_duplicates(no_docs).count() == 0
    with pytest.raises(InvalidRequest):
        link_fingerprints(no_docs, max_distance=8)
