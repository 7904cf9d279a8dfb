"""Corpus jobs with production settings, run on a folder with `documents`, `labels` and `pages` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    monotonically_increasing_id,
    size,
    zeroifnull,
)

from starmart.llm.frames import join_lookup, split_words
from starmart.llm.licenses import scan_licenses
from starmart.llm.mixing import mix_sources, compute_source_rates, with_closest_seeds
from starmart.llm.packing import pack_pieces, tokenize_into_pieces
from starmart.llm.quality_model import score_quality
from starmart.llm.quality_rules import evaluate_quality
from starmart.llm.simhash import find_near_duplicate_groups
from starmart.llm.substrings import remove_repeated_spans
from starmart.llm.token_counts import count_section_tokens, prose_sections
from starmart.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from starmart.llm.winnowing import winnow_fingerprint
from starmart.sources.folders import materialize

MIX = {"weights": (5, 2, 1), "share": 1.5, "max_epochs": 2.0}

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from the folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 20-word windows, and return each document's word counts and a hash of its remaining words."""
    deduplicated = remove_repeated_spans(
        read_table(spark, folder).select("doc_id", "text"), count_as="n_removed"
    )
    remaining_words = deduplicated.select(
        "doc_id", "n_removed", split_words("text").alias("words")
    )
    return remaining_words.selectExpr(
        "doc_id",
        "size(words) + n_removed as n_words",
        "n_removed",
        "sha2(concat_ws(' ', words), 256) as kept_sha256",
    )


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in the lead, body and closing line of each document."""
    return count_section_tokens(read_table(spark, folder), prose_sections("text"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in packed 2,048-token sequences, with a checksum in place of token ids."""
    return pack_pieces(
        tokenize_into_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build the packing manifest for all documents."""
    return packing_manifest(read_table(spark, folder))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of 3.
    """
    groups = find_near_duplicate_groups(read_table(spark, folder))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) as fingerprint",
        "component_id",
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's winnowing fingerprint: the selected hashes and their positions."""
    return read_table(spark, folder).select(
        "doc_id", winnow_fingerprint("text").alias("fingerprint")
    )


def file_licenses(spark: SparkSession, folder: str, table: str = "files") -> DataFrame:
    """Return the licence of each file in a table of `doc_id`, `path` and `text`, and the file it was detected in."""
    return scan_licenses(read_table(spark, folder, table))


def _count_words(docs: DataFrame) -> DataFrame:
    word_count = size(split_words("text")).cast("bigint").alias("size")
    return materialize(
        docs.select(
            "doc_id",
            "source",
            word_count,
            monotonically_increasing_id().alias("serial"),
        )
    )


def _compute_seeded_rates(doc_sizes: DataFrame) -> DataFrame:
    return with_closest_seeds(
        doc_sizes,
        compute_source_rates(doc_sizes, size=col("size"), **MIX),
        size=col("size"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Resample the documents so that the word counts per source follow `MIX`."""
    return mix_sources(docs, _compute_seeded_rates(_count_words(docs)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    doc_sizes = _count_words(read_table(spark, folder))
    rates = _compute_seeded_rates(doc_sizes)
    sampled_sizes = (
        mix_sources(doc_sizes, rates)
        .groupBy("serial")
        .agg(F.sum("size").alias("taken"))
    )
    report = join_lookup(doc_sizes, rates, ["source"]).join(
        sampled_sizes, "serial", "left"
    )
    return report.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        "source",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked, using `URL_RULES` and the models trained from them."""
    return classify_urls(
        read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and its language and source thresholds."""
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(read_table(spark, folder)).select(
        "doc_id", *stat_columns, "base_failed", "kept"
    )


def quality_scores(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's probability of being high quality. The `held_out` 25% of labels is reserved for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    labels = (
        read_table(spark, folder, "labels")
        .where(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= threshold).cast("int")
    scored = score_quality(read_table(spark, folder), labels)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
