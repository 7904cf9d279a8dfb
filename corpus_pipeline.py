"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the source table directory. All stages
except the last preserve their input columns, including arbitrary extra columns. Texts are never truncated, and
empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starmart.llm.jobs import mixed_documents, packing_manifest, read_table
from starmart.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from starmart.llm.quality_rules import drop_low_quality
from starmart.llm.simhash import drop_near_duplicates
from starmart.llm.stages import run_stages
from starmart.llm.substrings import remove_repeated_spans
from starmart.session import build_session
from starmart.sources.folders import materialize, scratch_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    A null language or source forms its own group. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates.

    Null ids sort last and ties are broken by text hash. Duplicate rows collapse into one, and all texts without
    words form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of 20 or more words, keeping the first occurrence, and recompute `n_chars`.

    No rows are dropped, even if their text is or becomes empty. Null ids sort last, and duplicate rows are treated
    as one document.
    """
    deduped = remove_repeated_spans(docs, window=20)
    return (
        deduped.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target size.

    Copies keep their id, and rows with the same id (or a null id) share one random draw. A null source sorts last,
    and null or empty text has size 0.
    """
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a manifest assigning each piece of each document copy to a position in a training sequence.

    Every row is packed regardless of its id, and null or empty text becomes a single end token. Ties in length are
    broken by hash.
    """
    return packing_manifest(docs)


def fill_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack rows as in `pack_sequences`, but return the assembled sequences with their token ids."""
    return assemble_sequences(pack_pieces(tokenize_into_pieces(docs)))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as write_scratch:
        for _, stage in intermediate_stages:
            docs = write_scratch(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Write training sequences for the documents in a folder. Rerun to resume after a failure."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--folder", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--location", required=True, help="folder that keeps the result of every stage"
    )
    parser.add_argument(
        "--manifest",
        action="store_true",
        help="end with each piece's place instead of the sequences",
    )
    options = parser.parse_args(argv)
    stages = (
        STAGES if options.manifest else [*STAGES[:-1], ("sequences", fill_sequences)]
    )
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    for result in run_stages(spark, stages, options.folder, options.location):
        print(
            result.name,
            "reused" if result.reused else "written",
            result.rows,
            result.path,
            sep="\t",
        )


if __name__ == "__main__":
    main()
