"""Small test corpora. All text is synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

CONFLICTING_COLUMNS = (
    "row",
    "key",
    "text_hash",
    "spans",
    "cut",
    "fingerprint",
    "rate",
    "draw",
    "kept",
    "n_words",
    "a.b",
)


def generate_text(
    seed: int, num_words: int, vocab_size: int = 5000, words_per_line: int = 17
) -> str:
    """Generate random words of two to seven letters, with lines separated by a period and a newline."""
    word_rngs = (
        Random(word_id)
        for word_id in Random(seed).choices(range(vocab_size), k=num_words)
    )
    words = [
        "".join(rng.choices("aeiourstlnmdk", k=rng.randint(2, 7))) for rng in word_rngs
    ]
    return ".\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from rows of id and text, with optional language and source."""
    records = [
        {"lang": "en", "source": "web", **dict(zip(SCHEMA.names, row, strict=False))}
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def read_texts(folder: str) -> dict[int, str | None]:
    table = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


EDGE_CASE_DOCS = [
    (1, None, None, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "ÉTÉ Été  naïve x\x1cy\x85 😀😀 中文。 it's 42nd!\n\n  end "),
    (6, generate_text(6, 80)),
    (6, generate_text(6, 80)),
    (7, generate_text(6, 80), None, "books"),
    (8, generate_text(8, 60_000)),
    (None, generate_text(9, 70)),
    (-(2**63), generate_text(10, 60), "de", None),
    (2**63 - 1, "x" * 200_000),
    (11, "again " * 3000),
]
