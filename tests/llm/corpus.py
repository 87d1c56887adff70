"""Helpers for building small test corpora. All text defined here is synthetic."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.sources.schemas import create_literal_df

SCHEMA = "doc_id long, text string, lang string, source string"
# Intermediate column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """anchor band before bucket cell component_id content fingerprint given home mask node page position
    record routes row row_key score shard site size slot start target times toxic weight words""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, blank and very long text, unusual whitespace, ties and duplicates."""
    rng = Random(0)
    shared_text = random_text(rng, 60)
    duplicate_row_text = random_text(rng, 50)
    return [
        (1, None, "en", "web"),
        (2, "", "en", None),
        (3, " \t\r\n\x0b\x0c", None, "web"),
        (4, shared_text, "en", "web"),
        (5, shared_text, "de", "books"),
        (6, shared_text.replace(" ", " \n", 3), "en", "books"),
        (7, duplicate_row_text, "en", "web"),
        (7, duplicate_row_text, "en", "web"),
        (7, random_text(rng, 40), "en", "web"),
        (None, random_text(rng, 45), "en", "web"),
        (None, None, None, None),
        (-(2**63), "Größe\u00a0ÉTÉ 中文\u2003🙂 \x00 \x1c e\u0301", "fr", "Äther"),
        (2**63 - 1, "one", "en", "web"),
        (8, "\n".join(random_text(rng, 100) for _ in range(800)), "en", "books"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, list(rows), SCHEMA)


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("in the way") for name in CONFLICTING_COLUMN_NAMES}
    )


def read_sample_table(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_sample_rows(data_dir: str) -> list[tuple]:
    return [
        (row["doc_id"], row["text"], row["lang"], row["source"])
        for row in read_sample_table(data_dir)
    ]
