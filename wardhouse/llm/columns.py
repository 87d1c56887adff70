"""Shared column expressions for document text, words and row keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.frames import summarize
from wardhouse.operators.skew import get_hot_key_threshold, find_hot_keys
from wardhouse.session import get_shuffle_partitions
from wardhouse.sources.scratch import materialize

# Words are delimited by ASCII whitespace, matching the behavior of `bytes.split`.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY_TYPE = "struct<id: long, hash: long>"


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def null_to_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def to_utf8_bytes(text: Column | str = "text") -> Column:
    return null_to_empty(text).cast("binary")


def words(text: Column | str = "text") -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def row_key(*extra_columns: Column) -> Column:
    """Build a non-null join key that identifies a row by its id, text and any `extra_columns`."""
    digest = F.xxhash64(doc_id(), null_to_empty(), *extra_columns)
    # Match the stored type so that joins need no cast, which would trigger a shuffle.
    return (
        F.struct(F.coalesce(doc_id(), F.lit(0)), digest)
        .cast(ROW_KEY_TYPE)
        .alias("row_key")
    )


def find_hot_document_keys(df: DataFrame, key: str, id_column: str) -> DataFrame | None:
    """Find hot values of a `key` derived from id and text. The text is only scanned if some id is hot."""
    return None if find_hot_keys(df, [id_column]) is None else find_hot_keys(df, [key])


def _split_hot_decisions(df: DataFrame, max_copies: int) -> DataFrame:
    """Split rows that need more than `max_copies` copies across partitions, so no single task writes them all."""
    chunks = (
        df.where(f"times > {max_copies}")
        .withColumn("done", F.expr(f"explode(sequence(0, times - 1, {max_copies}))"))
        .repartition(get_shuffle_partitions(df.sparkSession), "row_key", "done")
        .withColumn("times", F.expr(f"least({max_copies}, times - done)"))
    )
    return df.where(f"times <= {max_copies}").unionByName(chunks.drop("done"))


def apply_decisions(
    documents: DataFrame,
    decisions: DataFrame,
    times: str,
    input_rows: str = "1",
    keyed_by: Sequence[Column] = (),
) -> DataFrame:
    """Filter or replicate `documents` according to `decisions`, preserving all columns.

    Each decision is keyed by `row_key(*keyed_by)`, covers `input_rows` input rows and requests `times`
    output rows. Both counts are SQL expressions. If several rows share a key, their counts are summed
    and one representative row is replicated.
    """
    totals = summarize(
        decisions, ["row_key"], times=f"sum(int({times}))", rows=f"sum({input_rows})"
    )
    copy_counts = materialize(totals.where("times > 0"))
    hot_key_threshold = get_hot_key_threshold(documents.sparkSession)
    has_duplicates, has_hot_keys = copy_counts.selectExpr(
        "any(rows > 1)", f"any(times > {hot_key_threshold})"
    ).first()
    keyed = documents.select(row_key(*keyed_by), F.struct("*").alias("row"))
    joined = (keyed.dropDuplicates(["row_key"]) if has_duplicates else keyed).join(
        copy_counts, "row_key"
    )
    if has_hot_keys:
        joined = _split_hot_decisions(joined, hot_key_threshold)
    return joined.select("row", F.explode(F.sequence(F.lit(1), "times"))).select(
        "row.*"
    )
