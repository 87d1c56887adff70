"""Jobs that run the corpus operators with production settings on a directory of `<table>.parquet` tables.

The tables are documents (doc_id, text, lang, source, n_chars), pages (page_id, url, html) and
labels (doc_id, toxic). Each job returns one compact row per document, page or piece. The underlying
operators also return the texts, spans and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.exact_dedup import exact_duplicate_groups
from wardhouse.llm.language import LanguageModels
from wardhouse.llm.mixing import plan_mix, assign_cyclic_weights
from wardhouse.llm.packing import pack_documents
from wardhouse.llm.sharding import assign_shards, jump_hash
from wardhouse.llm.simhash import find_near_duplicate_groups
from wardhouse.llm.style_tree import extract_main_text
from wardhouse.llm.substring_dedup import remove_repeated_passages
from wardhouse.llm.toxicity import THRESHOLD, Lexicon, score_documents
from wardhouse.session import configure

NUM_SHARDS = 16
SOURCE_WEIGHT_CYCLE = (5, 2, 1)


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{table}.parquet")


def _in_fold(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _is_toxicity_holdout() -> Column:
    return _in_fold(5, 0)


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train the toxicity lexicon on 80% of the labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").where(~_is_toxicity_holdout())
    return Lexicon().trained(read_table(spark, data_dir), train_labels)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and the lowest doc_id in its connected component.

    Two documents are connected if their fingerprints are within Hamming distance 4.
    """
    groups = find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(read_table(spark, data_dir))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document in its exact duplicate group, ignoring whitespace."""
    return exact_duplicate_groups(read_table(spark, data_dir)).drop("row_key")


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, plus grown_shard, its assignment if one more shard were added."""
    return assign_shards(read_table(spark, data_dir), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        jump_hash(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, cycling source weights 5, 2, 1."""
    documents = read_table(spark, data_dir)
    plan = plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHT_CYCLE))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scored = score_documents(
        read_table(spark, data_dir), train_toxicity_lexicon(spark, data_dir)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on 75% of the corpus, flagging held-out documents."""
    documents = read_table(spark, data_dir)
    is_holdout = _in_fold(4, 2)
    predictions = LanguageModels.train(documents.where(~is_holdout)).identify(documents)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "bits"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicated 35-word passages and hash the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


JOBS = (
    page_texts,
    language_predictions,
    toxicity_scores,
    exact_duplicates,
    near_duplicates,
    repeated_passages,
    source_mix,
    packed_pieces,
    shard_assignments,
)
