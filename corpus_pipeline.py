"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
corpus tables. All stages except packing preserve the input columns, including any extra ones.
Text is never truncated, and null text is treated as empty. Null doc_id values are passed through,
a null source is treated as its own source, both deduplication stages keep one copy of identical
rows, and every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.llm.exact_dedup import drop_exact_duplicates
from wardhouse.llm.jobs import SOURCE_WEIGHT_CYCLE, read_table, train_toxicity_lexicon
from wardhouse.llm.mixing import mix_sources, assign_cyclic_weights
from wardhouse.llm.packing import pack_documents
from wardhouse.llm.simhash import drop_near_duplicates
from wardhouse.llm.toxicity import drop_toxic
from wardhouse.session import configure
from wardhouse.sources.scratch import new_scratch_path, scratch_scope


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_lexicon(spark, sf_dir))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Fully identical rows are deduplicated too."""
    configure(spark)
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (4-word shingle SimHashes, linked at Hamming distance <= 4)."""
    configure(spark)
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document zero to three times to match source weights that cycle through 5, 2, 1."""
    configure(spark)
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return chunks of token ids packed into 1,024-token sequences."""
    configure(spark)
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
