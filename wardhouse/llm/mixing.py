"""Source mixing to target weights by weighted sampling without replacement, using only built-in functions.

Each source gets a word budget and is first repeated for as many complete epochs as fit. For the
remainder, each document gets an exponential sampling key divided by its quality weight (Efraimidis and
Spirakis, "Weighted Random Sampling with a Reservoir", 2006), and documents are selected in key order
until the prefix sum of their sizes reaches the budget. Documents are never truncated, so once one
does not fit, the remaining budget is filled with shorter documents in the same order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.columns import apply_decisions, doc_id, row_key, words
from wardhouse.llm.prefix_sums import with_exclusive_prefix_sum
from wardhouse.operators.frames import join_null_safe, summarize
from wardhouse.session import get_shuffle_partitions
from wardhouse.sources.scratch import materialize

MAX_EPOCHS = 3
_MIN_QUALITY = 1e-9
_MAX_QUALITY = 1e9
_BANDS_PER_TASK = 2
_BAND_KEY = ["source", "band"]


def _source_column() -> Column:
    return F.col("source").cast("string")


def lexical_variety(text_words: Column) -> Column:
    """Return a quality weight from 0 to 1 that is low for repetitive texts and nearly independent of length."""
    return F.pow(
        F.log(F.size(F.array_distinct(text_words)) + 2) / F.log(F.size(text_words) + 2),
        4,
    )


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows, assigning `weights` round-robin to sources in code point order, nulls last."""
    order = F.asc_nulls_last("source")
    partitioned = (
        documents.select(_source_column()).distinct().repartitionByRange(order)
    )
    sources = materialize(
        partitioned.withColumns({"range": F.spark_partition_id(), "whole": F.lit(0)})
    )
    ranked = with_exclusive_prefix_sum(
        sources, "rank", F.lit(1), "whole", F.col("range"), [order]
    )
    weight = F.get(
        F.lit([float(value) for value in weights]),
        (F.col("rank") % len(weights)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add a `target` word count to `sizes`, which has one (source, source_size) row per source.

    The budget is allocated by weight. Each target is capped at `max_epochs` times the source size, and the
    excess is redistributed until no more sources reach their cap. Each iteration runs one aggregation.
    """
    positive_weights = summarize(
        weights.where("weight > 0"), ["source"], weight="max(CAST(weight AS DOUBLE))"
    )
    weighted = materialize(
        join_null_safe(sizes, positive_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    )
    cap = F.col("source_size") * float(max_epochs)
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate >= cap
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_rate = weighted.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return weighted.select(
                "source",
                "source_size",
                F.least(cap, F.col("weight") * rate).alias("target"),
            )
        rate = next_rate


def _log_sampling_key(quality: Column, seed: int) -> Column:
    """Return log(exponential variate / `quality`), derived deterministically from the row key and `seed`."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64("row_key", F.lit(seed)), 12) + 0.5
    ) / float(1 << 52)
    weight = F.nanvl(quality.cast("double"), F.lit(None))
    return F.log(
        -F.log(uniform)
        / F.least(F.greatest(weight, F.lit(_MIN_QUALITY)), F.lit(_MAX_QUALITY))
    )


def _join_source_stats(
    df: DataFrame, source_stats: DataFrame, bands: DataFrame
) -> DataFrame:
    """Join one row of `source_stats` per source, replicated across `bands` so a large source is not a hot key."""
    return join_null_safe(
        df, join_null_safe(bands.select(_BAND_KEY), source_stats, ["source"]), _BAND_KEY
    )


def _with_sample_flag(budgeted: DataFrame, bands: DataFrame) -> DataFrame:
    """Add `is_drawn` so that each source's sampled sizes sum to approximately its remaining budget, `room`."""

    def with_preceding_size(df: DataFrame, band: Column) -> DataFrame:
        return with_exclusive_prefix_sum(
            df, "before", F.col("size"), "source", band, ["log_key", "row_key"]
        )

    fits_budget = F.expr("before < room AND before + size <= room")
    ranked = materialize(
        with_preceding_size(budgeted, F.col("band"))
        .withColumn("is_drawn", fits_budget)
        .drop("before")
    )
    shortfalls = summarize(
        ranked, ["source"], gap="max(room) - sum(IF(is_drawn, size, 0))"
    )
    unsampled = _join_source_stats(ranked.where("NOT is_drawn"), shortfalls, bands)
    short_first = with_preceding_size(
        unsampled, F.expr("struct(size > gap AS is_long, band)")
    )
    second_pass = short_first.withColumn("is_drawn", F.expr("before + size / 2 < gap"))
    return ranked.where("is_drawn").unionByName(second_pass.select(ranked.columns))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    quality: Column | Callable[[Column], Column] = lexical_variety,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document appears in the mix.

    Returns one row per input row: doc_id, source, size in words, source_size, target, repeats, taken and row_key.

    `weights` has (source, weight) rows. Null is treated as its own source, and sources without a positive
    weight get no budget. The total budget is `budget_share` of all words. Documents are sampled whole, at
    most `max_epochs` times, and each source ends up within half a document of its target. `quality`
    is a column or a function of the word array; documents with null or non-positive quality are
    sampled last. The same rows and `seed` produce the same mix regardless of partitioning.
    A null or blank text has size 0. Duplicate rows share a sampling key and are sampled consecutively.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    quality_col = quality if isinstance(quality, Column) else F.lit(None)
    tokenized = documents.select(
        doc_id(),
        _source_column(),
        row_key(_source_column()),
        words().alias("words"),
        quality_col.alias("given"),
    )
    weight = F.col("given") if isinstance(quality, Column) else quality(F.col("words"))
    # A band of this width holds less than one task's share of a source, regardless of the quality weights.
    bands_per_unit = _BANDS_PER_TASK * get_shuffle_partitions(documents.sparkSession)
    keyed = tokenized.withColumns(
        {
            "size": F.size("words").cast("long"),
            "log_key": _log_sampling_key(weight, seed),
        }
    )
    banded = materialize(keyed.drop("words", "given")).withColumn(
        "band", F.floor(F.col("log_key") * bands_per_unit)
    )

    bands = materialize(summarize(banded, _BAND_KEY, size="sum(size)"))
    targets = compute_source_targets(
        summarize(bands, ["source"], source_size="sum(size)"),
        weights,
        budget_share,
        max_epochs,
    )
    budgets = targets.selectExpr(
        "*",
        "coalesce(floor(try_divide(target, source_size)), 0) AS epochs",
        "target - epochs * source_size AS room",
    )
    plan = _with_sample_flag(
        _join_source_stats(banded, budgets, bands), bands
    ).withColumn("repeats", F.expr("int(epochs) + int(is_drawn)"))
    return plan.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "repeats",
        "size * repeats AS taken",
        "row_key",
    )


def mix_sources(documents: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return each document, with all its columns, repeated the number of times set by `plan_mix`."""
    return apply_decisions(
        documents,
        plan_mix(documents, weights, **options),
        times="repeats",
        keyed_by=[_source_column()],
    )
