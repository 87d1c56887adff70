"""Fuzzy matching of likely duplicate patient records for manual review.

Two records match if their birth dates and first names are equal and their last names have an edit
distance of at most one. Distinct names are joined on keys that only matching names share, which
avoids generating non-matching pairs.
"""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.frames import get_last_per_key, union_by_name, summarize
from wardhouse.operators.skew import skew_aware_join
from wardhouse.session import get_shuffle_partitions
from wardhouse.sources.scratch import materialize
from wardhouse.staging.patient import patient_records

RECORDS_PER_TILE = 256

_BLOCKING_KEY = ["birth_date", "first_name"]
_NAME_KEY = [*_BLOCKING_KEY, "last_name"]


def _normalize_names(names: pd.Series) -> pd.Series:
    """Lowercase names and strip accents and non-letters. Uses pandas because Spark has no Unicode normalization."""
    return names.map(
        lambda name: "".join(
            filter(str.isalpha, unicodedata.normalize("NFD", name or "").lower())
        )
    )


def prepare_match_records(bundles_df: DataFrame) -> DataFrame:
    """Return the birth date and normalized names from each patient's latest record, if all three are present."""
    latest_df = get_last_per_key(
        patient_records(bundles_df, *_NAME_KEY),
        ["patient_id"],
        ["loaded_at", "raw_bundle_id", "entry_index"],
    )
    normalize_udf = F.pandas_udf(_normalize_names, "string")
    normalized_df = latest_df.select(
        "patient_id",
        "birth_date",
        *(
            normalize_udf(column).alias(column)
            for column in ("first_name", "last_name")
        ),
    )
    return materialize(normalized_df).where(
        "birth_date IS NOT NULL AND first_name <> '' AND last_name <> ''"
    )


def _single_edit_name_pairs(names: DataFrame) -> DataFrame:
    """Find pairs of last names within a block that differ by one substitution, insertion or deletion.

    The join key includes a pattern: a name with a wildcard either replacing one letter or inserted
    at one position. Name a matches name b if and only if replacing a letter of a yields one of b's
    patterns. Each pattern is shared by at most one name per letter of the alphabet.
    """
    substitutions = "transform(sequence(1, length(last_name)), i -> xxhash64(overlay(last_name, '?', i, 1)))"
    insertions = "transform(sequence(1, length(last_name) + 1), i -> xxhash64(overlay(last_name, '?', i, 0)))"
    left_df, right_df = (
        names.selectExpr(
            *_BLOCKING_KEY,
            f"last_name AS name_{side}",
            f"tiles AS tiles_{side}",
            f"explode({keys}) AS pattern",
        )
        for side, keys in (
            ("a", substitutions),
            ("b", f"concat({substitutions}, {insertions})"),
        )
    )
    is_canonical_order = "length(name_a) > length(name_b) OR name_a < name_b"
    # Spark's size estimate ignores the explode, so without the hint it might broadcast millions of patterns.
    pairs_df = left_df.join(right_df.hint("merge"), [*_BLOCKING_KEY, "pattern"])
    return (
        pairs_df.where(f"({is_canonical_order}) AND levenshtein(name_a, name_b, 1) = 1")
        .drop("pattern")
        .distinct()
    )


def candidate_pairs(
    records_df: DataFrame, tile_records: int = RECORDS_PER_TILE
) -> DataFrame:
    """Return all matching pairs and their edit distance from the materialized output of `prepare_match_records`.

    To avoid skew, records with the same name are hashed into tiles of about `tile_records` rows. Tile
    pairs are then repartitioned so that no single task writes all the pairs for a very common name.
    """
    names_df = materialize(
        summarize(
            records_df,
            _NAME_KEY,
            tiles=f"CAST(ceil(count(*) / {tile_records}) AS INT)",
            n="count(*)",
        )
    )
    exact_matches_df = names_df.where("n > 1").selectExpr(
        *_BLOCKING_KEY,
        "last_name AS name_a",
        "tiles AS tiles_a",
        "last_name AS name_b",
        "tiles AS tiles_b",
    )
    pairs_df = (
        union_by_name([exact_matches_df, _single_edit_name_pairs(names_df)])
        .selectExpr("*", "explode(sequence(0, tiles_a - 1)) AS tile_a")
        .selectExpr("*", "explode(sequence(0, tiles_b - 1)) AS tile_b")
        .repartition(
            get_shuffle_partitions(records_df.sparkSession),
            *_BLOCKING_KEY,
            "name_a",
            "tile_a",
            "name_b",
            "tile_b",
        )
    )
    tiled_df = skew_aware_join(records_df, names_df.where("tiles > 1"), _NAME_KEY)
    for side in "ab":
        patients_df = tiled_df.selectExpr(
            *_BLOCKING_KEY,
            f"last_name AS name_{side}",
            f"pmod(hash(patient_id), coalesce(tiles, 1)) AS tile_{side}",
            f"patient_id AS id_{side}",
        )
        pairs_df = pairs_df.join(
            patients_df, [*_BLOCKING_KEY, f"name_{side}", f"tile_{side}"]
        )
    return pairs_df.where("name_a <> name_b OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS patient_id_a",
        "greatest(id_a, id_b) AS patient_id_b",
        "birth_date",
        "IF(name_a = name_b, 0, 1) AS name_distance",
    )
