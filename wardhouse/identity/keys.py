"""Surrogate keys that prevent id collisions across source systems."""

from pyspark.sql import DataFrame

from wardhouse.functions.sql import in_list
from wardhouse.operators.frames import summarize
from wardhouse.staging import MODELS, select_resources

NATURAL_KEY = ["source_system", "resource_type", "resource_id"]

# A hash needs no sequence or lookup, so any job can derive the key. JSON encoding keeps field boundaries unambiguous.
SURROGATE_KEY = f"sha2(to_json(array({', '.join(NATURAL_KEY)})), 256)"


def build_key_map(bundles_df: DataFrame) -> DataFrame:
    """Map each natural key of the staged resource types to its first load time and surrogate key."""
    key_filter = f"resource_id IS NOT NULL AND {in_list('resource_type', (model.resource_type for model in MODELS))}"
    resources_df = select_resources(
        bundles_df, *NATURAL_KEY, "loaded_at", where=key_filter
    )
    return summarize(
        resources_df,
        NATURAL_KEY,
        first_loaded_at="min(loaded_at)",
        surrogate_key=SURROGATE_KEY,
    )
