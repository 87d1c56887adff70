"""Data quality gates for the raw table (after a load) and for staged observations."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from wardhouse.functions.documents import with_entry_count
from wardhouse.operators.frames import union_by_name, summarize
from wardhouse.staging import OBSERVATION, select_resources

# Expected row count range (inclusive) for each gate. Adjust per deployment.
RAW_ROW_BOUNDS = (1_000, 40_000)
OBSERVATION_ROW_BOUNDS = (10_000, 500_000)

# LOINC code for HbA1c in percent, and its physiologically plausible range.
HBA1C_PERCENT_CODE = "4548-4"
PLAUSIBLE_HBA1C_RANGE = (3.0, 20.0)

IS_IMPLAUSIBLE_HBA1C = (
    f"observation_code = '{HBA1C_PERCENT_CODE}' "
    f"AND value_quantity NOT BETWEEN {PLAUSIBLE_HBA1C_RANGE[0]} AND {PLAUSIBLE_HBA1C_RANGE[1]}"
)
STAGING_INPUT = OBSERVATION.only("patient_id", "observation_code", "value_quantity")


class Expectation(NamedTuple):
    """A count, expressed as a SQL aggregate, and its inclusive bounds."""

    name: str
    observed: str
    bounds: tuple[int, int] = (0, 0)


class GateFailedError(ValueError):
    """Raised to abort a run. `results` holds all check results and `failed` the names of the failed checks."""

    def __init__(self, gate_name: str, results: list[dict]):
        self.results = results
        self.failed = [
            result["check_name"] for result in results if not result["success"]
        ]
        super().__init__(f"{gate_name} failed its checks: {', '.join(self.failed)}")


def evaluate_expectations(
    df: DataFrame, expectations: Sequence[Expectation]
) -> DataFrame:
    """Return one (check_name, observed, success, checkpoint_success) row per expectation, in a single pass."""
    results_sql = ", ".join(
        f"struct('{name}' AS check_name, {count} AS observed, {count} BETWEEN {low:d} AND {high:d} AS success)"
        for name, count, (low, high) in expectations
    )
    return df.selectExpr(f"array({results_sql}) AS results").selectExpr(
        "inline(results)", "array_min(results.success) AS checkpoint_success"
    )


def enforce_gate(gate_name: str, results_df: DataFrame) -> dict:
    """Raise `GateFailedError` if any check failed. Otherwise return a summary for the run log."""
    results = [row.asDict() for row in results_df.drop("checkpoint_success").collect()]
    success_count = sum(result["success"] for result in results)
    if success_count < len(results):
        raise GateFailedError(gate_name, results)
    return {
        "checkpoint_name": gate_name,
        "evaluated": len(results),
        "successful": success_count,
        "results": results,
    }


def check_raw(
    bundles: DataFrame,
    row_bounds: tuple[int, int] = RAW_ROW_BOUNDS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Evaluate the raw gate's checks: row count, null documents, duplicate IDs and empty bundles.

    `counted` holds the raw_bundle_id and entry_count of additional bundles that have already been parsed.
    """
    flagged_df = with_entry_count(bundles, "raw_bundle").selectExpr(
        "*", "raw_bundle IS NULL AS is_missing"
    )
    counts_by_id = summarize(
        flagged_df if counted is None else union_by_name([flagged_df, counted]),
        ["raw_bundle_id"],
        copies="count(*)",
        missing="count_if(is_missing)",
        empty="count_if(entry_count = 0)",
    )
    return evaluate_expectations(
        counts_by_id,
        [
            Expectation("row_count", "coalesce(sum(copies), 0)", row_bounds),
            Expectation("raw_bundle_not_null", "coalesce(sum(missing), 0)"),
            Expectation(
                "raw_bundle_id_unique",
                "coalesce(sum(copies) FILTER (WHERE copies > 1), 0)",
            ),
            Expectation("entry_not_empty", "coalesce(sum(empty), 0)"),
        ],
    )


def find_empty_bundles(bundles: DataFrame) -> DataFrame:
    """Return the bundles that fail the raw gate's entry_not_empty check, with their lineage columns."""
    lineage_columns = (
        "raw_bundle_id",
        "load_id",
        "source_system",
        "source_filename",
        "file_row_number",
    )
    return select_resources(
        bundles, *lineage_columns, where="entry_index IS NULL", keep_empty=True
    )


def check_staging(
    observations: DataFrame, row_bounds: tuple[int, int] = OBSERVATION_ROW_BOUNDS
) -> DataFrame:
    """Evaluate the staging gate's checks: HbA1c range, non-null patient references and row count."""
    return evaluate_expectations(
        observations,
        [
            Expectation("hba1c_in_range", f"count_if({IS_IMPLAUSIBLE_HBA1C})"),
            Expectation("patient_id_not_null", "count_if(patient_id IS NULL)"),
            Expectation("row_count", "count(*)", row_bounds),
        ],
    )
