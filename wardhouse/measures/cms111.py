"""CMS111: minutes from arrival to departure in the emergency department (ED), for admitted patients."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.sql import coalesce_none_label
from wardhouse.marts.providers import with_provider_name
from wardhouse.measures.period import Period
from wardhouse.operators.frames import summarize
from wardhouse.operators.quantiles import describe_by_group
from wardhouse.operators.skew import skew_aware_join
from wardhouse.operators.timeline import Timeline, total, with_next_event
from wardhouse.sources.scratch import materialize
from wardhouse.staging import ENCOUNTER
from wardhouse.terminology.value_sets import ED_VISIT, Terminology

ADMISSION_WITHIN_HOURS = 24

# The deduplication key for visits, mapped to the source encounter columns.
VISIT_COLUMNS = {
    "ed_encounter_id": "encounter_id",
    "patient_id": "patient_id",
    "ed_arrival": "encounter_start",
    "ed_departure": "encounter_end",
    "ed_time_minutes": "encounter_duration_minutes",
    "service_provider_id": "service_provider_id",
    "service_provider_display": "service_provider_display",
}
INPUT = ENCOUNTER.only(
    *VISIT_COLUMNS.values(),
    *ENCOUNTER.code_columns,
    "encounter_start_local_date",
    "is_ed_encounter",
    "is_inpatient_encounter",
    repeats_matter=False,
)


def with_emergency_flags(encounters: DataFrame, terminology: Terminology) -> DataFrame:
    """Add by_value_set (ED type code) and is_ed_visit (ED type code or class, with a positive duration)."""
    flagged = terminology.flag(
        encounters, "by_value_set", ED_VISIT, *ENCOUNTER.code_columns
    )
    return flagged.selectExpr(
        "*",
        "((is_ed_encounter OR by_value_set) AND encounter_duration_minutes > 0) IS TRUE AS is_ed_visit",
    )


def with_admission(visits: DataFrame, encounters: DataFrame) -> DataFrame:
    """Add admission_start: the patient's first inpatient start within a day of `ed_departure`, or null."""
    admissions = encounters.where("is_inpatient_encounter").selectExpr(
        "patient_id", "encounter_start AS admission_start"
    )
    in_admission_window = (
        f"admission_start <= ed_departure + INTERVAL {ADMISSION_WITHIN_HOURS} HOURS"
    )
    return with_next_event(
        visits, admissions, "patient_id", "ed_departure", "admission_start"
    ).selectExpr(
        *visits.columns,
        f"IF({in_admission_window}, admission_start, NULL) AS admission_start",
    )


def emergency_visits(
    encounters: DataFrame,
    terminology: Terminology,
    period: Period | None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return deduplicated ED visits starting in `period` (any date if None), with any subsequent admission.

    The admission may be at any facility and may fall after the period. arrival_date is the local date.
    `extra_columns` are additional encounter columns to keep; if duplicates conflict, the minimum is used.
    """
    in_period = period.contains("encounter_start_local_date") if period else "true"
    ed_encounters = with_emergency_flags(
        encounters.where(in_period), terminology
    ).where("is_ed_visit")
    visits = summarize(
        ed_encounters.withColumnsRenamed(
            {source: name for name, source in VISIT_COLUMNS.items()}
        ),
        list(VISIT_COLUMNS),
        arrival_date="min(encounter_start_local_date)",
        **{column: f"min({column})" for column in extra_columns},
        by_class="bool_or(is_ed_encounter)",
        by_value_set="bool_or(by_value_set)",
    )
    return with_admission(visits, encounters).selectExpr(
        "*", "admission_start IS NOT NULL AS admitted"
    )


def measure(
    encounters: DataFrame, terminology: Terminology, period: Period
) -> DataFrame:
    """Build the measure table: one row per admitted visit, with exact overall and facility median ED times."""
    # Visits with no facility get a separate group; the prefix keeps ids from colliding with 'unknown' or 'overall'.
    group_expr = (
        "coalesce('facility ' || service_provider_id, 'unknown') AS median_group"
    )
    visits = emergency_visits(encounters, terminology, period)
    admitted = materialize(
        visits.where("admitted").selectExpr(*VISIT_COLUMNS, group_expr)
    )
    exploded = admitted.selectExpr(
        "explode(array('overall', median_group)) AS median_group", "ed_time_minutes"
    )
    medians = describe_by_group(
        exploded, ["median_group"], "ed_time_minutes", {"median": 0.5}
    )
    medians = materialize(medians.select("median_group", "median"))
    return skew_aware_join(admitted, medians, ["median_group"]).select(
        *VISIT_COLUMNS,
        *map(F.expr, period.columns()),
        medians.where("median_group = 'overall'")
        .select("median")
        .scalar()
        .alias("median_ed_time_minutes_overall"),
        F.col("median").alias("median_ed_time_minutes_by_facility"),
    )


def build_facility_report(visits: DataFrame, organizations: DataFrame) -> DataFrame:
    """Report quarterly and annual ED times per facility for one year's admitted `visits`, ranked by median."""
    exploded = visits.where("admitted").selectExpr(
        f"{coalesce_none_label('service_provider_id')} AS facility_id",
        "explode(array('Q' || quarter(arrival_date), 'YEAR')) AS period",
        "ed_time_minutes",
    )
    quantiles = {"median_minutes": 0.5, "p90_minutes": 0.9}
    facility_stats = materialize(
        describe_by_group(
            exploded, ["facility_id", "period"], "ed_time_minutes", quantiles
        )
    )
    tie_counts = summarize(
        facility_stats, ["period", "median_minutes"], facilities="count(*)"
    )
    ranks = (
        Timeline.of(tie_counts, ["period"], ["median_minutes"])
        .before(faster=total("facilities"))
        .rows
    )
    ranked = skew_aware_join(facility_stats, ranks, ["period", "median_minutes"])
    return with_provider_name(
        ranked, organizations, "facility_id", "facility_name"
    ).selectExpr(
        "facility_id",
        "period",
        "facility_name",
        "value_count AS visit_count",
        "mean_value AS mean_minutes",
        *quantiles,
        "CAST(faster + 1 AS INT) AS speed_rank",
    )
