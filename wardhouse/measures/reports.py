"""CMS122 reports: the overall rate, breakdowns, audits and sensitivity analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.sql import (
    ALL_LABEL,
    NONE_LABEL,
    to_select_exprs,
    case_when_label,
    coalesce_none_label,
    percent,
    quoted,
)
from wardhouse.marts.providers import with_provider_name
from wardhouse.measures import cms122
from wardhouse.measures.period import Period
from wardhouse.operators.frames import summarize
from wardhouse.quality.gates import PLAUSIBLE_HBA1C_RANGE
from wardhouse.staging import ENCOUNTER, OBSERVATION, Model, Staged, observation_model
from wardhouse.staging.observation import HBA1C_CODES
from wardhouse.terminology.value_sets import HBA1C, Terminology

# The national poor-control rate that CMS published for 2024, in percent.
BENCHMARK_PCT = 27.3

ATTRIBUTION_INPUT = ENCOUNTER.only(
    "encounter_id", "encounter_start", "practitioner_npi", repeats_matter=False
)

# HbA1c result filters by scenario: the measure's own, plus alternatives that each address one data quality issue.
RESULT_RULES = {
    "observed": "status = 'final'",
    "with_revised_results": "status IN ('final', 'amended', 'corrected')",
    "with_preliminary_results": "status IN ('final', 'preliminary')",
    "plausible_values_only": "status = 'final' AND value_quantity BETWEEN {} AND {}".format(
        *PLAUSIBLE_HBA1C_RANGE
    ),
}

_RATE_AGGREGATES = {
    "denominator": "count(*)",
    "numerator": "count_if(in_numerator)",
    "rate_pct": percent("count_if(in_numerator)", "count(*)"),
}


def rate(measure: DataFrame) -> DataFrame:
    """One row: the denominator, each numerator pathway, the rate and the national benchmark."""
    pathway_aggregates = {
        reason.lower(): f"count_if(numerator_reason = '{reason}')"
        for reason in cms122.NUMERATOR_REASONS
    }
    return summarize(measure, [], **_RATE_AGGREGATES, **pathway_aggregates).selectExpr(
        "denominator",
        *pathway_aggregates,
        "numerator",
        "rate_pct",
        f"{BENCHMARK_PCT}D AS benchmark_pct",
    )


def numerator_breakdown(measure: DataFrame) -> DataFrame:
    """Return non-empty pathways by descending patient count, with percentages rounded to one decimal place."""
    count_exprs = {reason: reason.lower() for reason in cms122.NUMERATOR_REASONS}
    count_exprs["CONTROLLED (not in numerator)"] = "denominator - numerator"
    stack_args = ", ".join(
        f"{quoted(category)}, {count_expr}"
        for category, count_expr in count_exprs.items()
    )
    # Use integer arithmetic so floating-point error cannot round an exact half down.
    pct_tenths_expr = "(2000 * patient_count + denominator) DIV (2 * denominator)"
    return (
        rate(measure)
        .selectExpr(
            "denominator",
            f"stack({len(count_exprs)}, {stack_args}) AS (category, patient_count)",
        )
        .where("patient_count > 0")
        .selectExpr("category", "patient_count", f"({pct_tenths_expr}) / 10D AS pct")
        .orderBy(F.desc("patient_count"), "category")
    )


def funnel(eligibility: DataFrame, measure: DataFrame, period: Period) -> DataFrame:
    """Count the patients remaining after each denominator rule and reconcile the last count with the measure.

    The encounter step counts distinct patients while the measure counts rows, so duplicates cause a mismatch.
    """
    steps = {
        "All patients": "count_if(outcome <> 'measured')",
        "Diabetic diagnosis": "count_if(outcome IN ('deceased', 'age', 'no_encounter', 'eligible'))",
        "Alive": "count_if(outcome IN ('age', 'no_encounter', 'eligible'))",
        f"Age {cms122.MIN_AGE}-{cms122.MAX_AGE}": "count_if(outcome IN ('no_encounter', 'eligible'))",
        f"Qualifying encounter in {period}": "count(DISTINCT IF(outcome = 'eligible', patient_id, NULL))",
        "Final denominator": "count_if(outcome = 'measured')",
    }
    combined = eligibility.select("patient_id", "outcome").union(
        measure.selectExpr("patient_id", "'measured'")
    )
    stack_args = ", ".join(
        f"{index + 1}, {quoted(step)}, counts[{index}]"
        for index, step in enumerate(steps)
    )
    return combined.selectExpr(
        f"array({', '.join(steps.values())}) AS counts"
    ).selectExpr(
        f"stack({len(steps)}, {stack_args}) AS (step_number, step, patient_count)",
        "element_at(counts, -2) = element_at(counts, -1) AS matches_measure",
    )


def get_hba1c_flag_input(lab_system: str) -> Model:
    """Return the staging model that `filter_flagged_hba1c` needs in addition to the measure's inputs."""
    return observation_model(lab_system).only("is_hba1c").coded_as(HBA1C_CODES)


def filter_flagged_hba1c(observations: DataFrame, period: Period) -> DataFrame:
    """Return the period's HbA1c tests of any status, using the staging flag rather than the value sets."""
    return observations.where(f"is_hba1c AND {period.contains('effective_local_date')}")


def pathway_audit(
    outcomes: DataFrame, observations: DataFrame, period: Period
) -> DataFrame:
    """Check each patient's pathway against an independent count of their HbA1c tests."""
    test_counts = summarize(
        filter_flagged_hba1c(observations, period),
        ["patient_id"],
        tests="count(DISTINCT observation_id)",
    )
    return outcomes.join(test_counts, "patient_id", "left").selectExpr(
        "patient_id",
        "coalesce(numerator_reason, 'CONTROLLED') AS pathway",
        "hba1c_value",
        "coalesce(tests, 0) AS hba1c_count",
        f"""CASE pathway
            WHEN 'NO_RESULT' THEN hba1c_count = 0
            WHEN 'POOR_CONTROL' THEN (hba1c_value > {cms122.POOR_CONTROL_THRESHOLD}) IS TRUE
            WHEN 'ABSENT_RESULT' THEN hba1c_value IS NULL
            ELSE hba1c_count > 0
        END AS consistent""",
    )


def compute_stratified_rates(measure: DataFrame, period: Period) -> DataFrame:
    """Compute the rate for every combination of gender, race, ethnicity and age band, with all subtotals."""
    strata = {
        name: coalesce_none_label(name) for name in ("gender", "race", "ethnicity")
    }
    strata["age_band"] = case_when_label(
        {"18-44": f"{period.age()} < 45", "45-64": f"{period.age()} < 65"}, "65-75"
    )
    cube = measure.selectExpr(*to_select_exprs(strata), "in_numerator").cube(*strata)
    return cube.agg(*map(F.expr, to_select_exprs(_RATE_AGGREGATES))).fillna(ALL_LABEL)


def compute_practitioner_rates(
    outcomes: DataFrame, encounters: DataFrame, practitioners: DataFrame, period: Period
) -> DataFrame:
    """Compute the rate per practitioner, attributing patients by most visits, then latest visit, then lowest NPI."""
    visit_stats = summarize(
        cms122.qualifying_encounters(encounters, period).where(
            "practitioner_npi <> ''"
        ),
        ["patient_id", "practitioner_npi"],
        visits="count(DISTINCT encounter_id)",
        last_visit="max(unix_micros(encounter_start))",
    )
    attributions = summarize(
        visit_stats,
        ["patient_id"],
        practitioner_npi="min_by(practitioner_npi, struct(-visits, -last_visit, practitioner_npi))",
    )
    patients = outcomes.join(attributions, "patient_id", "left").fillna(
        {"practitioner_npi": NONE_LABEL}
    )
    rates = summarize(patients, ["practitioner_npi"], **_RATE_AGGREGATES)
    rates_with_names = with_provider_name(
        rates, practitioners, "practitioner_npi", "practitioner_name"
    )
    return rates_with_names.select(
        "practitioner_npi", "practitioner_name", *_RATE_AGGREGATES
    )


def compute_scenario_rates(
    staged: Staged, terminology: Terminology, period: Period
) -> DataFrame:
    """Compute the rate under each of the `RESULT_RULES` as a sensitivity analysis with a fixed denominator."""
    period_observations = staged[OBSERVATION].where(
        period.contains("effective_local_date")
    )
    hba1c_tests = terminology.keep(
        period_observations, HBA1C, *OBSERVATION.code_columns
    )
    latest_result_exprs = {
        name: f"max(IF({rule}, {cms122.RESULT_STRUCT}, NULL))"
        for name, rule in RESULT_RULES.items()
    }
    patients = cms122.compute_patient_outcomes(staged, terminology, period).select(
        "patient_id"
    )
    patient_results = patients.join(
        summarize(hba1c_tests, ["patient_id"], **latest_result_exprs),
        "patient_id",
        "left",
    )
    reasons = patient_results.unpivot(
        [], list(RESULT_RULES), "scenario", "result"
    ).selectExpr(
        "scenario",
        f"{cms122.NUMERATOR_REASON} AS reason",
        "reason IS NOT NULL AS in_numerator",
    )
    pathway_aggregates = {
        "untested": "count_if(reason <> 'POOR_CONTROL')",
        "poor_control": "count_if(reason = 'POOR_CONTROL')",
    }
    return summarize(
        reasons, ["scenario"], **_RATE_AGGREGATES, **pathway_aggregates
    ).select("scenario", "denominator", *pathway_aggregates, "numerator", "rate_pct")


def compute_release_impact(
    staged: Staged, old_release: Terminology, new_release: Terminology, period: Period
) -> DataFrame:
    """Return staged patients whose diabetic flag or measure outcome differs between two terminology releases."""
    outcome_expr = f"IF({cms122.IS_ELIGIBLE}, coalesce({cms122.NUMERATOR_REASON}, 'CONTROLLED'), 'NOT_ELIGIBLE')"
    old_outcomes, new_outcomes = (
        cms122.evidence(staged, release, period)
        .where("is_staged")
        .selectExpr(
            "patient_id",
            f"is_diabetic AS {prefix}_is_diabetic",
            f"{outcome_expr} AS {prefix}_outcome",
        )
        for prefix, release in (("old", old_release), ("new", new_release))
    )
    return (
        old_outcomes.join(new_outcomes, "patient_id")
        .where("old_is_diabetic <> new_is_diabetic OR old_outcome <> new_outcome")
        .select(
            "patient_id",
            "old_is_diabetic",
            "new_is_diabetic",
            "old_outcome",
            "new_outcome",
        )
    )
