"""Validate CMS122 and CMS111 against their published Clinical Quality Language (CQL) definitions.

The warehouse simplifies those definitions. This module reimplements their population criteria in
Spark, independently of the measure modules, to list the cases where the simplification changes the
result. All common patient reference formats are resolved, and any coding of a concept may match.

CMS122v12 differs from the warehouse in that it uses the exact age at the end of the period, does not
exclude deceased patients, requires a diagnosis overlapping the period and a qualifying visit entirely
within it, accepts amended and corrected results, counts a result without a value as poor control,
and excludes patients in hospice or palliative care and those with frailty and advanced illness.

CMS111v11 counts ED visits that end at most an hour before an inpatient stay, which lasts at most
120 days and ends in the period. It measures from the decision to admit, not from arrival.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from wardhouse.functions import fhir
from wardhouse.functions.sql import case_when_label, flag, in_list
from wardhouse.measures import cms111, cms122
from wardhouse.measures.period import Period
from wardhouse.operators.frames import union_by_name, summarize
from wardhouse.operators.timeline import with_next_event
from wardhouse.sources.schemas import create_literal_df
from wardhouse.staging import (
    CONDITION,
    ENCOUNTER,
    MEDICATION_REQUEST,
    OBSERVATION,
    PATIENT,
    Model,
    Staged,
)
from wardhouse.staging.condition import ACTIVE_STATUSES
from wardhouse.staging.procedure import PROCEDURE
from wardhouse.terminology.value_sets import DIABETES, ED_VISIT, HBA1C, Terminology

# Additional value sets used by the criteria, identified by value_set_name.
VISIT_SET = "qualifying_visit"
EXCLUSION_SETS = ("hospice", "palliative_care", "frailty", "advanced_illness")
RESULT_STATUSES = ("final", "amended", "corrected")
FRAILTY_MIN_AGE = 66
MAX_STAY_DAYS = 120

_CODING_SCHEMA = "code string, system string"
_OUTPUT_COLUMNS = (
    "measure",
    "patient_id",
    "warehouse_result",
    "published_result",
    "cause",
    "encounter_id",
)


def _build_unfiltered_model(
    model: Model, codings_expr: str | None, *columns: str
) -> Model:
    """Return a copy of `model` that has no drop rules, keeps all codings and accepts any subject reference format."""
    column_exprs = {**model.columns, "codings": codings_expr}
    if model != PATIENT:
        column_exprs["patient_id"] = fhir.patient_reference_id(
            fhir.text("subject.reference")
        )
    unfiltered_model = replace(
        model,
        name=f"all_{model.name}",
        columns=column_exprs,
        drop_rules={},
        collapses=False,
        fan_out=None,
    )
    return unfiltered_model.only(
        "patient_id", *columns, *(["codings"] if codings_expr else [])
    )


_CODE_CODINGS = fhir.items("code.coding", _CODING_SCHEMA)
_TYPE_CODINGS = f"flatten(array_compact({fhir.items('type', f'coding array<struct<{_CODING_SCHEMA}>>')}.coding))"
_DRUG_CODINGS = fhir.items("medicationCodeableConcept.coding", _CODING_SCHEMA)
_CONDITION_TIMES = ("onset_datetime", "abatement_datetime", "recorded_date")

_PATIENTS = _build_unfiltered_model(PATIENT, None, "birth_date")
_CONDITIONS = _build_unfiltered_model(
    CONDITION,
    _CODE_CODINGS,
    "clinical_status",
    "verification_status",
    *_CONDITION_TIMES,
)
_ENCOUNTERS = _build_unfiltered_model(
    ENCOUNTER,
    _TYPE_CODINGS,
    "encounter_id",
    "status",
    "encounter_class_code",
    "encounter_start",
    "encounter_end",
)
_OBSERVATIONS = _build_unfiltered_model(
    OBSERVATION,
    _CODE_CODINGS,
    "observation_id",
    "status",
    "effective_datetime",
    "value_quantity",
)
_PROCEDURES = _build_unfiltered_model(
    PROCEDURE, _CODE_CODINGS, "status", "performed_start"
)
_PRESCRIPTIONS = _build_unfiltered_model(
    MEDICATION_REQUEST, _DRUG_CODINGS, "status", "authored_on"
)

INPUTS = (
    *cms122.EVIDENCE_INPUTS,
    cms111.INPUT,
    *(_PATIENTS, _CONDITIONS, _ENCOUNTERS, _OBSERVATIONS, _PROCEDURES, _PRESCRIPTIONS),
)


def _explode_codings(
    rows: DataFrame, terminology: Terminology, **value_sets: str
) -> DataFrame:
    rows = rows.selectExpr("* EXCEPT (codings)", "inline_outer(codings)")
    for name, oid in value_sets.items():
        rows = terminology.flag(rows, name, oid, "code", "system")
    return rows


class MeasureValidation:
    """Compare warehouse and published measure results for one period, using the staged `INPUTS`.

    `criteria_sets` is a value-set table containing `VISIT_SET` and `EXCLUSION_SETS`, and `decisions`
    has one (encounter_id, decided_at) row per decision to admit. Either may be empty. Without value
    sets, visits qualify by encounter class and no exclusions apply. Without decisions, CMS111 is
    compared on population membership only.
    """

    def __init__(
        self,
        staged: Staged,
        terminology: Terminology,
        criteria_sets: DataFrame,
        decisions: DataFrame,
        period: Period,
    ):
        self._staged = staged
        self._terminology = terminology
        self._period = period
        named_sets = criteria_sets.withColumn(
            "value_set_oid", criteria_sets.value_set_name
        )
        self._by_name = Terminology(named_sets, terminology.crosswalk)
        is_criteria_set = in_list("value_set_oid", [VISIT_SET, *EXCLUSION_SETS])
        self._known_sets = (
            self._by_name.members()
            .where(is_criteria_set)
            .selectExpr("collect_set(value_set_oid)")
            .first()[0]
        )
        self._by_name.prefetch([VISIT_SET, *EXCLUSION_SETS])
        self._decisions = None if decisions.isEmpty() else decisions
        self._encounters = staged[_ENCOUNTERS].where("status = 'finished'")

    def differences(self) -> DataFrame:
        """Return one row per CMS122 patient or CMS111 visit whose results differ, with the first matching cause.

        Each criterion that could not be evaluated is reported as the cause in a row with a null patient_id.
        """
        missing_criteria = [
            ("CMS122", name)
            for name in (VISIT_SET, *EXCLUSION_SETS)
            if name not in self._known_sets
        ]
        # The source data does not record whether a patient lives in long-term care.
        missing_criteria.append(("CMS122", "long_term_care"))
        if self._decisions is None:
            missing_criteria.append(("CMS111", "decision_to_admit"))
        unevaluated = create_literal_df(
            self._encounters.sparkSession,
            missing_criteria,
            "measure string, cause string",
        )
        mismatches = union_by_name(
            [self._compare_cms122(), self._compare_cms111()]
        ).where("warehouse_result <> published_result")
        return union_by_name(
            [
                mismatches,
                unevaluated.selectExpr("*", "'not_evaluated' AS published_result"),
            ]
        ).select(*_OUTPUT_COLUMNS)

    def cms122_criteria(self) -> DataFrame:
        """Return the published criteria flags and the period's latest HbA1c value for each patient_id."""
        staged, period = self._staged, self._period
        prevalent_conditions = staged[_CONDITIONS].where(
            f"""(verification_status IS NULL OR verification_status NOT IN ('refuted', 'entered-in-error'))
            AND CAST(onset_datetime AS DATE) <= DATE '{period.end}'
            AND coalesce(abatement_datetime >= DATE '{period.start}', {in_list("clinical_status", ACTIVE_STATUSES)})"""
        )
        period_encounters = self._encounters.where(
            f"{self._during('encounter_start')} AND {self._during('encounter_end')}"
        )
        has_qualifying_class = in_list(
            "encounter_class_code", cms122.QUALIFYING_CLASSES
        )
        is_qualifying_result = f"{in_list('status', RESULT_STATUSES)} AND {self._during('effective_datetime')}"
        evidence_dfs = [
            staged[_PATIENTS].selectExpr(
                "patient_id",
                f"timestampdiff(YEAR, birth_date, DATE '{period.end}') AS age",
            ),
            _explode_codings(
                prevalent_conditions, self._terminology, diabetes=DIABETES
            ).select("patient_id", "diabetes"),
            _explode_codings(
                period_encounters, self._by_name, by_type=VISIT_SET
            ).selectExpr(
                "patient_id",
                f"{'by_type' if VISIT_SET in self._known_sets else has_qualifying_class} AS visit",
            ),
            self._exclusion_evidence(),
            _explode_codings(
                staged[_OBSERVATIONS].where(is_qualifying_result),
                self._terminology,
                hba1c=HBA1C,
            )
            .where("hba1c")
            .selectExpr(
                "patient_id",
                "struct(effective_datetime, observation_id, value_quantity) AS test",
            ),
        ]
        frailty_exclusion = f"max(age) >= {FRAILTY_MIN_AGE} AND bool_or(frailty) AND bool_or(advanced_illness)"
        return summarize(
            union_by_name(evidence_dfs).where("patient_id IS NOT NULL"),
            ["patient_id"],
            meets_age=flag(
                f"bool_or(age BETWEEN {cms122.MIN_AGE} AND {cms122.MAX_AGE})"
            ),
            has_diabetes=flag("bool_or(diabetes)"),
            has_visit=flag("bool_or(visit)"),
            is_excluded=flag(
                f"bool_or(hospice OR palliative_care) OR {frailty_exclusion}"
            ),
            last_value="max(test).value_quantity",
        )

    def cms111_episodes(self) -> DataFrame:
        """Return the published population's ED visits, with each visit's last decision to admit as `decided_at`."""
        encounters = self._encounters.where("patient_id <> ''")
        inpatient_stays = encounters.where(
            f"""encounter_class_code = 'IMP' AND {self._during("encounter_end")}
            AND date_diff(encounter_end, encounter_start) BETWEEN 0 AND {MAX_STAY_DAYS}"""
        ).selectExpr("patient_id", "encounter_start AS stay_start")
        ed_visits = (
            _explode_codings(encounters, self._terminology, emergency=ED_VISIT)
            .where("emergency")
            .selectExpr(
                "patient_id",
                "encounter_id",
                "encounter_start AS ed_arrival",
                "encounter_end AS ed_departure",
            )
        )
        visits_with_next_stay = with_next_event(
            ed_visits.distinct(),
            inpatient_stays,
            "patient_id",
            "ed_departure",
            "stay_start",
        )
        episodes = visits_with_next_stay.where(
            "stay_start <= ed_departure + INTERVAL 1 HOUR"
        ).drop("stay_start")
        if self._decisions is None:
            return episodes.selectExpr("*", "timestamp(NULL) AS decided_at")
        # Negate the timestamps so the forward as-of join finds the last decision before departure.
        reversed_episodes = episodes.selectExpr(
            "*", "-unix_micros(ed_departure) AS departed"
        )
        reversed_decisions = self._decisions.selectExpr(
            "encounter_id", "-unix_micros(decided_at) AS decided"
        )
        decided_at_expr = "IF(timestamp_micros(-decided) >= ed_arrival, timestamp_micros(-decided), NULL) AS decided_at"
        episodes_with_decision = with_next_event(
            reversed_episodes, reversed_decisions, "encounter_id", "departed", "decided"
        )
        return episodes_with_decision.selectExpr(*episodes.columns, decided_at_expr)

    def _during(self, timestamp_col: str) -> str:
        """Build an in-period SQL predicate. The definitions compare instants, so the period is taken in UTC."""
        return self._period.contains(f"CAST({timestamp_col} AS DATE)")

    def _exclusion_evidence(self) -> DataFrame:
        """Flag exclusion value set membership for the period's visits, procedures, diagnoses and prescriptions."""
        filters_by_model = {
            _ENCOUNTERS: ("status = 'finished'", "encounter_start"),
            _PROCEDURES: ("status = 'completed'", "performed_start"),
            _CONDITIONS: ("verification_status = 'confirmed'", "recorded_date"),
            _PRESCRIPTIONS: ("status = 'active'", "authored_on"),
        }
        records = union_by_name(
            self._staged[model]
            .where(f"{status_filter} AND {self._during(timestamp_col)}")
            .select("patient_id", "codings")
            for model, (status_filter, timestamp_col) in filters_by_model.items()
        )
        flagged = _explode_codings(
            records, self._by_name, **{name: name for name in EXCLUSION_SETS}
        )
        return flagged.select("patient_id", *EXCLUSION_SETS)

    def _compare_cms122(self) -> DataFrame:
        warehouse_cases = {
            "not_in_population": f"({cms122.IS_ELIGIBLE}) IS NOT TRUE",
            "numerator": f"({cms122.NUMERATOR_REASON}) IS NOT NULL",
        }
        published_cases = {
            "not_in_population": "(meets_age AND has_diabetes AND has_visit) IS NOT TRUE",
            "excluded": "is_excluded",
            "numerator": f"last_value IS NULL OR last_value > {cms122.POOR_CONTROL_THRESHOLD}",
        }
        cause_cases = {
            "dropped_by_staging": "is_staged IS NOT TRUE",
            "diagnosis": "is_diabetic <> has_diabetes",
            "death": "is_living_adult <> meets_age AND is_deceased",
            "age": "is_living_adult <> meets_age",
            "visit": "(qualifying_encounters > 0) <> has_visit",
            "exclusion": "is_excluded",
        }
        evidence = cms122.evidence(self._staged, self._terminology, self._period)
        joined = self.cms122_criteria().join(evidence, "patient_id", "left")
        return joined.selectExpr(
            "'CMS122' AS measure",
            "patient_id",
            f"{case_when_label(warehouse_cases, 'denominator')} AS warehouse_result",
            f"{case_when_label(published_cases, 'denominator')} AS published_result",
            f"{case_when_label(cause_cases, 'hba1c_result')} AS cause",
        )

    def _compare_cms111(self) -> DataFrame:
        def build_result_expr(membership_col: str, start_expr: str) -> str:
            minutes_expr = f"coalesce({fhir.minutes_between(start_expr, 'ed_departure')} || ' minutes', 'not_measured')"
            in_population_result = (
                "'in_population'" if self._decisions is None else minutes_expr
            )
            return f"IF(count({membership_col}) > 0, {in_population_result}, 'not_in_population')"

        ed_visits = cms111.emergency_visits(
            self._staged[ENCOUNTER], self._terminology, self._period
        )
        admitted_visits = ed_visits.where("admitted").withColumnRenamed(
            "ed_encounter_id", "encounter_id"
        )
        cause_cases = {
            "unresolved_patient": "patient_id = ''",
            "stay_not_in_warehouse_measure": "count(admitted) = 0",
            "measured_from_decision": "max(decided_at) IS NOT NULL",
            "no_decision_during_visit": "count(published) > 0",
            "admitted_after_more_than_an_hour": "bool_or(admission_start > ed_departure + INTERVAL 1 HOUR)",
            "emergency_by_class_only": "bool_or(NOT by_value_set)",
        }
        return summarize(
            union_by_name(
                [
                    admitted_visits,
                    self.cms111_episodes().selectExpr("*", "true AS published"),
                ]
            ),
            ["patient_id", "encounter_id", "ed_arrival", "ed_departure"],
            warehouse_result=build_result_expr("admitted", "ed_arrival"),
            published_result=build_result_expr("published", "max(decided_at)"),
            cause=case_when_label(cause_cases, "stay_not_in_published_population"),
        ).selectExpr("'CMS111' AS measure", "*")
