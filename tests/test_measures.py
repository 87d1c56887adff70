from datetime import date

import numpy as np
import pytest

from tests import made_up as m
from tests.made_up import write_bundle_tables
from wardhouse.measures import distribution, queries
from wardhouse.measures.period import Period
from wardhouse.sources.schemas import create_literal_df


def test_cms122_numerator_pathways_and_edge_cases(spark, tmp_path):
    absent_fields = {"dataAbsentReason": m.codeable_concept("error")}
    folder = write_bundle_tables(
        tmp_path,
        m.eligible("untested"),
        [*m.eligible("exactly nine"), m.hba1c("exactly nine", 9.0)],
        [*m.eligible("above nine"), m.hba1c("above nine", "9.1")],
        [
            *m.eligible("absent"),
            m.hba1c("absent", 6, "2024-01-05"),
            m.hba1c("absent", None, **absent_fields),
        ],
        [*m.eligible("no value"), m.hba1c("no value", None)],
        [
            *m.eligible("tie"),
            m.hba1c("tie", 12, id="a"),
            m.hba1c("tie", 6, id="b"),
            m.hba1c("tie", 13, id=None),
        ],
        [
            *m.eligible("new year's eve"),
            m.hba1c("new year's eve", 10, "2024-12-31T23:30:00-08:00"),
        ],
        [
            *m.eligible("new year's day"),
            m.hba1c("new year's day", 6, "2025-01-01T00:30:00+02:00"),
        ],
        m.eligible("turns 18", birthDate="2006-12-31"),
        m.eligible("turns 76", birthDate="1948-12-31"),
        m.eligible("died", deceasedDateTime="unknown"),
    )
    assert dict(
        queries.cms122_measure(spark, folder)
        .select("patient_id", "numerator_reason")
        .collect()
    ) == {
        "untested": "NO_RESULT",
        "exactly nine": None,
        "above nine": "POOR_CONTROL",
        "absent": "ABSENT_RESULT",
        "no value": None,
        "tie": None,
        "new year's eve": "POOR_CONTROL",
        "new year's day": "NO_RESULT",
        "turns 18": "NO_RESULT",
    }


def test_cms122_supports_custom_measurement_period(spark, tmp_path):
    folder = write_bundle_tables(
        tmp_path,
        [
            *m.eligible("a"),
            m.hba1c("a", 10, "2024-03-31"),
            m.hba1c("a", 6, "2024-04-01"),
        ],
    )
    row = queries.cms122_measure(
        spark, folder, Period(date(2023, 4, 1), date(2024, 3, 31))
    ).first()
    assert (row.hba1c_value, row.measurement_period_start) == (10, date(2023, 4, 1))
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2024, 2, 1), date(2024, 1, 1))


def test_hba1c_summary_filters_by_lab_system(spark, tmp_path):
    loinc_result = m.hba1c(
        "a", 11, code=m.codeable_concept("17856-6", system="http://loinc.org")
    )
    folder = write_bundle_tables(
        tmp_path, [*m.eligible("a"), m.hba1c("a", 6, "2024-12-01"), loinc_result]
    )
    assert (
        queries.hba1c_summary(spark, folder, lab_system="http://loinc.org")
        .first()
        .median_value
        == 11
    )


def ed_visit_with_admission(patient_id, admission_start, **overrides):
    visit = m.encounter(
        patient_id, "2024-03-01T10:00:00Z", "2024-03-01T12:00:00Z", "EMER", **overrides
    )
    return [
        visit,
        m.encounter(patient_id, admission_start, "2024-03-05T12:00:00Z", "IMP"),
    ]


def test_cms111_admission_window_is_24_hours_inclusive(spark, tmp_path):
    admission_starts = {
        "too early": "2024-03-01T11:59:59Z",
        "at once": "2024-03-01T12:00:00Z",
        "a day later": "2024-03-02T04:00:00-08:00",
        "too late": "2024-03-02T12:00:00.000001Z",
    }
    folder = write_bundle_tables(
        tmp_path, *(ed_visit_with_admission(*item) for item in admission_starts.items())
    )
    assert {
        row.patient_id for row in queries.cms111_measure(spark, folder).collect()
    } == {"at once", "a day later"}


def test_rerun_overwrites_only_requested_year(spark, tmp_path, warehouse):
    def make_charts(*patient_ids):
        return [
            [*m.eligible(p), m.encounter(p, "2023-05-01", "2023-05-02")]
            for p in patient_ids
        ]

    queries.measures_by_year(
        spark,
        write_bundle_tables(tmp_path / "one", *make_charts("a")),
        [2023, 2024],
        warehouse.root,
    )
    queries.measures_by_year(
        spark,
        write_bundle_tables(tmp_path / "two", *make_charts("b", "c")),
        [2024],
        warehouse.root,
    )
    warehouse.refresh()
    rows = (
        warehouse.read("cms122_by_year")
        .select("measurement_year", "patient_id")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [(2023, "a"), (2024, "b"), (2024, "c")]


def test_mixture_fit_matches_reference_expectation_maximization(spark, data_dir, sql):
    values = sql.query(
        """SELECT hba1c_value FROM latest_hba1c JOIN diabetic_cohort USING (patient_id)
           WHERE hba1c_value BETWEEN 3 AND 20"""
    )["hba1c_value"].to_numpy()[:, None]
    weight, mean, std_dev = np.array([[0.7, 0.3], [7.0, 10.5], [0.8, 1.5]])
    for _ in range(20):
        posteriors = weight * np.exp(-(((values - mean) / std_dev) ** 2) / 2) / std_dev
        posteriors /= posteriors.sum(axis=1, keepdims=True)
        weight = posteriors.mean(axis=0)
        mean = (posteriors * values).sum(axis=0) / posteriors.sum(axis=0)
        std_dev = np.maximum(
            np.sqrt(
                (posteriors * (values - mean) ** 2).sum(axis=0) / posteriors.sum(axis=0)
            ),
            0.1,
        )
    actual = queries.hba1c_mixture_fit(spark, data_dir).collect()
    assert [(row.component, row.value_count) for row in actual] == [
        ("controlled", len(values)),
        ("poor", len(values)),
    ]
    assert np.allclose(
        [row[1:4] for row in actual],
        np.array([weight, mean, std_dev]).T,
        rtol=1e-9,
        atol=0,
    )


def test_mixture_fit_handles_constant_and_empty_input(spark):
    components = distribution.fit_mixture(
        create_literal_df(spark, [(20.0,)] * 3, "value double")
    ).collect()
    assert [(row.mean_value, row.std_dev) for row in components] == [
        pytest.approx((20, 0.1))
    ] * 2
    assert sum(row.weight for row in components) == pytest.approx(1)
    assert distribution.fit_mixture(
        create_literal_df(spark, [], "value double")
    ).isEmpty()


def test_cql_validation_reports_each_discrepancy_with_cause(spark, tmp_path):
    ed_type_fields = {"type": [m.codeable_concept("emergency")]}
    resolved_fields = {
        "clinicalStatus": m.codeable_concept("resolved"),
        "abatementDateTime": "2024-02-01",
    }
    folder = write_bundle_tables(
        tmp_path,
        [*m.eligible("agrees"), m.hba1c("agrees", 7)],
        ed_visit_with_admission("agrees", "2024-03-01T13:00:00Z", **ed_type_fields),
        m.eligible("died", deceasedBoolean=True),
        m.eligible("no phone", telecom=...),
        [
            m.patient("second code"),
            m.condition("second code", "local", "diabetes"),
            m.encounter("second code"),
        ],
        [
            m.patient("resolved"),
            m.condition("resolved", **resolved_fields),
            m.encounter("resolved"),
        ],
        [
            m.patient("later"),
            m.condition("later", onsetDateTime="2025-02-01"),
            m.encounter("later"),
        ],
        [
            m.patient("long stay"),
            m.condition("long stay"),
            m.encounter("long stay", "2024-12-30", "2025-01-02"),
        ],
        [*m.eligible("amended"), m.hba1c("amended", 7, status="amended")],
        [*m.eligible("no value"), m.hba1c("no value", None)],
        [
            *m.eligible("hospice"),
            m.condition("hospice", "hospice care", recordedDate="2024-05-01"),
        ],
        ed_visit_with_admission("waited", "2024-03-01T13:00:01Z", **ed_type_fields),
        ed_visit_with_admission("by class", "2024-03-01T12:30:00Z"),
        ed_visit_with_admission(
            "alone", "2024-03-01T12:30:00Z", participant=[], **ed_type_fields
        ),
        [
            *m.eligible("relative"),
            m.hba1c("relative", 7, subject={"reference": "Patient/relative"}),
        ],
        measure_value_sets=[m.member("9.2", "hospice care", name="hospice")],
    )
    discrepancies = queries.cql_measure_validation(spark, folder).collect()
    assert {
        row.cause for row in discrepancies if row.published_result == "not_evaluated"
    } == {
        *("qualifying_visit", "palliative_care", "frailty", "advanced_illness"),
        *("long_term_care", "decision_to_admit"),
    }
    assert {
        row.patient_id: (row.measure, *row[2:5])
        for row in discrepancies
        if row.patient_id
    } == {
        "relative": ("CMS122", "numerator", "denominator", "hba1c_result"),
        "died": ("CMS122", "not_in_population", "numerator", "death"),
        "no phone": ("CMS122", "not_in_population", "numerator", "dropped_by_staging"),
        "second code": ("CMS122", "not_in_population", "numerator", "diagnosis"),
        "resolved": ("CMS122", "not_in_population", "numerator", "diagnosis"),
        "later": ("CMS122", "numerator", "not_in_population", "diagnosis"),
        "long stay": ("CMS122", "numerator", "not_in_population", "visit"),
        "amended": ("CMS122", "numerator", "denominator", "hba1c_result"),
        "no value": ("CMS122", "denominator", "numerator", "hba1c_result"),
        "hospice": ("CMS122", "numerator", "excluded", "exclusion"),
        "waited": (
            "CMS111",
            "in_population",
            "not_in_population",
            "admitted_after_more_than_an_hour",
        ),
        "by class": (
            "CMS111",
            "in_population",
            "not_in_population",
            "emergency_by_class_only",
        ),
        "alone": (
            "CMS111",
            "not_in_population",
            "in_population",
            "stay_not_in_warehouse_measure",
        ),
    }


def test_cql_validation_uses_value_sets_for_visits_and_exclusions(spark, tmp_path):
    def make_frailty_and_illness_chart(patient_id, birth_date):
        procedure = {
            "resourceType": "Procedure",
            "status": "completed",
            "code": m.codeable_concept("walker"),
        }
        procedure |= {
            "subject": {"reference": f"urn:uuid:{patient_id}"},
            "performedDateTime": "2024-02-01",
        }
        return [
            *m.eligible(patient_id, birthDate=birth_date),
            procedure,
            m.prescription(patient_id),
        ]

    value_set_codes = {
        "qualifying_visit": "visit",
        "frailty": "walker",
        "advanced_illness": "drug",
    }
    folder = write_bundle_tables(
        tmp_path,
        make_frailty_and_illness_chart("aged 66", "1958-12-31"),
        make_frailty_and_illness_chart("aged 65", "1959-01-01"),
        [
            m.patient("other visit"),
            m.condition("other visit"),
            m.encounter("other visit", type=[m.codeable_concept("x-ray")]),
        ],
        measure_value_sets=[
            m.member(name, code, name=name) for name, code in value_set_codes.items()
        ],
    )
    discrepancies_df = queries.cql_measure_validation(spark, folder).where(
        "patient_id IS NOT NULL"
    )
    assert dict(discrepancies_df.select("patient_id", "cause").collect()) == {
        "aged 66": "exclusion",
        "other visit": "visit",
    }


def test_cql_validation_compares_ed_time_from_admit_decision_per_encounter(
    spark, tmp_path
):
    ed_type_fields = {"type": [m.codeable_concept("emergency")]}
    admission_start = "2024-03-01T12:30:00Z"
    decisions = [
        ("decided", "10:30"),
        ("decided", "11:15"),
        ("decided", "12:01"),
        ("early", "09:59"),
        ("at once", "10:00"),
    ]
    folder = write_bundle_tables(
        tmp_path,
        ed_visit_with_admission("a", admission_start, id="by class"),
        ed_visit_with_admission(
            "a", admission_start, id="unstaged", participant=[], **ed_type_fields
        ),
        *(
            ed_visit_with_admission(name, admission_start, id=name, **ed_type_fields)
            for name in ("decided", "early", "at once")
        ),
        admit_decisions=[
            {"encounter_id": name, "decided_at": m.at(f"2024-03-01T{time}")}
            for name, time in decisions
        ],
    )
    discrepancies = (
        queries.cql_measure_validation(spark, folder)
        .where("measure = 'CMS111'")
        .collect()
    )
    assert {row.encounter_id: row[2:5] for row in discrepancies} == {
        "by class": ("120 minutes", "not_in_population", "emergency_by_class_only"),
        "unstaged": (
            "not_in_population",
            "not_measured",
            "stay_not_in_warehouse_measure",
        ),
        "decided": ("120 minutes", "45 minutes", "measured_from_decision"),
        "early": ("120 minutes", "not_measured", "no_decision_during_visit"),
    }
