"""Test reports on small synthetic bundles against hand-computed results: ties, boundaries, nulls and empty strings."""

from collections import Counter
from datetime import date, timedelta

import pytest

from tests import made_up as m
from tests.comparison import records
from wardhouse.catalog import jobs

UNRESOLVED_REFERENCE = {"reference": "Patient/1"}


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job_name, *bundles, **tables):
        rows = records(
            jobs()[job_name](spark, m.write_bundle_tables(tmp_path, *bundles, **tables))
        )
        return Counter(
            tuple(tuple(v) if isinstance(v, list) else v for v in row.values())
            for row in rows
        )

    return run_report


def exactly(*rows):
    return Counter(rows)


def make_provider(resource_type, identifier, name, provider_id):
    return {
        "resourceType": resource_type,
        "id": provider_id,
        "identifier": [{"value": identifier}],
        "name": name,
    }


def test_practitioner_attribution_ranks_by_visit_count_then_recency_then_lowest_npi(
    report,
):
    def make_bundle(patient_id, value, *visits):
        def make_encounter(npi, day, **overrides):
            performer = {
                "type": [m.codeable_concept("PPRF")],
                "individual": {"reference": f"npi|{npi}" if npi else "none"},
            }
            return m.encounter(
                patient_id, day, day, participant=[performer], **overrides
            )

        encounters = [
            make_encounter(npi, day, **dict(overrides))
            for npi, day, *overrides in visits
        ]
        return [
            m.patient(patient_id),
            m.condition(patient_id),
            m.hba1c(patient_id, value),
            *encounters,
        ]

    practitioners = [
        make_provider("Practitioner", "1", [{"given": [given], "family": "Doe"}], given)
        for given in ("Al", "Bo")
    ]
    assert report(
        "cms122_by_practitioner",
        make_bundle(
            "most", 10, ("2", "2024-01-01"), ("2", "2024-01-02"), ("1", "2024-12-31")
        ),
        make_bundle(
            "last", 7, ("1", "2024-01-01"), ("3", "2024-01-02"), ("1", "2025-01-01")
        ),
        make_bundle("least", 7, ("4", "2024-05-05"), ("1", "2024-05-05")),
        make_bundle(
            "resent",
            7,
            ("5", "2024-01-01", ("id", "x")),
            ("5", "2024-01-02", ("id", "x")),
            ("2", "2024-01-03"),
        ),
        make_bundle(
            "nobody", 10, (None, "2024-01-01"), ("6", "2024-01-02", ("kind", "VR"))
        ),
        raw_practitioners=[m.raw_row(*practitioners)],
    ) == exactly(
        ("1", "Bo Doe", 1, 0, 0),
        ("2", None, 2, 1, 50),
        ("3", None, 1, 0, 0),
        ("(none)", None, 1, 1, 100),
    )


def test_facility_report_interpolates_percentiles_and_ranks_tied_medians_equally(
    report,
):
    def make_admission(facility, arrival, minutes):
        patient_id = f"{facility} {minutes}"
        start = m.at(arrival[:19])
        end = (start + timedelta(minutes=minutes)).strftime(
            "%Y-%m-%dT%H:%M:%S"
        ) + arrival[19:]
        service_provider = ... if facility is None else {"reference": facility}
        ed_visit = m.encounter(
            patient_id, arrival, end, "EMER", serviceProvider=service_provider
        )
        return [ed_visit, m.encounter(patient_id, end, end, "IMP")]

    assert report(
        "cms111_facility_report",
        make_admission("org|n", "2024-01-01T10:00:00Z", 10),
        make_admission("org|n", "2024-03-31T23:00:00-08:00", 30),
        make_admission("org|n", "2024-04-01T00:30:00+02:00", 80),
        make_admission(None, "2024-02-01T10:00:00Z", 20),
        make_admission("no mark", "2024-02-01T10:00:00Z", 25),
        raw_organizations=[m.raw_row(make_provider("Organization", "n", "North", "1"))],
    ) == exactly(
        ("n", "Q1", "North", 2, 20, 20, 28, 1),
        ("(none)", "Q1", None, 1, 20, 20, 20, 1),
        ("", "Q1", None, 1, 25, 25, 25, 3),
        ("n", "Q2", "North", 1, 80, 80, 80, 1),
        ("(none)", "YEAR", None, 1, 20, 20, 20, 1),
        ("", "YEAR", None, 1, 25, 25, 25, 2),
        ("n", "YEAR", "North", 3, 40, 30, 70, 3),
    )


def test_pathway_audit_counts_distinct_test_ids_regardless_of_status(report):
    assert report(
        "cms122_pathway_audit",
        [*m.eligible("untested"), m.hba1c("untested", 7, "2023-12-31T23:59:59Z")],
        [*m.eligible("preliminary"), m.hba1c("preliminary", 7, status="preliminary")],
        [*m.eligible("no id"), m.hba1c("no id", 9, id=None)],
        [*m.eligible("resent"), *[m.hba1c("resent", 9.1)] * 2],
        [
            *m.eligible("absent"),
            m.hba1c("absent", None, dataAbsentReason=m.codeable_concept("error")),
        ],
    ) == exactly(
        ("untested", "NO_RESULT", None, 0, True),
        ("preliminary", "NO_RESULT", None, 1, False),
        ("no id", "CONTROLLED", 9, 0, False),
        ("resent", "POOR_CONTROL", 9.1, 1, True),
        ("absent", "ABSENT_RESULT", None, 1, True),
    )


def test_each_scenario_changes_only_which_results_count(report):
    assert report(
        "cms122_scenarios",
        [*m.eligible("amended"), m.hba1c("amended", 7, status="amended")],
        [
            *m.eligible("pending"),
            m.hba1c("pending", 7),
            m.hba1c("pending", 10, "2024-07-01", status="preliminary"),
        ],
        [*m.eligible("typo"), m.hba1c("typo", 3), m.hba1c("typo", 70, "2024-07-01")],
        m.eligible("untested"),
    ) == exactly(
        ("observed", 4, 2, 1, 3, 75),
        ("with_revised_results", 4, 1, 1, 2, 50),
        ("with_preliminary_results", 4, 2, 2, 4, 100),
        ("plausible_values_only", 4, 2, 0, 2, 50),
    )


def test_eligibility_reports_first_failing_rule(report):
    actual = report(
        "cms122_eligibility",
        *(
            m.eligible(str(age), birthDate=f"{2024 - age}-12-31")
            for age in (17, 18, 75, 76)
        ),
        m.eligible("no birthday", birthDate="1961-04"),
        m.eligible("died young", birthDate="2020-01-01", deceasedBoolean=True),
        [
            m.patient("healthy", deceasedBoolean=True),
            m.encounter("healthy"),
            m.encounter("healthy", kind="OBSENC"),
        ],
        [
            m.patient("unseen"),
            m.condition("unseen"),
            m.encounter("unseen", kind="EMER "),
        ],
        m.eligible(None),
    )
    assert Counter((row[0], *row[2:]) for row in actual) == exactly(
        ("17", 17, 1, "age"),
        ("18", 18, 1, "eligible"),
        ("75", 75, 1, "eligible"),
        ("76", 76, 1, "age"),
        ("no birthday", None, 1, "age"),
        ("died young", 4, 1, "deceased"),
        ("healthy", 54, 2, "not_diabetic"),
        ("unseen", 54, 0, "no_encounter"),
        (None, 54, 0, "not_diabetic"),
    )


def test_hba1c_around_treatment_uses_inclusive_window_bounds(report):
    start = m.at("2023-06-01T12:00:00")

    def start_plus(days, seconds=0):
        return start + timedelta(days, seconds)

    def make_bundle(patient_id, *results):
        authored_at = {
            "cancelled": start_plus(-900),
            "stopped": start,
            "active": start_plus(9),
        }
        prescriptions = [
            m.prescription(patient_id, ts.isoformat(), status=status)
            for status, ts in authored_at.items()
        ]
        return [
            *prescriptions,
            *(m.hba1c(patient_id, value, ts.isoformat()) for value, ts in results),
        ]

    assert report(
        "hba1c_around_treatment",
        make_bundle(
            "inner",
            (9, start_plus(-1)),
            (7, start),
            (8, start),
            (5, start_plus(60)),
            (6, start_plus(60)),
            (9, start_plus(61)),
        ),
        make_bundle(
            "outer", (7, start_plus(-365)), (None, start_plus(-1)), (6, start_plus(365))
        ),
        make_bundle(
            "outside",
            (7, start_plus(-365, -1)),
            (7, start_plus(0, 1)),
            (7, start_plus(60, -1)),
            (7, start_plus(365, 1)),
        ),
        [
            m.prescription(None),
            m.prescription("x", subject=UNRESOLVED_REFERENCE),
            m.prescription("undated", None),
        ],
    ) == exactly(
        ("inner", start, start, 8, start_plus(60), 6),
        ("outer", start, start_plus(-365), 7, start_plus(365), 6),
        ("outside", start, None, None, None, None),
    )


def test_patient_summary_counts_distinct_ids_and_uses_inclusive_reference_ranges(
    report,
):
    def make_result(value, **bounds):
        return m.hba1c(
            "a",
            value,
            referenceRange=[{name: {"value": bound} for name, bound in bounds.items()}],
        )

    visits = [
        m.encounter("a", kind="EMER"),
        m.encounter("a", kind="IMP"),
        m.encounter("a", "2025-01-01", None),
    ]
    results = [
        make_result(4, low=4, high=6),
        make_result(6, high=6),
        make_result(3.9, low=4),
        make_result(7, high=6),
        make_result(None, low=4),
    ]
    inactive = [
        m.condition("a", "cold", clinicalStatus=m.codeable_concept("resolved")),
        m.prescription("a", status="stopped"),
    ]
    bundle = [
        *m.eligible("a"),
        *visits,
        m.encounter("a", id=None),
        *results,
        *inactive,
        m.prescription("a", "2001-01-01"),
    ]
    assert report(
        "patient_summary", bundle, bundle, [m.patient("b"), m.patient(None)]
    ) == exactly(
        ("a", True, 3, 1, 1, 5, 2, 1, 1, m.at("2025-01-01")),
        ("b", False, 0, 0, 0, 0, 0, 0, 0, None),
    )


def test_care_gaps_look_back_from_year_end(report):
    year_end_events = [
        m.hba1c("a", 7, "2025-01-01"),
        m.encounter("a", "2025-01-01"),
        m.encounter("a", "2024-12-31", kind="VR"),
    ]
    assert report(
        "diabetes_care_gaps",
        [
            *m.eligible("a"),
            m.hba1c("a", 7, "2023-12-31"),
            *year_end_events,
            m.prescription("a", status="stopped"),
        ],
        [m.patient("a", telecom=[{"system": "phone", "value": "555-0199"}])],
        [
            *m.eligible("b"),
            m.hba1c("b", 10, "2024-12-31T23:00:00-08:00"),
            m.prescription("b", "2026-01-01"),
        ],
        m.eligible("never tested", telecom=[{"system": "email"}]),
        [*m.eligible("controlled"), m.hba1c("controlled", 9)],
    ) == exactly(
        (
            "a",
            "NO_RESULT",
            None,
            "555-0199",
            date(2023, 12, 31),
            366,
            date(2024, 12, 31),
            False,
        ),
        (
            "b",
            "POOR_CONTROL",
            10,
            "555-0100",
            date(2024, 12, 31),
            0,
            date(2024, 3, 1),
            True,
        ),
        ("never tested", "NO_RESULT", None, None, None, None, date(2024, 3, 1), False),
    )


def test_orphan_references_include_empty_but_not_null_references(report):
    filtered_out = [
        m.patient("dropped", telecom=...),
        m.encounter("a", id="planned", status="planned"),
    ]
    orphans = [
        *[m.hba1c("dropped", 7)] * 2,
        m.condition("a", encounter={"reference": "urn:uuid:planned"}),
    ]
    orphans.append(m.prescription("a", subject=UNRESOLVED_REFERENCE))
    assert report(
        "orphan_references",
        [m.patient("a"), m.encounter("a"), *filtered_out, *orphans, m.hba1c(None, 7)],
        [m.patient("a")],
        raw_organizations=[
            m.raw_row(
                make_provider("Organization", "north", "North", "1"), is_superseded=True
            )
        ],
    ) == exactly(
        ("stg_observation", "patient_id", "dropped", 2),
        ("stg_condition", "encounter_id", "planned", 1),
        ("stg_medication_request", "patient_id", "", 1),
        ("stg_encounter", "practitioner_npi", "111", 1),
    )


def test_unmapped_codes_report_first_matching_reason(report):
    unknown_codes = [
        m.condition("a", "rare"),
        m.condition("a", "rare"),
        m.condition("x", "rare", subject=UNRESOLVED_REFERENCE),
    ]
    wrong_systems = [
        m.condition("a", code=m.codeable_concept("diabetes", system=system))
        for system in (None, "other", m.LAB_SYSTEM)
    ]
    assert report(
        "unmapped_codes",
        [m.condition("a"), m.condition("a", code=...), *unknown_codes, *wrong_systems],
    ) == exactly(
        ("stg_condition", m.CLINICAL_SYSTEM, "rare", "unknown_code", 3, 1),
        ("stg_condition", "(none)", "diabetes", "unknown_system", 1, 1),
        ("stg_condition", "other", "diabetes", "unknown_system", 1, 1),
        ("stg_condition", m.LAB_SYSTEM, "diabetes", "other_system", 1, 1),
    )


def manifest_row(
    load_id, status, rows_loaded, rows_rejected=0, when="2025-01-01", **overrides
):
    row = {
        "load_id": load_id,
        "stage_name": "patient",
        "load_status": status,
        "datetime_loaded": m.at(when),
    }
    return (
        row | {"rows_loaded": rows_loaded, "rows_rejected": rows_rejected} | overrides
    )


def test_manifest_reconciliation_reports_first_matching_finding(spark, tmp_path):
    manifest = [
        *(
            manifest_row(*row)
            for row in [
                ("ok", "LOADED", 1),
                ("idle", "SKIPPED", 0),
                ("stuck", "PENDING", None),
            ]
        ),
        *(
            manifest_row("twice", status, count)
            for status, count in [("PENDING", None), ("LOADED", 1)]
        ),
        *(manifest_row("short", "LOADED", count) for count in (1, 2)),
        manifest_row("uncounted", "FAILED", None),
    ]
    bundles = [
        m.raw_row(load_id=load_id, is_superseded=True)
        for load_id in ("ok", "stuck", "twice", "short", "secret")
    ]
    result_df = jobs()["manifest_reconciliation"](
        spark, m.write_tables(tmp_path, load_manifest=manifest, raw_bundles=bundles)
    )
    assert {row.load_id: row[2:] for row in result_df.collect()} == {
        "ok": (1, 1, 1, "ok"),
        "idle": (1, 0, 0, "ok"),
        "stuck": (1, None, 1, "unfinished"),
        "twice": (2, 1, 1, "repeated"),
        "short": (2, 2, 1, "count_mismatch"),
        "uncounted": (1, None, 0, "count_mismatch"),
        "secret": (0, None, 1, "unrecorded"),
    }


def test_daily_load_health_deduplicates_rows_and_labels_unreadable_errors(report):
    # Some of these error payloads are deliberately malformed.
    errors = [
        '{"error_type": "Timeout"}',
        '{"error_type":"Timeout"}',
        '{"error_type": 5}',
        '{"error_type": "Cu',
    ]
    manifest = [manifest_row("a", "PARTIAL", 3, 1, "2025-01-01T23:59:59")] * 2
    manifest += [manifest_row("b", "PENDING", None, None)]
    manifest += [
        manifest_row("c", "FAILED", 0, when="2025-01-02", error_message=error)
        for error in errors
    ]
    assert report("load_health_daily", load_manifest=manifest) == exactly(
        (date(2025, 1, 1), "patient", 2, 0, 1, 1, 3, 1, 25, ()),
        (
            date(2025, 1, 2),
            "patient",
            4,
            4,
            0,
            0,
            0,
            0,
            None,
            ("Timeout", "unreadable"),
        ),
    )


def test_procedure_uses_first_parseable_timestamp(report):
    def make_procedure(procedure_id, **fields):
        return {
            "resourceType": "Procedure",
            "id": procedure_id,
            "code": m.codeable_concept("first", "second"),
            **fields,
        }

    period = {"start": "2024-05-01", "end": "2024-05-02"}
    actual = report(
        "stg_procedure",
        [
            make_procedure(
                "late",
                subject={"reference": "urn:uuid:a"},
                performedDateTime="2024-12-31T23:00:00-08:00",
            ),
            make_procedure(
                "long",
                subject=UNRESOLVED_REFERENCE,
                performedDateTime="2024-02-30",
                performedPeriod=period,
            ),
            make_procedure(None),
        ],
    )
    assert Counter((*row[:2], row[4], *row[7:10]) for row in actual) == exactly(
        ("late", "a", "first", m.at("2025-01-01T07:00:00"), date(2024, 12, 31), None),
        ("long", "", "first", m.at("2024-05-01"), date(2024, 5, 1), m.at("2024-05-02")),
        (None, None, "first", None, None, None),
    )


def test_encounter_diagnoses_do_not_join_across_patients(report):
    diagnoses = [
        {"condition": {"reference": "urn:uuid:c"}, "use": m.codeable_concept("AD")},
        {"condition": UNRESOLVED_REFERENCE},
    ]
    assert report(
        "encounter_diagnoses",
        [
            m.encounter("a", id="e", diagnosis=diagnoses),
            m.condition("a", "asthma", id="c"),
        ],
        [
            m.condition("b", "cancer", id="c"),
            m.condition("x", "gout", id="c", subject=UNRESOLVED_REFERENCE),
        ],
        [m.encounter("z", id="f", diagnosis=diagnoses[:1])],
        [
            m.encounter(
                "y", id="g", diagnosis=diagnoses[:1], subject=UNRESOLVED_REFERENCE
            )
        ],
    ) == exactly(
        ("e", "a", 1, "AD", "c", True, "asthma", m.CLINICAL_SYSTEM, None),
        ("e", "a", 2, None, "", False, None, None, None),
        ("f", "z", 1, "AD", "c", False, None, None, None),
        ("g", "", 1, "AD", "c", False, None, None, None),
    )
