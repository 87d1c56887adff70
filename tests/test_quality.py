import pytest

from tests import made_up as m
from wardhouse.quality import checks, elements, gates, queries
from wardhouse.quality.audits import UnreadableValuesError
from wardhouse.sources.schemas import create_literal_df


def test_passing_gate_reports_check_counts(spark, tmp_path):
    folder = m.write_tables(
        tmp_path,
        raw_bundles=[m.raw_row(m.hba1c("a", 3), m.hba1c("a", 20), m.hba1c("a", None))],
    )
    raw_summary = gates.enforce_gate(
        "raw", queries.raw_checkpoint(spark, folder, (1, 1))
    )
    staging_summary = gates.enforce_gate(
        "staging", queries.staging_checkpoint(spark, folder, (3, 3))
    )
    assert [
        (s["checkpoint_name"], s["evaluated"], s["successful"])
        for s in (raw_summary, staging_summary)
    ] == [
        ("raw", 4, 4),
        ("staging", 3, 3),
    ]


def test_failing_gate_raises_with_failed_check_names(spark, tmp_path):
    rows = [
        m.raw_row(m.patient("a"), id="same"),
        m.raw_row(m.patient("b"), id="same"),
        m.raw_row(raw_bundle=None),
    ]
    results_df = queries.raw_checkpoint(
        spark, m.write_tables(tmp_path, raw_bundles=rows), (1, 3)
    )
    with pytest.raises(
        gates.GateFailedError,
        match="raw_bundle_not_null, raw_bundle_id_unique, entry_not_empty",
    ) as exc_info:
        gates.enforce_gate("raw", results_df)
    assert [result["observed"] for result in exc_info.value.results] == [3, 1, 2, 1]


def test_only_error_severity_checks_fail_run(spark):
    models = {
        "parent": create_literal_df(
            spark, [(1,), (1,), (1,), (None,), (None,)], "id int"
        ),
        "child": create_literal_df(
            spark,
            [(1, "x"), (2, "y"), (2, "y"), (None, None)],
            "parent_id int, kind string",
        ),
    }
    base_checks = [
        checks.unique("parent.id", checks.WARN),
        checks.relationships("child.parent_id", "parent.id", checks.WARN),
        checks.accepted_values("child.kind", ["x"], checks.WARN),
        checks.accepted_values("parent.id", ["1"]),
    ]
    results_df = checks.run_checks(models, base_checks)
    assert [row[-2:] for row in results_df.collect()] == [
        (1, "warn"),
        (2, "warn"),
        (1, "warn"),
        (0, "pass"),
    ]
    checks.raise_on_errors(results_df)
    with pytest.raises(checks.ChecksFailedError, match=r"not_null\(parent.id\)"):
        checks.raise_on_errors(
            checks.run_checks(models, [*base_checks, checks.not_null("parent.id")])
        )


def test_strict_mode_raises_on_unparseable_value(spark, tmp_path):
    valid_dir = m.write_tables(
        tmp_path / "clean", raw_bundles=[m.raw_row(m.hba1c("a", "7.4", None))]
    )
    assert queries.unreadable_values(spark, valid_dir, strict=True).isEmpty()
    invalid_dir = m.write_tables(
        tmp_path / "dirty", raw_bundles=[m.raw_row(m.hba1c("a", "pending"))]
    )
    with pytest.raises(UnreadableValuesError, match="Observation.valueQuantity.value"):
        queries.unreadable_values(spark, invalid_dir, strict=True)


def test_conforming_resources_have_no_violations(spark, tmp_path):
    chart = [
        *m.eligible("a", birthDate="1961-04", deceasedDateTime=None),
        m.hba1c("a", 7),
    ]
    chart.append(
        m.prescription(
            "a", requester={"display": "A doctor"}, subject={"reference": "Patient/a"}
        )
    )
    assert (
        queries.profile_conformance(
            spark, m.write_tables(tmp_path, raw_bundles=[m.raw_row(*chart)])
        ).collect()
        == []
    )


def test_violations_are_reported_with_count_and_location(spark, tmp_path):
    resources_by_violation = {
        ("Patient", "gender", "binding"): m.patient("a", gender="F"),
        ("Patient", "name", "required"): m.patient("a", name=[]),
        ("Patient", "id", "format"): m.patient("no blanks"),
        ("Patient", "birthDate", "format"): m.patient("a", birthDate="1961-02-30"),
        ("Patient", "identifier", "system_and_value"): m.patient(
            "a", identifier=[m.identifier("1", None)]
        ),
        ("Patient", "deceased[x]", "one_choice"): m.patient(
            "a", deceasedBoolean=False, deceasedDateTime="2020"
        ),
        ("Encounter", "period", "per-1"): m.encounter("a", "2024-02-02", "2024-02-01"),
        ("Encounter", "status", "required"): m.encounter("a", status=None),
        ("Condition", "abatement[x]", "con-4"): m.condition(
            "a", abatementDateTime="2021"
        ),
        ("Condition", "subject", "reference_target"): m.condition(
            "a", subject={"reference": "Group/1"}
        ),
        ("Observation", "valueQuantity.value", "format"): m.hba1c("a", "7.4"),
        ("Observation", "dataAbsentReason", "obs-6"): m.hba1c(
            "a", 7, dataAbsentReason=m.codeable_concept("error")
        ),
        ("Observation", "value[x]", "us-core-2"): m.hba1c("a", None),
        (None, "resourceType", "required"): {"id": "untyped"},
        ("Claim", "resourceType", "unchecked"): {"resourceType": "Claim", "id": "c"},
        ("NoSuchType", "resourceType", "binding"): {
            "resourceType": "NoSuchType",
            "id": "n",
        },
        ("AllergyIntolerance", "patient", "required"): {
            "resourceType": "AllergyIntolerance",
            "id": "i",
            "code": {},
        },
        ("Patient", "name", "json_kind"): m.patient("a", name="Bob"),
        ("Patient", "deceasedBoolean", "json_kind"): m.patient(
            "a", deceasedBoolean="yes"
        ),
        ("Observation", "value[x]", "one_choice"): m.hba1c("a", 7, valueString="seven"),
    }
    folder = m.write_tables(
        tmp_path,
        raw_bundles=[m.raw_row(*resources_by_violation.values(), id="chart")],
        raw_organizations=[
            m.raw_row(
                {
                    "resourceType": "Organization",
                    "id": "o",
                    "active": True,
                    "identifier": [{}],
                },
                source_system="hr",
            )
        ],
    )
    violations = {
        (r.resource_type, r.element, r.rule): r
        for r in queries.profile_conformance(spark, folder).collect()
    }
    assert violations.pop(("Organization", "name", "required")).source_system == "hr"
    assert (
        violations.pop(("NoSuchType", "resourceType", "unchecked")).severity
        == "information"
    )
    assert {
        key: (row.violation_count, row.example_raw_id, row.example_entry_index)
        for key, row in violations.items()
    } == {key: (1, "chart", index) for index, key in enumerate(resources_by_violation)}
    reversed_period = violations["Encounter", "period", "per-1"]
    assert (reversed_period.resource_count, reversed_period.violation_pct) == (2, 50)


def test_element_definitions_apply_to_every_parent_on_their_path(spark, tmp_path):
    definitions = {
        "item.code": {
            "min_count": 1,
            "max_count": 2,
            "is_array": True,
            "allowed_codes": ["a", "b"],
        },
        "item.value[x]": {"max_count": 1, "value_type": "decimal"},
        "created": {"is_array": False, "value_type": "time"},
    }
    claims = [
        {
            "item": [
                {
                    "code": ["a", None, "b"],
                    "valueX": 1.5,
                    "valueY": None,
                    "values": "no choice",
                }
            ]
        },
        {"created": "2024-02-29"},
        {"item": [{"code": ["a"]}, {"code": []}, {}]},
        {"item": {"code": ["a", "a", "c"]}},
        {"item": [{"code": "a", "valueX": "1", "valueY": 2}], "created": "2023-02-29"},
    ]
    folder = m.write_bundle_tables(
        tmp_path,
        [{"resourceType": "Claim", "id": "c", **claim} for claim in claims],
        profile_elements=[
            {"profile": "own", "resource_type": "Claim", "path": path, **spec}
            for path, spec in definitions.items()
        ],
    )
    violations = queries.profile_conformance(spark, folder).collect()
    assert {
        (row.profile, row.violation_count, row.resource_count) for row in violations
    } == {("own", 1, 5)}
    assert {(row.element, row.rule): row.example_entry_index for row in violations} == {
        ("item.code", "required"): 2,
        ("item.code", "cardinality"): 3,
        ("item.code", "binding"): 3,
        ("item.code", "json_kind"): 4,
        ("item.value[x]", "one_choice"): 4,
        ("item.value[x]", "json_kind"): 4,
        ("created", "json_kind"): 4,
    }


def test_profile_conformance_plan_has_no_join(spark, tmp_path):
    violations_df = queries.profile_conformance(
        spark, m.write_bundle_tables(tmp_path, [m.patient("a", name="Bob")])
    )
    assert [(row.element, row.rule) for row in violations_df.collect()] == [
        ("name", "json_kind")
    ]
    assert "Join" not in violations_df._jdf.queryExecution().optimizedPlan().toString()


def test_definitions_with_same_path_share_parent_node():
    root = elements.Element()
    for profile in ("first", "second"):
        root.define(
            elements.ElementDefinition(profile, "item.code", 1, None, None, None, None)
        )
    (item,) = root.children.values()
    assert [definition.profile for definition in item.fields["code"].definitions] == [
        "first",
        "second",
    ]


def test_violations_preserve_entry_index_in_malformed_bundle(spark, tmp_path):
    # Synthetic bundles, intentionally malformed or truncated.
    claims = [
        f'{{"resource": {{"resourceType": "Claim", "id": "c", "use": {use}}}}}'
        for use in ("1.0", "true", "2")
    ]
    documents = [
        f'{{"entry": [7, null, {{"resource": "text"}}, {", ".join(claims)}]}}',
        f'{{"entry": [{claims[2]}',
        "[]",
    ]
    folder = m.write_tables(
        tmp_path,
        raw_bundles=[m.raw_row(raw_bundle=text) for text in documents],
        profile_elements=[
            {
                "profile": "own",
                "resource_type": "Claim",
                "path": "use",
                "allowed_codes": ["1", "true"],
            }
        ],
    )
    (row,) = queries.profile_conformance(spark, folder).collect()
    assert (
        row.rule,
        row.violation_count,
        row.resource_count,
        row.example_entry_index,
    ) == ("binding", 1, 3, 5)
