import json
import re
from collections import Counter
from datetime import date
from random import Random

import pytest

from tests import brute_force
from tests import made_up as m
from tests.comparison import ReferenceSqlRunner, assert_same_rows, records
from wardhouse.catalog import jobs
from wardhouse.functions import fhir
from wardhouse.functions.documents import with_entry_count
from wardhouse.sources.tables import open_tables
from wardhouse.staging import (
    ENCOUNTER,
    MODELS,
    PATIENT,
    flatten,
    live_bundles,
    observation_model,
    queries,
    raw_layer,
    select_resources,
    stage,
    subjects,
    whole_resources,
)


def make_bundles_df(spark, *rows):
    return spark.createDataFrame(m.arrow_table("raw_bundles", list(rows)))


def evaluate_on_json(spark, expression, values):
    """Evaluate `expression` with field `x` set to each JSON literal and return the results keyed by literal."""
    entries = ",".join(f'{{"resource":{{"x":{value}}}}}' for value in values)
    raw_df = make_bundles_df(spark, m.raw_row(raw_bundle=f'{{"entry":[{entries}]}}'))
    rows = records(
        select_resources(raw_df, "entry_index", f"{expression} AS value").orderBy(
            "entry_index"
        )
    )
    return dict(zip(values, (row["value"] for row in rows), strict=True))


def test_timestamps_require_offset_unless_date_only(spark):
    valid = {
        '"2024-12-31T23:30:00-08:00"': m.at("2025-01-01T07:30:00"),
        '"2024-02-29T00:00:00.123456Z"': m.at("2024-02-29T00:00:00.123456"),
        '"2024-02-29"': m.at("2024-02-29"),
    }
    invalid = [
        '"2023-02-29"',
        '"2024-02"',
        '"2024-02-01T10:00:00"',
        '"2024-02-01T24:00:00Z"',
        '"2024-02-01T10:00Z"',
        '" 2024-02-01"',
        '"2024-02-01\\n"',
        '"2024-02-01T00:00:00ZT00:00:00Z"',
        '""',
        "2024",
        "null",
        "{}",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate_on_json(spark, fhir.instant("x"), list(expected)) == expected


def test_local_date_is_not_converted_to_utc(spark):
    expected = {
        '"2024-12-31T23:30:00-08:00"': date(2024, 12, 31),
        '"2024-12-31T25:00:00Z"': None,
    }
    assert evaluate_on_json(spark, fhir.local_date("x"), list(expected)) == expected


def test_number_accepts_json_numbers_and_plain_decimal_strings(spark):
    valid = {
        "7.4": 7.4,
        '"7.4"': 7.4,
        '"-3"': -3.0,
        "1e-9": 1e-9,
        "2E30": 2e30,
        "0.00000001": 1e-8,
    }
    invalid = [
        '"1e3"',
        '"1.0E-9"',
        '"7,4"',
        '" 7"',
        '"NaN"',
        '"<5"',
        '""',
        "true",
        "[1]",
        "null",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate_on_json(spark, fhir.number("x"), list(expected)) == expected


def test_integer_accepts_only_whole_numbers_in_range(spark):
    expected = {
        "3": 3,
        "3.0": 3,
        '"3"': 3,
        "2.5": None,
        "99999999999": None,
        "true": None,
    }
    assert evaluate_on_json(spark, fhir.integer("x"), list(expected)) == expected


def test_document_must_be_exactly_one_json_value(spark):
    objects = [
        "{}",
        ' {"entry": 1}\n',
        '{"a": 1, "a": 2}',
        '{"entry": [1], "entry": "x"}',
    ]
    non_objects = ["[]", "null", "7", '"x"', "[{}]"]
    # Deliberately malformed JSON.
    malformed = ["", "{} {}", "{},{}", "{}]}", '{},"x":1', '{}],"items":[{"entry":[]}']
    malformed += ["{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": 1,}', '{"a":"\t"}']
    texts_df = spark.createDataFrame(
        [(text,) for text in objects + non_objects + malformed], "text string"
    )
    actual = {
        row.text: (row.is_json, row.is_object)
        for row in with_entry_count(texts_df, "text").collect()
    }
    assert actual == (
        dict.fromkeys(objects, (True, True))
        | dict.fromkeys(non_objects, (True, False))
        | dict.fromkeys(malformed, (False, False))
    )


def test_malformed_entry_does_not_drop_other_entries(spark):
    entries = [
        {"resource": m.hba1c("a", 7)},
        5,
        {"resource": [1]},
        None,
        {"resource": m.hba1c("b", 8, subject="b")},
    ]
    raw_df = make_bundles_df(
        spark, m.raw_row(raw_bundle=json.dumps({"entry": entries}))
    )
    rows = flatten(
        raw_df, observation_model().only("entry_index", "patient_id", "value_quantity")
    ).collect()
    assert sorted(map(tuple, rows)) == [(0, "a", 7.0), (4, None, 8.0)]


@pytest.mark.parametrize(
    "stray_entry", [[], [5]], ids=["misshapen field", "misshapen entry"]
)
def test_bundle_with_large_attachment_and_schema_mismatch_keeps_all_resources(
    spark, tmp_path, stray_entry
):
    account = {"resourceType": "Account", "subject": [{"reference": "urn:uuid:a"}]}
    attachment = {"resourceType": "Binary", "data": "A" * 21_000_000}
    bundle = json.loads(
        m.document(
            account, attachment, *m.eligible("a"), m.hba1c("a", 11), m.prescription("a")
        )
    )
    row = m.raw_row(raw_bundle=json.dumps({"entry": stray_entry + bundle["entry"]}))
    folder = m.write_tables(tmp_path, raw_bundles=[row])
    raw_df = live_bundles(open_tables(spark, folder))
    assert [flatten(raw_df, model).count() for model in MODELS] == [1] * 5
    assert jobs()["dim_patient"](spark, folder).first().is_diabetic
    assert jobs()["cms122_measure"](spark, folder).first().hba1c_value == 11
    assert queries.resource_store(spark, folder).count() == 7


def test_whole_resources_raises_on_valid_but_oversized_document(spark):
    json_sql = """'{"entry":[{"resource":{"id":"a","data":["' || repeat(repeat('A', 999997) || '","', n) || '"]}}]}'"""
    raw_df = (
        spark.range(140, 141, numPartitions=1)
        .selectExpr("int(id) AS n")
        .selectExpr(f"{json_sql} AS raw_bundle")
    )
    assert select_resources(raw_df, "resource_id").collect() == [("a",)]
    with pytest.raises(Exception, match="too large"):
        whole_resources(raw_df).count()


def test_excessive_nesting_is_rejected_on_load_and_fails_staging(spark):
    raw_df = make_bundles_df(
        spark,
        m.raw_row(
            raw_bundle='{"entry":[{"resource":{"x":'
            + "[" * 50_000
            + "]" * 50_000
            + "}}]}"
        ),
    )
    assert not with_entry_count(raw_df, "raw_bundle").first().is_json
    with pytest.raises(Exception, match="too deeply nested"):
        flatten(raw_df, PATIENT).count()


def test_deduplication_ignores_json_key_order(spark):
    resources = [m.patient("a"), m.encounter("a")]
    reordered_json = json.dumps(
        json.loads(m.document(*resources)), sort_keys=True, indent=1
    )
    modified_encounter = resources[1] | {
        "type": [m.codeable_concept("visit", "second")]
    }
    raw_df = make_bundles_df(
        spark,
        m.raw_row(*resources, modified_encounter, source_filename="same.json"),
        m.raw_row(raw_bundle=reordered_json, source_filename="same.json"),
    )
    assert flatten(raw_df, PATIENT).count() == 1
    assert flatten(raw_df, ENCOUNTER).count() == 2
    assert flatten(raw_df, ENCOUNTER.only("patient_id")).count() == 2


def test_race_and_ethnicity_are_extracted_separately(spark):
    (row,) = flatten(
        make_bundles_df(spark, m.raw_row(m.patient("a"))), PATIENT
    ).collect()
    assert (row.race, row.ethnicity) == ("White", "Not Hispanic")


def test_duration_counts_minute_boundaries_crossed(spark):
    raw_df = make_bundles_df(
        spark,
        m.raw_row(m.encounter("a", "1969-12-31T23:58:59.9Z", "1969-12-31T23:59:00Z")),
    )
    assert flatten(raw_df, ENCOUNTER).first().encounter_duration_minutes == 1


def test_lab_code_system_is_configurable(spark):
    loinc_observation = m.hba1c(
        "b", 7, code=m.codeable_concept("4548-4", system="http://loinc.org")
    )
    raw_df = make_bundles_df(spark, m.raw_row(m.hba1c("a", 7), loinc_observation))
    flags = (
        flatten(raw_df, observation_model("http://loinc.org"))
        .select("patient_id", "is_hba1c")
        .collect()
    )
    assert dict(flags) == {"a": False, "b": True}


def test_single_pass_staging_matches_per_model_flattening(spark, awkward_dir):
    raw_df = live_bundles(open_tables(spark, awkward_dir))
    staged = stage(raw_df, *MODELS)
    for model in MODELS:
        assert_same_rows(staged[model], flatten(raw_df, model))


@pytest.mark.parametrize(
    "view",
    [
        *(
            lambda raw_df, model=model: flatten(raw_df, model).where("patient_id <> ''")
            for model in MODELS
        ),
        lambda raw_df: subjects(raw_df).where("subject_id <> ''"),
        lambda raw_df: whole_resources(raw_df).where("resource_id <> ''"),
    ],
)
def test_filtered_view_parses_each_document_once(spark, data_dir, view):
    """The primary `from_json` call and each fallback appear only once in the optimized plan."""
    plan = (
        view(live_bundles(open_tables(spark, data_dir)))
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    parsed_schemas = re.findall(r"from_json\((StructField.*?), \(", plan)
    assert parsed_schemas and len(parsed_schemas) == len(set(parsed_schemas))


def test_resource_store_write_is_lossless_and_idempotent(spark, awkward_dir, warehouse):
    for _ in range(2):
        raw_layer.write_resource_store(
            open_tables(spark, awkward_dir).read("raw_bundles"), warehouse
        )
    stored = (
        warehouse.read("resource_store")
        .selectExpr("*", "to_json(resource) AS resource_json")
        .collect()
    )
    expected = {
        (row["raw_bundle_id"], index): resource
        for row in m.read_rows(awkward_dir, "raw_bundles")
        for index, resource in brute_force.extract_resources(row)
    }
    assert len(stored) == len(expected)
    assert {
        (row.raw_bundle_id, row.entry_index): json.loads(row.resource_json)
        for row in stored
    } == expected
    assert all(row.type_folder == (row.resource_type or "other") for row in stored)


def leaves(value, path):
    if isinstance(value, dict):
        return [
            leaf
            for key, child in value.items()
            for leaf in leaves(child, f"{path}.{key}" if path else key)
        ]
    if isinstance(value, list):
        return [leaf for element in value for leaf in leaves(element, f"{path}[]")]
    return [
        (
            path,
            {'"': "string", "t": "boolean", "f": "boolean", "n": "null"}.get(
                json.dumps(value)[0], "number"
            ),
        )
    ]


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_field_profile_counts_every_leaf(spark, request, folder):
    folder = request.getfixturevalue(folder)
    leaf_counts = Counter()
    resource_counts = Counter()
    for row in m.read_rows(folder, "raw_bundles"):
        for _, resource in (
            [] if row["is_superseded"] else brute_force.extract_resources(row)
        ):
            keys = [
                (row["source_system"], resource.get("resourceType"), *leaf)
                for leaf in leaves(resource, "")
            ]
            leaf_counts.update(keys)
            resource_counts.update(set(keys))
    actual = {
        row[:4]: row[4:] for row in queries.field_profile(spark, folder).collect()
    }
    assert actual == {
        key: (leaf_counts[key], resource_counts[key]) for key in leaf_counts
    }


def test_field_profile_traverses_nested_arrays(spark, tmp_path):
    folder = m.write_tables(
        tmp_path, raw_bundles=[m.raw_row({"a": [[1, 2], [], [{"b": None}]], "c": {}})]
    )
    profile_df = queries.field_profile(spark, folder).select(
        "path", "json_type", "leaf_count", "resource_count"
    )
    assert sorted(map(tuple, profile_df.collect())) == [
        ("a[][]", "number", 2, 1),
        ("a[][].b", "null", 1, 1),
    ]


def test_field_profile_distinguishes_keys_from_values_with_special_characters(
    spark, tmp_path
):
    resource = {
        'a":1': 'b":2\\',
        "7\t": [-1.5e-300, "8", 10**50],
        "": ":",
        "é\\": [False, None, ""],
    }
    text = m.document(resource).replace("-1.5e-300", "1e999, -1e999, -1.5e-300")
    rows = queries.field_profile(
        spark, m.write_tables(tmp_path, raw_bundles=[m.raw_row(raw_bundle=text)])
    ).collect()
    assert {row[2:4]: row.leaf_count for row in rows} == Counter(
        leaves(json.loads(text)["entry"][0]["resource"], "")
    )


def test_field_profile_handles_deep_nesting_without_python_udfs(spark, tmp_path):
    nested_json = '{"entry":[{"resource":' + '{"a":' * 300 + "true" + "}" * 300 + "}]}"
    profile_df = queries.field_profile(
        spark, m.write_tables(tmp_path, raw_bundles=[m.raw_row(raw_bundle=nested_json)])
    )
    assert [(row.path, row.json_type) for row in profile_df.collect()] == [
        (".".join("a" * 300), "boolean")
    ]
    assert not re.search(
        "Python|Arrow|Pandas",
        profile_df._jdf.queryExecution().executedPlan().toString(),
    )


def misshapen(value, rng):
    """Return a copy with a few values, at any depth, randomly replaced to introduce type mismatches."""
    if rng.random() < 0.03:
        return rng.choice(
            [
                None,
                "",
                "x",
                5,
                True,
                [],
                {},
                [[]],
                [None],
                {"coding": 1},
                [value],
                {"value": value},
            ]
        )
    if isinstance(value, dict):
        return {key: misshapen(child, rng) for key, child in sorted(value.items())}
    return (
        [misshapen(element, rng) for element in value]
        if isinstance(value, list)
        else value
    )


def test_type_mismatches_do_not_affect_other_values(spark, tmp_path):
    rng = Random(11)
    bundles = [
        json.loads(
            m.document(*m.eligible(f"p{n}"), m.hba1c("p", 7), m.prescription("p"))
        )
        for n in range(1500)
    ]
    texts = [json.dumps(misshapen(bundle, rng), sort_keys=True) for bundle in bundles]
    folder = m.write_tables(
        tmp_path, raw_bundles=[m.raw_row(raw_bundle=text) for text in texts]
    )
    reference_sql = ReferenceSqlRunner(folder)
    for model in MODELS:
        assert_same_rows(
            flatten(live_bundles(open_tables(spark, folder)), model),
            reference_sql.result(model.name),
        )


def test_reference_parsing_matches_split_part_without_using_split(spark):
    texts = [
        None,
        "",
        "|",
        "a|",
        "|a",
        "a||b",
        "a|b|c",
        "urn:",
        "urn:uuid:",
        "xurn:uuid:é",
        "urn:uuid:aurn:uuid:b",
    ]
    references_df = spark.createDataFrame(
        [(text,) for text in texts], "reference string"
    )
    actual_df = references_df.selectExpr(
        "*", "struct(struct(reference) AS subject) AS resource"
    ).selectExpr(
        fhir.uuid_reference_id("subject"), fhir.reference_identifier_value("reference")
    )
    expected_df = references_df.selectExpr(
        "split_part(reference, 'urn:uuid:', 2)", "split_part(reference, '|', 2)"
    )
    assert list(map(tuple, actual_df.collect())) == list(
        map(tuple, expected_df.collect())
    )
    assert (
        "split"
        not in actual_df._jdf.queryExecution().optimizedPlan().toString().lower()
    )
