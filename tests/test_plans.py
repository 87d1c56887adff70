import json
from pathlib import Path

import pytest

from tests import brute_force
from tests import made_up as m
from tests.comparison import ReferenceSqlRunner, assert_same_rows
from wardhouse.catalog import jobs
from wardhouse.ingestion import supersession
from wardhouse.ingestion.loader import Loader
from wardhouse.ingestion.stages import PATIENT, stage_folders
from wardhouse.measures.analysis import MeasureAnalysis
from wardhouse.measures.period import DEFAULT_PERIOD, Period
from wardhouse.plans import build, queries
from wardhouse.plans.checked_build import BuildReport, write_checked_marts
from wardhouse.plans.scheduled import ScheduledRun
from wardhouse.quality.checks import ChecksFailedError
from wardhouse.quality.gates import GateFailedError, check_raw
from wardhouse.sources.tables import clone_tables, open_tables
from wardhouse.sources.warehouse import Warehouse
from wardhouse.staging import MODELS, live_bundles
from wardhouse.terminology.value_sets import Terminology


def expected_tables_after_load(tmp_path, folder) -> ReferenceSqlRunner:
    """Return a SQL runner over the tables expected after ingesting landing files and flagging superseded bundles."""
    bundles = m.read_rows(folder, "raw_bundles") + brute_force.new_patient_rows(folder)
    flagged_bundles = brute_force.recompute_superseded_flags(bundles, keep_stored=True)
    return ReferenceSqlRunner(
        m.write_tables(tmp_path, folder, raw_bundles=flagged_bundles)
    )


def test_build_overwrites_all_tables_and_registers_views(
    spark, data_dir, awkward_dir, awkward_sql, warehouse
):
    for folder in (data_dir, awkward_dir):
        queries.build_marts(spark, folder, target=warehouse.root)
    warehouse.refresh()
    for mart in build.MARTS:
        assert_same_rows(warehouse.read(mart), awkward_sql.result(mart))
    for model in MODELS:
        assert_same_rows(spark.table(model.name), awkward_sql.result(model.name))


def test_reports_run_on_marts_without_raw_bundles(
    spark, awkward_dir, awkward_sql, warehouse
):
    queries.build_marts(spark, awkward_dir, target=warehouse.root)
    warehouse.refresh()
    assert "raw_bundles" not in warehouse.tables()
    reports = [
        "cms122_rate",
        "cms122_funnel",
        "cms122_numerator_breakdown",
        "cms122_pathway_audit",
    ]
    for name in [*reports, "cms122_stratified", "hba1c_summary", "hba1c_histogram"]:
        assert_same_rows(jobs()[name](spark, warehouse.root), awkward_sql.result(name))
    with pytest.raises(LookupError, match="not been built for 2023"):
        MeasureAnalysis.of_marts(warehouse, Period.of_year(2023))


def test_report_mode_matches_declared_checks(spark, data_dir, sql):
    outcomes_df = queries.build_with_tests(spark, data_dir)
    expected = sql.query(
        """SELECT model, CASE WHEN errors > 0 THEN 'fail' WHEN warnings > 0 THEN 'warn' ELSE 'pass' END AS status,
                  row_count, errors AS failed_error_checks, warnings AS failed_warn_checks
           FROM build_marts JOIN (
               SELECT model, count(*) FILTER (status = 'fail') AS errors, count(*) FILTER (status = 'warn') AS warnings
               FROM (SELECT * FROM staging_tests UNION ALL SELECT * FROM mart_tests) GROUP BY model
           ) USING (model)"""
    )
    assert_same_rows(outcomes_df.where("mode = 'report'").drop("mode"), expected)
    strict_df = outcomes_df.where("mode = 'strict'")
    assert strict_df.count() == 12
    assert {
        row.model
        for row in strict_df.where("status = 'skipped' AND row_count IS NULL").collect()
    } == set(build.MARTS)


@pytest.mark.parametrize(
    ("extra", "value_sets", "skipped"),
    [
        ([m.hba1c("unknown patient", 7)], [], set()),
        ([m.hba1c("a", 7, id=None)], [], {"fact_observation", "cms122_measure"}),
        (
            [m.encounter(None)],
            [],
            {"fact_encounter", "cms122_measure", "cms111_measure"},
        ),
        (
            [],
            [m.member("1", "x", name="twice"), m.member("2", "x", name="twice")],
            set(build.MARTS),
        ),
    ],
    ids=["warning", "observation", "encounter", "value sets"],
)
def test_strict_mode_skips_only_models_downstream_of_failure(
    spark, tmp_path, warehouse, extra, value_sets, skipped
):
    bundles = [m.raw_row(*m.eligible("a"), *extra)]
    tables = open_tables(
        spark,
        m.write_tables(
            tmp_path, raw_bundles=bundles, ref_value_sets=m.VALUE_SETS + value_sets
        ),
    )
    staged = build.write_staging(live_bundles(tables), warehouse)
    report = write_checked_marts(
        staged, Terminology.of(tables), warehouse, DEFAULT_PERIOD
    )
    assert {
        outcome.model for outcome in report.outcomes if outcome.status == "skipped"
    } == skipped
    assert set(build.MARTS) - set(warehouse.tables()) == skipped
    if skipped:
        with pytest.raises(ChecksFailedError):
            report.raise_on_errors()
    else:
        report.raise_on_errors()


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_files_to_cms122_is_idempotent(spark, request, tmp_path, warehouse, folder):
    folder = request.getfixturevalue(folder)
    expected = expected_tables_after_load(tmp_path / "expected", folder).result(
        "cms122_measure"
    )
    for _ in range(2):
        assert_same_rows(
            queries.files_to_cms122(spark, folder, target=warehouse.root), expected
        )


def test_scheduled_run_resumes_after_each_failed_gate(
    spark, data_dir, sql, tmp_path, warehouse
):
    log_df = queries.scheduled_run(
        spark, data_dir, "nightly", target=warehouse.root
    ).orderBy("attempt", "step_number")
    warehouse.refresh()
    reference = expected_tables_after_load(tmp_path / "expected", data_dir)
    tables = ("raw_bundles", "raw_organizations", "raw_practitioners")
    superseded_before = sum(
        row["is_superseded"] for table in tables for row in m.read_rows(data_dir, table)
    )
    superseded_after = sum(
        warehouse.read(table).where("is_superseded").count() for table in tables
    )
    assert list(map(tuple, log_df.collect())) == [
        (
            1,
            1,
            "ingest",
            "success",
            sum(sql.result("ingest_stages")["rows_loaded"].to_pylist()),
        ),
        (
            1,
            2,
            "raw_gate",
            "failed",
            reference.result("raw_checkpoint")["success"].to_pylist().count(False),
        ),
        (1, 3, "supersede", "upstream_failed", None),
        (1, 4, "staging", "upstream_failed", None),
        (1, 5, "staging_gate", "upstream_failed", None),
        (1, 6, "marts", "upstream_failed", None),
        (2, 3, "supersede", "success", superseded_after - superseded_before),
        (2, 4, "staging", "success", reference.result("stg_observation").num_rows),
        (
            2,
            5,
            "staging_gate",
            "failed",
            reference.result("staging_checkpoint")["success"].to_pylist().count(False),
        ),
        (2, 6, "marts", "upstream_failed", None),
        (3, 6, "marts", "success", reference.result("cms122_measure").num_rows),
    ]
    manifest_df = warehouse.read("load_manifest").where("load_id = 'nightly'")
    assert_same_rows(
        manifest_df.select(sql.result("ingest_stages").column_names),
        sql.result("ingest_stages"),
    )
    assert set(build.MARTS) <= set(warehouse.tables())


def test_gate_blocks_run_until_passed_or_waived(spark, empty_dir, tmp_path, warehouse):
    clone_tables(
        open_tables(spark, empty_dir),
        warehouse,
        "ref_value_sets",
        "ref_code_system_map",
    )
    folders = stage_folders(str(tmp_path / "stages"))
    Path(folders[PATIENT]).mkdir(parents=True)
    Path(folders[PATIENT], "a.json").write_text(
        m.document(*m.eligible("a"), m.hba1c("a", 7))
    )

    def make_run():
        return ScheduledRun(
            Loader(Warehouse(spark, warehouse.root)),
            folders,
            "run",
            observation_row_bounds=(1, 1),
        )

    for _ in range(2):
        with pytest.raises(
            GateFailedError, match="raw_gate failed its checks: row_count"
        ):
            make_run().attempt(waived=["staging_gate"])
    assert "cms122_measure" not in make_run().loader.warehouse.tables()
    make_run().attempt(waived=["raw_gate"])
    make_run().attempt()

    log_rows = (
        make_run()
        .log()
        .where("status <> 'upstream_failed'")
        .orderBy("attempt", "step_number")
        .collect()
    )
    assert [(row.attempt, row.step, row.status, row.amount) for row in log_rows] == [
        (1, "ingest", "success", 1),
        (1, "raw_gate", "failed", 1),
        (2, "raw_gate", "failed", 1),
        (3, "supersede", "success", 0),
        (3, "staging", "success", 1),
        (3, "staging_gate", "success", 0),
        (3, "marts", "success", 1),
    ]
    assert json.loads(log_rows[1].details)["results"][0] == {
        "check_name": "row_count",
        "observed": 1,
        "success": False,
    }


def test_build_with_tests_deduplicates_once_for_all_consumers(
    spark, tmp_path, monkeypatch
):
    captured = []

    def capture_staged_inputs(staged, terminology, *_, **__):
        for df in (staged[model] for model in MODELS if model.collapses):
            captured.append(
                (
                    df.count(),
                    "Aggregate" in df._jdf.queryExecution().optimizedPlan().toString(),
                )
            )
        return BuildReport(terminology)

    monkeypatch.setattr(queries, "write_checked_marts", capture_staged_inputs)
    queries.build_with_tests(
        spark, m.write_bundle_tables(tmp_path, [m.patient("a"), m.encounter("a")] * 2)
    )
    assert captured == [(1, False)] * 4


def store_bundles(warehouse, *rows):
    with warehouse.commit() as commit:
        commit.append(
            "raw_bundles",
            warehouse.spark.createDataFrame(m.arrow_table("raw_bundles", list(rows))),
        )


def test_supersession_reuses_raw_gate_parse_results(tmp_path, warehouse, monkeypatch):
    older = m.raw_row(m.patient("a"), id="older")
    newer = m.raw_row(m.patient("a"), loaded="2025-02-01")
    store_bundles(warehouse, older, newer)
    with pytest.raises(GateFailedError, match="row_count"):
        ScheduledRun(
            Loader(warehouse), stage_folders(str(tmp_path / "stages")), "run"
        ).attempt()
    monkeypatch.setattr(
        supersession,
        "subjects",
        lambda *_: pytest.fail("the bundles were parsed again"),
    )
    assert [row.raw_id for row in supersession.supersede(warehouse).collect()] == [
        "older"
    ]


def test_raw_gate_counts_indexed_new_and_malformed_bundles(warehouse):
    # Synthetic documents, including intentionally malformed ones.
    documents = [
        None,
        "{",
        "[]",
        '{"entry":{}}',
        '{"entry":[1]}',
        m.document(),
        m.document(m.patient("a")),
    ]
    deeply_nested = '{"entry":[{"resource":{"x":' + "[" * 2_000 + "]" * 2_000 + "}}]}"
    for batch, expected in (
        (documents, [7, 1, 0, 5]),
        ([*documents, deeply_nested], [15, 2, 14, 11]),
    ):
        store_bundles(
            warehouse,
            *(
                m.raw_row(id=f"row {n}", raw_bundle=text)
                for n, text in enumerate(batch)
            ),
        )
        counted_df, remaining_df = supersession.count_entries_and_index(
            warehouse, PATIENT
        )
        actual = check_raw(remaining_df, counted=counted_df).collect()
        assert [row.observed for row in actual] == expected
        assert actual == check_raw(warehouse.read("raw_bundles")).collect()
    with pytest.raises(Exception, match="too deeply nested"):
        supersession.supersede(warehouse)
