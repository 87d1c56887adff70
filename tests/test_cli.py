import pytest

from tests import made_up as m
from wardhouse.cli import main
from wardhouse.sources.tables import open_tables
from wardhouse.terminology.value_sets import DIABETES, HBA1C


@pytest.fixture
def release(tmp_path):
    csv_bodies = {
        "ref_value_sets.csv": f"{DIABETES},Diabetes,diabetes,1.1\n{HBA1C},HbA1c,4548-4,1.2\n",
        "ref_code_system_map.csv": f"{m.CLINICAL_SYSTEM},1.1,Clinical\n{m.LAB_SYSTEM},1.2,Lab\n",
    }
    (tmp_path / "release").mkdir()
    for name, text in csv_bodies.items():
        (tmp_path / "release" / name).write_text(m.RELEASE_HEADERS[name] + text)
    return str(tmp_path / "release")


def test_end_to_end_from_export_folder_to_report(spark, tmp_path, release, capsys):
    export, stages, warehouse = (
        str(tmp_path / name) for name in ("export", "stages", "warehouse")
    )
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "a.json").write_text(
        m.document(*m.eligible("a"), m.hba1c("a", 11, id=None))
    )
    (tmp_path / "export" / "hospitalInformation1.json").write_text(
        m.document({"resourceType": "Organization"})
    )

    assert main(["put", export, stages]) == 0
    assert main(["load-terminology", warehouse, release]) == 0
    run_args = ["run", warehouse, stages, "--run-id", "first", "--raw-rows", "1", "10"]
    assert main(run_args) == 1
    assert "staging_gate failed its checks: row_count" in capsys.readouterr().err
    assert main([*run_args, "--waive", "staging_gate"]) == 0
    assert main(["gate", warehouse, "staging_gate", "--rows", "1", "1"]) == 0
    assert '"evaluated": 3, "successful": 3' in capsys.readouterr().out
    assert main(["test", warehouse]) == 1
    assert "not_null(stg_observation.observation_id)" in capsys.readouterr().err

    output = str(tmp_path / "rate")
    assert (
        main(["job", "cms122_rate", warehouse, "--year", "2024", "--output", output])
        == 0
    )
    assert spark.read.parquet(output).first().poor_control == 1
    query = "SELECT count(*) + 41 AS n FROM cms122_measure JOIN stg_patient USING (patient_id)"
    assert main(["sql", warehouse, query]) == 0
    assert "42" in capsys.readouterr().out


def test_individual_batch_and_streaming_commands(spark, tmp_path, release, capsys):
    landing = tmp_path / "stages" / "patient"
    feed = tmp_path / "feed"
    warehouse = str(tmp_path / "warehouse")
    landing.mkdir(parents=True)
    (landing / "old.json").write_text(m.document(*m.eligible("a"), m.hba1c("a", 11)))
    assert main(["watch", warehouse, str(landing)]) == 0
    (landing / "new.json").write_text(m.document(*m.eligible("a"), m.hba1c("a", 6)))
    assert main(["ingest", warehouse, str(landing.parent)]) == 0
    assert "1 documents superseded" in capsys.readouterr().out
    for command in (
        ["recluster", warehouse],
        ["load-terminology", warehouse, release],
        ["build", warehouse],
    ):
        assert main(command) == 0
    tables = open_tables(spark, warehouse)
    assert tables.read("cms122_measure").first().hba1c_value == 6

    tables.read("raw_bundles").write.parquet(str(feed / "raw_bundles"))
    assert main(["stream", warehouse, str(feed), "latest_hba1c"]) == 0
    assert main(["sql", warehouse, "SELECT * FROM latest_hba1c"]) == 0
    assert "_merge" not in capsys.readouterr().out


def test_load_optional_table_and_supersede_by_load_id(
    spark, data_dir, warehouse, capsys
):
    assert (
        main(
            [
                "load-table",
                warehouse.root,
                f"{data_dir}/subscriptions.parquet",
                "subscriptions",
            ]
        )
        == 0
    )
    warehouse.refresh()
    assert warehouse.read("subscriptions").count() == len(
        m.read_rows(data_dir, "subscriptions")
    )
    rows = [
        m.raw_row(m.patient("a"), load_id=load_id) for load_id in ("kept", "replaced")
    ]
    warehouse.replace(
        "raw_bundles", spark.createDataFrame(m.arrow_table("raw_bundles", rows))
    )
    assert main(["supersede", warehouse.root, "--load-id", "kept"]) == 0
    assert "1 documents superseded" in capsys.readouterr().out


def test_job_command_rejects_unsupported_option(data_dir):
    with pytest.raises(SystemExit, match="stg_patient takes no oid"):
        main(["job", "stg_patient", data_dir, "--oid", "5.5"])


def test_jobs_command_lists_job_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "national benchmark" in capsys.readouterr().out
