import json
import os
from itertools import count
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests import made_up as m
from tests.comparison import assert_same_rows
from wardhouse.ingestion.loader import Loader
from wardhouse.ingestion.stages import RAW_TABLES, raw_rows
from wardhouse.session import STATE_PARTITIONS_SETTING
from wardhouse.sources.keyed_table import read_current_rows
from wardhouse.sources.tables import open_tables
from wardhouse.sources.warehouse import Warehouse
from wardhouse.streaming.aggregates import (
    CurrentBundles,
    DailyEncounters,
    LatestHba1c,
    LoadQuality,
)
from wardhouse.streaming.job import RawStreamSource
from wardhouse.streaming.landing import FileIngestion
from wardhouse.streaming.measures import Cms122Status, EdAdmissions
from wardhouse.streaming.subscriptions import Subscription, TopicSubscriptions
from wardhouse.terminology.value_sets import Terminology


class StreamHarness:
    """Writes raw rows to a streaming source and runs jobs against it, reopening the warehouse for each run."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.serial = count()
        self.feed = RawStreamSource(spark, str(folder / "feed"), max_files_per_batch=1)
        for table in RAW_TABLES:
            (folder / "feed" / table).mkdir(parents=True)

    def deliver(self, rows, table="raw_bundles"):
        pq.write_table(
            m.arrow_table(table, rows),
            self.folder / "feed" / table / f"{next(self.serial)}.parquet",
        )

    def run(self, job_class, *job_args, source=RawStreamSource.read):
        job = job_class(
            Warehouse(self.spark, str(self.folder / "warehouse"), max_parts=2),
            *job_args,
        )
        job.catch_up(source(self.feed))
        return job

    def replay(self, rows, job_class, *job_args):
        """Stream the rows in random order as three micro-batches, restarting the job after the first."""
        rows = Random(10).sample(rows, len(rows))
        self.deliver(rows[0::3])
        self.run(job_class, *job_args)
        self.deliver(rows[1::3])
        self.deliver(rows[2::3])
        return self.run(job_class, *job_args)


@pytest.fixture
def sender(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def terminology(spark, awkward_dir):
    return Terminology.of(open_tables(spark, awkward_dir))


@pytest.mark.parametrize(
    "job_class", [CurrentBundles, LatestHba1c, DailyEncounters, LoadQuality]
)
def test_streaming_aggregate_matches_reference_sql(
    awkward_dir, awkward_sql, sender, terminology, job_class
):
    job_args = [terminology] if job_class is LatestHba1c else []
    job = sender.replay(m.read_rows(awkward_dir, "raw_bundles"), job_class, *job_args)
    assert_same_rows(job.result(), awkward_sql.result(f"stream_{job.name}"))


def test_streaming_measure_matches_full_build(
    awkward_dir, sender, terminology, tmp_path
):
    bundles = m.read_rows(awkward_dir, "raw_bundles")
    job = sender.replay(bundles, Cms122Status, terminology)
    assert_same_rows(
        job.result(),
        brute_force.expected_measure_state(tmp_path / "full", awkward_dir, bundles),
    )


def test_ed_visit_matches_inpatient_stay_in_either_arrival_order(sender, terminology):
    def ed_visit(patient_id):
        return m.encounter(
            patient_id, "2024-03-01T20:00:00Z", "2024-03-01T23:00:00Z", "EMER"
        )

    def stay(patient_id, start):
        return m.encounter(patient_id, start, None, "IMP")

    def compute_wait_seconds():
        return dict(
            sender.run(EdAdmissions, terminology)
            .result()
            .select("patient_id", "wait_seconds")
            .collect()
        )

    sender.deliver(
        [
            m.raw_row(
                ed_visit("a"),
                stay("b", "2024-03-02T23:00:00Z"),
                stay("c", "2024-03-02T23:00:01Z"),
            )
        ]
    )
    assert compute_wait_seconds() == {}
    sender.deliver(
        [m.raw_row(stay("a", "2024-03-02T01:00:00Z"), ed_visit("b"), ed_visit("c"))]
    )
    assert compute_wait_seconds() == {"a": 7200, "b": 86400}
    superseded_row = m.raw_row(stay("b", "2024-03-02"), is_superseded=True)
    sender.deliver([m.raw_row(stay("a", "2024-03-01T23:00:30.9Z")), superseded_row])
    assert compute_wait_seconds() == {"a": 30, "b": 86400}


class FailBeforeCommitJob(CurrentBundles):
    def apply(self, commit, batch_df, batch_id):
        super().apply(commit, batch_df, batch_id)
        raise ConnectionError("lost before the commit")


class FailAfterCommitJob(CurrentBundles):
    def compact(self):
        raise ConnectionError("lost after the commit")


@pytest.mark.parametrize("failing_job", [FailBeforeCommitJob, FailAfterCommitJob])
def test_failed_batch_is_applied_exactly_once(sender, failing_job):
    sender.deliver([m.raw_row(m.patient("a"), id="newest", loaded="2025-03-01")])
    with pytest.raises(StreamingQueryException, match="lost"):
        sender.run(failing_job)
    sender.deliver(
        [m.raw_row(m.patient("a"), m.patient("a"), id="late", loaded="2025-01-01")]
    )
    (row,) = sender.run(CurrentBundles).result().collect()
    assert (row.raw_bundle_id, row.bundles_seen) == ("newest", 2)


def test_landing_files_are_loaded_only_on_first_delivery(spark, tmp_path, warehouse):
    landing_dir = tmp_path / "landing"
    mtimes = count(1_700_000_000, 60)

    def upload(files):
        for path, text in files.items():
            (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / path).write_text(text)
            os.utime(landing_dir / path, (next(mtimes),) * 2)

    def run_ingestion():
        job = FileIngestion(Loader(Warehouse(spark, warehouse.root)), str(landing_dir))
        job.catch_up(job.source(max_files_per_batch=3))
        return sorted(map(tuple, job.result().collect()))

    # Synthetic input files, some deliberately malformed.
    bundle = m.document(m.patient("a"))
    upload(
        {
            "mon/O'Neil b.json": bundle,
            "mon/blank.lines.json": "",
            "mon/notes.txt": bundle,
            "tue/O'Neil b.json": "{",
        }
    )
    upload({"tue/hospitalInformation.lines.json": f"{bundle}\n\n[]\n"})
    first_result = run_ingestion()
    assert first_result == [
        ("O'Neil b.json", "patient", 1, 0, "LOADED"),
        ("blank.lines.json", "patient", 0, 0, "SKIPPED"),
        ("hospitalInformation.lines.json", "organization", 1, 1, "PARTIAL"),
    ]
    upload({"wed/blank.lines.json": bundle, "wed/zero.json": ""})
    assert (
        run_ingestion()
        == run_ingestion()
        == [*first_result, ("zero.json", "patient", 0, 1, "FAILED")]
    )
    warehouse.refresh()
    manifest = warehouse.read("load_manifest").collect()
    assert len(manifest) == 3 * len({row.load_id for row in manifest}) == 9
    assert sum(row.rows_loaded for row in manifest) == raw_rows(warehouse).count() == 2


def test_dated_folders_share_load_history_across_batches(spark, tmp_path, warehouse):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.fileSource.log.compactInterval", 2)
    for day, names in {"monday": "ab", "tuesday": "bc"}.items():
        (tmp_path / day).mkdir()
        for name in names:
            (tmp_path / day / f"{name}.json").write_text(m.document(m.patient(day)))
        job = FileIngestion(
            Loader(Warehouse(session, warehouse.root)), str(tmp_path / day)
        )
        job.catch_up(job.source(max_files_per_batch=1))
    loaded_rows = job.warehouse.read("raw_bundles").collect()
    assert sorted(
        (row.source_filename[0], "monday" in row.raw_bundle) for row in loaded_rows
    ) == [
        ("a", True),
        ("b", True),
        ("c", False),
    ]


def test_subscribers_are_notified_only_of_new_and_changed_resources(sender):
    subscriptions = [
        Subscription("index", "patient-changes"),
        Subscription(
            "bereavement",
            "patient-changes",
            "current.is_deceased AND previous.is_deceased IS NOT TRUE",
        ),
        Subscription("oregon", "organization-changes", "current.state = 'OR'"),
    ]
    alive = m.patient("a")
    deceased = m.patient("a", deceasedBoolean=True)
    reordered = json.loads(json.dumps(alive, sort_keys=True))
    orgs = [
        {"resourceType": "Organization", "id": state, "address": [{"state": state}]}
        for state in ("OR", "WA")
    ]
    sender.deliver(
        [
            m.raw_row(alive, id="new"),
            m.raw_row(reordered, m.hba1c("a", 7), id="same", loaded="2025-01-05"),
        ]
    )
    sender.deliver([m.raw_row(*orgs, id="sites")], "raw_organizations")
    sender.run(TopicSubscriptions, subscriptions, source=raw_rows)
    sender.deliver(
        [
            m.raw_row(m.patient("a", gender="other"), id="stale", loaded="2025-01-03"),
            m.raw_row(deceased, id="died", loaded="2025-02-01"),
            m.raw_row(
                deceased | {"gender": "male"}, id="corrected", loaded="2025-03-01"
            ),
        ]
    )
    notifications = (
        sender.run(TopicSubscriptions, subscriptions, source=raw_rows)
        .result()
        .collect()
    )
    assert sorted(
        (row.subscriber, row.resource_id, row.interaction, row.raw_id)
        for row in notifications
    ) == [
        ("bereavement", "a", "update", "died"),
        ("index", "a", "create", "new"),
        ("index", "a", "update", "corrected"),
        ("index", "a", "update", "died"),
        ("oregon", "OR", "create", "sites"),
    ]
    assert len({row.notification_id for row in notifications}) == len(notifications)
    with pytest.raises(ValueError, match="unknown topic"):
        Subscription("anyone", "gossip")


@pytest.mark.parametrize("batches", [["12"], ["1", "2"], ["2", "1"]])
def test_version_tie_break_is_independent_of_arrival_order(sender, batches):
    for batch in batches:
        sender.deliver(
            [m.raw_row(m.patient("a", gender=row_id), id=row_id) for row_id in batch]
        )
        job = sender.run(
            TopicSubscriptions,
            [Subscription("index", "patient-changes")],
            source=raw_rows,
        )
    assert max(row.raw_id for row in job.result().collect()) == "2"
    assert (
        read_current_rows(job.warehouse, "notified_versions")
        .first()
        .current.version.raw_id
        == "2"
    )


def test_registered_subscriptions_filter_by_resource_source_system_state_event_and_time(
    spark, sender
):
    filters = {
        "everything": {},
        "this patient": {"filter_resource_id": "a"},
        "another patient": {"filter_resource_id": "b"},
        "another topic": {"topic": "practitioner"},
        "switched off": {"status": "off"},
        "updates": {"filter_event": "update"},
        "oregon": {"filter_state": "OR", "filter_source_system": "clinic"},
        "another sender": {"filter_source_system": "lab"},
        "from february": {"starts_at": m.at("2025-02-01")},
        "until february": {"ends_at": m.at("2025-02-01")},
    }
    rows = [
        {"subscriber": name, "topic": "patient", "status": "active", **fields}
        for name, fields in filters.items()
    ]
    registry_df = spark.createDataFrame(m.arrow_table("subscriptions", rows * 2))
    address_update = m.raw_row(
        m.patient("a", address=...), id="moved", loaded="2025-02-01"
    )
    sender.deliver([m.raw_row(m.patient("a"), id="new"), address_update])
    notifications = (
        sender.run(TopicSubscriptions, [], registry_df, source=raw_rows)
        .result()
        .collect()
    )
    assert sorted((row.raw_id, row.subscriber) for row in notifications) == [
        *(
            ("moved", name)
            for name in ("everything", "from february", "this patient", "updates")
        ),
        *(
            ("new", name)
            for name in ("everything", "oregon", "this patient", "until february")
        ),
    ]


def files_per_part(job):
    return {
        len(job.warehouse.read(job.name, paths=[part]).inputFiles())
        for part in job.warehouse.parts(job.name)
    }


def test_daily_encounters_batch_writes_one_file_per_bucket(sender):
    visits = [
        m.encounter("a", f"2024-03-{day:02}", kind=kind)
        for day in range(1, 29)
        for kind in ("AMB", "EMER")
    ]
    sender.deliver([m.raw_row(*visits)])
    job = sender.run(DailyEncounters)
    assert (job.result().count(), files_per_part(job)) == (56, {1})


def test_current_bundles_batch_writes_one_file_per_bucket(sender):
    sender.deliver([m.raw_row(m.patient(f"p{n}")) for n in range(60)])
    job = sender.run(CurrentBundles)
    assert (job.result().count(), files_per_part(job)) == (60, {1})


def test_latest_hba1c_batch_writes_one_file_per_bucket(sender, terminology):
    sender.deliver([m.raw_row(m.hba1c(f"p{n}", 7)) for n in range(60)])
    job = sender.run(LatestHba1c, terminology)
    assert (job.result().count(), files_per_part(job)) == (60, {1})


@pytest.fixture
def wide_sender(spark, tmp_path):
    """Return a stream harness whose session has many more shuffle partitions than cores."""
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", 3 * expected_state_store_count(spark)
    )
    return StreamHarness(session, tmp_path)


def expected_state_store_count(spark):
    return max(2 * spark.sparkContext.defaultParallelism, 16)


def count_state_stores(harness, job):
    return len(
        list(
            (harness.folder / "warehouse" / "streams" / job.name / "state" / "0").glob(
                "[0-9]*"
            )
        )
    )


def test_current_bundles_state_stores_and_buckets_scale_with_cores_not_shuffle_partitions(
    spark, wide_sender
):
    wide_sender.deliver([m.raw_row(*(m.patient(f"p{n}") for n in range(500)))])
    job = wide_sender.run(CurrentBundles)
    expected = expected_state_store_count(spark)
    assert (job.result().count(), count_state_stores(wide_sender, job)) == (
        500,
        expected,
    )
    assert len(job.warehouse.parts(job.name)) <= expected
    assert wide_sender.spark.conf.get("spark.sql.shuffle.partitions") == str(
        3 * expected
    )


def test_resumed_stream_keeps_initial_state_store_count(wide_sender):
    for num_partitions in (3, 5):
        wide_sender.spark.conf.set(STATE_PARTITIONS_SETTING, num_partitions)
        wide_sender.deliver([m.raw_row(*(m.patient(f"p{n}") for n in range(60)))])
        job = wide_sender.run(CurrentBundles)
    assert [row.bundles_seen for row in job.result().collect()] == [2] * 60
    assert (
        count_state_stores(wide_sender, job),
        len(job.warehouse.parts(job.name)),
    ) == (3, 6)


def test_latest_hba1c_state_stores_scale_with_cores_not_shuffle_partitions(
    spark, wide_sender, terminology
):
    wide_sender.deliver([m.raw_row(*(m.hba1c(f"p{n}", 7) for n in range(500)))])
    job = wide_sender.run(LatestHba1c, terminology)
    assert (job.result().count(), count_state_stores(wide_sender, job)) == (
        500,
        expected_state_store_count(spark),
    )


def test_latest_hba1c_parses_only_required_fields(sender, warehouse, terminology):
    plan = (
        LatestHba1c(warehouse, terminology)
        .transform(sender.feed.read())
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    assert "valueQuantity" in plan and "dataAbsentReason" not in plan
