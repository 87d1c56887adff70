"""FHIR R5-style topic-based subscriptions that match new and changed resources to subscribers.

Notifications are written to an outbox table for a messaging service to deliver. They identify
the resource and its location in the raw layer but include none of its content.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardhouse.functions import fhir
from wardhouse.functions.sql import case_when_label, flag, quoted
from wardhouse.ingestion.stages import STAGES
from wardhouse.operators.frames import get_last_per_key, union_by_name
from wardhouse.operators.skew import skew_aware_join
from wardhouse.operators.timeline import Timeline, running_max
from wardhouse.sources.keyed_table import KeyedTable
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Commit, Warehouse
from wardhouse.staging import whole_resources
from wardhouse.streaming.job import StreamJob

TOPICS = {f"{stage.name}-changes": stage for stage in STAGES}
_RESOURCE_KEY_COLUMNS = ["resource_id", "topic"]


@dataclass(frozen=True)
class Subscription:
    """A subscription to a topic, with optional filter criteria.

    `criteria` is a SQL predicate on interaction ('create' or 'update'), source_system, and the
    structs `current` and `previous`, each with the resource's address `state` and `is_deceased`.
    """

    subscriber: str
    topic: str
    criteria: str = "true"

    def __post_init__(self) -> None:
        if self.topic not in TOPICS:
            raise ValueError(
                f"unknown topic {self.topic}; choose from {', '.join(TOPICS)}"
            )


DEFAULT_SUBSCRIPTIONS = (
    Subscription("patient_index", "patient-changes"),
    Subscription(
        "care_management",
        "patient-changes",
        "current.is_deceased AND previous.is_deceased IS NOT TRUE",
    ),
    Subscription("provider_directory", "organization-changes"),
    Subscription("provider_directory", "practitioner-changes"),
    Subscription("credentialing", "practitioner-changes", "interaction = 'create'"),
)


class TopicSubscriptions(StreamJob):
    """Read all three raw tables, as returned by `raw_rows`, and append change notifications.

    A create event occurs when a resource ID is first seen, and an update event when a later load
    contains different JSON for it. Unchanged resends produce no notification, nor do versions that
    are no newer than the stored one. Versions are ordered by load time, row ID and entry index, so
    the final version that subscribers see does not depend on batch boundaries.

    In addition to the declared `subscriptions`, each batch is matched against the active rows of
    `registry`, which defaults to the warehouse's `subscriptions` table. Each row is valid from
    starts_at (inclusive) to ends_at (exclusive). Its filters are exact matches, with null as a wildcard.
    """

    name = "notifications"

    def __init__(
        self,
        warehouse: Warehouse,
        subscriptions: Sequence[Subscription] = DEFAULT_SUBSCRIPTIONS,
        registry: DataFrame | None = None,
    ):
        super().__init__(warehouse)
        self.subscriptions = subscriptions
        self._registry = registry
        self._known = KeyedTable(warehouse, "notified_versions", _RESOURCE_KEY_COLUMNS)

    def transform(self, source: DataFrame) -> DataFrame:
        topic_expr = case_when_label(
            {
                name: f"stage_name = '{stage.name}' AND resource_type = '{stage.resource_type}'"
                for name, stage in TOPICS.items()
            }
        )
        deceased_datetime, deceased_boolean = (
            fhir.text(f"whole.deceased{type_suffix}", fhir.ROW_SCOPE)
            for type_suffix in ("DateTime", "Boolean")
        )
        current_expr = f"""struct(
            struct(loaded_at, raw_id, entry_index) AS version,
            sha2(CAST(whole AS STRING), 256) AS digest,
            {fhir.text("whole.address[0].state", fhir.ROW_SCOPE)} AS state,
            {flag(f"{deceased_datetime} IS NOT NULL OR {deceased_boolean} = 'true'")} AS is_deceased
        )"""
        lineage_columns = (
            "loaded_at",
            "load_id",
            "source_system",
            "raw_id",
            "entry_index",
        )
        return (
            whole_resources(source)
            .selectExpr(
                f"{topic_expr} AS topic",
                "resource_type",
                "resource_id",
                *lineage_columns,
                f"{current_expr} AS current",
            )
            .where("topic IS NOT NULL AND resource_id IS NOT NULL")
        )

    def apply(self, commit: Commit, batch: DataFrame, batch_id: int) -> None:
        versions = get_last_per_key(
            batch, [*_RESOURCE_KEY_COLUMNS, "loaded_at"], ["raw_id", "entry_index"]
        )
        previous_expr = "earlier"
        if self._known.exists():
            versions = materialize(versions)
            stored_versions = self._known.matching(versions).withColumnRenamed(
                "current", "known"
            )
            versions = skew_aware_join(
                versions, stored_versions, _RESOURCE_KEY_COLUMNS
            ).where("known IS NULL OR current.version > known.version")
            previous_expr = "coalesce(earlier, known)"
        timeline = Timeline.of(versions, _RESOURCE_KEY_COLUMNS, ["loaded_at"])
        events = (
            timeline.before(earlier=running_max("current"))
            .rows.selectExpr(
                "*",
                f"{previous_expr} AS previous",
                "IF(previous IS NULL, 'create', 'update') AS interaction",
            )
            .where("current.digest IS DISTINCT FROM previous.digest")
        )
        commit.append(self.name, self._notifications(materialize(events)))
        latest_versions = get_last_per_key(
            timeline.rows.select(*_RESOURCE_KEY_COLUMNS, "current"),
            _RESOURCE_KEY_COLUMNS,
            ["current.version"],
        )
        self._known.merge(commit, latest_versions)

    def _declared_matches(self, events: DataFrame) -> DataFrame:
        match_exprs = ", ".join(
            f"IF(topic = {quoted(subscription.topic)} AND ({subscription.criteria}), {quoted(subscription.subscriber)}, NULL)"
            for subscription in self.subscriptions
        )
        subscribers_expr = f"array_compact(CAST(array({match_exprs}) AS array<string>))"
        return events.selectExpr("*", f"explode({subscribers_expr}) AS subscriber")

    def _registered_matches(self, events: DataFrame) -> DataFrame:
        """Join each event to the matching resource-level and topic-level subscriptions in the registry."""
        registry = (
            self.warehouse.read("subscriptions")
            if self._registry is None
            else self._registry
        )
        join_key_expr = (
            "concat_ws('/', topic || '-changes', filter_resource_id) AS followed"
        )
        active_subscriptions = registry.where("status = 'active'").selectExpr(
            "* EXCEPT (topic)", join_key_expr
        )
        keyed_events = events.selectExpr(
            "*", "explode(array(topic, topic || '/' || resource_id)) AS followed"
        )
        return skew_aware_join(
            keyed_events, active_subscriptions, ["followed"], "inner"
        ).where(
            """(filter_source_system IS NULL OR filter_source_system = source_system)
            AND (filter_state IS NULL OR filter_state = current.state)
            AND (filter_event IS NULL OR filter_event = interaction)
            AND (starts_at IS NULL OR starts_at <= loaded_at) AND (ends_at IS NULL OR loaded_at < ends_at)"""
        )

    def _notifications(self, events: DataFrame) -> DataFrame:
        """Return one notification per event and subscriber, even if several subscriptions match."""
        matches = union_by_name(
            [self._declared_matches(events), self._registered_matches(events)]
        )
        return matches.selectExpr(
            "sha2(to_json(array(subscriber, topic, resource_id, raw_id)), 256) AS notification_id",
            "subscriber",
            "topic",
            "interaction",
            "resource_type",
            "resource_id",
            "loaded_at AS event_time",
            "source_system",
            "load_id",
            "raw_id",
            "entry_index",
        ).distinct()

    def result(self) -> DataFrame:
        return self.warehouse.read(self.name)

    def compact(self) -> None:
        super().compact()
        self._known.compact()
