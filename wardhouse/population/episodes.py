"""Sessionize emergency, observation and inpatient encounters into hospital episodes."""

from pyspark.sql import DataFrame

from wardhouse.functions.sql import flag, in_list
from wardhouse.operators.frames import summarize
from wardhouse.operators.timeline import Timeline, running_max
from wardhouse.staging import ENCOUNTER

HOSPITAL_CLASSES = ("EMER", "IMP", "OBSENC")
MAX_GAP_HOURS = 24
READMISSION_HOURS = 720

INPUT = ENCOUNTER.only(
    "patient_id",
    "encounter_id",
    "encounter_class_code",
    "encounter_start",
    "encounter_end",
    repeats_matter=False,
)


def build_episodes(encounters: DataFrame) -> DataFrame:
    """Return one row per episode, flagging inpatient episodes with a readmission within 30 days of their end.

    Ordered by start time, an encounter starts a new episode if it begins more than `MAX_GAP_HOURS`
    after all earlier encounters have ended. This gaps-and-islands approach avoids a self-join.
    """
    stays_df = encounters.where(
        f"{in_list('encounter_class_code', HOSPITAL_CLASSES)} AND patient_id <> '' AND encounter_end >= encounter_start"
    )
    order_by = ["encounter_start", "encounter_end", "encounter_id"]
    deduplicated_df = summarize(
        stays_df,
        ["patient_id", *order_by],
        is_inpatient="bool_or(encounter_class_code = 'IMP')",
    )
    sessionized_df = (
        Timeline.of(deduplicated_df, ["patient_id"], order_by)
        .before(reach=running_max("encounter_end"))
        .with_columns(
            opening=f"IF(encounter_start <= reach + INTERVAL {MAX_GAP_HOURS} HOURS, NULL, encounter_start)"
        )
        .before(last_opening=running_max("opening"))
        .rows.selectExpr("*", "coalesce(opening, last_opening) AS episode_start")
    )
    episodes_df = summarize(
        sessionized_df,
        ["patient_id", "episode_start"],
        episode_end="max(encounter_end)",
        encounter_count="count(DISTINCT encounter_id)",
        has_inpatient="bool_or(is_inpatient)",
    )
    # A patient's episodes are more than a day apart, so the date range bounds each window partition's size.
    next_admission_expr = """min(IF(has_inpatient, episode_start, NULL)) OVER (
        PARTITION BY patient_id ORDER BY episode_start DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )"""
    readmitted_expr = flag(
        f"has_inpatient AND {next_admission_expr} <= episode_end + INTERVAL {READMISSION_HOURS} HOURS"
    )
    return episodes_df.selectExpr("*", f"{readmitted_expr} AS readmitted_30d")
