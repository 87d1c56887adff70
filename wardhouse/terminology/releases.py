"""Load terminology releases from CSV files and compare them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.operators.frames import union_by_name, summarize
from wardhouse.sources.schemas import SCHEMAS
from wardhouse.sources.scratch import new_scratch_path
from wardhouse.sources.uploads import write_files
from wardhouse.sources.warehouse import Warehouse
from wardhouse.terminology.value_sets import TERMINOLOGY_TABLES, Terminology

_MEMBER_KEY_COLUMNS = ["value_set_oid", "code_system_oid", "code"]


def read_release(spark: SparkSession, folder: str) -> Terminology:
    """Read ref_value_sets.csv and ref_code_system_map.csv from anywhere under `folder`.

    Every column is text, since `00771` and `NA` are codes. Quoted fields may span lines.
    """

    def read_table(table: str) -> DataFrame:
        reader = spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=f"{table}.csv"
        )
        raw_df = reader.csv(
            folder,
            schema=SCHEMAS[table],
            header=True,
            multiLine=True,
            escape='"',
            lineSep="\n",
        )
        if not raw_df.inputFiles():
            raise FileNotFoundError(f"{folder} holds no {table}.csv")
        # Handle CRLF manually, since Spark's auto-detection would also rewrite line breaks inside quoted fields.
        first_column, *_, last_column = raw_df.columns
        records = raw_df.where(rf"{first_column} IS DISTINCT FROM '\r'")
        return records.withColumn(
            last_column,
            F.expr(rf"nullif(regexp_replace({last_column}, r'\r\z', ''), '')"),
        )

    return Terminology(*map(read_table, TERMINOLOGY_TABLES))


def unpack_release(terminology_files: DataFrame) -> Terminology:
    """Read a release that was delivered as rows of (file_name, content)."""
    spark = terminology_files.sparkSession
    folder = new_scratch_path(spark, "release")
    write_files(terminology_files.withColumn("folder", F.lit(folder)))
    return read_release(spark, folder)


def install_release(release: Terminology, warehouse: Warehouse) -> Terminology:
    """Overwrite both terminology tables atomically, so that no job sees a mix of two releases."""
    with warehouse.commit() as commit:
        commit.replace("ref_value_sets", release.value_sets)
        commit.replace("ref_code_system_map", release.crosswalk)
    return Terminology.of(warehouse)


def get_value_sets_with_uris(release: Terminology) -> DataFrame:
    """Return each value set record with its code system's lexicographically first FHIR URI, or null if unmapped."""
    uris = summarize(release.crosswalk, ["vsac_oid"], fhir_uri="min(fhir_uri)")
    return release.value_sets.join(
        uris, F.expr("code_system_oid = vsac_oid"), "left"
    ).drop("vsac_oid")


def diff_value_set_members(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return added and removed value set members, flagging those whose entire set was added or removed."""
    combined = union_by_name(
        [
            old_df.selectExpr(*_MEMBER_KEY_COLUMNS, "false AS is_new"),
            new_df.selectExpr(*_MEMBER_KEY_COLUMNS, "true AS is_new"),
        ]
    ).dropna()
    in_one_release = "min(is_new) = max(is_new)"
    members = summarize(
        combined,
        _MEMBER_KEY_COLUMNS,
        changed=in_one_release,
        change="IF(max(is_new), 'added', 'removed')",
    )
    value_sets = summarize(combined, ["value_set_oid"], whole_set=in_one_release)
    return (
        members.where("changed")
        .join(value_sets, "value_set_oid")
        .select(*_MEMBER_KEY_COLUMNS, "change", "whole_set")
    )
