"""Build the five staging views and the seven marts in dependency order."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from wardhouse.marts import star
from wardhouse.measures import analysis, cms111, cms122
from wardhouse.measures.period import Period
from wardhouse.operators.frames import union_by_name, summarize
from wardhouse.session import run_in_parallel
from wardhouse.sources.keyed_table import read_current_rows
from wardhouse.sources.schemas import create_literal_df
from wardhouse.sources.warehouse import Commit, Warehouse
from wardhouse.staging import (
    CONDITION,
    MODELS,
    OBSERVATION,
    PATIENT,
    Model,
    Staged,
    observation_model,
)
from wardhouse.staging.model import extract_model_rows
from wardhouse.staging.observation import LAB_SYSTEM
from wardhouse.terminology.value_sets import Terminology

STAGED_TABLE = "staged_resources"
VALUE_SETS = "ref_value_sets"
_DEDUPLICATED_MODELS = [model for model in MODELS if model.collapses]

# Each layer maps marts to their dependencies. Its marts depend only on earlier layers and are built in parallel.
LAYERS = (
    {"dim_patient": ("stg_patient", "stg_condition", VALUE_SETS)},
    {fact: (model.name, "dim_patient") for fact, model in star.FACT_SOURCES.items()},
    {
        "cms122_measure": ("dim_patient", "fact_encounter", "fact_observation"),
        "cms111_measure": ("fact_encounter",),
    },
)
MARTS = tuple(mart for layer in LAYERS for mart in layer)


def _get_deduplicated_table_name(model: Model) -> str:
    return f"{model.name}_rows"


def write_staging(
    bundles: DataFrame, warehouse: Warehouse, lab_system: str = LAB_SYSTEM
) -> Staged:
    """Parse the bundles once, write the tables backing the staging views, and return those views.

    Rows are deduplicated on write so that reading a view does not require a shuffle.
    """
    models = [
        observation_model(lab_system) if model == OBSERVATION else model
        for model in MODELS
    ]
    with warehouse.commit() as commit:
        parsed = Staged(
            commit.replace(
                STAGED_TABLE, extract_model_rows(bundles, models), "resource_type"
            ),
            models,
        )
        run_in_parallel(
            commit.spark,
            lambda model: commit.replace(
                _get_deduplicated_table_name(model), parsed[model]
            ),
            _DEDUPLICATED_MODELS,
        )
    return register_staging_views(warehouse)


def register_staging_views(warehouse: Warehouse) -> Staged:
    """Load the five persisted staging models, register each as a temp view, and return them."""
    staged = Staged(warehouse.read(STAGED_TABLE), MODELS)
    for model in _DEDUPLICATED_MODELS:
        staged[model] = staged.stored[model] = warehouse.read(
            _get_deduplicated_table_name(model)
        )
    for name, df in staged.by_name().items():
        df.createOrReplaceTempView(name)
    return staged


def register_views(warehouse: Warehouse) -> None:
    """Register temp views for all warehouse tables, and for the staging models if they have been built."""
    for table in warehouse.tables():
        read_current_rows(warehouse, table).createOrReplaceTempView(table)
    if STAGED_TABLE in warehouse.tables():
        register_staging_views(warehouse)


class MartBuild:
    """An in-progress mart build. `models` holds the staging models and the marts written so far, keyed by name."""

    def __init__(self, staged: Staged, terminology: Terminology, period: Period):
        self._staged = staged
        self._terminology = terminology
        self._period = period
        self.models = staged.by_name()

    def write(self, commit: Commit, marts: Collection[str]) -> None:
        """Write marts from a single layer in parallel."""
        written_dfs = run_in_parallel(
            commit.spark, lambda mart: commit.replace(mart, self._rows(mart)), marts
        )
        self.models |= dict(zip(marts, written_dfs, strict=True))

    def _rows(self, mart: str) -> DataFrame:
        if mart in star.FACT_SOURCES:
            return star.build_fact_table(
                self._staged, star.FACT_SOURCES[mart], self.models["dim_patient"]
            )
        if mart == "dim_patient":
            return star.build_patient_dimension(
                self._staged[PATIENT], self._staged[CONDITION], self._terminology
            )
        if mart == "cms111_measure":
            return cms111.measure(
                self.models["fact_encounter"], self._terminology, self._period
            )
        inputs = {
            model: self.models[name] for model, name in analysis.PARENT_MARTS.items()
        }
        return analysis.with_period_metadata(
            cms122.measure(inputs, self._terminology, self._period), self._period
        )


def write_marts(
    staged: Staged,
    terminology: Terminology,
    warehouse: Warehouse,
    period: Period,
    marts: Collection[str] = MARTS,
) -> dict[str, DataFrame]:
    """Overwrite the marts in a single commit and return all models, keyed by name."""
    build = MartBuild(staged, terminology, period)
    with warehouse.commit() as commit:
        for layer in LAYERS:
            build.write(commit, [mart for mart in layer if mart in marts])
    return build.models


def compute_model_sizes(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the materialization, row count and distinct patient count of each model, including empty ones."""
    spark = next(iter(models.values())).sparkSession
    tagged_dfs = [
        df.selectExpr(f"'{name}' AS model", "patient_id", "true AS is_row")
        for name, df in models.items()
    ]
    return summarize(
        union_by_name(
            [
                create_literal_df(spark, [(name,) for name in models], "model string"),
                *tagged_dfs,
            ]
        ),
        ["model"],
        materialization="IF(startswith(model, 'stg_'), 'view', 'table')",
        row_count="count(is_row)",
        patient_count="count(DISTINCT patient_id)",
    )
