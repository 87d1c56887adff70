"""Define staging models and compute them from bundles.

Parsing bundles is by far the most expensive step of any job. Use `flatten` when a job reads one
model once. `stage` computes several models in a single pass and materializes them for reuse.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.sql import to_select_exprs, case_when_label, in_list
from wardhouse.session import run_in_parallel
from wardhouse.sources.scratch import materialize
from wardhouse.staging.resources import select_resources

LINEAGE_COLUMNS = {"source_filename": "source_filename", "loaded_at": "loaded_at"}


@dataclass(frozen=True)
class Model:
    """A staging model definition. Projected or filtered copies compare equal to the original.

    columns: the SQL expression of each column, as passed to `select_resources`. The first is the id.
    drop_rules: predicates that exclude a resource, keyed by the reported drop reason.
    collapses: whether exact duplicate rows are removed.
    implied: columns derived from other columns, which deduplication does not need to compare.
    fan_out: an array column to explode into one row per element.
    code_columns: the columns that hold the row's clinical code and code system.
    wanted, value_set, codes: the projection and filters set by `only`, `coded_in` and `coded_as`.
    """

    name: str
    resource_type: str
    columns: Mapping[str, str] = field(compare=False, repr=False)
    drop_rules: Mapping[str, str] = field(
        default_factory=dict, compare=False, repr=False
    )
    collapses: bool = field(default=False, compare=False)
    implied: tuple[str, ...] = field(default=(), repr=False)
    fan_out: str | None = None
    code_columns: tuple[str, ...] = ()
    wanted: tuple[str, ...] = field(default=(), compare=False)
    value_set: str | None = field(default=None, compare=False)
    codes: frozenset[str] | None = field(default=None, compare=False, repr=False)

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))

    @property
    def output_columns(self) -> tuple[str, ...]:
        return self.wanted or tuple(self.columns)

    def only(self, *columns: str, repeats_matter: bool = True) -> Self:
        """Return a copy projected to `columns`, which may include any column that `select_resources` exposes.

        Deduplication requires all columns and a shuffle. A job whose result is unaffected by
        duplicates can avoid both by passing `repeats_matter=False`.
        """
        return replace(
            self, wanted=columns, collapses=self.collapses and repeats_matter
        )

    def plus(self, *columns: str) -> Self:
        """Return a copy with `columns` added to the current projection."""
        return replace(self, wanted=tuple(dict.fromkeys(self.output_columns + columns)))

    def coded_as(self, codes: Iterable[str]) -> Self:
        """Return a copy that skips computing rows with other codes, for jobs that ignore those rows anyway."""
        return replace(self, codes=frozenset(codes))

    def coded_in(self, value_set: str) -> Self:
        """Like `coded_as`, but for a value set. Takes effect once `Terminology.narrow` resolves its codes."""
        return replace(self, value_set=value_set)

    def union(self, other: Self) -> Self:
        """Merge both models' projections and code filters. The first model to select a column defines it."""
        codes = (
            None
            if self.codes is None or other.codes is None
            else self.codes | other.codes
        )
        added_columns = {
            name: sql
            for name, sql in other.columns.items()
            if name not in self.output_columns
        }
        merged = self.plus(*other.output_columns)
        deduplicate = self.collapses or other.collapses
        return replace(
            merged,
            columns={**self.columns, **added_columns},
            collapses=deduplicate,
            codes=codes,
        )

    def accepts(self) -> str:
        """Build the SQL predicate that selects this model's resources."""
        conditions = [f"resource_type = '{self.resource_type}'"]
        if self.codes is not None:
            conditions.append(
                in_list(self.columns[self.code_columns[0]], sorted(self.codes))
            )
        if self.drop_rules:
            conditions.append(f"({case_when_label(self.drop_rules)}) IS NULL")
        return " AND ".join(conditions)

    def select_list(self) -> list[str]:
        """Build the select expressions evaluated for each accepted resource."""
        names = [*self.output_columns, *filter(None, [self.fan_out])]
        selected = {name: self.columns.get(name, name) for name in names}
        omitted = {
            name: sql
            for name, sql in self.columns.items()
            if name not in (*selected, *self.implied)
        }
        if self.collapses and omitted:
            json_options = "map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
            selected["_digest"] = (
                f"unhex(sha2(to_json(struct({', '.join(to_select_exprs(omitted))}), {json_options}), 256))"
            )
        return to_select_exprs(selected)

    def finish(self, df: DataFrame) -> DataFrame:
        """Deduplicate and explode the extracted rows as configured, then select the output columns."""
        if self.collapses:
            df = df.distinct()
        if self.fan_out:
            df = df.withColumn(self.fan_out, F.explode_outer(self.fan_out))
        return df.selectExpr(*self.output_columns)


def flatten(bundles_df: DataFrame, model: Model) -> DataFrame:
    """Flatten bundles into one model's rows without materializing them."""
    return model.finish(
        select_resources(bundles_df, *model.select_list(), where=model.accepts())
    )


def extract_model_rows(bundles_df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Extract all models in one pass, with one row per accepted resource and one struct column per model."""
    resource_types = [model.resource_type for model in models]

    def build_struct_expr(model: Model) -> str:
        has_unique_type = resource_types.count(model.resource_type) == 1
        predicate = (
            f"resource_type = '{model.resource_type}'"
            if has_unique_type
            else model.accepts()
        )
        return f"IF({predicate}, struct({', '.join(model.select_list())}), NULL) AS {model.name}"

    is_accepted = " OR ".join(model.accepts() for model in models)
    return select_resources(
        bundles_df, *map(build_struct_expr, models), "resource_type", where=is_accepted
    )


class Staged(dict[Model, DataFrame]):
    """A mapping of each model to its DataFrame, backed by the materialized output of `extract_model_rows`.

    `stored` holds the rows before deduplication, so reads from it benefit from column pruning.
    """

    def __init__(self, combined_df: DataFrame, models: Iterable[Model]):
        self.stored = {
            m: combined_df.where(
                f"resource_type = '{m.resource_type}' AND {m.name} IS NOT NULL"
            ).select(f"{m.name}.*")
            for m in models
        }
        super().__init__({model: model.finish(df) for model, df in self.stored.items()})

    def store_collapsed(self) -> None:
        """Materialize the deduplicated models, for jobs that read each model many times."""
        dedup_models = [model for model in self if model.collapses]
        if dedup_models:
            materialized_dfs = run_in_parallel(
                self[dedup_models[0]].sparkSession,
                lambda model: materialize(self[model]),
                dedup_models,
            )
            for model, df in zip(dedup_models, materialized_dfs, strict=True):
                self[model] = self.stored[model] = df

    def by_name(self) -> dict[str, DataFrame]:
        return {model.name: df for model, df in self.items()}


def stage(bundles_df: DataFrame, *models: Model) -> Staged:
    """Compute the models in one pass over the bundles and materialize them, partitioned by resource type.

    A model may be passed several times with different projections or filters; the result covers all of them.
    """
    merged: dict[str, Model] = {}
    for model in models:
        merged[model.name] = merged.get(model.name, model).union(model)
    distinct_models = list(merged.values())
    return Staged(
        materialize(extract_model_rows(bundles_df, distinct_models), "resource_type"),
        distinct_models,
    )
