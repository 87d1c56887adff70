"""Build the marts, running each model's declared data quality checks before building downstream models."""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from wardhouse.measures.period import Period
from wardhouse.plans.build import (
    LAYERS,
    MARTS,
    VALUE_SETS,
    MartBuild,
    compute_model_sizes,
    register_staging_views,
)
from wardhouse.quality.checks import (
    ChecksFailedError,
    get_failed_error_checks,
    run_checks,
)
from wardhouse.quality.declared import (
    MART_CHECKS,
    STAGING_CHECKS,
    find_value_set_conflicts,
)
from wardhouse.session import run_in_parallel
from wardhouse.sources.warehouse import Warehouse
from wardhouse.staging import Staged
from wardhouse.terminology.value_sets import Terminology


class ModelOutcome(NamedTuple):
    """A model's build result, with status 'pass', 'warn', 'fail' or 'skipped'. Skipped models have no counts."""

    model: str
    status: str
    row_count: int | None = None
    failed_error_checks: int | None = None
    failed_warn_checks: int | None = None


class BuildReport:
    """Per-model results (`outcomes`) and the names of failed error-level checks (`errors`) for a build."""

    def __init__(self, terminology: Terminology):
        has_conflicts = not find_value_set_conflicts(terminology.value_sets).isEmpty()
        self.outcomes: list[ModelOutcome] = []
        self.errors = [f"one_to_one({VALUE_SETS})"] if has_conflicts else []
        self._unusable = {VALUE_SETS} if has_conflicts else set()

    def check(self, names: Collection[str], models: Mapping[str, DataFrame]) -> None:
        """Run the checks for the named models and record their outcomes."""
        checks = [
            check for check in (*STAGING_CHECKS, *MART_CHECKS) if check.model in names
        ]
        if not checks:
            return
        sizes_df = compute_model_sizes({name: models[name] for name in names}).select(
            "model", "row_count"
        )
        results, row_counts = run_in_parallel(
            sizes_df.sparkSession,
            lambda df: df.collect(),
            [run_checks(models, checks), sizes_df],
        )
        self.errors += get_failed_error_checks(results)
        for name in names:
            statuses = [row.status for row in results if row.model == name]
            error_count = statuses.count("fail")
            warning_count = statuses.count("warn")
            status = "fail" if error_count else "warn" if warning_count else "pass"
            self.outcomes.append(
                ModelOutcome(
                    name, status, dict(row_counts)[name], error_count, warning_count
                )
            )
            if error_count:
                self._unusable.add(name)

    def skip(self, names: Collection[str]) -> None:
        self.outcomes += [ModelOutcome(name, "skipped") for name in names]
        self._unusable.update(names)

    def are_usable(self, names: Collection[str]) -> bool:
        """Return True if none of the named models failed an error-level check or was skipped."""
        return self._unusable.isdisjoint(names)

    def raise_on_errors(self) -> None:
        if self.errors:
            raise ChecksFailedError(self.errors)


def check_models(warehouse: Warehouse) -> BuildReport:
    """Run the checks on the persisted value sets, staging models and marts."""
    report = BuildReport(Terminology.of(warehouse))
    models = register_staging_views(warehouse).by_name()
    models |= {
        mart: warehouse.read(mart) for mart in MARTS if mart in warehouse.tables()
    }
    report.check(list(models), models)
    return report


def write_checked_marts(
    staged: Staged,
    terminology: Terminology,
    warehouse: Warehouse,
    period: Period,
    strict: bool = True,
) -> BuildReport:
    """Build and check the marts layer by layer.

    When `strict`, a mart is skipped if an upstream dependency failed an error-level check or was
    skipped, and its existing table is left unchanged. Otherwise failures are only reported.
    """
    build = MartBuild(staged, terminology, period)
    report = BuildReport(terminology)
    report.check(list(build.models), build.models)
    with warehouse.commit() as commit:
        for layer in LAYERS:
            ready_marts = [
                mart
                for mart, parents in layer.items()
                if not strict or report.are_usable(parents)
            ]
            report.skip([mart for mart in layer if mart not in ready_marts])
            build.write(commit, ready_marts)
            report.check(ready_marts, build.models)
    return report
