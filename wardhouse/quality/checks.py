"""Declarative column checks, evaluated together with one scan per model and a single shuffle."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from wardhouse.functions.sql import case_when_label, in_list
from wardhouse.operators.frames import union_by_name, summarize

ERROR, WARN = "error", "warn"


@dataclass(frozen=True)
class Check:
    """A test on the `target` column, given as `model.column`. Only ERROR severity can fail a run."""

    target: str
    test: str
    severity: str
    accepted: tuple[str, ...] = ()
    parent: str | None = None

    @property
    def model(self) -> str:
        return self.target.partition(".")[0]

    @property
    def column(self) -> str:
        return self.target.partition(".")[2]


def unique(target: str, severity: str = ERROR) -> Check:
    """Build a check that counts one failure per duplicated non-null value."""
    return Check(target, "unique", severity)


def not_null(target: str, severity: str = ERROR) -> Check:
    """Build a check that counts one failure per row with a null value."""
    return Check(target, "not_null", severity)


def accepted_values(target: str, values: Sequence[str], severity: str = ERROR) -> Check:
    """Build a check that counts one failure per distinct non-null value not in `values` (exact string match)."""
    return Check(target, "accepted_values", severity, accepted=tuple(values))


def relationships(target: str, parent: str, severity: str = ERROR) -> Check:
    """Build a check that counts one failure per row whose non-null value is not in the `parent` column."""
    return Check(target, "relationships", severity, parent=parent)


class ChecksFailedError(ValueError):
    """Raised when error-level checks fail. `failed` lists their names."""

    def __init__(self, failed: Sequence[str]):
        self.failed = list(failed)
        super().__init__(f"error-level checks failed: {', '.join(failed)}")


def _failure_count_sql(check: Check, target_count: str, parent_count: str) -> str:
    """Return SQL for one value's failure count, given its counts in the target and parent columns."""
    match check.test:
        case "unique":
            return f"IF(value IS NOT NULL AND {target_count} > 1, 1, 0)"
        case "not_null":
            return f"IF(value IS NULL, {target_count}, 0)"
        case "accepted_values":
            return f"IF({target_count} > 0 AND NOT {in_list('value', check.accepted)}, 1, 0)"
        case "relationships":
            return f"IF(value IS NOT NULL AND {parent_count} = 0, {target_count}, 0)"
    raise ValueError(f"unknown test {check.test}")


class _CountSlot(NamedTuple):
    """A column's position in the value counts.

    A family groups a parent column (member 0) with the foreign key columns that reference it.
    """

    family: int
    member: int


def _assign_slots(
    checks: Sequence[Check],
) -> tuple[dict[_CountSlot, str], list[_CountSlot]]:
    """Return the slot-to-column mapping and the slot assigned to each check."""
    parents = {check.target: check.parent for check in checks if check.parent}
    families: dict[str, list[str]] = {}
    check_slots = []
    for check in checks:
        parent_column = check.parent or parents.get(check.target, check.target)
        members = families.setdefault(parent_column, [parent_column])
        if check.target not in members:
            members.append(check.target)
        check_slots.append(
            _CountSlot(list(families).index(parent_column), members.index(check.target))
        )
    columns_by_slot = {
        _CountSlot(family, member): target
        for family, members in enumerate(families.values())
        for member, target in enumerate(members)
    }
    return columns_by_slot, check_slots


def _count_values(
    models: Mapping[str, DataFrame],
    columns_by_slot: Mapping[_CountSlot, str],
    compared_columns: set[str],
) -> DataFrame:
    """Count occurrences by family and value, with one count column per member (n0, n1, ...).

    Columns not in `compared_columns` are reduced to a null indicator to avoid shuffling their values.
    """
    stack_args_by_model = defaultdict(list)
    for slot, target in columns_by_slot.items():
        model, _, column = target.partition(".")
        value_expr = (
            f"CAST({column} AS STRING)"
            if target in compared_columns
            else f"nvl2({column}, '', NULL)"
        )
        stack_args_by_model[model].append(f"{slot.family}, {slot.member}, {value_expr}")
    unpivoted = union_by_name(
        models[model].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (family, member, value)"
        )
        for model, stack_args in stack_args_by_model.items()
    )
    count_exprs = {
        f"n{slot.member}": f"count_if(member = {slot.member})"
        for slot in columns_by_slot
    }
    return summarize(unpivoted, ["family", "value"], **count_exprs)


def run_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one (model, column_name, test, severity, failures, status) row per check.

    Every test is evaluated from value counts. A parent column and the columns that reference it
    are counted together as one family, which avoids joins.
    """
    columns_by_slot, check_slots = _assign_slots(checks)
    compared_columns = {
        name
        for check in checks
        if check.test != "not_null"
        for name in (check.target, check.parent)
        if name
    }
    stack_args = ", ".join(
        f"'{check.model}', '{check.column}', '{check.test}', '{check.severity}', "
        f"coalesce(sum(IF(family = {slot.family}, {_failure_count_sql(check, f'n{slot.member}', 'n0')}, 0)), 0)"
        for check, slot in zip(checks, check_slots, strict=True)
    )
    status_expr = case_when_label(
        {"pass": "failures = 0", "fail": f"severity = '{ERROR}'"}, "warn"
    )
    return (
        _count_values(models, columns_by_slot, compared_columns)
        .selectExpr(
            f"stack({len(checks)}, {stack_args}) AS (model, column_name, test, severity, failures)"
        )
        .selectExpr("*", f"{status_expr} AS status")
    )


def get_failed_error_checks(results: Iterable[Row]) -> list[str]:
    """Return the names of the failed error-level checks in the `run_checks` results."""
    return [
        f"{row.test}({row.model}.{row.column_name})"
        for row in results
        if row.status == "fail"
    ]


def raise_on_errors(results: DataFrame) -> None:
    """Raise `ChecksFailedError` if `run_checks` reported an error-level failure. Warnings never raise."""
    if failed := get_failed_error_checks(results.collect()):
        raise ChecksFailedError(failed)
