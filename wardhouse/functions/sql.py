"""General-purpose SQL expression builders."""

from collections.abc import Iterable, Mapping

NONE_LABEL = "(none)"
ALL_LABEL = "(all)"


def quoted(value: str) -> str:
    """Quote a value as a SQL string literal. Also escapes `$` to prevent Spark's `${...}` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def in_list(expression: str, values: Iterable[str]) -> str:
    literals = ", ".join(map(quoted, values))
    return f"({expression} IN ({literals}))" if literals else "false"


def flag(condition: str) -> str:
    """Coalesce a nullable condition to false."""
    return f"coalesce({condition}, false)"


def case_when_label(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the label of the first true condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {quoted(label)}"
        for label, condition in conditions.items()
    )
    return (
        f"CASE {branches} ELSE {'NULL' if otherwise is None else quoted(otherwise)} END"
    )


def coalesce_none_label(expression: str) -> str:
    """Replace nulls in a report dimension with `NONE_LABEL`."""
    return f"coalesce({expression}, {quoted(NONE_LABEL)})"


def percent(numerator: str, denominator: str) -> str:
    """Compute an unrounded percentage, or null if the denominator is zero."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def to_select_exprs(columns: Mapping[str, str]) -> list[str]:
    """Build a select list from a mapping of column names to expressions."""
    return [f"{expression} AS {name}" for name, expression in columns.items()]
