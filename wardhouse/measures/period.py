"""The measurement period."""

from dataclasses import dataclass
from datetime import date
from typing import Self


@dataclass(frozen=True)
class Period:
    """An inclusive date range. Clinical events are assigned to a period by their local date."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before it starts on {self.start}"
            )

    @classmethod
    def of_year(cls, year: int) -> Self:
        return cls(date(year, 1, 1), date(year, 12, 31))

    def __str__(self) -> str:
        return (
            str(self.end.year)
            if self == self.of_year(self.end.year)
            else f"{self.start} to {self.end}"
        )

    def contains(self, date_expr: str) -> str:
        return f"{date_expr} BETWEEN DATE '{self.start}' AND DATE '{self.end}'"

    def age(self, birth_date: str = "birth_date") -> str:
        """Return SQL for the age a patient reaches in the calendar year in which the period ends."""
        return f"({self.end.year} - year({birth_date}))"

    def columns(self) -> list[str]:
        return [
            f"DATE '{self.start}' AS measurement_period_start",
            f"DATE '{self.end}' AS measurement_period_end",
        ]


DEFAULT_PERIOD = Period.of_year(2024)
