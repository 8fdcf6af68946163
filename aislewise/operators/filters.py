"""The department and date range filter shared by all sales reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from aislewise.functions.times import instant


@dataclass(frozen=True)
class Selection:
    """A filter on departments (exact match) and an inclusive UTC date range. Unset criteria are ignored."""

    departments: Sequence[str] = ()
    first_date: date | None = None
    last_date: date | None = None

    def condition(self) -> Column:
        """Build the predicate. It compares ``event_time`` rather than its date to allow Parquet predicate pushdown."""
        condition = lit(True)
        if self.departments:
            condition &= col("department").isin(list(self.departments))
        if self.first_date:
            condition &= col("event_time") >= instant(self.first_date)
        if self.last_date:
            condition &= col("event_time") < instant(self.last_date + timedelta(days=1))
        return condition

    def apply(self, facts: DataFrame) -> DataFrame:
        return facts.filter(self.condition())

    def dates_only(self) -> Selection:
        return replace(self, departments=())

    def notes(self) -> dict:
        """Serialize the filter to a canonical JSON-compatible dict, so equivalent filters give equal results."""
        dates = [day and day.isoformat() for day in (self.first_date, self.last_date)]
        return {"departments": sorted(set(self.departments)), "dates": dates}

    @classmethod
    def from_notes(cls, serialized: dict) -> Selection:
        return cls(
            serialized["departments"],
            *[day and date.fromisoformat(day) for day in serialized["dates"]],
        )


NO_FILTER = Selection()
