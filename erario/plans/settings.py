"""Cleaning configuration: deduplication keys, year ranges and allowed values."""

from collections.abc import Iterable
from dataclasses import dataclass, fields, replace

from erario.plans.datasets import (
    BUSINESS_KEY,
    DEPARTMENT_RANGE,
    FUNDING_SOURCES,
    MUNICIPALITY_TYPES,
    REGISTRY_YEAR,
    REVENUE_YEARS,
    SURVEY_KEY,
    SURVEY_STATES,
    SURVEY_YEARS,
)


@dataclass(frozen=True)
class CleaningSettings:
    """Cleaning parameters. Keys are used to deduplicate; ranges are inclusive (min, max) pairs."""

    revenue_key: tuple[str, ...] = BUSINESS_KEY
    revenue_years: tuple[int, int] = REVENUE_YEARS
    funding_sources: tuple[str, ...] = FUNDING_SOURCES
    departments: tuple[int, int] = DEPARTMENT_RANGE
    registry_year: int = REGISTRY_YEAR
    municipality_types: tuple[int, ...] = MUNICIPALITY_TYPES
    survey_key: tuple[str, ...] = SURVEY_KEY
    survey_years: tuple[int, int] = SURVEY_YEARS
    survey_states: tuple[str, ...] = SURVEY_STATES
    survey_classes: tuple[str, ...] = ("A", "B")

    def __post_init__(self) -> None:
        for name in ("revenue_years", "departments", "survey_years"):
            bounds = getattr(self, name)
            if len(bounds) != 2 or bounds[0] > bounds[1]:
                raise ValueError(f"{name} needs a first and a last value, not {bounds}")

    @property
    def department_codes(self) -> list[str]:
        """The zero-padded, two-digit department codes that prefix a geo key."""
        first, last = self.departments
        return [f"{code:02d}" for code in range(first, last + 1)]

    def updated(self, overrides: Iterable[str]) -> "CleaningSettings":
        """Return a copy with overrides such as `revenue_years=2012,2030` applied."""
        field_names = [field.name for field in fields(self)]
        changes = {}
        for name, _, text in (override.partition("=") for override in overrides):
            if name not in field_names or not text:
                raise ValueError(
                    f"expected NAME=VALUES with one of {', '.join(field_names)}"
                )
            current = getattr(self, name)
            is_tuple = isinstance(current, tuple)
            changes[name] = (
                tuple(map(type(current[0]), text.split(","))) if is_tuple else int(text)
            )
        return replace(self, **changes)


STANDARD_SETTINGS = CleaningSettings()
