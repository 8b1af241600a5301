"""Descriptions of the three clinical entities.

The three cleaning jobs differ only in their columns, so each entity is a small
record: its key, the columns that must be present after deduplication, how each
landed text column is typed, and the order that picks a surviving row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.text import parse_date, parse_decimal, parse_flag, parse_wallclock, trim_spaces

Parser = Callable[[Column], Column]


@dataclass(frozen=True)
class Entity:
    name: str                      # short table name: patients, encounters, observations
    key: str                       # deduplication key
    source_columns: tuple[str, ...]  # the landed columns, in output order
    parsers: dict[str, Parser]     # typed columns; every other column stays text
    required: tuple[str, ...]      # NULL after deduplication drops the row
    types: dict[str, str]          # silver type of each typed column
    lineage: tuple[str, ...] = ("source_file", "landed_at")

    @property
    def silver_columns(self) -> tuple[str, ...]:
        return self.source_columns + self.lineage

    @property
    def survivor_order(self) -> tuple[str, ...]:
        """Every non-key column in schema order: the first row in this order survives."""
        return tuple(c for c in self.silver_columns if c != self.key)

    def clean(self, c: str) -> Column:
        """The cleaned value of landed column c: trimmed, then typed."""
        if c == "landed_at":
            return F.col(c).cast("timestamp_ntz")
        trimmed = trim_spaces(F.col(c))
        parser = self.parsers.get(c)
        return parser(trimmed) if parser else trimmed

    def silver_type(self, c: str) -> str:
        if c == "landed_at":
            return "timestamp_ntz"
        return self.types.get(c, "string")


PATIENTS = Entity(
    name="patients",
    key="patient_id",
    source_columns=("patient_id", "given_name", "family_name", "gender", "birth_date", "city",
                    "source_system"),
    parsers={"birth_date": parse_date},
    required=("patient_id",),
    types={"birth_date": "date"},
)

ENCOUNTERS = Entity(
    name="encounters",
    key="encounter_id",
    source_columns=("encounter_id", "patient_id", "provider_id", "encounter_type", "admit_time",
                    "discharge_time", "hospital_unit"),
    parsers={"admit_time": parse_wallclock, "discharge_time": parse_wallclock},
    required=("encounter_id", "patient_id"),
    types={"admit_time": "timestamp_ntz", "discharge_time": "timestamp_ntz"},
)

OBSERVATIONS = Entity(
    name="observations",
    key="observation_id",
    source_columns=("observation_id", "patient_id", "encounter_id", "observation_code",
                    "observation_value", "unit", "effective_time", "abnormal_flag"),
    parsers={"observation_value": parse_decimal, "effective_time": parse_wallclock,
             "abnormal_flag": parse_flag},
    required=("observation_id", "patient_id"),
    types={"observation_value": "double", "effective_time": "timestamp_ntz",
           "abnormal_flag": "boolean"},
)

ENTITIES = {e.name: e for e in (PATIENTS, ENCOUNTERS, OBSERVATIONS)}
