"""Declarative per-manufacturer mappings.

A mapping names, for one OEM, the payload sections lifted into the silver
table, the scalar readings and the array readings to extract, and whether the
OEM's tyre arrays are joined into one row per wheel.  Adding a manufacturer
means writing one :class:`OemMapping`; no transform changes.

Paths are JSON paths from the payload root (sections) or from a section's
root (readings), written ``$.a.b``.  Keys are case-sensitive.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

CORE_COLUMNS = ("oem", "vin", "ingestion_timestamp")


@dataclass(frozen=True)
class Section:
    """A payload section stored as its own VARIANT column in the silver table."""

    column: str
    path: str


@dataclass(frozen=True)
class ScalarMetric:
    """A reading with one value per message, read from one silver column."""

    name: str
    section: str
    value: str
    timestamp: str
    unit: str | None = None


@dataclass(frozen=True)
class ElementShape:
    """Which fields of an array element make a reading, as paths from the element."""

    value: str
    value_type: str
    detail: str | None = None
    unit: str | None = None


#: Tyre pressure element: wheel location plus a pressure measure.
PRESSURE = ElementShape(value="$.data.pressure.value", value_type="double",
                        detail="$.data.location", unit="$.data.pressure.unit")

#: Diagnostic trouble code element: the value is how often the code occurred.
TROUBLE_CODE = ElementShape(value="$.data.occurrences", value_type="int", detail="$.data.id")


@dataclass(frozen=True)
class ArrayMetric:
    """A reading with one row per element of an array section."""

    name: str
    section: str
    shape: ElementShape = PRESSURE


@dataclass(frozen=True)
class TireJoin:
    """Join measured wheel pressures with reported differences and targets.

    The three names are array metrics of the same mapping; rows match on the
    core columns plus the wheel location.  ``watermark`` bounds the join state
    when the join runs on streams.
    """

    measured: str = "tire_pressures"
    difference: str = "tire_pressures_differences"
    target: str = "tire_pressure_targets"
    watermark: str = "30 seconds"

    @property
    def inputs(self) -> tuple[str, str, str]:
        return (self.measured, self.difference, self.target)


@dataclass(frozen=True)
class OemMapping:
    """Everything fleetlens needs to know about one manufacturer's messages."""

    name: str
    topic: str
    sections: tuple[Section, ...]
    scalars: tuple[ScalarMetric, ...]
    arrays: tuple[ArrayMetric, ...]
    lights_section: str = "dashboard_lights"
    tire_join: TireJoin | None = None
    source_options: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self):
        columns = [s.column for s in self.sections]
        if len(set(columns)) != len(columns):
            raise ValueError(f"{self.name}: section columns repeat")
        known = set(columns)
        used = [m.section for m in self.scalars] + [a.section for a in self.arrays]
        missing = sorted({c for c in used if c not in known} | ({self.lights_section} - known))
        if missing:
            raise ValueError(f"{self.name}: readings refer to unknown sections {missing}")
        names = [m.name for m in self.scalars] + [a.name for a in self.arrays]
        if len(set(names)) != len(names):
            raise ValueError(f"{self.name}: metric names repeat")
        if self.tire_join is not None:
            arrays = {a.name for a in self.arrays}
            absent = [n for n in self.tire_join.inputs if n not in arrays]
            if absent:
                raise ValueError(f"{self.name}: tyre join needs array metrics {absent}")

    def array(self, name: str) -> ArrayMetric:
        for a in self.arrays:
            if a.name == name:
                return a
        raise KeyError(f"{self.name} has no array metric {name!r}")

    def scalar(self, name: str) -> ScalarMetric:
        for m in self.scalars:
            if m.name == name:
                return m
        raise KeyError(f"{self.name} has no scalar metric {name!r}")

    @property
    def unjoined_arrays(self) -> tuple[ArrayMetric, ...]:
        """Array metrics that become metric rows of their own (not join inputs)."""
        joined = set(self.tire_join.inputs) if self.tire_join else set()
        return tuple(a for a in self.arrays if a.name not in joined)


#: The element shapes that a mapping file can name.
SHAPES = {"pressure": PRESSURE, "trouble_code": TROUBLE_CODE}


def mapping_from_json(text: str) -> OemMapping:
    """A mapping written as JSON, for adding a manufacturer without code.

    ``name`` and ``topic``; ``sections``: silver column to payload path;
    ``scalars``: metric to its ``section`` and the paths of ``value``,
    ``timestamp`` and, if it has one, ``unit``; ``arrays``: metric to its
    ``section`` and ``shape``, one of :data:`SHAPES` or an object with the fields
    of :class:`ElementShape`; optionally ``lights_section``, ``tire_join`` (the
    fields of :class:`TireJoin`) and ``source_options``.  An unknown or missing
    field is an error.
    """
    given = json.loads(text)
    arrays = {name: dict(a) for name, a in given.pop("arrays", {}).items()}
    for a in arrays.values():
        a["shape"] = SHAPES[a["shape"]] if isinstance(a.get("shape"), str) else ElementShape(**a["shape"])
    join = given.pop("tire_join", None)
    return OemMapping(sections=tuple(Section(c, path) for c, path in given.pop("sections").items()),
                      scalars=tuple(ScalarMetric(name, **m) for name, m in given.pop("scalars", {}).items()),
                      arrays=tuple(ArrayMetric(name, **a) for name, a in arrays.items()),
                      tire_join=TireJoin(**join) if join else None, **given)


def _measure(name: str, section: str, base: str = "$") -> ScalarMetric:
    return ScalarMetric(name, section, value=f"{base}.data.value",
                        unit=f"{base}.data.unit", timestamp=f"{base}.timestamp")


# Both mappings below follow the manufacturers' published payload layout:
# section column -> payload path, then the readings taken from each section.
FORD = OemMapping(
    name="ford",
    topic="telemetry.ford",
    sections=(
        Section("dashboard_lights", "$.dashboard_lights.dashboard_lights"),
        Section("battery_voltage", "$.diagnostics.battery_voltage"),
        Section("fuel_level", "$.diagnostics.fuel_level"),
        Section("odometer", "$.diagnostics.odometer"),
        Section("tire_pressures", "$.diagnostics.tire_pressures"),
        Section("trouble_codes", "$.diagnostics.trouble_codes"),
        Section("vehicle_location", "$.vehicle_location"),
        Section("request_id", "$.request_id"),
    ),
    scalars=(
        ScalarMetric("fuel_level", "fuel_level", value="$.data", timestamp="$.timestamp"),
        _measure("odometer", "odometer"),
        _measure("altitude", "vehicle_location", "$.altitude"),
        ScalarMetric("longitude", "vehicle_location", value="$.coordinates.data.longitude",
                     timestamp="$.coordinates.timestamp"),
        ScalarMetric("latitude", "vehicle_location", value="$.coordinates.data.latitude",
                     timestamp="$.coordinates.timestamp"),
        _measure("battery_voltage", "battery_voltage"),
    ),
    arrays=(
        ArrayMetric("tire_pressures", "tire_pressures", PRESSURE),
        ArrayMetric("trouble_codes", "trouble_codes", TROUBLE_CODE),
    ),
)

# The targets section is spelled tire_pressures_targets in the payload but
# tire_pressure_targets as a column and metric name.
PORSCHE = OemMapping(
    name="porsche",
    topic="telemetry.porsche",
    sections=(
        Section("dashboard_lights", "$.dashboard_lights.dashboard_lights"),
        Section("fuel_level", "$.diagnostics.fuel_level"),
        Section("odometer", "$.diagnostics.odometer"),
        Section("tire_pressures", "$.diagnostics.tire_pressures"),
        Section("tire_pressures_differences", "$.diagnostics.tire_pressures_differences"),
        Section("tire_pressure_targets", "$.diagnostics.tire_pressures_targets"),
        Section("vehicle_location", "$.vehicle_location"),
        Section("request_id", "$.request_id"),
    ),
    scalars=(
        ScalarMetric("fuel_level", "fuel_level", value="$.data", timestamp="$.timestamp"),
        _measure("odometer", "odometer"),
        _measure("altitude", "vehicle_location", "$.altitude"),
        ScalarMetric("longitude", "vehicle_location", value="$.coordinates.data.longitude",
                     timestamp="$.coordinates.timestamp"),
        ScalarMetric("latitude", "vehicle_location", value="$.coordinates.data.latitude",
                     timestamp="$.coordinates.timestamp"),
    ),
    arrays=(
        ArrayMetric("tire_pressures", "tire_pressures", PRESSURE),
        ArrayMetric("tire_pressures_differences", "tire_pressures_differences", PRESSURE),
        ArrayMetric("tire_pressure_targets", "tire_pressure_targets", PRESSURE),
    ),
    tire_join=TireJoin(),
)

DEFAULT_OEMS = (FORD, PORSCHE)

#: Standard units the job converts into unless told otherwise.
DEFAULT_LENGTH_UNIT = "meters"
DEFAULT_PRESSURE_UNIT = "bars"
