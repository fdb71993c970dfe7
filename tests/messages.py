"""Build small broker-record tables from JSON payloads for tests.

Every vehicle, payload and time here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from fleetlens.sources.broker import RECORD_SCHEMA

T0 = "2024-01-01T00:01:00Z"

UNIT_FACTORS = [
    ("meters", "length", 1.0), ("kilometers", "length", 1000.0), ("centimeters", "length", 0.01),
    ("millimeters", "length", 0.001), ("miles", "length", 1609.344), ("yards", "length", 0.9144),
    ("feet", "length", 0.3048), ("inches", "length", 0.0254), ("pascals", "pressure", 1.0),
    ("kilopascals", "pressure", 1000.0), ("bars", "pressure", 100000.0),
    ("millibars", "pressure", 100.0), ("psi", "pressure", 6894.757293168361),
]


def at(seconds: int) -> str:
    return f"2024-01-01T00:00:{seconds:02d}Z"


def ford_payload() -> dict:
    return {
        "request_id": "r1",
        "dashboard_lights": {"dashboard_lights": [
            {"data": {"name": "engine_oil", "state": "red"}, "timestamp": at(50)}]},
        "diagnostics": {
            "fuel_level": {"data": 0.55, "timestamp": at(59)},
            "odometer": {"data": {"value": 100, "unit": "miles"}, "timestamp": at(58)},
            "battery_voltage": {"data": {"value": 12.5, "unit": "volts"}, "timestamp": at(55)},
            "tire_pressures": [
                {"data": {"location": "front_left", "pressure": {"value": 32, "unit": "psi"}},
                 "timestamp": at(54)}],
            "trouble_codes": [
                {"data": {"ecu_id": "E1", "id": "P0301", "occurrences": 2, "status": "active",
                          "system": "powertrain"}, "timestamp": at(51)}]},
        "vehicle_location": {
            "altitude": {"data": {"value": 1000, "unit": "feet"}, "timestamp": at(57)},
            "coordinates": {"data": {"latitude": 52.5, "longitude": 13.25}, "timestamp": at(56)}},
    }


def _wheel(location, value, unit, seconds):
    return {"data": {"location": location, "pressure": {"value": value, "unit": unit}},
            "timestamp": at(seconds)}


def porsche_payload() -> dict:
    return {
        "request_id": "r2",
        "dashboard_lights": {"dashboard_lights": []},
        "diagnostics": {
            "odometer": {"data": {"value": 1200.5, "unit": "kilometers"}, "timestamp": at(58)},
            "tire_pressures": [_wheel("front_left", 230, "kilopascals", 54),
                               _wheel("front_right", 2.4, "bars", 54)],
            "tire_pressures_differences": [_wheel("front_left", -0.2, "bars", 53)],
            "tire_pressures_targets": [_wheel("front_left", 250, "kilopascals", 52),
                                       _wheel("rear_left", 2.6, "bars", 52)]},
    }


def envelope(oem: str, vin: str, payload, ingestion=T0) -> bytes:
    response = payload if isinstance(payload, str) or payload is None else json.dumps(payload)
    return json.dumps({"oem": oem, "vin": vin, "ingestion_timestamp": ingestion,
                       "response": response}).encode()


def records(spark, topic: str, values: list) -> "DataFrame":
    when = dt.datetime(2024, 1, 1, 0, 2, tzinfo=dt.timezone.utc)
    rows = [(None, v, topic, 0, i, when, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def write_source(spark, folder: str, ford: list, porsche: list) -> str:
    """Write the two topics and the unit table into ``folder``; return it."""
    records(spark, "telemetry.ford", ford).write.parquet(f"{folder}/ford_messages.parquet")
    records(spark, "telemetry.porsche", porsche).write.parquet(
        f"{folder}/porsche_messages.parquet")
    spark.createDataFrame(UNIT_FACTORS, "unit string, dimension string, factor_to_base double") \
        .write.parquet(f"{folder}/unit_factors.parquet")
    return folder
