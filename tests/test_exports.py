"""CSV files that give back exactly what was written, and the list of payload paths."""

import datetime as dt
import json
from collections import defaultdict

from folders import data_dir
from fleetlens.mappings import PORSCHE
from fleetlens.plans import exports, inventory
from fleetlens.plans import queries as q
from messages import envelope, records

FOLDER = data_dir("sf0.001")


def test_odd_texts_times_and_numbers_survive(spark, scratch):
    texts = ["", None, " a ", "a,b", 'q"x', '"', '""', "\\", '\\"', "l\nm", "l\r\nm", "\r", "\t", "é", "é", "#x", "null", "﻿z", '\\",a']
    when = dt.datetime(2026, 3, 4, 5, 6, 7, 89)
    given = spark.createDataFrame([(t, when if i % 2 else None, 0.1 * i if i % 3 else None, t) for i, t in enumerate(texts)],
                                  "a string, t timestamp, d double, z string")
    for rows in (given.where("false").union(given).union(given), given):  # the second export replaces the first
        exports.write_csv(rows, f"{scratch}/csv")
    got = exports.read_csv(spark, f"{scratch}/csv", given.schema)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, given.collect()))


def test_messages_have_their_standard_readings_side_by_side(spark):
    got = exports.csv_export_by_grain(spark, FOLDER)
    assert got.count() == sum(q.messages(spark, FOLDER, m).count() for m in q.DEFAULT_OEMS)
    long = q.oem_metrics_standardised(spark, FOLDER)
    core = ["oem", "vin", "ingestion_timestamp"]
    for name in got.columns[3:]:
        want = long.where(f"metric_name = '{name}' and standard_metric_value is not null").select(*core, "standard_metric_value")
        have = got.where(f"{name} is not null").select(*core, name)
        assert want.count() > 0 and have.exceptAll(want).isEmpty() and want.exceptAll(have).isEmpty(), name


def test_every_grain_is_read_back_exactly(spark, scratch):
    job = exports.TelemetryJob(spark, scratch)
    units = spark.read.parquet(exports.unit_factors_path(FOLDER))
    job.run({m.name: q.messages(spark, FOLDER, m) for m in job.oems}, units)
    for grain, rows in exports.grains(job, units).items():
        exports.write_csv(rows, f"{scratch}/csv/{grain}")
        back = exports.read_csv(spark, f"{scratch}/csv/{grain}", rows.schema)
        assert rows.count() > 0 and back.exceptAll(rows).isEmpty() and rows.exceptAll(back).isEmpty(), grain


def test_paths_and_types_of_made_up_payloads(spark):
    payloads = [{"a": [{"b": 1}, {"b": "x"}, 3], "diagnostics": {"odometer": {"x": None}}}, {"a": {"b": True}, "a.b": 2, "": {"": []}}, [[1]], "bad {", None]
    texts = [p if p is None or isinstance(p, str) else json.dumps(p) for p in payloads] + ["7", "null"]
    found = inventory.payload_paths(records(spark, "t", [envelope("porsche", "P", t) for t in texts]), PORSCHE)
    got = {r.path: (r.types, r.records, r.mapped) for r in found.collect()}
    unmet = {s.path[2:]: ([], 0, True) for s in PORSCHE.sections}
    assert got == unmet | {
        "a": (["array", "object"], 2, False), "a[]": (["number", "object"], 1, False), "a[].b": (["number", "string"], 1, False),
        "a.b": (["boolean", "number"], 1, False), "": (["object"], 1, False), ".": (["array"], 1, False), "[]": (["array"], 1, False),
        "[][]": (["number"], 1, False), "diagnostics": (["object"], 1, False), "diagnostics.odometer": (["object"], 1, True),
        "diagnostics.odometer.x": (["null"], 1, True)}


def test_inventory_counts_payloads_not_occurrences(spark):
    counts = defaultdict(int)
    for r in q.payload_to_variant(spark, FOLDER).where("topic like '%ford%' and payload is not null").selectExpr("to_json(payload) as p").collect():
        for light in {"name" for x in (json.loads(r.p).get("dashboard_lights") or {}).get("dashboard_lights") or [] if "name" in (x.get("data") or {})}:
            counts[light] += 1
    got = inventory.payload_path_inventory(spark, FOLDER)
    assert {r.maker for r in got.select("maker").distinct().collect()} == {"ford", "porsche", "quendra"}
    assert got.where("maker = 'ford' and path = 'dashboard_lights.dashboard_lights[].data.name'").first().records == counts["name"]
