"""Exact results for two hand-made messages, and the edge cases around them.

Every message here, including the deliberately corrupted ones (cut-off or
malformed JSON, repeated keys, junk values), is made up for the tests.
"""

import datetime as dt
import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetlens.mappings import FORD, PORSCHE
from fleetlens.operators import ingest
from fleetlens.operators.extract import array_metric_view, scalar_metric_view
from fleetlens.plans import queries as q
from messages import envelope, ford_payload, porsche_payload, records, write_source


def ts(seconds):
    return dt.datetime(2024, 1, 1, 0, 0, seconds)


@pytest.fixture()
def golden(spark, scratch):
    return write_source(spark, scratch, [envelope("ford", "F1", ford_payload())],
                        [envelope("porsche", "P1", porsche_payload())])


def test_standardised_golden_rows(spark, golden):
    got = {(r.vin, r.metric_name, r.metric_value_detail): r
           for r in q.oem_metrics_standardised(spark, golden).collect()}
    expected = [
        ("F1", "fuel_level", None, ts(59), 0.55, None, None),
        ("F1", "odometer", None, ts(58), 160934.4, None, "meters"),
        ("F1", "altitude", None, ts(57), 304.8, None, "meters"),
        ("F1", "longitude", None, ts(56), 13.25, None, None),
        ("F1", "latitude", None, ts(56), 52.5, None, None),
        ("F1", "battery_voltage", None, ts(55), 12.5, None, None),
        ("F1", "tire_pressures", "front_left", ts(54), 2.2063223338138753, None, "bars"),
        ("F1", "trouble_codes", "P0301", ts(51), 2.0, None, None),
        ("P1", "fuel_level", None, None, None, None, None),
        ("P1", "odometer", None, ts(58), 1200500.0, None, "meters"),
        ("P1", "altitude", None, None, None, None, "meters"),
        ("P1", "longitude", None, None, None, None, None),
        ("P1", "latitude", None, None, None, None, None),
        ("P1", "tire_pressures", "front_left", ts(54), 2.3, 2.5, "bars"),
        ("P1", "tire_pressures", "front_right", ts(54), 2.4, None, "bars"),
    ]
    assert len(got) == len(expected) == 15
    for vin, name, detail, when, value, target, unit in expected:
        r = got[(vin, name, detail)]
        assert r.metric_timestamp == when
        assert r.standard_metric_value == pytest.approx(value, rel=1e-15) if value is not None \
            else r.standard_metric_value is None
        assert r.standard_metric_value_target == pytest.approx(target, rel=1e-15) \
            if target is not None else r.standard_metric_value_target is None
        assert r.standard_metric_units == unit
        assert r.ingestion_timestamp == dt.datetime(2024, 1, 1, 0, 1)


def test_lights_golden_rows(spark, golden):
    ford = q.ford_dashboard_lights(spark, golden).collect()
    assert [(r.dashboard_light_name, r.dashboard_light_state, r.dashboard_light_failure,
             r.dashboard_light_timestamp) for r in ford] == [("engine_oil", "red", None, ts(50))]
    assert q.porsche_dashboard_lights(spark, golden).count() == 0


def _silver(spark, mapping, values):
    topic = records(spark, mapping.topic, values)
    return ingest.silver_sections(ingest.raw_ingest(topic), mapping)


def test_undecodable_value_gives_null_raw_row_and_null_scalars(spark):
    silver = _silver(spark, FORD, [b"{oops"])
    assert [tuple(r) for r in ingest.raw_ingest(records(spark, FORD.topic, [b"{oops"])).collect()] \
        == [(None, None, None, None)]
    for m in FORD.scalars:
        rows = scalar_metric_view(silver, FORD, m.name).collect()
        assert len(rows) == 1 and rows[0].metric_value is None
    for a in FORD.arrays:
        assert array_metric_view(silver, FORD, a.name).count() == 0


def test_bad_ingestion_time_nulls_only_that_field(spark):
    row = ingest.envelope_decode(records(spark, FORD.topic, [
        envelope("ford", "F1", ford_payload(), ingestion="nope")])).first()
    assert (row.oem, row.vin, row.ingestion_timestamp) == ("ford", "F1", None)
    assert json.loads(row.response)["request_id"] == "r1"


@pytest.mark.parametrize("response", ["{oops", "", '{"request_id": "a", "request_id": "b"}'])
def test_bad_payload_is_null_when_lenient_and_fails_when_strict(spark, response):
    topic = records(spark, FORD.topic, [envelope("ford", "F1", response)])
    assert ingest.raw_ingest(topic).first().record_variant is None
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest.raw_ingest(topic, strict=True).collect()
    reasons = [r.reason for r in ingest.quarantine(topic).collect()]
    assert reasons == ["bad_payload"]


def test_quarantine_reasons(spark):
    # Corrupted envelopes made up for the test: no bytes, an array, cut-off JSON.
    topic = records(spark, FORD.topic, [None, b"[1, 2]", b'{"oem": "ford", "ve',
                                        envelope("ford", "F1", None),
                                        envelope("ford", "F1", ford_payload(), ingestion="x")])
    assert sorted(r.reason for r in ingest.quarantine(topic).collect()) == \
        ["bad_envelope", "bad_envelope", "null_value"]


@pytest.mark.parametrize("data,expected", [("2.5", 2.5), (0.25, 0.25), (None, None)])
def test_scalar_typing(spark, data, expected):
    p = ford_payload()
    p["diagnostics"]["fuel_level"]["data"] = data
    silver = _silver(spark, FORD, [envelope("ford", "F1", p)])
    assert scalar_metric_view(silver, FORD, "fuel_level").first().metric_value == expected


def test_junk_scalar_is_null_lenient_and_fails_strict(spark):
    p = ford_payload()
    p["diagnostics"]["fuel_level"]["data"] = "x"
    silver = _silver(spark, FORD, [envelope("ford", "F1", p)])
    assert scalar_metric_view(silver, FORD, "fuel_level").first().metric_value is None
    with pytest.raises((PySparkException, Py4JJavaError)):
        scalar_metric_view(silver, FORD, "fuel_level", strict=True).collect()


@pytest.mark.parametrize("codes,expected", [
    ({"data": {"id": "P1", "occurrences": 3}, "timestamp": "2024-01-01T00:00:51Z"}, [("P1", 3)]),
    (json.dumps([{"data": {"id": "P2", "occurrences": 4}}]), [("P2", 4)]),
    ([{"data": {"id": "P3", "occurrences": "7"}}, {"data": {"id": "P4", "occurrences": 1.5}}],
     [("P3", None), ("P4", None)]),
    ([], []), (None, []),
])
def test_array_typing(spark, codes, expected):
    p = ford_payload()
    p["diagnostics"]["trouble_codes"] = codes
    silver = _silver(spark, FORD, [envelope("ford", "F1", p)])
    got = array_metric_view(silver, FORD, "trouble_codes").collect()
    assert sorted((r.metric_value_detail, r.metric_value) for r in got) == expected


def test_misspelt_targets_and_capitalised_section(spark):
    p = porsche_payload()
    p["diagnostics"]["tire_pressure_targets"] = p["diagnostics"].pop("tire_pressures_targets")
    silver = _silver(spark, PORSCHE, [envelope("porsche", "P1", p)])
    assert array_metric_view(silver, PORSCHE, "tire_pressure_targets").count() == 0
    p = ford_payload()
    p["Diagnostics"] = p.pop("diagnostics")
    silver = _silver(spark, FORD, [envelope("ford", "F1", p)])
    assert scalar_metric_view(silver, FORD, "odometer").first().metric_value is None


def test_repeated_message_fans_out_in_the_join(spark, scratch):
    folder = write_source(spark, scratch, [],
                          [envelope("porsche", "P1", porsche_payload())] * 2)
    joined = q.porsche_tire_pressure_joined(spark, folder)
    counts = {r.metric_value_detail: r["count"]
              for r in joined.groupBy("metric_value_detail").count().collect()}
    assert counts == {"front_left": 8, "front_right": 2}


def test_null_wheel_keeps_pressure_without_partners(spark, scratch):
    p = porsche_payload()
    for key in ("tire_pressures", "tire_pressures_differences", "tire_pressures_targets"):
        for wheel in p["diagnostics"][key]:
            wheel["data"]["location"] = None
    folder = write_source(spark, scratch, [], [envelope("porsche", "P1", p)])
    rows = q.porsche_tire_pressure_joined(spark, folder).collect()
    assert len(rows) == 2
    assert all(r.metric_value_diff is None and r.metric_value_target is None for r in rows)


@pytest.mark.parametrize("unit", ["furlongs", "bars", None, "KM"])
def test_unknown_length_unit_gives_null_in_meters(spark, scratch, unit):
    p = ford_payload()
    p["diagnostics"]["odometer"]["data"]["unit"] = unit
    folder = write_source(spark, scratch, [envelope("ford", "F1", p)], [])
    r = q.odometer_in_meters(spark, folder).first()
    assert (r.standard_metric_value, r.standard_metric_units) == (None, "meters")


def test_ford_alone_runs_without_join_columns(spark, golden):
    rows = q.ford_only_standardised(spark, golden).collect()
    assert len(rows) == 8
    assert all(r.standard_metric_value_target is None for r in rows)


def test_topic_mismatch_is_exact(spark, scratch):
    folder = write_source(spark, scratch,
                          [envelope(o, "F1", ford_payload()) for o in ["ford", " Ford", "FORD", None]],
                          [envelope("ford", "P1", porsche_payload())])
    got = sorted((r.topic, r.oem) for r in q.oem_topic_mismatch(spark, folder).collect())
    assert got == [("telemetry.ford", " Ford"), ("telemetry.ford", "FORD"),
                   ("telemetry.porsche", "ford")]


def test_strict_job_fails_on_malformed_payload(spark, scratch):
    from fleetlens.plans.batch import TelemetryJob
    folder = write_source(spark, f"{scratch}/src", [envelope("ford", "F1", "{oops")], [])
    job = TelemetryJob(spark, f"{scratch}/job", oems=(FORD,), strict=True)
    with pytest.raises((PySparkException, Py4JJavaError)):
        job.run({"ford": q.messages(spark, folder, FORD)}, spark.read.parquet(
            f"{folder}/unit_factors.parquet"))
