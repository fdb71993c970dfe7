"""Malformed, misleading and mixed input.  All messages here are made up for the tests."""

import json

import pytest

from fleetlens.functions.decode import instant
from fleetlens.mappings import FORD, PORSCHE
from fleetlens.operators.combine import tire_pressure_joined
from fleetlens.operators.extract import array_metric_view, dashboard_lights, scalar_metric_view, unjoined_metrics
from fleetlens.operators.ingest import envelope_decode, payload_to_variant, quarantine, raw_ingest, silver_sections
from fleetlens.sources.broker import kafka_options_from_conf
from fleetlens.streaming.pipeline import TelemetryStream
from messages import envelope, ford_payload, records

WHEEL = {"data": {"location": "front_left", "pressure": {"unit": "psi", "value": 40.5}}, "timestamp": "2026-03-01T10:00:00Z"}


def _silver(spark, payload):
    return silver_sections(raw_ingest(records(spark, FORD.topic, [envelope("ford", "F1", payload)])), FORD)


@pytest.mark.parametrize("odd", [5, "x", [WHEEL], None])
def test_one_odd_element_keeps_the_others(spark, odd):
    payload = {"diagnostics": {"tire_pressures": [WHEEL, odd, WHEEL]}, "dashboard_lights": {"dashboard_lights": [odd, {"data": {"name": "abs"}}]}}
    silver = _silver(spark, payload)
    assert [r.metric_value for r in array_metric_view(silver, FORD, "tire_pressures").collect()] == [40.5, None, 40.5]
    assert [r.dashboard_light_name for r in dashboard_lights(silver, FORD).collect()] == [None, "abs"]
    assert unjoined_metrics(silver, FORD).where("metric_name = 'tire_pressures'").count() == 3


def test_fields_of_another_json_type_are_null(spark):
    wheel = {"data": {"location": 7, "pressure": {"unit": 1, "value": "NaN"}}, "timestamp": 1700000000}
    row = array_metric_view(_silver(spark, {"diagnostics": {"tire_pressures": json.dumps(wheel)}}), FORD, "tire_pressures").first()
    assert (row.metric_value, row.metric_value_detail, row.metric_unit, row.metric_timestamp) == (None,) * 4


@pytest.mark.parametrize("value, expected", [(True, None), ("NaN", None), ("Infinity", None), ("2.5d", None), ("2.5", 2.5), (3, 3.0), (1e3, 1000.0)])
def test_only_decimal_numbers_are_numbers(spark, value, expected):
    payload = {"diagnostics": {"fuel_level": {"data": value, "timestamp": "2026-03-01T10:00:00Z"}}}
    row = scalar_metric_view(_silver(spark, payload), FORD, "fuel_level").first()
    assert row.metric_value == expected and row.metric_timestamp is not None


def test_only_full_times_with_a_zone_are_times(spark):
    texts = ["12:30", "2024", "1700000000", "2026-03-01T10:00:00", "2026-13-01T10:00:00Z", "2026-03-01T10:00:00Z", "2026-03-01T12:00:00.5+02:00"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in df.select(instant(df.t).isNotNull(), "i").orderBy("i").collect()] == [False] * 5 + [True] * 2


@pytest.mark.parametrize("value, reason", [
    (envelope("ford", "F1", ford_payload()) + b" xyz", "bad_envelope"), (b"{'oem': 'ford'}", "bad_envelope"), (b"[]", "bad_envelope"), (envelope("ford", "F1", ford_payload()) + b"] trailing", "bad_envelope"),
    (envelope("ford", "F1", '{"a":1}] trailing'), "bad_payload"), (envelope("ford", "F1", "1],[2"), "bad_payload"),
    (envelope("ford", "F1", '{"request_id":"a"} xyz'), "bad_payload"), (envelope("ford", "F1", '{"a":1},{"a":2}'), "bad_payload")])
def test_text_that_is_not_one_document_is_malformed(spark, value, reason):
    topic = records(spark, FORD.topic, [value])
    assert [r.reason for r in quarantine(topic).collect()] == [reason]
    assert payload_to_variant(topic).first().payload is None
    assert (envelope_decode(topic).first().oem is None) == (reason == "bad_envelope")


def test_the_envelope_is_parsed_once(spark):
    plan = quarantine(records(spark, FORD.topic, [b"{}"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_both_tyre_joins_split_a_hot_key(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    wheels = spark.range(60000, numPartitions=8).selectExpr(
        "'porsche' oem", "if(id % 10 < 8, 'hot', cast(id as string)) vin", "timestamp'2026-03-01' ingestion_timestamp", "'tire_pressures' metric_name",
        "rand(1) metric_value", "'front_left' metric_value_detail", "'bars' metric_unit", "timestamp'2026-03-01' metric_timestamp")
    other = wheels.where("vin != 'hot'").union(wheels.where("vin = 'hot'").limit(1))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = tire_pressure_joined(wheels, other, other)
        joined.write.format("noop").mode("overwrite").save()
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert plan.count("SortMergeJoin(skew=true)") == 2


def test_a_run_needs_a_trigger_that_ends(spark, scratch):
    with pytest.raises(ValueError, match="start"):
        TelemetryStream(spark, scratch).run({"processingTime": "1 minute"})


def test_a_table_without_records_reads_as_empty(spark, scratch):
    records(spark, FORD.topic, []).write.parquet(f"{scratch}/in")
    job = TelemetryStream(spark, f"{scratch}/out", sources={"ford": f"{scratch}/in"}, oems=(FORD,), stages=("raw",))
    job.run()
    assert job.table("ford_raw").count() == 0


def test_live_topics_come_from_the_mapping_and_the_settings(spark):
    settings = {"namespace": "made-up", "accessKeyName": "reader", "accessKeyValue": "not-a-real-key", "option.maxOffsetsPerTrigger": "500"}
    for name, value in settings.items():
        spark.conf.set(f"fleetlens.ingestion.{name}", value)
    options = kafka_options_from_conf(spark, PORSCHE)
    assert options["subscribe"] == PORSCHE.topic and options["maxOffsetsPerTrigger"] == "500"
    assert options["kafka.bootstrap.servers"].startswith("made-up.")
