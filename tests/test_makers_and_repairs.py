"""Makers from mapping files, messages counted once, live topics, and tables repaired after late rows."""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import rows
from folders import data_dir
from fleetlens.mappings import PORSCHE, mapping_from_json
from fleetlens.operators.ingest import messages_once, raw_ingest, unmatched_paths
from fleetlens.plans import queries as q
from fleetlens.plans import reports
from fleetlens.plans.batch import TelemetryJob
from fleetlens.sources import broker
from fleetlens.streaming import queries as s
from messages import envelope, ford_payload, records

SF = "sf0.001"


def _equal(a, b) -> bool:
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


def _porsche_file() -> dict:
    """The third maker's file with porsche's own topic and payload paths."""
    given = json.loads((q.MAKERS / "quendra.json").read_text())
    return given | {"name": "porsche", "topic": PORSCHE.topic, "sections": {x.column: x.path for x in PORSCHE.sections}}


def test_a_file_with_porsche_s_paths_is_porsche_s_mapping():
    assert mapping_from_json(json.dumps(_porsche_file())) == PORSCHE


@pytest.mark.parametrize("wrong", [{"scalars": {"x": {"section": "odometer", "path": "$"}}}, {"arrays": {"x": {"section": "nowhere", "shape": "pressure"}}},
                                   {"colour": "red"}])
def test_a_wrong_mapping_file_is_refused(wrong):
    with pytest.raises((TypeError, ValueError)):
        mapping_from_json(json.dumps(_porsche_file() | wrong))


def test_a_third_maker_adds_its_rows_and_keeps_the_others(spark):
    folder = data_dir(SF)
    three = q.mapping_file_build(spark, folder)
    third = three.where("lower(trim(oem)) = 'quendra'")
    assert third.select("metric_name").distinct().count() == 6 and third.where("standard_metric_value_target is not null").count() > 0
    other = q.oem_metrics_standardised(spark, folder)
    assert other.exceptAll(three).isEmpty()


def test_misspelt_paths_are_reported_and_the_job_still_runs(spark, scratch):
    file = _porsche_file()
    file["sections"]["odometer"] = "$.diagnostics.odometre"
    Path(f"{scratch}/maker.json").write_text(json.dumps(file))
    mapping = mapping_from_json(Path(f"{scratch}/maker.json").read_text())
    job = TelemetryJob(spark, f"{scratch}/job", oems=(mapping,))
    out = job.run({"porsche": q.messages(spark, data_dir(SF), PORSCHE)}, spark.read.parquet(broker.unit_factors_path(data_dir(SF))))
    assert [tuple(r) for r in job.report_unmatched_paths().collect()] == [("porsche", "odometer", "$.diagnostics.odometre")]
    assert out.where("metric_name = 'odometer' and standard_metric_value is not null").isEmpty()
    assert unmatched_paths(raw_ingest(records(spark, "t", [])), PORSCHE).count() == len(PORSCHE.sections)


def test_repeating_records_changes_nothing_when_messages_count_once(spark, scratch):
    folder = data_dir(SF)
    once = q.telemetry_without_resends(spark, folder)
    for name in ("ford", "porsche"):
        table = spark.read.parquet(broker.messages_path(folder, name))
        resent = table.withColumns({"offset": F.col("offset") + 10 ** 9, "key": F.lit(None).cast("binary")})
        table.union(resent.where("offset % 3 = 0")).union(table).write.parquet(broker.messages_path(scratch, name))
    spark.read.parquet(broker.unit_factors_path(folder)).write.parquet(broker.unit_factors_path(scratch))
    assert _equal(q.telemetry_without_resends(spark, scratch), once)
    message = envelope("ford", "F1", ford_payload())
    assert messages_once(records(spark, "t", [message, message, None, b"", message + b" "])).count() == 3


def test_live_topics_are_subscribed_by_mapping_and_settings(spark, monkeypatch):
    """The connector is replaced by the archived topics; names and keys are made up."""
    folder, asked = data_dir(SF), []

    def read(session, options):
        asked.append(options)
        return broker.read_topic_stream(session, broker.messages_path(folder, options["subscribe"].split(".")[1]))

    monkeypatch.setattr(broker, "read_kafka_stream", read)
    offsets = '{"telemetry.ford":{"0":5}}'
    settings = {"namespace": "made-up", "accessKeyName": "reader", "accessKeyValue": "not-a-real-key", "option.failOnDataLoss": "false",
                "option.ford.startingOffsets": offsets}
    try:
        for name, value in settings.items():
            spark.conf.set(f"fleetlens.ingestion.{name}", value)
        live = s.live_topic_build(spark, folder)
    finally:
        for name in settings:
            spark.conf.unset(f"fleetlens.ingestion.{name}")
    assert {o["subscribe"]: o.get("startingOffsets") for o in asked} == {"telemetry.ford": offsets, "telemetry.porsche": None}
    assert all(o["failOnDataLoss"] == "false" for o in asked) and live.count() > 0
    assert rows(s.live_topic_build(spark, folder).toPandas()) == rows(s.telemetry_stream_build(spark, folder).toPandas())


def test_days_are_summed_up_by_vehicle(spark, monkeypatch):
    """Readings made up for the test, given out of order and twice."""
    def row(vin, time, name, value, detail=None):
        return ("ford", vin, None, name, detail, time and dt.datetime.fromisoformat(time), value, None, None)
    given = [row("A", "2026-03-04T23:59:59+00:00", "odometer", 700.0), row("A", "2026-03-01T10:00:00+00:00", "odometer", 100.0),
             row("A", "2026-03-01T08:00:00+00:00", "odometer", 90.0), row("A", "2026-03-02T00:00:00+00:00", "fuel_level", 0.5),
             row("A", "2026-03-02T01:00:00+00:00", "fuel_level", None), row("A", "2026-03-04T01:00:00+00:00", "tire_pressures", 2.5, "front_left"),
             row("A", "2026-03-04T01:00:00+00:00", "trouble_codes", 1.0, "P1"), row("A", "2026-03-04T02:00:00+00:00", "trouble_codes", 3.0, "P1"),
             row("A", "2026-03-04T02:00:00+00:00", "trouble_codes", 3.0), row("a", "2026-03-04T02:00:00+00:00", "latitude", 3.0), row(None, "2026-03-04T02:00:00+00:00", "odometer", 3.0),
             row("A", None, "odometer", 3.0)] * 2
    schema = q.oem_metrics_standardised(spark, data_dir(SF)).schema
    monkeypatch.setattr(reports.q, "oem_metrics_standardised", lambda spark, folder: spark.createDataFrame(given, schema))
    got = {(r.vin, r.day.day): tuple(r)[3:] for r in reports.vehicle_daily_summary(spark, "").collect()}
    assert got == {("A", 1): (100.0, None, None, None, 0), ("A", 2): (None, None, 0.5, None, 0), ("A", 4): (700.0, 600.0, None, 2.5, 1),
                   ("a", 4): (None, None, None, None, 0)}
