"""Streaming runs end equal to the batch tables they maintain."""

import datetime as dt
import json

from pyspark.sql import functions as F

from compare import rows
from folders import data_dir
from fleetlens.mappings import DEFAULT_OEMS, PORSCHE
from fleetlens.operators.combine import metrics_union
from fleetlens.operators.extract import unjoined_metrics
from fleetlens.operators.standardise import standardise_metrics
from fleetlens.plans import queries as q
from fleetlens.session import JOIN_STATE, STATE_PROVIDER
from fleetlens.sources.broker import RECORD_SCHEMA
from fleetlens.streaming import queries as s
from fleetlens.streaming.pipeline import STAGES, TelemetryStream
from messages import envelope, porsche_payload, write_source

SF = "sf0.001"


def test_tire_join_stream_equals_batch_join(spark):
    folder = data_dir("odd")
    batch = q.porsche_tire_pressure_joined(spark, folder).where(
        F.col("ingestion_timestamp").isNotNull())
    assert rows(s.tire_join_stream(spark, folder).toPandas()) == rows(batch.toPandas())


def test_join_state_has_no_more_partitions_than_cores(spark, scratch):
    """Every batch opens and commits all state stores, so hundreds of them would take most of its time."""
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        write_source(spark, scratch, [], [envelope("porsche", "P1", porsche_payload())])
        job = s._job(spark, scratch, "", ("raw", "silver", "join"), oems=(PORSCHE,), root=f"{scratch}/job")
        job.run()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
        joins = job.last_progress["porsche_tire_pressure_joined"][0].stateOperators
        assert [j.numShufflePartitions for j in joins] == [8, 8]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_join_state_stays_off_the_heap_in_a_session_without_settings_for_it(spark, scratch):
    plain = spark.newSession()
    for key in JOIN_STATE:
        plain.conf.unset(key)
    write_source(plain, scratch, [], [envelope("porsche", "P1", porsche_payload())])
    s._job(plain, scratch, "", ("raw", "silver", "join"), oems=(PORSCHE,), root=f"{scratch}/job").run()
    with open(f"{scratch}/job/checkpoints/porsche_tire_pressure_joined/offsets/0", encoding="utf-8") as log:
        began_with = json.loads(log.read().splitlines()[1])["conf"]
    assert began_with[STATE_PROVIDER] == JOIN_STATE[STATE_PROVIDER]
    assert began_with["spark.sql.streaming.join.stateFormatVersion"] == "3"
    assert all(plain.conf.get(key, None) is None for key in JOIN_STATE)


def test_a_finished_replay_starts_each_stage_once(spark, scratch, monkeypatch):
    """A second start of the join would load its whole state again for a few markers."""
    started, start = [], TelemetryStream._start

    def noted(job, df, name):
        started.append(name)
        return start(job, df, name)

    monkeypatch.setattr(TelemetryStream, "_start", noted)
    write_source(spark, scratch, [], [envelope("porsche", "P1", porsche_payload())])
    expected = rows(q.porsche_tire_pressure_joined(spark, scratch).toPandas())
    assert rows(s.tire_join_stream(spark, scratch).toPandas()) == expected
    assert started == ["porsche_raw", "porsche_silver", "porsche_tire_pressure_joined"]
    limited = s._job(spark, scratch, "", ("raw", "silver", "join"), oems=(PORSCHE,), root=f"{scratch}/limited")
    limited.table_options = {"maxFilesPerTrigger": "1"}
    limited.finish()
    assert rows(limited.table("porsche_tire_pressure_joined").toPandas()) == expected


def test_stream_build_and_restart_equal_batch(spark, scratch):
    folder = data_dir(SF)
    batch = rows(q.oem_metrics_standardised(spark, folder).toPandas())
    joined_null_time = q.porsche_tire_pressure_joined(spark, folder).where(
        F.col("ingestion_timestamp").isNull()).count()
    built = rows(s.telemetry_stream_build(spark, folder).toPandas())
    assert len(built) == len(batch) - joined_null_time
    assert set(built) <= set(batch)

    uninterrupted = s._job(spark, folder, "", STAGES, root=f"{scratch}/whole")
    uninterrupted.run()
    uninterrupted.release()
    restarted = s.replay_with_restart(spark, folder, f"{scratch}/restart")
    tables = [f"{m.name}_{t}" for m in DEFAULT_OEMS
              for t in ("raw", "silver", "dashboard_lights", "metrics_union")]
    tables += ["porsche_tire_pressure_joined", "oem_metrics_union", "oem_metrics_standardised"]
    assert len(tables) == 11
    for name in tables:
        whole, again = uninterrupted.table(name), restarted.table(name)
        text = [F.to_json(c).alias(c) if t == "variant" else F.col(c) for c, t in whole.dtypes]
        assert rows(whole.select(text).toPandas()) == rows(again.select(text).toPandas()), name
    assert rows(restarted.table("oem_metrics_standardised").toPandas()) == built


def test_stateless_stream_equals_batch(spark):
    folder = data_dir(SF)
    feeds = [unjoined_metrics(q.silver(spark, folder, m), m) for m in DEFAULT_OEMS]
    expected = standardise_metrics(metrics_union(feeds, True), q.units(spark, folder))
    got = s.standardised_metrics_stream(spark, folder)
    assert rows(got.toPandas()) == rows(expected.toPandas())


def test_raw_and_lights_streams_equal_batch(spark):
    folder = data_dir(SF)
    raw = s.raw_stream_ingest(spark, folder)
    assert raw.count() == q.envelope_decode(spark, folder).count()
    lights = s.dashboard_lights_stream(spark, folder)
    expected = q.ford_dashboard_lights(spark, folder).unionByName(
        q.porsche_dashboard_lights(spark, folder))
    assert rows(lights.toPandas()) == rows(expected.toPandas())


def test_topic_stream_read_keeps_every_record(spark):
    folder = data_dir(SF)
    got = s.topic_stream_read(spark, folder, maxFilesPerTrigger="1")
    expected = q.messages(spark, folder, DEFAULT_OEMS[0]).unionByName(
        q.messages(spark, folder, DEFAULT_OEMS[1]))
    assert got.columns == ["key", "value", "topic", "partition", "offset", "timestamp",
                           "timestamptype"]
    assert rows(got.toPandas()) == rows(expected.toPandas())


def test_continuous_start_reaches_the_batch_result(spark, scratch):
    from fleetlens.sources.broker import messages_path, unit_factors_path
    from fleetlens.streaming.pipeline import TelemetryStream
    folder = data_dir(SF)
    job = TelemetryStream(spark, scratch,
                          sources={m.name: messages_path(folder, m.name) for m in DEFAULT_OEMS},
                          unit_factors=spark.read.parquet(unit_factors_path(folder)),
                          stages=("raw", "silver", "union", "standardised"))
    queries = job.start({"processingTime": "1 second"})
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    feeds = [unjoined_metrics(q.silver(spark, folder, m), m) for m in DEFAULT_OEMS]
    expected = standardise_metrics(metrics_union(feeds, True), q.units(spark, folder))
    assert rows(job.table("oem_metrics_standardised").toPandas()) == rows(expected.toPandas())


def test_late_tyre_rows_are_reported_wherever_they_come(spark, scratch):
    """Made-up messages every ten minutes; every third came to the broker 15 minutes late, after a newer one."""
    write_source(spark, scratch, [], [])
    start, rows_in = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), []
    for i in range(12):
        arrived = start + dt.timedelta(minutes=10 * i)
        sent = arrived - dt.timedelta(minutes=15 if i % 3 == 2 else 0)
        rows_in.append((None, envelope("porsche", f"V{i}", porsche_payload(), sent.isoformat()), "telemetry.porsche", 0, i, arrived, 0))
    spark.createDataFrame(rows_in, RECORD_SCHEMA).write.mode("append").parquet(f"{scratch}/porsche_messages.parquet")
    assert {r.vin for r in s.late_tire_row_drop(spark, scratch, span_seconds=60).collect()} == {"V2", "V5", "V8", "V11"}
