"""Ready-made streaming runs over a folder of archived broker records.

Each function takes ``(spark, source_dir)`` like the batch queries, replays
the archived topics through the streaming job under a fresh folder in the
session's shared storage, and returns the stored result as a batch
DataFrame.  Runs use the ``availableNow`` trigger: every query processes
what has arrived and stops, which is one incremental step of the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.decode import envelope, instant
from fleetlens.mappings import CORE_COLUMNS, DEFAULT_OEMS, PORSCHE, OemMapping
from fleetlens.operators.combine import union_by_name
from fleetlens.operators.extract import register_metric_views
from fleetlens.operators.ingest import raw_ingest, silver_sections
from fleetlens.plans import queries as batch
from fleetlens.session import new_run_folder
from fleetlens.sources.broker import messages_path, read_topic, read_topic_stream, subscribe, unit_factors_path
from fleetlens.sources.paths import set_times
from fleetlens.sources.tables import TableStore
from fleetlens.streaming.pipeline import STAGES, TelemetryStream


def _job(spark: SparkSession, source_dir: str, name: str, stages: tuple[str, ...],
         oems: tuple[OemMapping, ...] = DEFAULT_OEMS, sources: dict | None = None,
         root: str | None = None) -> TelemetryStream:
    sources = sources or {m.name: messages_path(source_dir, m.name) for m in oems}
    return TelemetryStream(spark, root or new_run_folder(spark, name), sources=sources,
                           unit_factors=spark.read.parquet(unit_factors_path(source_dir)),
                           oems=oems, stages=stages)


def topic_stream_read(spark: SparkSession, source_dir: str, **options: str) -> DataFrame:
    """Both topics read as streams with the declared record schema, stored as they arrive.

    The stores are checkpointed: a second run from the same checkpoints finds
    nothing new and must add no records.
    """
    store = TableStore(spark, new_run_folder(spark, "topic_stream_read"))
    names = [f"{m.name}_records" for m in DEFAULT_OEMS]

    def run() -> dict[str, int]:
        queries = [store.append_stream(read_topic_stream(spark, messages_path(source_dir, m.name),
                                                         **options), name)
                   for m, name in zip(DEFAULT_OEMS, names)]
        for q in queries:
            q.awaitTermination()
        return {name: store.read(name).count() for name in names}

    first, again = run(), run()
    if first != again:
        raise RuntimeError(f"a rerun with no new records changed row counts: {first} -> {again}")
    return union_by_name([store.read(name) for name in names])


def _run_twice(job: TelemetryStream, tables: list[str]) -> None:
    """Run every stage, then rerun from the checkpoints: the rerun must add nothing."""
    job.run()
    before = {t: job.table(t).count() for t in tables}
    job.run()
    after = {t: job.table(t).count() for t in tables}
    if after != before:
        raise RuntimeError(f"a rerun with no new input changed row counts: {before} -> {after}")


def raw_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land both topics into their raw tables as append streams; a rerun adds nothing."""
    job = _job(spark, source_dir, "raw_stream_ingest", ("raw",))
    tables = [f"{m.name}_raw" for m in DEFAULT_OEMS]
    _run_twice(job, tables)
    return union_by_name([job.table(t) for t in tables])


def dashboard_lights_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw, silver and light tables as chained streams; returns both light tables."""
    job = _job(spark, source_dir, "dashboard_lights_stream", ("raw", "silver", "lights"))
    tables = [f"{m.name}_dashboard_lights" for m in DEFAULT_OEMS]
    _run_twice(job, tables)
    return union_by_name([job.table(t) for t in tables])


def standardised_metrics_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stateless metric branch streamed through the unions to standard units."""
    job = _job(spark, source_dir, "standardised_metrics_stream",
               ("raw", "silver", "union", "standardised"))
    _run_twice(job, ["oem_metrics_standardised"])
    return job.table("oem_metrics_standardised")


def tire_join_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The porsche tyre join as a stateful stream; pending rows released at the end."""
    job = _job(spark, source_dir, "tire_join_stream", ("raw", "silver", "join"), oems=(PORSCHE,))
    job.finish()
    return job.table("porsche_tire_pressure_joined")


def telemetry_stream_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole job as streams, every stored table checkpointed; pending rows released."""
    job = _job(spark, source_dir, "telemetry_stream_build", STAGES)
    job.finish()
    return job.table("oem_metrics_standardised")


def land_records(records: DataFrame, folder: str) -> None:
    """Append broker records to a landing folder that a file-stream source watches."""
    records.write.mode("append").parquet(folder)


def replay_in_drops(spark: SparkSession, source_dir: str, root: str, time: Column, drops: int,
                    oems: tuple[OemMapping, ...] = DEFAULT_OEMS) -> TelemetryStream:
    """Land the archived records in ``drops`` parts by ``time`` (seconds), and run every stage after each.

    Every run is a new job object that restarts from the checkpoints, join state
    included.  Records without a time come last.  Returns the last job.
    """
    landing = {m.name: f"{root}/landing/{m.name}" for m in oems}
    parts = {}
    for m in oems:
        records = read_topic(spark, messages_path(source_dir, m.name))
        cuts = records.select(F.percentile_approx(time, [i / drops for i in range(1, drops)]).alias("t")).first()["t"] or []
        part = sum([F.coalesce(time > F.lit(cut), F.lit(True)).cast("int") for cut in cuts], F.lit(0))
        parts[m.name] = records, part
    for i in range(drops):
        for name, (records, part) in parts.items():
            land_records(records.where(part == i), landing[name])
        job = _job(spark, source_dir, "", STAGES, oems=oems, sources=landing, root=root)
        job.run()
    return job


def replay_with_restart(spark: SparkSession, source_dir: str, root: str,
                        oems: tuple[OemMapping, ...] = DEFAULT_OEMS) -> TelemetryStream:
    """Replay the archived topics in two drops, restarting the job in between.

    The drops split at the median ingestion time, so no record of the second
    is behind the tyre join's watermark.  Pending join rows are released, and a
    last run with nothing new must add no rows.  Returns the restarted job.
    """
    sent = instant(envelope(F.col("value"))[0]["ingestion_timestamp"]).cast("double")
    restarted = replay_in_drops(spark, source_dir, root, sent, 2, oems)
    restarted.release()
    before = restarted.table("oem_metrics_standardised").count()
    restarted.run()
    after = restarted.table("oem_metrics_standardised").count()
    if after != before:
        raise RuntimeError(f"a run with no new input added {after - before} rows")
    return restarted


def telemetry_stream_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The streaming job stopped after the first half of the records and restarted.

    See :func:`replay_with_restart`; returns the standardised metrics.
    """
    root = new_run_folder(spark, "telemetry_stream_restart")
    return replay_with_restart(spark, source_dir, root).table("oem_metrics_standardised")


def live_topic_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole streaming job on one subscription per manufacturer, as the session's settings say.

    With ``fleetlens.ingestion.namespace`` set, the records come from each
    mapping's live topic (see :func:`~fleetlens.sources.broker.subscribe`);
    otherwise from the archived topics in ``source_dir``.  The run takes what has
    arrived and ends; tyre rows still waiting for the watermark are released only
    for archived topics, as live ones go on.
    """
    live = spark.conf.get("fleetlens.ingestion.namespace", None) is not None
    job = _job(spark, source_dir, "live_topic_build", STAGES)
    job.source_frames = {m.name: subscribe(spark, m, messages_path(source_dir, m.name)) for m in job.oems}
    if live:
        job.run()
    else:
        job.finish()
    return job.table("oem_metrics_standardised")


def late_tire_row_drop(spark: SparkSession, source_dir: str, span_seconds: int = 86_400) -> DataFrame:
    """What the porsche tyre join's watermark costs when records arrive as the broker got them.

    One continuous run of the watermarked stream join takes the records in
    batches of ``span_seconds`` of broker time, by default daily ones.  Returns
    the joined rows that the complete data gives and the stream lacks: wheels
    that came too late themselves, or whose difference or target did.
    """
    job = _job(spark, source_dir, "late_tire_row_drop", ("join",), oems=(PORSCHE,))
    job.table_options = {"maxFilesPerTrigger": "1", "maxFileAge": "36500d"}
    sections = {PORSCHE.array(name).section for name in PORSCHE.tire_join.inputs}
    span = F.coalesce(F.floor(F.col("timestamp").cast("double") / span_seconds), F.lit(0)).alias("span")
    silver = silver_sections(raw_ingest(read_topic(spark, messages_path(source_dir, PORSCHE.name)), carry=("timestamp",)), PORSCHE,
                             carry=("timestamp",)).select(*CORE_COLUMNS, *sorted(sections), span)
    folder = job.store.path("porsche_silver")
    # A file for each batch, then one without readings: rows count as late from the second batch after a newer one,
    # and a job that is triggered all the time has run an empty batch before the next records arrive.
    pauses = silver.select("span").distinct().withColumn("pause", F.lit(1))
    files = silver.withColumn("pause", F.lit(0)).unionByName(pauses, allowMissingColumns=True)
    files.repartition("span", "pause").write.partitionBy("span", "pause").parquet(folder)

    def arrival(path: str) -> int:
        parts = dict(part.split("=") for part in path.split("/") if part.startswith(("span=", "pause=")))
        return 1000 * span_seconds * (1 + int(parts["span"])) + int(parts["pause"])

    set_times(spark, folder, arrival)
    job.run()
    job.release()
    complete = batch.porsche_tire_pressure_joined(spark, source_dir)
    return complete.exceptAll(job.table("porsche_tire_pressure_joined").select(complete.columns))


def streaming_metric_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-metric views over the streaming silver tables, read back through SQL.

    Raw and silver run as streams; every scalar metric is then registered as
    a view ``<oem>_<metric>`` over the silver stream, and the union of those
    views, read with ``spark.table``, is streamed into a table.
    """
    job = _job(spark, source_dir, "streaming_metric_view", ("raw", "silver"))
    job.run()
    frames = []
    for m in DEFAULT_OEMS:
        register_metric_views(job.table_stream(f"{m.name}_silver"), m)
        frames += [spark.table(f"{m.name}_{s.name}") for s in m.scalars]
    views = union_by_name(frames)
    job.prepare("scalar_views")
    query = job.store.append_stream(views, "scalar_views")
    query.awaitTermination()
    return job.table("scalar_views")
