"""The telemetry job as chained append-only streams.

Each stored table is written by its own streaming query with its own
checkpoint; the next stage reads that table as a stream, so it sees each new
row exactly once and a restart resumes where every stage stopped.  The only
stateful stage is the tyre join: two chained stream-stream left joins with a
watermark on each input.

Unmatched wheels wait in join state until the watermark passes them.  At the
end of a finite replay :meth:`TelemetryStream.release` appends an end marker
to the join's control input, which moves all three watermarks past every
pending row; marker rows are removed before the join's output is written.
:meth:`TelemetryStream.finish` does so along with the last run.
After a release the join treats any further data as late, so release only
finished replays, never a live checkpoint.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.units import UnitCatalog
from fleetlens.mappings import (DEFAULT_LENGTH_UNIT, DEFAULT_OEMS, DEFAULT_PRESSURE_UNIT,
                                OemMapping)
from fleetlens.operators.combine import metrics_union, tire_pressure_joined
from fleetlens.operators.extract import (array_metric_view, dashboard_lights,
                                         unjoined_metrics)
from fleetlens.operators.ingest import raw_ingest, silver_sections
from fleetlens.operators.standardise import standardise_metrics
from fleetlens.session import JOIN_STATE, STATE_PROVIDER
from fleetlens.sources.broker import read_topic_stream
from fleetlens.sources.paths import exists, make_dirs
from fleetlens.sources.tables import TableStore

#: Every stage, in the order a run starts them.
STAGES = ("raw", "silver", "lights", "join", "union", "standardised")

#: Marker that releases pending join rows; never a real OEM name.
END_MARKER = "\u0000end-of-replay"
_END_TIME = dt.datetime(9000, 1, 1, tzinfo=dt.timezone.utc)

_TYRE_VIEW = T.StructType([
    T.StructField("oem", T.StringType()), T.StructField("vin", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("metric_name", T.StringType()), T.StructField("metric_value", T.DoubleType()),
    T.StructField("metric_value_detail", T.StringType()),
    T.StructField("metric_unit", T.StringType()),
    T.StructField("metric_timestamp", T.TimestampType()),
])


#: Session setting: how many partitions a new checkpoint's join state gets.
STATE_SETTING = "fleetlens.state.partitions"
_SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
_starting = Lock()


@contextmanager
def state_partitions(spark: SparkSession):
    """Queries started within get one state partition per core, or as many as :data:`STATE_SETTING` says.

    Every batch opens and commits the state stores of all partitions, with or without
    rows, so more partitions than cores only add to a batch's time.  The state is kept
    as :data:`~fleetlens.session.JOIN_STATE` says, unless the session names another
    kind of store.  A query keeps what its checkpoint began with.
    """
    with _starting:
        usual = spark.conf.get(_SHUFFLE_SETTING)
        own = spark.conf.get(STATE_PROVIDER, None) not in (None, JOIN_STATE[STATE_PROVIDER])
        added = {} if own else {k: v for k, v in JOIN_STATE.items() if spark.conf.get(k, None) is None}
        for key, value in added.items():
            spark.conf.set(key, value)
        cores = max(8, spark.sparkContext.defaultParallelism)
        spark.conf.set(_SHUFFLE_SETTING, spark.conf.get(STATE_SETTING, None) or str(min(int(usual), cores)))
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_SETTING, usual)
            for key in added:
                spark.conf.unset(key)


def keep_running(queries: list) -> None:
    """Wait until any stage ends, then stop the others and raise what ended it.

    A job with a dead stage would otherwise look alive while its tables stop growing.
    """
    try:
        while all(q.isActive for q in queries):
            queries[0].awaitTermination(5)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    failed = next((q for q in queries if q.exception() is not None), None)
    if failed is not None:
        raise failed.exception()


@dataclass
class TelemetryStream:
    """Streaming queries for the stored tables of the telemetry job.

    ``sources`` maps each OEM name to the folder its broker records arrive
    in (or pass ``source_frames`` with ready streaming DataFrames, such as a
    Kafka subscription).  ``stages`` limits which tables are maintained.
    ``source_options`` go to the reader of the topics' files, ``table_options``
    to that of the stored tables, such as ``maxFilesPerTrigger``.
    """

    spark: SparkSession
    root: str
    sources: dict[str, str] = field(default_factory=dict)
    unit_factors: DataFrame | None = None
    oems: tuple[OemMapping, ...] = DEFAULT_OEMS
    length_unit: str = DEFAULT_LENGTH_UNIT
    pressure_unit: str = DEFAULT_PRESSURE_UNIT
    stages: tuple[str, ...] = STAGES
    source_options: dict = field(default_factory=dict)
    source_frames: dict[str, DataFrame] = field(default_factory=dict)
    strict: bool = False
    table_options: dict = field(default_factory=dict)

    def __post_init__(self):
        unknown = set(self.stages) - set(STAGES)
        if unknown:
            raise ValueError(f"unknown stages {sorted(unknown)}")
        self.store = TableStore(self.spark, self.root)
        self._schemas: dict[str, T.StructType] = {}
        self._units = None
        self.trigger = {"availableNow": True}
        self.last_progress: dict[str, list] = {}

    # -- plumbing ---------------------------------------------------------
    def _control_path(self, mapping: OemMapping) -> str:
        return f"{self.root}/control/{mapping.name}_tyre_join"

    def _start(self, df: DataFrame, name: str):
        self._schemas[name] = df.schema
        with state_partitions(self.spark):
            return self.store.append_stream(df, name, self.trigger)

    def table_stream(self, name: str) -> DataFrame:
        """A stored table as a stream of its appended rows."""
        schema = self._schemas.get(name) or self.store.read(name).schema
        return self.store.read_stream(name, schema, **self.table_options)

    def _source(self, mapping: OemMapping) -> DataFrame:
        if mapping.name in self.source_frames:
            return self.source_frames[mapping.name]
        return read_topic_stream(self.spark, self.sources[mapping.name], **self.source_options)

    def _ensure_control(self, mapping: OemMapping) -> None:
        path = self._control_path(mapping)
        if not exists(self.spark, path):
            self.spark.createDataFrame([], _TYRE_VIEW).write.parquet(path)

    def units_catalog(self) -> UnitCatalog:
        if self._units is None:
            if self.unit_factors is None:
                raise ValueError("the standardised stage needs unit_factors")
            self._units = UnitCatalog(self.unit_factors)
        return self._units

    # -- stages -------------------------------------------------------------
    def _tyre_join(self, mapping: OemMapping) -> DataFrame:
        silver = self.table_stream(f"{mapping.name}_silver")
        control = self.spark.readStream.schema(_TYRE_VIEW).parquet(self._control_path(mapping))
        views = [array_metric_view(silver, mapping, n)
                 .select(*_TYRE_VIEW.names)
                 .unionByName(control.where(F.col("metric_name") == n))
                 for n in mapping.tire_join.inputs]
        joined = tire_pressure_joined(*views, watermark=mapping.tire_join.watermark)
        # The marker is recognised by the target's unit: a filter on the right
        # side of a left join stays above the join, whereas one on a join key
        # would be pushed into the inputs and hide the marker from the watermark.
        return joined.where(~F.col("metric_unit_target").eqNullSafe(F.lit(END_MARKER)))

    def _waves(self):
        """Stored tables in dependency order, as waves of independent tables.

        Each wave is a list of ``(stage, table, build)``; the tables of one
        wave only read tables of earlier waves, so their queries run together.
        """
        stages, oems = set(self.stages), self.oems
        self._schemas.update({f"{m.name}_raw": self._raw_schema() for m in oems})
        self._schemas.update({f"{m.name}_silver": self._silver_schema(m) for m in oems})
        joined = {m.name for m in oems if m.tire_join is not None and "join" in stages}
        for m in oems:
            if m.name in joined:
                self._ensure_control(m)

        def raw(m):
            return lambda: raw_ingest(self._source(m), self.strict)

        def silver(m):
            return lambda: silver_sections(self.table_stream(f"{m.name}_raw"), m)

        def lights(m):
            return lambda: dashboard_lights(self.table_stream(f"{m.name}_silver"), m)

        def join(m):
            return lambda: self._tyre_join(m)

        def feed(m):
            return lambda: self._oem_feed(m, m.name in joined)

        waves = [
            [("raw", f"{m.name}_raw", raw(m)) for m in oems],
            [("silver", f"{m.name}_silver", silver(m)) for m in oems],
            [("lights", f"{m.name}_dashboard_lights", lights(m)) for m in oems]
            + [("join", f"{m.name}_tire_pressure_joined", join(m)) for m in oems
               if m.name in joined]
            + [("union", f"{m.name}_metrics_union", feed(m)) for m in oems
               if m.name not in joined],
            [("union", f"{m.name}_metrics_union", feed(m)) for m in oems if m.name in joined],
            [("union", "oem_metrics_union", lambda: metrics_union(
                [self.table_stream(f"{m.name}_metrics_union") for m in oems]))],
            [("standardised", "oem_metrics_standardised", lambda: standardise_metrics(
                self.table_stream("oem_metrics_union"), self.units_catalog(),
                self.length_unit, self.pressure_unit))],
        ]
        for wave in waves:
            wanted = [w for w in wave if w[0] in stages]
            if wanted:
                yield wanted

    def prepare(self, name: str) -> None:
        """Create a table's sink log folder before anything reads the table.

        A file source decides at start whether a folder is a sink's output
        (read through its commit log, so only committed files are seen) or a
        plain folder; an empty log makes that decision right before the first
        commit.
        """
        make_dirs(self.spark, f"{self.store.path(name)}/_spark_metadata")

    def run(self, trigger: dict | None = None, from_stage: str = STAGES[0]) -> None:
        """Process what has arrived in every stage, stage by stage.

        With the default ``availableNow`` trigger each query stops once it has
        caught up, so a run is one incremental step of the whole job.
        ``from_stage`` skips the stages before it (they have nothing new).
        A trigger that never ends belongs to :meth:`start`: here the stages
        after the first would wait for it for good.
        """
        if trigger and not {"availableNow", "once"} & set(trigger):
            raise ValueError("run() needs a trigger that ends; use start() to keep the queries running")
        self.trigger = trigger or {"availableNow": True}
        first = STAGES.index(from_stage)
        for wave in self._waves():
            queries = []
            for stage, name, build in wave:
                if STAGES.index(stage) < first:
                    continue
                self.prepare(name)
                queries.append(self._start(build(), name))
            for q in queries:
                q.awaitTermination()
                if q.exception() is not None:
                    raise q.exception()
            self.last_progress.update({q.name: q.recentProgress for q in queries})

    def start(self, trigger: dict | None = None) -> list:
        """Start every stage's query with a continuing trigger and return them.

        All stages run at once; each reads its upstream table through that
        table's commit log.  Stop them with ``StreamingQuery.stop``, or wait
        with :func:`keep_running`.
        """
        self.trigger = trigger or {"processingTime": "1 minute"}
        queries = []
        for wave in self._waves():
            for _, name, build in wave:
                self.prepare(name)
                queries.append(self._start(build(), name))
        return queries

    def _oem_feed(self, mapping: OemMapping, with_join: bool) -> DataFrame:
        silver = self.table_stream(f"{mapping.name}_silver")
        frames = [unjoined_metrics(silver, mapping, self.strict)]
        if mapping.tire_join is not None and with_join:
            frames.append(self.table_stream(f"{mapping.name}_tire_pressure_joined"))
        return metrics_union(frames, with_tyre_join_columns=mapping.tire_join is not None)

    def _raw_schema(self) -> T.StructType:
        return T.StructType([
            T.StructField("oem", T.StringType()), T.StructField("vin", T.StringType()),
            T.StructField("ingestion_timestamp", T.TimestampType()),
            T.StructField("record_variant", T.VariantType())])

    def _silver_schema(self, mapping: OemMapping) -> T.StructType:
        return T.StructType(self._raw_schema().fields[:3]
                            + [T.StructField(s.column, T.VariantType()) for s in mapping.sections])

    def _mark_end(self) -> None:
        """Append one matched end marker per join input to each join's control input."""
        rows = [(END_MARKER, END_MARKER, _END_TIME, name, None, END_MARKER, END_MARKER, None)
                for m in self.oems if m.tire_join is not None for name in m.tire_join.inputs]
        for m in self.oems:
            if m.tire_join is None:
                continue
            self._ensure_control(m)
            marks = [r for r in rows if r[3] in m.tire_join.inputs]
            self.spark.createDataFrame(marks, _TYRE_VIEW).write.mode("append").parquet(
                self._control_path(m))

    def release(self) -> None:
        """Emit every tyre-join row still waiting for the watermark.

        Appends the end markers, then reruns the join and the stages after it.
        Only for finished replays.
        """
        self._mark_end()
        self.run(from_stage="join")

    def finish(self) -> None:
        """Process what has arrived as the last of a finite replay; no tyre-join row is left waiting.

        Gives the tables that :meth:`run` and then :meth:`release` give, but the end
        markers reach the join in one batch with the last rows, so its state isn't
        loaded again and the stages after it run once.
        """
        if self.table_options:
            # Read in several batches, the rows after the first would come behind the markers and be late.
            self.run()
            self.release()
        else:
            self._mark_end()
            self.run()

    def table(self, name: str) -> DataFrame:
        """A stored table as a batch DataFrame (only committed rows); without any yet, an empty one."""
        return self.store.read(name, self._schemas.get(name))
