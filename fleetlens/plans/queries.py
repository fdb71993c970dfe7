"""Ready-made queries over a folder of archived broker records.

Every function takes ``(spark, source_dir)``, where ``source_dir`` holds one
Parquet table of broker records per OEM topic (``<oem>_messages.parquet``)
and the ``unit_factors.parquet`` table.  Queries that define a stored table
write it under the session's shared storage folder (see
:func:`fleetlens.session.storage_root`) and return the stored rows; the
others return a lazy DataFrame.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.units import UnitCatalog
from fleetlens.mappings import CORE_COLUMNS, DEFAULT_OEMS, FORD, PORSCHE, OemMapping, mapping_from_json
from fleetlens.operators import ingest
from fleetlens.operators.combine import (metrics_union, tire_difference_join as _diff_join,
                                         union_by_name)
from fleetlens.operators.extract import array_metric_view, scalar_metric_view
from fleetlens.operators.extract import array_metrics as _array_rows
from fleetlens.operators.extract import dashboard_lights as _light_rows
from fleetlens.operators.extract import scalar_metrics as _scalar_metrics
from fleetlens.operators.standardise import standard_unit_assignment as _assign_units
from fleetlens.operators.standardise import standardise_metrics
from fleetlens.operators.standardise import unit_conversion as _convert
from fleetlens.plans.batch import TelemetryJob, tire_join_of
from fleetlens.plans.batch import oem_metric_feed as _feed
from fleetlens.session import new_run_folder
from fleetlens.sources.broker import messages_path, read_topic, unit_factors_path
from fleetlens.sources.tables import TableStore


# -- inputs -------------------------------------------------------------------
def messages(spark: SparkSession, source_dir: str, mapping: OemMapping) -> DataFrame:
    return read_topic(spark, messages_path(source_dir, mapping.name))


def units(spark: SparkSession, source_dir: str) -> UnitCatalog:
    return UnitCatalog(spark.read.parquet(unit_factors_path(source_dir)))


def silver(spark: SparkSession, source_dir: str, mapping: OemMapping) -> DataFrame:
    """A mapping's silver rows computed straight from its broker records."""
    raw = ingest.raw_ingest(messages(spark, source_dir, mapping))
    return ingest.silver_sections(raw, mapping)


def shared_silver(spark: SparkSession, source_dir: str, mapping: OemMapping,
                  store: TableStore, metrics: tuple[str, ...] | None = None) -> DataFrame:
    """Silver rows that several branches read: stored once when the OEM has a tyre join.

    The tyre join reads three sections besides the metric rows; storing the
    silver table first means the payload JSON is parsed once instead of once
    per branch.  Only the sections that ``metrics`` (default: all) come from
    are stored.
    """
    rows = silver(spark, source_dir, mapping)
    if mapping.tire_join is None:
        return rows
    wanted = {m.section for m in (*mapping.scalars, *mapping.arrays) if metrics is None or m.name in metrics}
    return store.write(rows.select(*CORE_COLUMNS, *[s.column for s in mapping.sections if s.column in wanted]),
                       f"{mapping.name}_silver")


def _both(spark, source_dir, per_oem) -> DataFrame:
    return union_by_name([per_oem(messages(spark, source_dir, m)) for m in DEFAULT_OEMS])


def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, new_run_folder(spark, job))


# -- decoding -----------------------------------------------------------------
def envelope_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record of both topics with its envelope fields decoded."""
    return _both(spark, source_dir, ingest.envelope_decode)


def payload_to_variant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record of both topics with its payload parsed leniently."""
    return _both(spark, source_dir, ingest.payload_to_variant)


def _raw(mapping: OemMapping):
    def query(spark: SparkSession, source_dir: str) -> DataFrame:
        store = _store(spark, f"{mapping.name}_raw")
        return store.write(ingest.raw_ingest(messages(spark, source_dir, mapping)),
                           f"{mapping.name}_raw")
    query.__doc__ = f"Store and return the raw table of {mapping.name}."
    return query


def _silver(mapping: OemMapping):
    def query(spark: SparkSession, source_dir: str) -> DataFrame:
        store = _store(spark, f"{mapping.name}_silver")
        raw = store.write(ingest.raw_ingest(messages(spark, source_dir, mapping)),
                          f"{mapping.name}_raw")
        return store.write(ingest.silver_sections(raw, mapping), f"{mapping.name}_silver")
    query.__doc__ = f"Store the raw and silver tables of {mapping.name}; return silver."
    return query


ford_raw, porsche_raw = _raw(FORD), _raw(PORSCHE)
ford_silver, porsche_silver = _silver(FORD), _silver(PORSCHE)


def bad_record_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the records strict decoding rejects, with the reason."""
    rejected = _both(spark, source_dir, ingest.quarantine)
    return _store(spark, "quarantine").write(rejected, "quarantine")


def oem_topic_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records whose envelope names another manufacturer than their topic's."""
    return union_by_name([ingest.oem_topic_mismatch(messages(spark, source_dir, m), m.name)
                          for m in DEFAULT_OEMS])


def strict_payload_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ingest for a strict job: every record stored, those it can't take with the reason.

    One parse sorts the records.  The stored table is split by ``accepted``, so
    a strict job reads only what it can type and the rest waits beside it.
    """
    found = union_by_name([ingest.sorted_records(messages(spark, source_dir, m), m) for m in DEFAULT_OEMS])
    store = _store(spark, "strict_raw")
    found.withColumn("accepted", F.col("reason").isNull()).write.partitionBy("accepted").parquet(store.path("raw"))
    return store.read("raw")


# -- per-metric views ---------------------------------------------------------
def _scalar_view(mapping: OemMapping, name: str):
    def query(spark: SparkSession, source_dir: str) -> DataFrame:
        return scalar_metric_view(silver(spark, source_dir, mapping), mapping, name)
    query.__doc__ = f"One typed {name} reading per {mapping.name} record."
    return query


def _array_view(mapping: OemMapping, name: str):
    def query(spark: SparkSession, source_dir: str) -> DataFrame:
        return array_metric_view(silver(spark, source_dir, mapping), mapping, name)
    query.__doc__ = f"One typed row per element of {mapping.name} {name}."
    return query


ford_fuel_level = _scalar_view(FORD, "fuel_level")
ford_odometer = _scalar_view(FORD, "odometer")
ford_altitude = _scalar_view(FORD, "altitude")
ford_longitude = _scalar_view(FORD, "longitude")
ford_latitude = _scalar_view(FORD, "latitude")
ford_battery_voltage = _scalar_view(FORD, "battery_voltage")
porsche_fuel_level = _scalar_view(PORSCHE, "fuel_level")
porsche_odometer = _scalar_view(PORSCHE, "odometer")
porsche_altitude = _scalar_view(PORSCHE, "altitude")
porsche_longitude = _scalar_view(PORSCHE, "longitude")
porsche_latitude = _scalar_view(PORSCHE, "latitude")
ford_tire_pressures = _array_view(FORD, "tire_pressures")
ford_trouble_codes = _array_view(FORD, "trouble_codes")
porsche_tire_pressures = _array_view(PORSCHE, "tire_pressures")
porsche_tire_pressures_differences = _array_view(PORSCHE, "tire_pressures_differences")
porsche_tire_pressure_targets = _array_view(PORSCHE, "tire_pressure_targets")


def _lights(mapping: OemMapping):
    def query(spark: SparkSession, source_dir: str) -> DataFrame:
        lights = _light_rows(silver(spark, source_dir, mapping), mapping)
        name = f"{mapping.name}_dashboard_lights"
        return _store(spark, name).write(lights, name)
    query.__doc__ = f"Store and return the dashboard-light table of {mapping.name}."
    return query


ford_dashboard_lights, porsche_dashboard_lights = _lights(FORD), _lights(PORSCHE)


def scalar_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every scalar reading of both OEMs, one scan of each topic."""
    return union_by_name([_scalar_metrics(silver(spark, source_dir, m), m) for m in DEFAULT_OEMS])


def array_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every array reading of both OEMs, unjoined, with values as doubles."""
    out = union_by_name([_array_rows(silver(spark, source_dir, m), m) for m in DEFAULT_OEMS])
    return out.select(*CORE_COLUMNS, "metric_name", "metric_value", "metric_value_detail",
                      "metric_unit", "metric_timestamp")


# -- joins and unions ---------------------------------------------------------
def tire_difference_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Porsche wheel pressures with their reported differences."""
    s = shared_silver(spark, source_dir, PORSCHE, _store(spark, "tire_difference_join"), PORSCHE.tire_join.inputs[:2])
    return _diff_join(array_metric_view(s, PORSCHE, "tire_pressures"),
                      array_metric_view(s, PORSCHE, "tire_pressures_differences"))


def porsche_tire_pressure_joined(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the joined porsche tyre table."""
    store = _store(spark, "porsche_tire_pressure_joined")
    joined = tire_join_of(shared_silver(spark, source_dir, PORSCHE, store, PORSCHE.tire_join.inputs), PORSCHE)
    return store.write(joined, "porsche_tire_pressure_joined")


def _oem_union(mapping: OemMapping):
    def query(spark: SparkSession, source_dir: str) -> DataFrame:
        store = _store(spark, f"{mapping.name}_metrics_union")
        s = shared_silver(spark, source_dir, mapping, store)
        joined = None
        if mapping.tire_join is not None:
            joined = store.write(tire_join_of(s, mapping), f"{mapping.name}_tire_pressure_joined")
        return store.write(_feed(s, mapping, joined), f"{mapping.name}_metrics_union")
    query.__doc__ = f"Store and return every metric row of {mapping.name}."
    return query


ford_metrics_union, porsche_metrics_union = _oem_union(FORD), _oem_union(PORSCHE)


def _union_lazy(spark: SparkSession, source_dir: str,
                oems: tuple[OemMapping, ...] = DEFAULT_OEMS,
                store: TableStore | None = None) -> DataFrame:
    store = store or _store(spark, "metrics")
    feeds = []
    for m in oems:
        s = shared_silver(spark, source_dir, m, store)
        joined = tire_join_of(s, m) if m.tire_join is not None else None
        feeds.append(_feed(s, m, joined))
    return metrics_union(feeds)


def oem_metrics_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the cross-manufacturer metric table."""
    return _store(spark, "oem_metrics_union").write(_union_lazy(spark, source_dir),
                                                    "oem_metrics_union")


# -- standardisation ----------------------------------------------------------
def standard_unit_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every union row with its standard unit, chosen by metric name."""
    return _assign_units(_union_lazy(spark, source_dir)).select(
        *CORE_COLUMNS, "metric_name", "metric_value_detail", "metric_unit", "standard_metric_units")


def unit_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every union row with value, difference and target converted."""
    out = _convert(_union_lazy(spark, source_dir), units(spark, source_dir))
    return out.select(*CORE_COLUMNS, "metric_name", "metric_value_detail", "metric_value",
                      "metric_unit", "standard_metric_units", "standard_metric_value",
                      "standard_metric_value_diff", "standard_metric_value_target")


def _batch_job(spark: SparkSession, source_dir: str, job: str, **options) -> DataFrame:
    oems = options.pop("oems", DEFAULT_OEMS)
    run = TelemetryJob(spark, new_run_folder(spark, job), oems=oems, **options)
    return run.run({m.name: messages(spark, source_dir, m) for m in oems},
                   spark.read.parquet(unit_factors_path(source_dir)))


def telemetry_batch_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole batch job: store every table, return the standardised metrics."""
    return _batch_job(spark, source_dir, "telemetry_batch_build")


def telemetry_without_resends(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole batch job with every message counted once, however often it was sent or landed."""
    return _batch_job(spark, source_dir, "telemetry_without_resends", once=True)


#: The mapping files that come with the package.
MAKERS = Path(__file__).parent.parent / "makers"


def mapping_file_build(spark: SparkSession, source_dir: str, *mapping_files: str) -> DataFrame:
    """The whole batch job for ford, porsche and each maker that only a mapping file describes (by default quendra).

    Mapped paths that no payload has are logged and stored as ``unmatched_paths``.
    """
    files = mapping_files or (str(MAKERS / "quendra.json"),)
    oems = (*DEFAULT_OEMS, *[mapping_from_json(Path(f).read_text(encoding="utf-8")) for f in files])
    job = TelemetryJob(spark, new_run_folder(spark, "mapping_file_build"), oems=oems)
    rows = job.run({m.name: messages(spark, source_dir, m) for m in oems}, spark.read.parquet(unit_factors_path(source_dir)))
    job.report_unmatched_paths()
    return rows


def oem_metrics_standardised(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every metric reading of both OEMs in standard units, stored.

    Only the final table is kept: each topic is parsed once (an OEM with a
    tyre join stores its silver table for the four branches that read it)
    and the unions and conversion run in the same job as the final write.
    :func:`telemetry_batch_build` stores every intermediate table instead.
    """
    store = _store(spark, "oem_metrics_standardised")
    union = _union_lazy(spark, source_dir, store=store)
    return store.write(standardise_metrics(union, units(spark, source_dir)),
                       "oem_metrics_standardised")


def ford_only_standardised(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole job for ford alone, where no OEM has a tyre join."""
    return _batch_job(spark, source_dir, "ford_only", oems=(FORD,))


def standardised_custom_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardised metrics in kilometers and psi instead of meters and bars."""
    return standardise_metrics(_union_lazy(spark, source_dir), units(spark, source_dir),
                               length_unit="kilometers", pressure_unit="psi")


def standardised_with_difference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardised metrics plus the converted wheel pressure difference."""
    return standardise_metrics(_union_lazy(spark, source_dir), units(spark, source_dir),
                               keep_difference=True)


def odometer_in_meters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every odometer reading of both OEMs, in meters."""
    views = [scalar_metric_view(silver(spark, source_dir, m), m, "odometer") for m in DEFAULT_OEMS]
    out = standardise_metrics(metrics_union(views), units(spark, source_dir))
    return out.select(*CORE_COLUMNS, "metric_timestamp", "standard_metric_value",
                      "standard_metric_units")


def tire_pressure_standardised(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every wheel pressure in bars, with its target in bars."""
    store = _store(spark, "tire_pressure_standardised")
    frames = []
    for m in DEFAULT_OEMS:
        s = shared_silver(spark, source_dir, m, store, m.tire_join.inputs if m.tire_join else None)
        frames.append(tire_join_of(s, m) if m.tire_join is not None
                      else array_metric_view(s, m, "tire_pressures"))
    out = standardise_metrics(metrics_union(frames), units(spark, source_dir))
    return out.select(*CORE_COLUMNS, "metric_value_detail", "metric_timestamp",
                      "standard_metric_value", "standard_metric_value_target")


# -- every OEM at once --------------------------------------------------------
def raw_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the raw table of every OEM; return their rows together."""
    store = _store(spark, "raw_ingest")
    return union_by_name([store.write(ingest.raw_ingest(messages(spark, source_dir, m)),
                                      f"{m.name}_raw") for m in DEFAULT_OEMS])


def silver_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store raw and silver tables of every OEM; return the silver rows by column name."""
    store = _store(spark, "silver_sections")
    frames = []
    for m in DEFAULT_OEMS:
        raw = store.write(ingest.raw_ingest(messages(spark, source_dir, m)), f"{m.name}_raw")
        frames.append(store.write(ingest.silver_sections(raw, m), f"{m.name}_silver"))
    return union_by_name(frames)


def dashboard_lights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the dashboard-light table of every OEM; return their rows together."""
    store = _store(spark, "dashboard_lights")
    return union_by_name([store.write(_light_rows(silver(spark, source_dir, m), m),
                                      f"{m.name}_dashboard_lights") for m in DEFAULT_OEMS])


def tire_pressures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measured wheel pressures of every OEM, one row per wheel entry."""
    return union_by_name([array_metric_view(silver(spark, source_dir, m), m, "tire_pressures")
                          for m in DEFAULT_OEMS if any(a.name == "tire_pressures" for a in m.arrays)])


def oem_metric_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every OEM's metric feed (scalars, unjoined arrays, joined tyres), unstored."""
    return _union_lazy(spark, source_dir)
