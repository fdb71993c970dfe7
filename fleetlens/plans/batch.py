"""The batch telemetry job: broker records to standardised metrics.

For every OEM the job stores ``<oem>_raw``, ``<oem>_silver``,
``<oem>_dashboard_lights``, the joined tyre table when the mapping declares a
tyre join, and ``<oem>_metrics_union``; then ``oem_metrics_union`` and
``oem_metrics_standardised`` across OEMs.  Each stage reads the stored table
of the stage before, so lineage is cut at every table and a lost executor
only repeats the current stage.  The payload JSON is parsed once, into the
raw table; later stages read VARIANT sections column by column.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.units import UnitCatalog
from fleetlens.mappings import (DEFAULT_LENGTH_UNIT, DEFAULT_OEMS, DEFAULT_PRESSURE_UNIT,
                                OemMapping)
from fleetlens.operators.combine import metrics_union, tire_pressure_joined, union_by_name
from fleetlens.operators.extract import array_metric_view, dashboard_lights, unjoined_metrics
from fleetlens.operators.ingest import messages_once, raw_ingest, silver_sections, unmatched_paths
from fleetlens.operators.standardise import standardise_metrics
from fleetlens.sources.tables import TableStore


log = logging.getLogger(__name__)


def tire_join_of(silver: DataFrame, mapping: OemMapping) -> DataFrame:
    """The mapping's tyre join over one silver table (batch or stream)."""
    tj = mapping.tire_join
    measured, difference, target = (array_metric_view(silver, mapping, n) for n in tj.inputs)
    return tire_pressure_joined(measured, difference, target,
                                watermark=tj.watermark if silver.isStreaming else None)


def oem_metric_feed(silver: DataFrame, mapping: OemMapping,
                    joined: DataFrame | None = None, strict: bool = False) -> DataFrame:
    """One OEM's metric rows: scalars and unjoined arrays, plus joined tyre rows.

    ``joined`` is the stored tyre table when the mapping has a tyre join.
    """
    frames = [unjoined_metrics(silver, mapping, strict)]
    if mapping.tire_join is not None:
        if joined is None:
            raise ValueError(f"{mapping.name} declares a tyre join; pass its joined rows")
        frames.append(joined)
    return metrics_union(frames, with_tyre_join_columns=mapping.tire_join is not None)


@dataclass
class TelemetryJob:
    """Run every stage for a list of OEMs and store the tables under ``root``.

    With ``once``, a message counts once however often it was sent or landed;
    otherwise every record counts.
    """

    spark: SparkSession
    root: str
    oems: tuple[OemMapping, ...] = DEFAULT_OEMS
    length_unit: str = DEFAULT_LENGTH_UNIT
    pressure_unit: str = DEFAULT_PRESSURE_UNIT
    strict: bool = False
    keep_difference: bool = False
    once: bool = False
    store: TableStore = field(init=False)

    def __post_init__(self):
        if not self.oems:
            raise ValueError("no OEMs to process")
        self.store = TableStore(self.spark, self.root)

    @property
    def tables(self) -> list[str]:
        """The names of all tables that :meth:`run` stores."""
        kinds = ("raw", "silver", "dashboard_lights", "tire_pressure_joined", "metrics_union")
        own = [f"{m.name}_{kind}" for m in self.oems for kind in kinds if m.tire_join is not None or kind != "tire_pressure_joined"]
        return [*own, "oem_metrics_union", "oem_metrics_standardised"]

    def ingest(self, mapping: OemMapping, messages: DataFrame) -> DataFrame:
        """Store ``<oem>_raw`` and ``<oem>_silver``; return the stored silver table."""
        self.store.write(raw_ingest(messages_once(messages) if self.once else messages, self.strict), f"{mapping.name}_raw")
        raw = self.store.read(f"{mapping.name}_raw")
        return self.store.write(silver_sections(raw, mapping), f"{mapping.name}_silver")

    def report_unmatched_paths(self) -> DataFrame:
        """Store and return the mapped paths that no stored payload has; each one is also logged."""
        found = union_by_name([unmatched_paths(self.store.read(f"{m.name}_raw"), m) for m in self.oems])
        stored = self.store.write(found.coalesce(1), "unmatched_paths")
        for row in stored.collect():  # at most the mapped sections
            log.warning("%s: no payload has %s, mapped as %s", row.oem, row.path, row.section)
        return stored

    def _metrics(self, mapping: OemMapping, silver: DataFrame) -> DataFrame:
        joined = None
        if mapping.tire_join is not None:
            joined = self.store.write(tire_join_of(silver, mapping),
                                      f"{mapping.name}_tire_pressure_joined")
        feed = oem_metric_feed(silver, mapping, joined, self.strict)
        return self.store.write(feed, f"{mapping.name}_metrics_union")

    def oem_tables(self, mapping: OemMapping, silver: DataFrame) -> DataFrame:
        """Store the lights, tyre and metric-union tables of one OEM.

        The lights table and the tyre/union chain only share the stored silver
        table, so they run as concurrent Spark jobs.
        """
        with ThreadPoolExecutor(max_workers=2) as pool:
            lights = pool.submit(self.store.write, dashboard_lights(silver, mapping),
                                 f"{mapping.name}_dashboard_lights")
            union = pool.submit(self._metrics, mapping, silver)
            lights.result()
            return union.result()

    def _oem(self, mapping: OemMapping, messages: DataFrame) -> DataFrame:
        return self.oem_tables(mapping, self.ingest(mapping, messages))

    def run(self, messages: dict[str, DataFrame], unit_factors: DataFrame) -> DataFrame:
        """Store every table and return the stored ``oem_metrics_standardised``.

        Each OEM's chain of tables is independent of the others', so the
        chains are submitted as concurrent Spark jobs and share the cluster.
        """
        with ThreadPoolExecutor(max_workers=len(self.oems)) as pool:
            futures = [pool.submit(self._oem, m, messages[m.name]) for m in self.oems]
            unions = [f.result() for f in futures]
        union = self.store.write(metrics_union(unions), "oem_metrics_union")
        standardised = standardise_metrics(union, UnitCatalog(unit_factors), self.length_unit,
                                           self.pressure_unit, self.keep_difference)
        return self.store.write(standardised, "oem_metrics_standardised")
