"""A new manufacturer needs only a mapping: the job runs unchanged on three topics."""

import copy

from pyspark.sql import functions as F

from fleetlens.mappings import FORD, PORSCHE, ArrayMetric, OemMapping, ScalarMetric, Section
from fleetlens.mappings import PRESSURE
from fleetlens.plans.batch import TelemetryJob
from messages import envelope, ford_payload, porsche_payload, records, write_source

# A made-up maker whose payload keeps readings under "status" and reports
# the odometer without a unit.
THIRD = OemMapping(
    name="acme",
    topic="telemetry.acme",
    sections=(Section("dashboard_lights", "$.dashboard_lights.dashboard_lights"),
              Section("odometer", "$.status.odometer"),
              Section("tire_pressures", "$.status.tire_pressures")),
    scalars=(ScalarMetric("odometer", "odometer", value="$.data.value",
                          timestamp="$.timestamp"),),
    arrays=(ArrayMetric("tire_pressures", "tire_pressures", PRESSURE),),
)


def _third_payload():
    p = copy.deepcopy(ford_payload())
    p["status"] = p.pop("diagnostics")
    return p


def test_third_maker_runs_through_the_whole_job(spark, scratch):
    folder = write_source(spark, f"{scratch}/src", [envelope("ford", "F1", ford_payload())],
                          [envelope("porsche", "P1", porsche_payload())])
    third = records(spark, THIRD.topic, [envelope("acme", "A1", _third_payload())] * 2)
    job = TelemetryJob(spark, f"{scratch}/job", oems=(FORD, PORSCHE, THIRD))
    out = job.run({"ford": spark.read.parquet(f"{folder}/ford_messages.parquet"),
                   "porsche": spark.read.parquet(f"{folder}/porsche_messages.parquet"),
                   "acme": third},
                  spark.read.parquet(f"{folder}/unit_factors.parquet"))
    acme = out.where(F.col("oem") == "acme").collect()
    assert sorted(r.metric_name for r in acme) == ["odometer", "odometer",
                                                  "tire_pressures", "tire_pressures"]
    # No unit is mapped for its odometer, so it cannot be converted to meters.
    assert all(r.standard_metric_value is None for r in acme if r.metric_name == "odometer")
    assert {round(r.standard_metric_value, 12) for r in acme
            if r.metric_name == "tire_pressures"} == {round(32 * 6894.757293168361 / 100000, 12)}
    assert out.where(F.col("oem") != "acme").count() == 15
    assert job.store.read("acme_dashboard_lights").count() == 2
