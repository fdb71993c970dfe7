"""Reports on the fleet and on the data, over the same folders as ``queries``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.units import UnitCatalog
from fleetlens.mappings import CORE_COLUMNS, DEFAULT_OEMS
from fleetlens.operators.combine import union_by_name
from fleetlens.operators.ingest import RECORD_ID, envelope_decode
from fleetlens.operators.standardise import latest_readings, unit_conversion
from fleetlens.plans import queries as q
from fleetlens.sources.broker import unit_factors_path


def utc_day(time: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def vehicle_latest_reading(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest standardised reading of each vehicle, metric and detail, see :func:`latest_readings`."""
    return latest_readings(q.oem_metrics_standardised(spark, source_dir))


def vehicle_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per vehicle and UTC day of reading: distance driven, lowest fuel and tyre pressure, number of trouble codes.

    The distance is the day's last odometer reading minus that of the latest
    earlier day with one.  Readings are folded to days first, so a busy vehicle
    costs no more than a quiet one in the comparison of its days.
    """
    readings = q.oem_metrics_standardised(spark, source_dir).dropna(subset=["oem", "vin", "metric_timestamp"])

    def of(metric: str, column: str = "standard_metric_value") -> Column:
        return F.when(F.col("metric_name") == metric, F.col(column))

    days = readings.groupBy("oem", "vin", utc_day(F.col("metric_timestamp")).alias("day")).agg(
        F.max(of("odometer")).alias("odometer_meters"), F.min(of("fuel_level")).alias("fuel_level_min"),
        F.min(of("tire_pressures")).alias("tire_pressure_min"),
        F.countDistinct(of("trouble_codes", "metric_value_detail")).alias("trouble_codes"))
    earlier = Window.partitionBy("oem", "vin").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    distance = F.col("odometer_meters") - F.last("odometer_meters", ignorenulls=True).over(earlier)
    return days.select("oem", "vin", "day", "odometer_meters", distance.alias("distance_meters"), "fuel_level_min", "tire_pressure_min",
                       "trouble_codes")


def tyre_pressure_alerts(spark: SparkSession, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """Wheels more than ``threshold`` bars below their target, once per message.

    Of several rows for a wheel the largest shortfall counts, then the lowest
    pressure, then the latest reading time.
    """
    joined = q.porsche_tire_pressure_joined(spark, source_dir).withColumn("metric_name", F.lit("tire_pressures"))
    bars = unit_conversion(joined, UnitCatalog(spark.read.parquet(unit_factors_path(source_dir))), pressure_unit="bars")
    pressure, target = F.col("standard_metric_value"), F.col("standard_metric_value_target")
    low = (bars.select(*CORE_COLUMNS, "metric_value_detail", "metric_timestamp", pressure.alias("pressure_bars"),
                       target.alias("target_bars"), F.round(target - pressure, 6).alias("shortfall_bars"))
           .where(F.col("shortfall_bars") > threshold))
    worst = F.max_by(F.struct("metric_timestamp", "pressure_bars", "target_bars", "shortfall_bars"),
                     F.struct("shortfall_bars", -F.col("pressure_bars"), "metric_timestamp"))
    return low.groupBy(*CORE_COLUMNS, "metric_value_detail").agg(worst.alias("w")).select(*CORE_COLUMNS, "metric_value_detail", "w.*")


def dashboard_light_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each time a vehicle's dashboard light changed its state, with the state before and after.

    Of several reports at one time the one ingested last counts, then the
    greatest state.  A light's first report is no change.  Each light's history
    is compared in order; a busy vehicle's reports are spread over its lights
    and folded to one for each time first.
    """
    light = ("oem", "vin", "dashboard_light_name")
    lights = q.dashboard_lights(spark, source_dir).dropna(subset=[*light, "dashboard_light_state", "dashboard_light_timestamp"])
    reports = lights.groupBy(*light, "dashboard_light_timestamp").agg(
        F.max(F.struct("ingestion_timestamp", "dashboard_light_state"))["dashboard_light_state"].alias("dashboard_light_state"))
    before = F.lag("dashboard_light_state").over(Window.partitionBy(*light).orderBy("dashboard_light_timestamp"))
    return (reports.withColumn("previous_state", before).where("previous_state != dashboard_light_state")
            .select(*light, "dashboard_light_timestamp", "previous_state", "dashboard_light_state"))


def trouble_code_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each trouble code has spread: vehicles, first and last report, most occurrences."""
    codes = q.ford_trouble_codes(spark, source_dir).where("metric_value_detail is not null")
    return codes.groupBy(F.col("metric_value_detail").alias("code")).agg(
        F.countDistinct("vin").alias("vehicles"), F.min("metric_timestamp").alias("first_reported"),
        F.max("metric_timestamp").alias("last_reported"), F.max("metric_value").alias("occurrences_max"))


def message_delay_report(spark: SparkSession, source_dir: str, watermark_seconds: int = 30) -> DataFrame:
    """How late messages reach the broker, by topic and UTC day, to judge the tyre join's watermark."""
    records = union_by_name([envelope_decode(q.messages(spark, source_dir, m), "timestamp") for m in DEFAULT_OEMS])
    delay = F.col("timestamp").cast("decimal(20,6)") - F.col("ingestion_timestamp").cast("decimal(20,6)")
    return (records.where("ingestion_timestamp is not null").dropDuplicates(list(RECORD_ID))
            .select("topic", utc_day(F.col("timestamp")).alias("day"), delay.cast("double").alias("delay"))
            .groupBy("topic", "day").agg(
                F.count("*").alias("messages"), F.count_if(F.col("delay") > watermark_seconds).alias("over_watermark"),
                F.percentile_approx("delay", 0.5, 1000).alias("delay_p50"), F.percentile_approx("delay", 0.99, 1000).alias("delay_p99")))


def unconverted_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit texts that standardisation could not convert, with the readings and vehicles each one cost."""
    union = q.oem_metrics_union(spark, source_dir)
    rows = unit_conversion(union, UnitCatalog(spark.read.parquet(unit_factors_path(source_dir))))
    fields = F.array(*[F.struct(F.lit(name).alias("field"), F.col(f"metric_unit{end}").alias("unit"),
                                (F.col(f"metric_value{end}").isNotNull() & F.col(f"standard_metric_value{end}").isNull()).alias("lost"))
                       for name, end in (("value", ""), ("difference", "_diff"), ("target", "_target"))])
    return (rows.select("vin", "metric_name", F.inline(fields)).where("lost").groupBy("metric_name", "field", "unit")
            .agg(F.count("*").alias("readings"), F.countDistinct("vin").alias("vehicles")))


#: What a warning light's report says of the vehicle, by metric.
LIGHT_CONTEXT = {"odometer": "odometer_meters", "fuel_level": "fuel_level", "latitude": "latitude", "longitude": "longitude"}


def warning_light_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each lit dashboard light with the vehicle's last known odometer, fuel level and position at that time.

    Of several readings at one time the one ingested last counts, then the
    largest value.  A vehicle's lights and readings are compared day by day, and
    only each day's last readings are carried on to later days, so that a busy
    vehicle's history is split over many tasks.
    """
    light = ("dashboard_light_name", "dashboard_light_state")
    lights = (q.dashboard_lights(spark, source_dir).select("oem", "vin", *light, F.col("dashboard_light_timestamp").alias("time"))
              .dropna().where("dashboard_light_state != 'inactive'").distinct())
    readings = q.oem_metrics_standardised(spark, source_dir).dropna(subset=["oem", "vin", "metric_timestamp", "standard_metric_value"])
    reading = F.struct("metric_timestamp", "ingestion_timestamp", F.col("standard_metric_value").alias("value"))
    known = readings.where(F.col("metric_name").isin(*LIGHT_CONTEXT)).select(
        "oem", "vin", F.col("metric_timestamp").alias("time"), *[F.when(F.col("metric_name") == m, reading).alias(m) for m in LIGHT_CONTEXT])
    events = lights.unionByName(known, allowMissingColumns=True).withColumn("day", utc_day(F.col("time")))

    earlier = Window.partitionBy("oem", "vin").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("oem", "vin", "day").agg(*[F.max(m).alias(m) for m in LIGHT_CONTEXT])
    before = days.select("oem", "vin", "day", *[F.max(m).over(earlier).alias(f"{m}_before") for m in LIGHT_CONTEXT])
    so_far = Window.partitionBy("oem", "vin", "day").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.select("oem", "vin", "day", "time", *light, *[F.max(m).over(so_far).alias(m) for m in LIGHT_CONTEXT])
    lit = found.where("dashboard_light_name is not null").join(before, ["oem", "vin", "day"])
    last = {m: F.coalesce(m, f"{m}_before") for m in LIGHT_CONTEXT}
    return lit.select("oem", "vin", *light, F.col("time").alias("dashboard_light_timestamp"),
                      *[last[m]["value"].alias(name) for m, name in LIGHT_CONTEXT.items()],
                      last["latitude"]["metric_timestamp"].alias("position_timestamp"))
