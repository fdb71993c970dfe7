"""Give every metric row its standard unit and convert its values into it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.units import UnitCatalog, convert
from fleetlens.mappings import CORE_COLUMNS, DEFAULT_LENGTH_UNIT, DEFAULT_PRESSURE_UNIT

#: Metrics measured as a length or as a pressure; all others have no standard unit.
LENGTH_METRICS = ("odometer", "altitude")
PRESSURE_METRICS = ("tire_pressures",)

#: Columns of the standardised table, in order.
STANDARDISED_COLUMNS = (*CORE_COLUMNS, "metric_name", "metric_value_detail", "metric_timestamp",
                        "standard_metric_value", "standard_metric_value_target",
                        "standard_metric_units")

_VALUE_COLUMNS = (("metric_value", "metric_unit", "standard_metric_value", "value"),
                  ("metric_value_diff", "metric_unit_diff", "standard_metric_value_diff", "diff"),
                  ("metric_value_target", "metric_unit_target", "standard_metric_value_target",
                   "target"))


def standard_unit(metric_name: Column, length_unit: str | None = DEFAULT_LENGTH_UNIT,
                  pressure_unit: str | None = DEFAULT_PRESSURE_UNIT) -> Column:
    """The standard unit of a metric, chosen by its name alone."""
    return (F.when(metric_name.isin(*LENGTH_METRICS), F.lit(length_unit).cast("string"))
            .when(metric_name.isin(*PRESSURE_METRICS), F.lit(pressure_unit).cast("string"))
            .otherwise(F.lit(None).cast("string")))


def standard_unit_assignment(union: DataFrame, length_unit: str | None = DEFAULT_LENGTH_UNIT,
                             pressure_unit: str | None = DEFAULT_PRESSURE_UNIT) -> DataFrame:
    """Each metric row with ``standard_metric_units`` added."""
    return union.withColumn("standard_metric_units",
                            standard_unit(F.col("metric_name"), length_unit, pressure_unit))


def latest_readings(standardised: DataFrame) -> DataFrame:
    """The latest reading of each vehicle, metric and detail (wheel or code), in the same columns.

    Ties go to the latest ingestion time, then to the larger value, then to the
    larger target; NULL loses.  Rows without a maker, vehicle, time or value
    take no part.  Applied to its own result and further rows, it gives what it
    gives for all rows at once.
    """
    readings = standardised.dropna(subset=["oem", "vin", "metric_timestamp", "standard_metric_value"])
    order = F.struct("metric_timestamp", "ingestion_timestamp", "standard_metric_value", "standard_metric_value_target")
    latest = readings.groupBy("oem", "vin", "metric_name", "metric_value_detail").agg(
        F.max_by(F.struct("ingestion_timestamp", "metric_timestamp", "standard_metric_value", "standard_metric_value_target",
                          "standard_metric_units"), order).alias("r"))
    return latest.select("oem", "vin", "r.ingestion_timestamp", "metric_name", "metric_value_detail", "r.metric_timestamp",
                         "r.standard_metric_value", "r.standard_metric_value_target", "r.standard_metric_units")


def _with_join_columns(union: DataFrame) -> DataFrame:
    """Supply typed NULL difference and target columns when no OEM has a tyre join."""
    missing = {}
    for value, unit, _, _ in _VALUE_COLUMNS[1:]:
        if value not in union.columns:
            missing[value] = F.lit(None).cast("double")
        if unit not in union.columns:
            missing[unit] = F.lit(None).cast("string")
    return union.withColumns(missing) if missing else union


def unit_conversion(union: DataFrame, units: UnitCatalog,
                    length_unit: str | None = DEFAULT_LENGTH_UNIT,
                    pressure_unit: str | None = DEFAULT_PRESSURE_UNIT) -> DataFrame:
    """Every union row with its value, difference and target converted.

    Adds ``standard_metric_units`` and the three ``standard_metric_value*``
    columns; each conversion is one broadcast lookup of the unit pair.
    """
    df = standard_unit_assignment(_with_join_columns(union), length_unit, pressure_unit)
    for value, unit, _, tag in _VALUE_COLUMNS:
        df = units.attach(df, unit, "standard_metric_units", tag, (length_unit, pressure_unit))
    converted = {
        out: convert(F.col(value), F.col(unit), F.col("standard_metric_units"),
                     F.col(f"_{tag}_from_factor"), F.col(f"_{tag}_to_factor"))
        for value, unit, out, tag in _VALUE_COLUMNS}
    helpers = [f"_{tag}_{side}_factor" for *_, tag in _VALUE_COLUMNS for side in ("from", "to")]
    return df.withColumns(converted).drop(*helpers)


def standardise_metrics(union: DataFrame, units: UnitCatalog,
                        length_unit: str | None = DEFAULT_LENGTH_UNIT,
                        pressure_unit: str | None = DEFAULT_PRESSURE_UNIT,
                        keep_difference: bool = False) -> DataFrame:
    """The standardised table: nine columns, or ten with the converted difference."""
    cols = list(STANDARDISED_COLUMNS) + (["standard_metric_value_diff"] if keep_difference else [])
    return unit_conversion(union, units, length_unit, pressure_unit).select(*cols)
