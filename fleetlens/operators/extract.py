"""Turn silver sections into long metric rows and dashboard-light rows.

A scalar reading gives one row per message even when it is missing (NULL
value, unit and time); an array reading gives one row per element, and none
when the array is missing, JSON null or empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.decode import element_at, elements, typed_at
from fleetlens.mappings import CORE_COLUMNS, ArrayMetric, OemMapping, ScalarMetric

#: Columns of a metric row before any join, in union order.
METRIC_ROW = (("metric_name", "string"), ("metric_value", "double"),
              ("metric_unit", "string"), ("metric_value_detail", "string"),
              ("metric_timestamp", "timestamp"))


def _null(data_type: str) -> Column:
    return F.lit(None).cast(data_type)


def _scalar_parts(m: ScalarMetric, strict: bool) -> dict[str, Column]:
    section = F.col(m.section)
    return {
        "metric_name": F.lit(m.name),
        "metric_value": typed_at(section, m.value, "double", strict),
        "metric_unit": typed_at(section, m.unit, "string", strict) if m.unit else _null("string"),
        "metric_value_detail": _null("string"),
        "metric_timestamp": typed_at(section, m.timestamp, "timestamp", strict),
    }


def scalar_metric_view(silver: DataFrame, mapping: OemMapping, name: str,
                       strict: bool = False) -> DataFrame:
    """One typed reading per message for one scalar metric.

    Columns: core, ``metric_name``, ``metric_value`` (double), ``metric_unit``
    (only if the metric has a unit), ``metric_timestamp``.
    """
    m = mapping.scalar(name)
    parts = _scalar_parts(m, strict)
    names = ["metric_name", "metric_value"] + (["metric_unit"] if m.unit else []) + ["metric_timestamp"]
    return silver.select(*CORE_COLUMNS, *[parts[n].alias(n) for n in names])


def scalar_metrics(silver: DataFrame, mapping: OemMapping, strict: bool = False) -> DataFrame:
    """Every scalar reading of a mapping in one scan: one row per message and metric.

    The per-metric structs are generated by a single ``inline``, so the silver
    table is read once however many scalars the mapping has.
    """
    rows = [F.struct(*[p.alias(n) for n, p in _scalar_parts(m, strict).items()
                       if n != "metric_value_detail"])
            for m in mapping.scalars]
    return silver.select(*CORE_COLUMNS, F.inline(F.array(*rows)))


def scalars_by_message(silver: DataFrame, mapping: OemMapping, strict: bool = False) -> DataFrame:
    """One row per message with a struct column for each scalar: ``metric_value``, ``metric_unit``, ``metric_timestamp``."""
    wanted = ("metric_value", "metric_unit", "metric_timestamp")
    return silver.select(*CORE_COLUMNS, *[F.struct(*[_scalar_parts(m, strict)[n].alias(n) for n in wanted]).alias(m.name)
                                          for m in mapping.scalars])


def array_metric_view(silver: DataFrame, mapping: OemMapping, name: str,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per element of one array metric.

    Columns: core, ``metric_name``, ``metric_value`` (the element's own type),
    ``metric_value_detail``, ``metric_unit`` (if the element has one),
    ``metric_timestamp`` and any ``carry`` columns of ``silver``.
    """
    a = mapping.array(name)
    shape, x = a.shape, F.col("x")
    cols = [F.lit(a.name).alias("metric_name"), element_at(x, shape.value, shape.value_type).alias("metric_value")]
    if shape.detail:
        cols.append(element_at(x, shape.detail, "string").alias("metric_value_detail"))
    if shape.unit:
        cols.append(element_at(x, shape.unit, "string").alias("metric_unit"))
    cols.append(element_at(x, "$.timestamp", "timestamp").alias("metric_timestamp"))
    return (silver
            .select(*CORE_COLUMNS, F.explode(elements(F.col(a.section))).alias("x"), *carry)
            .select(*CORE_COLUMNS, *cols, *carry))


def _element_row(a: ArrayMetric):
    shape = a.shape

    def to_row(e: Column) -> Column:
        return F.struct(
            F.lit(a.name).alias("metric_name"),
            element_at(e, shape.value, shape.value_type).cast("double").alias("metric_value"),
            (element_at(e, shape.unit, "string") if shape.unit else _null("string")).alias("metric_unit"),
            (element_at(e, shape.detail, "string") if shape.detail else _null("string")).alias("metric_value_detail"),
            element_at(e, "$.timestamp", "timestamp").alias("metric_timestamp"))
    return to_row


_ROW_DDL = "array<struct<" + ", ".join(f"{n}: {t}" for n, t in METRIC_ROW) + ">>"


def _metric_rows(silver: DataFrame, mapping: OemMapping, scalars, arrays, strict: bool,
                 carry: tuple[str, ...]) -> DataFrame:
    parts = []
    if scalars:
        # In a column of their own they are compiled; beside the arrays' lambdas they would be interpreted.
        silver = silver.withColumn("_scalars", F.array(*[F.struct(*[p.alias(n) for n, p in _scalar_parts(m, strict).items()])
                                                         for m in scalars]))
        parts.append(F.col("_scalars"))
    empty = F.array().cast(_ROW_DDL)
    for a in arrays:
        rows = F.transform(elements(F.col(a.section)), _element_row(a))
        parts.append(F.coalesce(rows, empty))
    if not parts:
        raise ValueError(f"{mapping.name} maps no metrics")
    every = parts[0] if len(parts) == 1 else F.concat(*parts)
    return silver.select(*CORE_COLUMNS, F.inline(every), *carry)


def unjoined_metrics(silver: DataFrame, mapping: OemMapping, strict: bool = False) -> DataFrame:
    """All scalar rows and all rows of arrays outside the tyre join, in one scan.

    Scalars give one struct each; each array section is typed, mapped to the
    same struct and concatenated, and a single ``inline`` emits the rows.
    Columns: core plus :data:`METRIC_ROW`.
    """
    return _metric_rows(silver, mapping, mapping.scalars, mapping.unjoined_arrays, strict, ())


def array_metrics(silver: DataFrame, mapping: OemMapping, names: tuple[str, ...] | None = None,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """Rows of several array metrics from one scan (all of the mapping's by default).

    Columns: core, :data:`METRIC_ROW` (values as double) and ``carry``.
    """
    arrays = mapping.arrays if names is None else tuple(mapping.array(n) for n in names)
    return _metric_rows(silver, mapping, (), arrays, False, carry)


def dashboard_lights(silver: DataFrame, mapping: OemMapping) -> DataFrame:
    """One row per warning light per message, inactive lights included."""
    x = F.col("x")
    return (silver
            .select(*CORE_COLUMNS,
                    F.explode(elements(F.col(mapping.lights_section))).alias("x"))
            .select(*CORE_COLUMNS,
                    element_at(x, "$.data.name", "string").alias("dashboard_light_name"),
                    element_at(x, "$.data.state", "string").alias("dashboard_light_state"),
                    element_at(x, "$.failure", "string").alias("dashboard_light_failure"),
                    element_at(x, "$.timestamp", "timestamp").alias("dashboard_light_timestamp")))


def register_metric_views(silver: DataFrame, mapping: OemMapping) -> list[str]:
    """Expose every metric of a mapping as a temp view named ``<oem>_<metric>``.

    The views are lazy: over a streaming silver table they are streaming,
    and ``spark.table(name)`` reads them in SQL or DataFrame code alike.
    """
    names = []
    for m in mapping.scalars:
        scalar_metric_view(silver, mapping, m.name).createOrReplaceTempView(f"{mapping.name}_{m.name}")
        names.append(f"{mapping.name}_{m.name}")
    for a in mapping.arrays:
        array_metric_view(silver, mapping, a.name).createOrReplaceTempView(f"{mapping.name}_{a.name}")
        names.append(f"{mapping.name}_{a.name}")
    return names
