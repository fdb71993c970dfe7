"""Unit conversion driven by a unit-factor table.

``unit_factors`` has one row per unit: its ``dimension`` (``length``,
``pressure``, ...) and ``factor_to_base``, the size of one unit in the
dimension's base unit.  A value converts from unit *a* to unit *b* as
``(value * factor(a)) / factor(b)`` when both are known and share a
dimension.  Units compare exactly: ``KM`` or `` miles`` are unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest unit table that is broadcast to every task.  Its same-dimension
#: pairs with the wanted units stay small; a larger table is
#: joined by shuffle instead.
MAX_BROADCAST_UNITS = 1000


class UnitCatalog:
    """Conversion factors from every unit into the wanted ones of its dimension.

    The pairs come from an equi-join of the unit table with itself on
    ``dimension``, one side cut to the units that are converted into.  The table's row count is checked once; within
    :data:`MAX_BROADCAST_UNITS` the pairs are broadcast, so each conversion is
    a map-side hash lookup with no shuffle of the metric rows.
    """

    def __init__(self, unit_factors: DataFrame, max_broadcast_units: int = MAX_BROADCAST_UNITS):
        factors = unit_factors.select("unit", "dimension", F.col("factor_to_base").cast("double"))
        source = factors.select(F.col("unit").alias("from_unit"), "dimension",
                                F.col("factor_to_base").alias("from_factor"))
        target = factors.select(F.col("unit").alias("to_unit"), "dimension",
                                F.col("factor_to_base").alias("to_factor"))
        self._source, self._target = source, target
        n = factors.limit(max_broadcast_units + 1).count()
        self.broadcast = n <= max_broadcast_units

    def attach(self, df: DataFrame, unit_col: str, to_col: str, tag: str,
               into: tuple[str | None, ...] | None = None) -> DataFrame:
        """Left-join the factors converting ``unit_col`` into ``to_col``, whose values are among ``into`` if given.

        Adds ``_{tag}_from_factor`` and ``_{tag}_to_factor``; both are NULL
        unless the pair is convertible.
        """
        wanted = self._target if into is None else self._target.where(F.col("to_unit").isin([u for u in into if u is not None]))
        pairs = self._source.join(wanted, "dimension")
        p = (F.broadcast(pairs) if self.broadcast else pairs).select(F.col("from_unit").alias(f"_{tag}_from"),
                              F.col("to_unit").alias(f"_{tag}_to"),
                              F.col("from_factor").alias(f"_{tag}_from_factor"),
                              F.col("to_factor").alias(f"_{tag}_to_factor"))
        on = (df[unit_col] == p[f"_{tag}_from"]) & (df[to_col] == p[f"_{tag}_to"])
        return df.join(p, on, "left").drop(f"_{tag}_from", f"_{tag}_to")


def convert(value: Column, from_unit: Column, to_unit: Column,
            from_factor: Column, to_factor: Column) -> Column:
    """Convert ``value`` between units; the first matching rule wins.

    NULL value -> NULL; NULL target unit -> value; equal units -> value;
    both factors known -> ``(value * from_factor) / to_factor``; else NULL.
    """
    return (F.when(value.isNull(), F.lit(None).cast("double"))
            .when(to_unit.isNull(), value)
            .when(from_unit == to_unit, value)
            .when(from_factor.isNotNull() & to_factor.isNotNull(),
                  (value * from_factor) / to_factor)
            .otherwise(F.lit(None).cast("double")))


#: ``unit_conversion(value, from_unit, to_unit)`` for SQL callers, over a
#: ``unit_factors`` view; the same rules as :func:`convert`.  Spark rewrites
#: the correlated lookups into (broadcast) joins with the unit table.
UNIT_CONVERSION_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION unit_conversion(value DOUBLE, from_unit STRING, to_unit STRING)
RETURNS DOUBLE
RETURN CASE
  WHEN value IS NULL THEN NULL
  WHEN to_unit IS NULL THEN value
  WHEN from_unit = to_unit THEN value
  WHEN (SELECT count(*) FROM unit_factors f JOIN unit_factors t ON f.dimension = t.dimension
        WHERE f.unit = from_unit AND t.unit = to_unit) > 0
  THEN (value * (SELECT max(factor_to_base) FROM unit_factors WHERE unit = from_unit))
       / (SELECT max(factor_to_base) FROM unit_factors WHERE unit = to_unit)
END
"""


def register_unit_conversion(unit_factors: DataFrame) -> None:
    """Expose ``unit_factors`` as a view and ``unit_conversion`` as a SQL function."""
    unit_factors.createOrReplaceTempView("unit_factors")
    unit_factors.sparkSession.sql(UNIT_CONVERSION_FUNCTION_SQL)
