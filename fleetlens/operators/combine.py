"""Tyre joins and unions of metric tables.

Both tyre joins are left outer equi-joins on the core columns plus the wheel
location: every measured wheel row is kept, paired with every matching
difference (or target) row, and rows on the right with no measured wheel are
lost.  Nothing is deduplicated, so a message delivered n times fans out to
n*n*n joined rows per wheel - that is the defined result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.mappings import CORE_COLUMNS

JOIN_KEYS = (*CORE_COLUMNS, "metric_value_detail")
_CARRIED = (("metric_value", "double"), ("metric_unit", "string"), ("metric_timestamp", "timestamp"))

#: Columns of the joined tyre table, in order.
JOINED_COLUMNS = (*JOIN_KEYS, "metric_name", "metric_value", "metric_unit", "metric_timestamp",
                  *[f"{c}_{s}" for s in ("diff", "target") for c, _ in _CARRIED])

#: Columns of a cross-manufacturer metric union, in order.
UNION_COLUMNS = (*CORE_COLUMNS, "metric_name", "metric_value", "metric_timestamp", "metric_unit",
                 "metric_value_detail", *JOINED_COLUMNS[8:])

_UNION_TYPES = {"oem": "string", "vin": "string", "ingestion_timestamp": "timestamp",
                "metric_name": "string", "metric_value": "double", "metric_timestamp": "timestamp",
                "metric_unit": "string", "metric_value_detail": "string",
                **{f"{c}_{s}": t for s in ("diff", "target") for c, t in _CARRIED}}


def _right_side(df: DataFrame, suffix: str) -> DataFrame:
    return df.select(*JOIN_KEYS, *[F.col(c).alias(f"{c}_{suffix}") for c, _ in _CARRIED])


def _join_wheels(left: DataFrame, rights: list[tuple[DataFrame, str]]) -> DataFrame:
    """Chain left joins on the wheel key; batch and streaming alike."""
    out = left
    for df, suffix in rights:
        right = _right_side(df, suffix)
        if not left.isStreaming:
            # Every side grows with the messages, but the size estimated for rows taken out of
            # VARIANT arrays is far too small: without the hint they would be broadcast.
            right = right.hint("merge")
        out = out.join(right, list(JOIN_KEYS), "left")
    return out


def wheel_join(pressures: DataFrame, rights: list[tuple[DataFrame, str]],
               watermark: str | None = None) -> DataFrame:
    """Attach each right-hand table's value, unit and time to measured wheels.

    Both joins have the same keys, so the joined rows move once.  A row with a
    NULL key matches nothing and still spreads by its other keys.

    On streams every input gets a watermark on ``ingestion_timestamp``; the
    join key contains that column, so join state is evicted once the
    watermark passes it and unmatched wheels are emitted then.  Rows without
    an ingestion time are never emitted by a streaming join.
    """
    if pressures.isStreaming:
        if watermark is None:
            raise ValueError("a streaming tyre join needs a watermark")

        def wm(df: DataFrame) -> DataFrame:
            # A row without event time is never emitted by a stream join and
            # would stay in its state for good; leave it out of the state.
            return (df.where(F.col("ingestion_timestamp").isNotNull())
                    .withWatermark("ingestion_timestamp", watermark))
        out = _join_wheels(wm(pressures), [(wm(df), s) for df, s in rights])
    else:
        out = _join_wheels(pressures, rights)
    return out.select(*[c for c in JOINED_COLUMNS if c in out.columns])


def tire_difference_join(pressures: DataFrame, differences: DataFrame,
                         watermark: str | None = None) -> DataFrame:
    """Measured wheel pressures with the reported difference as ``*_diff`` columns."""
    return wheel_join(pressures, [(differences, "diff")], watermark)


def tire_pressure_joined(pressures: DataFrame, differences: DataFrame, targets: DataFrame,
                         watermark: str | None = None) -> DataFrame:
    """Measured wheel pressures with their difference and target columns."""
    return wheel_join(pressures, [(differences, "diff"), (targets, "target")], watermark)


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column missing from an input is NULL."""
    if not frames:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def metrics_union(frames: list[DataFrame], with_tyre_join_columns: bool = False) -> DataFrame:
    """Stack metric tables by name into the union layout.

    Values are cast to double (trouble-code counts are integers).  The six
    ``_diff``/``_target`` columns are included when asked for or when any
    input carries them.
    """
    out = union_by_name(frames)
    wanted = [c for c in UNION_COLUMNS
              if c in out.columns or c in UNION_COLUMNS[:8] or with_tyre_join_columns]
    return out.select(*[(F.col(c) if c in out.columns else F.lit(None))
                        .cast(_UNION_TYPES[c]).alias(c) for c in wanted])
