"""Physical plans: no Python in the hot path, one scan per stage, few shuffles."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.functions.decode import typed_at
from fleetlens.functions.units import UnitCatalog, convert
from fleetlens.mappings import FORD, PORSCHE, OemMapping, ScalarMetric, Section
from fleetlens.operators.combine import union_by_name
from fleetlens.operators.extract import unjoined_metrics
from fleetlens.plans import queries as q
from fleetlens.plans.batch import TelemetryJob, tire_join_of
from messages import UNIT_FACTORS, envelope, ford_payload, porsche_payload, write_source


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("plans"))
    return write_source(spark, folder, [envelope("ford", "F1", ford_payload())],
                        [envelope("porsche", "P1", porsche_payload())])


def test_no_python_udfs(spark, source):
    for df in (q.unit_conversion(spark, source), q.scalar_metrics(spark, source),
               q.array_metrics(spark, source)):
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_scalars_read_each_topic_once(spark, source):
    text = plan(q.scalar_metrics(spark, source))
    assert len(re.findall(r"FileScan parquet", text)) == 2


def test_conversion_is_a_broadcast_lookup(spark, source):
    text = plan(q.unit_conversion(spark, source))
    assert "BroadcastHashJoin" in text


def test_tyre_join_shuffles_each_input_once(spark, source):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = q.porsche_tire_pressure_joined(spark, source)
        silver = q.silver(spark, source, PORSCHE)
        text = tire_join_of(silver, PORSCHE)._jdf.queryExecution().executedPlan().toString()
        # Pressures, differences and targets move once each; the second join
        # reuses the first join's partitioning.
        assert len(re.findall(r"Exchange hashpartitioning", text)) == 3
        assert df.count() == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("query", [q.tire_difference_join, q.tire_pressure_standardised])
def test_no_side_of_the_tyre_join_is_broadcast(spark, source, query):
    """Wheel rows grow with the messages, however small their estimated size."""
    joins = re.findall(r"(\w+Join) \[oem#", plan(query(spark, source)))
    assert joins and set(joins) == {"SortMergeJoin"}


def test_column_pruning_reaches_the_scan(spark, source):
    text = plan(q.ford_odometer(spark, source))
    read = re.search(r"ReadSchema: (struct<[^>]*>)", text).group(1)
    assert read == "struct<value:binary>"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.floats(-1e9, 1e9, allow_nan=False),
                          st.sampled_from([u for u, _, _ in UNIT_FACTORS]),
                          st.sampled_from([u for u, _, _ in UNIT_FACTORS])),
                min_size=1, max_size=60))
def test_conversion_round_trips(spark, cases):
    dims = {u: d for u, d, _ in UNIT_FACTORS}
    factors = spark.createDataFrame(UNIT_FACTORS, "unit string, dimension string, factor_to_base double")
    units = UnitCatalog(factors)
    df = spark.createDataFrame([(float(v), a, b) for v, a, b in cases],
                               "v double, a string, b string")
    there = units.attach(df.withColumnRenamed("b", "to"), "a", "to", "x")
    there = there.withColumn("w", convert(F.col("v"), F.col("a"), F.col("to"),
                                          F.col("_x_from_factor"), F.col("_x_to_factor")))
    back = units.attach(there.select("v", "w", F.col("to").alias("b"), F.col("a").alias("dest")),
                        "b", "dest", "y")
    back = back.withColumn("r", convert(F.col("w"), F.col("b"), F.col("dest"),
                                        F.col("_y_from_factor"), F.col("_y_to_factor")))
    for row in back.collect():
        if dims[row.b] != dims[row.dest]:
            assert row.w is None
        else:
            assert row.r == pytest.approx(row.v, rel=1e-9, abs=1e-6)


def test_union_of_nothing_is_an_error():
    with pytest.raises(ValueError):
        union_by_name([])


def test_mapping_rejects_unknown_sections():
    with pytest.raises(ValueError):
        OemMapping("x", "t", sections=(Section("a", "$.a"),),
                   scalars=(ScalarMetric("m", "b", value="$.v", timestamp="$.t"),), arrays=())


def test_job_needs_an_oem(spark, scratch):
    with pytest.raises(ValueError):
        TelemetryJob(spark, scratch, oems=())


def test_scalar_rows_are_messages_times_metrics(spark, source):
    n = q.scalar_metrics(spark, source).count()
    assert n == len(FORD.scalars) + len(PORSCHE.scalars)


def test_scalar_readings_are_compiled_beside_arrays(spark, source):
    """Ford has arrays, whose lambdas Spark interprets together with all that stands in the same expression."""
    stored = q._store(spark, "compiled").write(q.silver(spark, source, FORD), "silver")
    df = unjoined_metrics(stored, FORD)
    assert re.search(r"\*\(\d+\) Project \[.*AS _scalars", plan(df))
    assert df.where("metric_name = 'odometer'").first().metric_value == 100.0


@pytest.mark.parametrize("data_type", ["double", "timestamp"])
def test_a_reading_is_taken_out_of_its_variant_once(spark, data_type):
    df = spark.range(1).select(F.parse_json(F.lit('{"a": "1"}')).alias("v")).select(typed_at(F.col("v"), "$.a", data_type).alias("r"))
    assert df._jdf.queryExecution().analyzed().toString().count("try_variant_get(") == 1
