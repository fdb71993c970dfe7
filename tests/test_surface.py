"""SQL surface: metric views and the unit_conversion SQL function."""

from pyspark.sql import functions as F

from compare import rows
from folders import data_dir
from fleetlens.functions.units import register_unit_conversion
from fleetlens.mappings import DEFAULT_OEMS, FORD
from fleetlens.operators.extract import register_metric_views, scalar_metric_view
from fleetlens.plans import queries as q
from fleetlens.sources.broker import kafka_options, messages_path, read_topic_stream
from fleetlens.operators.ingest import raw_ingest, silver_sections


def test_metric_views_match_the_operators(spark):
    folder = data_dir("sf0.001")
    silver = q.silver(spark, folder, FORD)
    names = register_metric_views(silver, FORD)
    assert "ford_odometer" in names and "ford_trouble_codes" in names
    expected = scalar_metric_view(silver, FORD, "odometer")
    assert rows(spark.table("ford_odometer").toPandas()) == rows(expected.toPandas())


def test_metric_views_over_a_stream_are_streaming(spark):
    folder = data_dir("sf0.001")
    stream = silver_sections(raw_ingest(read_topic_stream(spark, messages_path(folder, "ford"))),
                             FORD)
    register_metric_views(stream, FORD)
    assert spark.table("ford_fuel_level").isStreaming


def test_sql_function_equals_dataframe_conversion(spark):
    folder = data_dir("odd")
    register_unit_conversion(spark.read.parquet(f"{folder}/unit_factors.parquet"))
    converted = q.unit_conversion(spark, folder)
    converted.createOrReplaceTempView("converted")
    via_sql = spark.sql("""
        SELECT standard_metric_value AS a,
               unit_conversion(metric_value, metric_unit, standard_metric_units) AS b
        FROM converted""")
    assert via_sql.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    assert via_sql.where(F.col("b").isNotNull()).count() > 0


def test_kafka_options_carry_credentials_only_in_jaas():
    # Namespace, topic and key are made up for the test.
    options = kafka_options("ns-demo", "topic-a", "reader", "s3cr3t", maxOffsetsPerTrigger=1000)
    assert options["kafka.bootstrap.servers"] == "ns-demo.servicebus.windows.net:9093"
    assert options["subscribe"] == "topic-a"
    assert options["maxOffsetsPerTrigger"] == "1000"
    assert [k for k, v in options.items() if "s3cr3t" in v] == ["kafka.sasl.jaas.config"]
    assert len(DEFAULT_OEMS) == 2


def test_payload_round_trips_through_json(spark):
    payloads = q.payload_to_variant(spark, data_dir("odd")).where(F.col("payload").isNotNull())
    text = payloads.select(F.to_json("payload").alias("a"))
    again = text.select("a", F.to_json(F.parse_json("a")).alias("b"))
    assert again.count() > 0
    assert again.where(F.col("a") != F.col("b")).count() == 0


def test_tables_go_under_the_sessions_checkpoint_folder(spark):
    from fleetlens.session import new_run_folder, storage_root
    folder = spark.sparkContext.getCheckpointDir()
    assert folder and storage_root(spark) == folder.rstrip("/")
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a.startswith(folder.rstrip("/") + "/fleetlens/job-") and a != b
