"""Broker records: the Kafka-protocol source and archived copies of a topic.

Every record has the fixed Kafka source schema (:data:`RECORD_SCHEMA`); only
``value`` carries telemetry.  Live topics are read with Spark's Kafka
connector; archived records (one Parquet table per topic, same schema) are
read as a batch or replayed as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens.mappings import OemMapping
from fleetlens.sources.paths import is_file

#: The record schema of Spark's Kafka source, declared rather than inferred
#: (archived tables spell the last column in lower case).
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamptype", T.IntegerType()),
])

#: Options a caller may add to a Kafka subscription (rate limit, offsets, timeouts).
PASS_THROUGH = ("maxOffsetsPerTrigger", "startingOffsets", "failOnDataLoss",
                "kafka.request.timeout.ms", "kafka.session.timeout.ms")


def kafka_options(namespace: str, topic: str, key_name: str, key_value: str,
                  port: int = 9093, **extra: str) -> dict[str, str]:
    """Subscription options for a Kafka-compatible event hub over SASL_SSL/PLAIN.

    The shared-access key goes only into the JAAS option, never into logs.
    """
    connection = (f"Endpoint=sb://{namespace}.servicebus.windows.net/;"
                  f"SharedAccessKeyName={key_name};SharedAccessKey={key_value}")
    jaas = ("org.apache.kafka.common.security.plain.PlainLoginModule required "
            f'username="$ConnectionString" password="{connection}";')
    options = {
        "kafka.bootstrap.servers": f"{namespace}.servicebus.windows.net:{port}",
        "subscribe": topic,
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.jaas.config": jaas,
    }
    options.update({k: str(v) for k, v in extra.items()})
    return options


def kafka_options_from_conf(spark: SparkSession, mapping: OemMapping,
                            prefix: str = "fleetlens.ingestion") -> dict[str, str]:
    """Build :func:`kafka_options` for a mapping's topic from session settings.

    Reads ``{prefix}.namespace``, ``{prefix}.accessKeyName`` and
    ``{prefix}.accessKeyValue``; ``{prefix}.topic.<oem>`` overrides the mapping's
    topic.  The mapping's ``source_options`` are passed on, and any
    ``{prefix}.option.<name>`` setting among :data:`PASS_THROUGH` over them, or
    ``{prefix}.option.<oem>.<name>`` for this manufacturer alone.
    """
    conf = spark.conf
    extra = dict(mapping.source_options)
    for name in PASS_THROUGH:
        value = conf.get(f"{prefix}.option.{mapping.name}.{name}", conf.get(f"{prefix}.option.{name}", None))
        if value is not None:
            extra[name] = value
    return kafka_options(conf.get(f"{prefix}.namespace"), conf.get(f"{prefix}.topic.{mapping.name}", mapping.topic),
                         conf.get(f"{prefix}.accessKeyName"), conf.get(f"{prefix}.accessKeyValue"),
                         **extra)


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A live topic as a stream of broker records (needs the Kafka connector)."""
    return spark.readStream.format("kafka").options(**options).load()


#: Session setting: spread every source over so many tasks, at the price of a shuffle of
#: the records.  Unset, the files' own splits are used.  For a few unsplittable files.
SPREAD_SETTING = "fleetlens.source.partitions"


def _spread(df: DataFrame) -> DataFrame:
    wanted = df.sparkSession.conf.get(SPREAD_SETTING, None)
    return df.repartition(int(wanted)) if wanted else df


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Archived records of one topic as a batch, with the declared record schema."""
    return _spread(spark.read.schema(RECORD_SCHEMA).parquet(path))


def read_topic_stream(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Archived records of one topic as a stream, from the earliest record.

    ``path`` is a folder of Parquet files (new files are picked up as they
    land) or a single Parquet file, read in place through its folder and a
    file-name filter.  Extra options (``maxFilesPerTrigger`` and the like)
    go to the file source.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA).options(**options)
    if not is_file(spark, path):
        return _spread(reader.parquet(path))
    folder, name = path.rstrip("/").rsplit("/", 1)
    return _spread(reader.option("pathGlobFilter", name).parquet(folder))


def subscribe(spark: SparkSession, mapping: OemMapping, archive: str, prefix: str = "fleetlens.ingestion") -> DataFrame:
    """A manufacturer's records as a stream: its live topic where the session names a broker, else its archived records.

    ``{prefix}.option.<name>`` settings are passed to the source, and
    ``{prefix}.option.<oem>.<name>`` for one manufacturer only, such as the
    starting offsets of its topic's partitions.
    """
    if spark.conf.get(f"{prefix}.namespace", None) is not None:
        return read_kafka_stream(spark, kafka_options_from_conf(spark, mapping, prefix))
    return read_topic_stream(spark, archive)


def messages_path(source_dir: str, oem: str) -> str:
    """Where the archived records of an OEM's topic live: ``<dir>/<oem>_messages.parquet``."""
    return f"{source_dir.rstrip('/')}/{oem}_messages.parquet"


def unit_factors_path(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/unit_factors.parquet"
