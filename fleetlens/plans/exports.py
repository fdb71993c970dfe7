"""Export a batch job's tables as CSV files for consumers without Spark, one set of files for each grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fleetlens.functions.units import UnitCatalog, convert
from fleetlens.mappings import CORE_COLUMNS, OemMapping
from fleetlens.operators.combine import union_by_name
from fleetlens.operators.extract import scalars_by_message
from fleetlens.operators.standardise import standard_unit
from fleetlens.plans.batch import TelemetryJob
from fleetlens.plans.queries import messages
from fleetlens.session import new_run_folder
from fleetlens.sources.broker import unit_factors_path

#: Quotes are doubled, outer spaces kept, times in UTC to the microsecond.  NULL is an empty field, empty text is "".
CSV = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
       "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "nullValue": ""}
#: Stands for "" while a file is read, as Spark's reader would make it NULL.
_EMPTY = "\0empty"


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as CSV files with a header, in place of what an earlier export left in ``folder``."""
    rows.write.mode("overwrite").options(**CSV, emptyValue='""').csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The rows that :func:`write_csv` wrote, exactly."""
    rows = spark.read.schema(schema).options(**CSV, emptyValue=_EMPTY, multiLine=True, mode="FAILFAST").csv(folder)
    return rows.select(*[F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)).alias(f.name)
                         if isinstance(f.dataType, StringType) else f.name for f in schema])


def standard_scalars(silver: DataFrame, mapping: OemMapping, units: UnitCatalog, names: tuple[str, ...],
                     length_unit: str, pressure_unit: str, strict: bool = False) -> DataFrame:
    """One row per message with its scalar metrics ``names`` side by side in standard units; NULL where none is mapped."""
    mapped = {m.name for m in mapping.scalars}
    rows = scalars_by_message(silver, mapping, strict)
    for name in names:
        if name not in mapped:
            rows = rows.withColumn(name, F.lit(None).cast("double"))
            continue
        rows = rows.withColumns({"_unit": F.col(name)["metric_unit"], "_standard": standard_unit(F.lit(name), length_unit, pressure_unit)})
        rows = units.attach(rows, "_unit", "_standard", "scalar", (length_unit, pressure_unit))
        value = convert(F.col(name)["metric_value"], F.col("_unit"), F.col("_standard"), F.col("_scalar_from_factor"), F.col("_scalar_to_factor"))
        rows = rows.withColumn(name, value).drop("_unit", "_standard", "_scalar_from_factor", "_scalar_to_factor")
    return rows.select(*CORE_COLUMNS, *names)


def grains(job: TelemetryJob, unit_factors: DataFrame) -> dict[str, DataFrame]:
    """The job's tables by grain: ``messages``, ``wheels``, ``trouble_codes`` and ``lights``."""
    names = tuple(dict.fromkeys(s.name for m in job.oems for s in m.scalars))
    units, readings = UnitCatalog(unit_factors), job.store.read("oem_metrics_standardised")
    return {"messages": union_by_name([standard_scalars(job.store.read(f"{m.name}_silver"), m, units, names, job.length_unit,
                                                        job.pressure_unit, job.strict) for m in job.oems]),
            "wheels": readings.where("metric_name = 'tire_pressures'"),
            "trouble_codes": readings.where("metric_name = 'trouble_codes'"),
            "lights": union_by_name([job.store.read(f"{m.name}_dashboard_lights") for m in job.oems])}


def csv_export_by_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the batch job's tables, export every grain as CSV, and return the messages as read back from their files."""
    job = TelemetryJob(spark, new_run_folder(spark, "csv_export"))
    units = spark.read.parquet(unit_factors_path(source_dir))
    job.run({m.name: messages(spark, source_dir, m) for m in job.oems}, units)
    sets = grains(job, units)
    for grain, rows in sets.items():
        write_csv(rows, f"{job.root}/csv/{grain}")
    return read_csv(spark, f"{job.root}/csv/messages", sets["messages"].schema)
