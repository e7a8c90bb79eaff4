"""Fixed-schema readers.

Nothing is inferred: the staged lines, the registry and the feed are read with
the schemas below, so a drifted file fails at the scan instead of changing
types downstream. Parquet scans push the load and status filters down and
prune every column a query does not use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_FIELDS_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("linea", T.LongType()),
    T.StructField("estado", T.IntegerType()),
    T.StructField("valor", T.StringType()),
])

LOADS_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("nombre_archivo", T.StringType()),
    T.StructField("estado", T.IntegerType()),
    T.StructField("fecha_carga", T.TimestampType()),
])

# The stored upload times carry no time zone.
STORED_LOADS_SCHEMA = T.StructType([
    T.StructField(f.name, T.TimestampNTZType() if f.name == "fecha_carga" else f.dataType) for f in LOADS_SCHEMA.fields])

BASE_AGE_GROUPS_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("codigo", T.StringType()),
    T.StructField("grupo_etario", T.StringType()),
])

AFFILIATE_UPDATES_SCHEMA = T.StructType([
    T.StructField("codigo", T.StringType()),
    T.StructField("cod_tip_id_ben", T.StringType()),
    T.StructField("id_ben", T.StringType()),
    T.StructField("dias_laborados", T.IntegerType()),
    T.StructField("iva", T.DecimalType(7, 4)),
    T.StructField("tipo_novedad", T.StringType()),
    T.StructField("fecha_novedad", T.DateType()),
    T.StructField("justificacion", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Location of one table inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def _read(spark: SparkSession, data_dir: str, name: str,
          schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_load_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "load_fields", LOAD_FIELDS_SCHEMA)


def read_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _read(spark, data_dir, "loads", STORED_LOADS_SCHEMA)
    return df.withColumn("fecha_carga", F.col("fecha_carga").cast("timestamp"))


def read_base_age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "base_age_groups", BASE_AGE_GROUPS_SCHEMA)


def read_payment_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "payment_fields", LOAD_FIELDS_SCHEMA)


def read_affiliate_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "affiliate_updates", AFFILIATE_UPDATES_SCHEMA)


def stream_load_fields(spark: SparkSession, folder: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Staged lines as a stream of Parquet files arriving in ``folder``, a path or pattern.

    ``file_glob`` restricts the files taken (for a folder shared with other
    tables); each file is read once, and progress lives in the checkpoint
    of the query that consumes the stream.
    """
    reader = spark.readStream.schema(LOAD_FIELDS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
