"""Readers and writers for the raw and processed tables.

Every read uses a declared schema so that a bad file fails loudly instead of
silently changing column types, and so Parquet scans only decode the columns a
plan uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.sources.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the known tables from ``base`` with its declared schema."""
    schema = TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base, name))


def read_file(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV (with header), JSON (a record array), JSON Lines or Parquet by extension."""
    ext = os.path.splitext(path.rstrip("/"))[1].lower()
    reader = spark.read if schema is None else spark.read.schema(schema)
    if ext == ".csv":
        return reader.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    if ext == ".json":
        return reader.option("multiLine", True).json(path)
    if ext in (".jsonl", ".ndjson"):
        return reader.json(path)
    if ext == ".parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported file type: {path}")


#: Settings that bring every value back unchanged: null, empty and blank text stay apart, and
#: quotes, backslashes, line breaks, outer spaces and microseconds survive.
EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
EXACT_TEXT = {
    ".csv": {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, **EXACT_TIMES},
    ".jsonl": EXACT_TIMES,
}
#: Text takes several times the room of Parquet, so it is packed. A packed file is read by one task: these rows keep it small.
PACKED_TEXT = {"compression": "gzip", "maxRecordsPerFile": 1_000_000}
#: Stands for null while a CSV file is read; as no character has this code, no text can equal it.
READ_NULL = "\ufdd0"


def _text_format(path: str) -> str:
    kind = os.path.splitext(path.rstrip("/"))[1].lower()
    if kind not in EXACT_TEXT:
        raise ValueError(f"neither .csv nor .jsonl: {path}")
    return kind


def write_records(df: DataFrame, path: str) -> None:
    """Write a table as packed text files that :func:`read_records` reads back exactly: CSV with a header, or JSON Lines, by extension."""
    kind = _text_format(path)
    writer = df.write.options(**EXACT_TEXT[kind], **PACKED_TEXT)
    writer.csv(path) if kind == ".csv" else writer.json(path)


def read_records(spark: SparkSession, path: str, schema: T.StructType, broken: str = "broken_line") -> DataFrame:
    """Read CSV (with a header) or JSON Lines files with a declared schema, and keep lines that don't fit it.

    A record that can't be read has nulls in the schema's columns and its text in ``broken``,
    which is null for good records. A missing path and other file types are errors.
    """
    kind = _text_format(path)
    reader = (spark.read.schema(T.StructType([*schema.fields, T.StructField(broken, T.StringType())]))
              .options(mode="PERMISSIVE", columnNameOfCorruptRecord=broken, **EXACT_TEXT[kind]))
    rows = reader.csv(path, multiLine=True, nullValue=READ_NULL, emptyValue="") if kind == ".csv" else reader.json(path)
    return rows.select(*[F.when(F.col(broken).isNull(), F.col(c)).alias(c) for c in schema.names], broken)


def read_preferred(spark: SparkSession, paths: list[str], schema: T.StructType | None = None) -> DataFrame:
    """Read the first path that exists (for example processed data before raw data)."""
    for path in paths:
        if _exists(spark, path):
            return read_file(spark, path, schema)
    raise FileNotFoundError(", ".join(paths))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Write Parquet (default) or CSV by extension."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path.rstrip("/").lower().endswith(".csv"):
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
    return path


def with_json_record(df: DataFrame, name: str = "record") -> DataFrame:
    """Add each row rendered as one JSON object (keys in column order, nulls omitted)."""
    return df.withColumn(name, F.to_json(F.struct(*[F.col(c) for c in df.columns])))


def export_json_records(df: DataFrame, path: str) -> str:
    """Write a table as JSON Lines files in a folder, one object per row."""
    df.write.mode("overwrite").json(path)
    return path


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)
