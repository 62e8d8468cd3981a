"""Table copies in the format named by a path's extension: CSV, Parquet and Feather.

CSV and Parquet use Spark's own readers and writers. Feather (Arrow IPC
files) has no Spark source, so a Feather table is a folder of Arrow files
written one per partition by ``mapInArrow`` and read back through Spark's
``binaryFile`` listing, each file decoded by the task that reads it.
"""

from __future__ import annotations

import os
import sys
import uuid

import pyarrow.feather as feather
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pumpwatch.sources.tables import format_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Times in CSV copies keep all six fractional digits.
CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _filesystem(uri: str):
    """Arrow file system and path for a URI or a plain absolute path."""
    if "://" not in uri:
        uri = "file://" + os.path.abspath(uri[len("file:") :] if uri.startswith("file:") else uri)
    return pafs.FileSystem.from_uri(uri)


def write_table(df: DataFrame, path: str, **options: object) -> None:
    """Write ``df`` at ``path`` in the format of its extension, replacing what is there.

    ``options`` are those of Spark's CSV or Parquet writer, such as ``sep`` or ``compression``.
    """
    fmt = format_of(path)
    if fmt == "csv":
        (
            df.write.mode("overwrite")
            .option("header", True)
            .option("timestampNTZFormat", CSV_TIME_FORMAT)
            .option("timestampFormat", CSV_TIME_FORMAT)
            .options(**options)
            .csv(path)
        )
    elif fmt == "parquet":
        df.write.mode("overwrite").options(**options).parquet(path)
    elif options:
        raise ValueError(f"Feather files take no options, but got {sorted(options)}")
    else:
        _write_feather(df, path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None, **options: object) -> DataFrame:
    """Read a table by the format of its extension, values cast to ``schema``, by default the file's own.

    ``options`` are those of Spark's CSV or Parquet reader. CSV without a schema is text
    unless ``inferSchema`` is set; Feather needs a schema and takes no options.
    An unknown extension or a missing path raises.
    """
    fmt = format_of(path)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        raise FileNotFoundError(path)
    if fmt == "csv":
        text = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("timestampNTZFormat", CSV_TIME_FORMAT)
            .options(**options)
            .csv(path)
        )
        return _typed(text, schema)
    if fmt == "parquet":
        return _typed(spark.read.options(**options).parquet(path), schema)
    if schema is None or options:
        raise ValueError("Feather files are read with a schema and without options")
    return _read_feather(spark, path, schema)


def _typed(data: DataFrame, schema: StructType | None) -> DataFrame:
    return data if schema is None else data.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _write_feather(df: DataFrame, path: str) -> None:
    """One Arrow IPC file per partition, under a folder named by ``path``.

    The folder is written under a fresh name and the parts are listed by the
    returned file names, so a retried task's stray file is never read.
    """
    spark = df.sparkSession
    run = uuid.uuid4().hex[:8]

    def write_parts(batches):
        import pyarrow as pa_local

        chunks = list(batches)
        table = pa_local.Table.from_batches(chunks) if chunks else None
        if table is not None and table.num_rows:
            fs, root = _filesystem(path)
            fs.create_dir(root, recursive=True)
            name = f"part-{run}-{uuid.uuid4().hex}.feather"
            with fs.open_output_stream(f"{root}/{name}") as sink:
                feather.write_feather(table, sink)
            yield pa_local.RecordBatch.from_pydict({"part": [name]})

    parts = df.mapInArrow(write_parts, "part string").collect()
    spark.createDataFrame([(p["part"],) for p in parts], "part string").coalesce(1).write.mode("overwrite").json(
        os.path.join(path, "_parts")
    )


def _read_feather(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    parts = {r["part"] for r in spark.read.json(os.path.join(path, "_parts")).collect()}
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.feather").load(path).select("path")
    files = files.where(F.element_at(F.split("path", "/"), -1).isin(*parts)) if parts else files.where(F.lit(False))

    def read_parts(batches):
        for batch in batches:
            for file_path in batch.column("path").to_pylist():
                fs, local = _filesystem(file_path)
                with fs.open_input_file(local) as source:
                    table = feather.read_table(source)
                for out in table.to_batches():
                    yield out

    arrow_schema = StructType([f for f in schema.fields])
    raw = files.mapInArrow(read_parts, arrow_schema)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

