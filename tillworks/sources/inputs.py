"""Input tables, each stored as one Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.schemas import INPUT_TABLES
from tillworks.sources import files

CATCH_UP_BYTES_PER_CORE = 64 * 1024 * 1024

# By default a file stream ignores new files dated over a week before the latest file it has read.
_MAX_FILE_AGE = "36500d"

# Hash partitioning keys that distribute each table's rows evenly across tasks.
_REPARTITION_KEYS = {
    "invoice_lines": ("invoice_no", "stock_code", "invoice_date"),
    "export_lines": ("file_name", "line_no"),
    "topic_messages": ("partition_id", "msg_offset"),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Spark splits a scan by compressed size, which is a poor proxy for the cost of parsing or writing
    text. With ``spread``, a table with fewer partitions than cores is repartitioned across all
    cores. Larger tables are not shuffled.
    """
    df = spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))
    return _dealt_out(df, name) if spread and _is_underpartitioned(df) else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Like ``read_table``, but as a stream with micro-batches sized for one wave of tasks.

    Files that are added to the table later arrive as further micro-batches.
    """
    batch_bytes = CATCH_UP_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(INPUT_TABLES[name]).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    # A file stream needs a directory or a glob, so pass a single file as an exact-match glob.
    is_folder = files.is_folder(spark, table_path(data_dir, name))
    df = reader.parquet(table_path(data_dir, name if is_folder else f"{{{name}}}"))
    needs_repartition = spread and _is_underpartitioned(
        read_table(spark, data_dir, name)
    )
    return _dealt_out(df, name) if needs_repartition else df


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write ``df`` as the input table ``name``, which must not exist yet."""
    columns = (F.col(field.name).cast(field.dataType) for field in INPUT_TABLES[name])
    df.select(*columns).write.parquet(table_path(data_dir, name))


def _is_underpartitioned(df: DataFrame) -> bool:
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def _dealt_out(df: DataFrame, name: str) -> DataFrame:
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *_REPARTITION_KEYS[name]
    )
