"""Reading landed tables with declared schemas, and writing partitioned outputs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moundkit.schemas import (PITCH_SCHEMA, RUN_VALUE_SCHEMA,
                              SCHEDULE_RESPONSE_SCHEMA, TOPIC_SCHEMA,
                              WEEKLY_PREDICTION_SCHEMA)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "pitches": PITCH_SCHEMA,
    "run_values": RUN_VALUE_SCHEMA,
    "schedule_responses": SCHEDULE_RESPONSE_SCHEMA,
    "game_messages": TOPIC_SCHEMA,
    "weekly_predictions": WEEKLY_PREDICTION_SCHEMA,
}

# Partitions that are copied side by side.
WRITES_AT_ONCE = 8


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    The schema is applied on read (no inference pass); Catalyst prunes the
    columns and pushes filters into the Parquet scan.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_pitch_export(spark: SparkSession, path: str, fmt: str = "csv", multi_line: bool = False) -> DataFrame:
    """Read pitch export files (CSV with a header, or Parquet) with the pitch schema."""
    return _read_export(spark, path, fmt, PITCH_SCHEMA, multi_line)


def read_run_value_export(spark: SparkSession, path: str, fmt: str = "csv", multi_line: bool = False) -> DataFrame:
    """Read the run-value table (CSV with a header, or Parquet) with its schema."""
    return _read_export(spark, path, fmt, RUN_VALUE_SCHEMA, multi_line)


def _read_export(spark: SparkSession, path: str, fmt: str, schema: T.StructType, multi_line: bool) -> DataFrame:
    """Columns are found by their header name, in any order; values that don't fit their type are null.

    Quotes within quoted text are doubled. Text with line breaks needs
    ``multi_line``, which reads each file in one task; without it, a row that
    such a break cuts short is an error.
    """
    if fmt != "csv":
        return spark.read.schema(schema).format(fmt).load(path)
    options = {"header": True, "escape": '"', "multiLine": multi_line, "mode": "FAILFAST"}
    header = spark.read.options(**options).csv(path).columns
    texts = T.StructType([T.StructField(name, T.StringType()) for name in header])
    rows = spark.read.options(**options, enforceSchema=False).schema(texts).csv(path)
    return rows.select(*(
        (F.col(f.name).try_cast(f.dataType) if f.name in header else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema))


def path_exists(spark: SparkSession, path: str, folder: bool = False) -> bool:
    """Whether the path is there, and is a folder if that is asked for."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(hadoop_path) and (not folder or store.getFileStatus(hadoop_path).isDirectory())


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, dict[str, str]]:
    """Folder and options that stream a table's files, whether it is one file or a folder of them."""
    path = table_path(data_dir, name)
    if path_exists(spark, path, folder=True):
        return path, {}
    return data_dir, {"pathGlobFilter": path.rsplit("/", 1)[-1]}


def stored_runs(spark: SparkSession, root: str, partition_col: str = "execution_date") -> set[str]:
    """Runs that have a partition under ``root``."""
    if not path_exists(spark, root):
        return set()
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    names = (status.getPath().getName() for status in folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder))
    return {name.split("=", 1)[1] for name in names if name.startswith(f"{partition_col}=")}


def clear_run_partitions(df: DataFrame, root: str, empty_runs: list[str], partition_col: str = "execution_date",
                         fmt: str = "parquet") -> None:
    """Replace what earlier runs left in the partitions of ``empty_runs`` with no rows; ``df`` gives the columns."""
    nothing = df.drop(partition_col).limit(0)
    for run in empty_runs:
        folder = f"{root}/{partition_col}={run}"
        if path_exists(df.sparkSession, folder):
            nothing.write.mode("overwrite").format(fmt).save(folder)


def write_run_partitions(df: DataFrame, root: str, partition_col: str = "execution_date",
                         fmt: str = "parquet") -> None:
    """Write ``df`` under ``root`` partitioned by ``partition_col``.

    Only the partitions present in ``df`` are replaced (dynamic overwrite), so
    re-running one weekly run never touches the folders of other runs.  Runs
    that may have lost all their rows go through ``clear_run_partitions``.  Rows
    are gathered by run first, large runs in several files; else every task
    would write a file for each run it meets.
    """
    (df.hint("rebalance", partition_col).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .format(fmt)
       .save(root))


def copy_run_partition(spark: SparkSession, root: str, run: str, others: list[str], partition_col: str = "execution_date",
                       fmt: str = "parquet") -> None:
    """Give the runs ``others`` the rows that ``run`` has under ``root``, replacing only their own partitions.

    The stored rows are written again as they lie, so there is no shuffle or sort however many runs there are.
    """
    rows = spark.read.format(fmt).load(f"{root}/{partition_col}={run}")
    with ThreadPoolExecutor(WRITES_AT_ONCE) as writes:
        list(writes.map(lambda other: rows.write.mode("overwrite").format(fmt).save(f"{root}/{partition_col}={other}"), others))


def read_run_partitions(spark: SparkSession, root: str, schema: T.StructType,
                        fmt: str = "parquet") -> DataFrame:
    """Read a run-partitioned folder back with a declared schema.

    Declaring the schema keeps the partition column as text instead of letting
    partition discovery turn ``2024-03-04`` into a date.
    """
    return spark.read.schema(schema).format(fmt).load(root)


def table_fingerprint(spark: SparkSession, data_dir: str, names: list[str]) -> tuple:
    """Paths, sizes and modification times of the files behind the named tables.

    Two reads with equal fingerprints see the same input, so work derived from
    it (such as a fitted model) can be reused within a session.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            parts.append((name, None))
            continue
        files = fs.listFiles(path, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
        parts.append((name, tuple(sorted(entries))))
    return tuple(parts)
