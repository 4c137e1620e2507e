"""Written intermediate tables and stable row identities for the corpus operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moundkit.operators.joins import bounded_broadcast
from moundkit.session import new_work_dir

#: The columns of a row's identity: the hash of its file's path, and its place in that file.
ROW = ["_row_file", "_row_at"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The written files stand for the lineage behind them: a lost executor costs
    a reread, and values such as row numbers stay as they were written.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _reads_rows_once(df: DataFrame) -> bool:
    """Whether ``df`` is a scan under filters and projections, so that no row comes twice and reruns give the same ones."""
    plan = df._jdf.queryExecution().analyzed()
    if not plan.deterministic():
        return False
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.children().head()
    return plan.children().isEmpty()


def _place() -> list[Column]:
    return [F.xxhash64("_metadata.file_path").alias(ROW[0]), F.col("_metadata.row_index").alias(ROW[1])]


def with_row_identity(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` over files, and the same with its rows' identity in the ``ROW`` columns.

    Ids in the data can be null or repeated; the place of a row in its file
    can't. What isn't simply read from files, such as a join that repeats
    rows, is written first. Columns of ``df`` that are named like ``ROW`` give way.
    """
    if _reads_rows_once(df):
        try:
            return df, df.withColumns(dict(zip(ROW, _place())))
        except AnalysisException:  # read, but not from files
            pass
    df = stored(df, "rows")
    return df, df.withColumns(dict(zip(ROW, _place())))


def few_rows(df: DataFrame, label: str) -> DataFrame:
    """``df`` written, and broadcast if it turns out to be small: large rows that meet it then stay where they are."""
    return bounded_broadcast(stored(df, label))


def pick_rows(df: DataFrame, listed: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` (over files) whose identity is in ``listed``, or with ``left_anti`` the others.

    All columns stay, whatever their names.
    """
    whole = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row"), *_place())
    return whole.join(few_rows(listed.select(*ROW), "listed"), ROW, how).select("row.*")


def whole_text(column: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def sampled(df: DataFrame, most: int, *key: Column | str) -> DataFrame:
    """About ``most`` rows of ``df`` (all, if it has fewer), chosen by a hash of ``key``."""
    share = min(1.0, most / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(F.lit(most), *key), F.lit(1_000_000)) < round(share * 1_000_000))
