"""Where stored tables and checkpoints go.

Stored tables are written under the session's warehouse folder unless the
caller passes a folder.  Lineage is cut with ``DataFrame.checkpoint()`` into the
folder named by ``spark.checkpoint.dir``; the library only sets that folder
when the session left it unset, and then places it under the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_ROOT = "trialscope"


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder of a stored table: ``root/name``, or under the warehouse."""
    base = root.rstrip("/") if root else f"{warehouse_root(spark)}/{TABLE_ROOT}"
    return f"{base}/{name}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing an earlier copy."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def store(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet, replacing an earlier copy, and read it back."""
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, without rows if nothing is stored there yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set under the warehouse if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    folder = configured or f"{warehouse_root(spark)}/{TABLE_ROOT}/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` into the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
