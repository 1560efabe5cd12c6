"""Where jobs write tables: fresh folders under a folder that all machines share.

On a cluster ``spark.checkpoint.dir`` names a folder every executor and the
driver share (HDFS, object storage, a network mount); without it the session's
warehouse folder serves.  Jobs write their tables, and cut long lineages, in a
new folder beneath it for every run, so a rerun never overwrites or deletes an
earlier result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, or its warehouse folder if it has none."""
    folder = (
        spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder path, not yet existing, for one run of ``job``."""
    return f"{shared_folder(spark)}/bazaarlens/{job}-{uuid.uuid4().hex[:16]}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back.

    Reading the written files back cuts the lineage: later steps restart
    from the stored table, not from the plan that built it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder; none if it does not exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
