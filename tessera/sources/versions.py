"""Tables kept as versions: a run writes a new one, readers see the newest that is complete.

No earlier file is changed or removed, so a run that stops half-way leaves the
table as it was, and a reader keeps the version it started with.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run() -> str:
    """An id for one run of a job; ids sort by the time the run started."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any file system Spark reads."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def read_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of ``table``, or None before the first."""
    if not path_exists(spark, f"{table}/versions"):
        return None
    newest = spark.read.schema("version string").json(f"{table}/versions").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{table}/data/{newest}")


def write_version(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the new version of ``table`` and read it back; ``df`` may read the version before."""
    spark, version = df.sparkSession, new_run()
    df.write.parquet(f"{table}/data/{version}")
    # Written last: until then readers keep to the version before.
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").json(f"{table}/versions")
    return spark.read.schema(df.schema).parquet(f"{table}/data/{version}")
