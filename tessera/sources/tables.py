"""Reading the catalogue tables from a folder of Parquet files.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``responses``: every captured HTTP response of every crawl.
* ``crawls``: one row per crawl with its request settings and outcome.
* ``exports``: records written by earlier pruning runs, one JSON doc per row.
* ``rule_keys``: the key lists of the cleaning rules.
* ``label_groups``: small label-to-group mappings used by the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.rules import Rules
from tessera.session import output_dir

TABLES = ("responses", "crawls", "exports", "rule_keys", "label_groups")


def table_path(data_dir: str, name: str) -> str:
    """Where the table ``name`` lies in the data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the data folder ``data_dir``.

    Captured JSON may repeat a key in an object. That is valid, and the last value
    counts; Spark's JSON functions refuse it unless the session allows it.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.parquet(table_path(data_dir, name))


def spread(scan: DataFrame) -> DataFrame:
    """Spread a freshly read table over all cores when it has fewer splits than cores.

    Parsing JSON bodies and rewriting records is CPU work per row. A large
    table already has far more splits than cores and is left as it is; a
    small one (a few files of one row group each) would otherwise be parsed
    by one or two tasks.

    Only call this on a scan: asking a plan with a shuffle for its partition
    count runs that shuffle under adaptive execution.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() < cores:
        return scan.repartition(cores)
    return scan


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """:func:`read_table`, spread over all cores when the table is small."""
    return spread(read_table(spark, data_dir, name))


def read_rules(spark: SparkSession, data_dir: str) -> Rules:
    """The cleaning rules of the data folder's ``rule_keys`` table."""
    return Rules.from_table(read_table(spark, data_dir, "rule_keys"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage: later steps read the files, so a lost executor costs only
    the step it was running.
    """
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
