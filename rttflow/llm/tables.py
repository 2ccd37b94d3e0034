"""Working tables in shared storage and distributed row numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rttflow.warehouse.store import new_work_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor costs a reread and not a recomputation,
    and lets several consumers share one computation.
    """
    path = new_work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: A key with more than this part of all rows is joined by broadcast; there can't be more such keys than its inverse.
HOT = 1 / 1024


def looked_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is in ``table``, with its columns; ``table`` has each key once.

    Rows of the few most frequent keys, at most 1 / ``HOT`` of them, stay where
    they are, so one key may hold any share of the rows. Null keys match nothing.
    ``rows`` is read three times and should be stored.
    """
    least = max(1, int(rows.count() * HOT))
    hot = rows.groupBy(key).count().where(F.col("count") > least).select(key)
    hot = staged(table.join(F.broadcast(hot), key, "left_semi"), "hot-keys")
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(rest.join(table, key))


def numbered(df: DataFrame, keys: list[str], order: list[str | Column], name: str) -> DataFrame:
    """``df`` with column ``name``: the row's position from 0 among the rows of its ``keys``, by ``order``.

    A window would sort every key's rows in one task. Here the rows are sorted
    by range over all tasks, numbered inside each task, and shifted by the
    counts of the tasks before, so one key may hold any share of the rows.
    Null keys form a key of their own. Equal rows get distinct numbers.
    """
    ranged = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    local = staged(
        ranged.select("*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_at")),
        "numbered",
    )
    runs = local.groupBy(*keys, "_task").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_task")) - F.col("_n")
    shift = runs.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col("_task").alias("_run"),
        (before - F.col("_first")).alias("_shift"),
    )
    same = F.col("_task") == F.col("_run")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    return local.join(shift, same).select(*df.columns, (F.col("_at") + F.col("_shift")).alias(name))
