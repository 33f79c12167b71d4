"""Steps that several operators share: stored intermediate tables, row
identities and gapless numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.sources import workspace


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes the rows below the session's shared checkpoint folder and reads
    them back, which cuts the lineage and survives lost executors."""
    path = workspace.new_lake(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: str = "text") -> Column:
    """Tells apart the texts of documents that have the same id, or none."""
    return F.xxhash64(F.col(text))


def select_rows(docs: DataFrame, chosen: DataFrame, how: str = "left_semi", once: bool = False) -> DataFrame:
    """Rows of `docs` whose doc_id and text are among `chosen` (doc_id, text_key),
    or not among them with `how` left_anti; a missing id equals a missing id. With
    `once`, rows with the same id and text are returned once."""
    named = lambda df, key: df.withColumn("_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))).withColumn("_key", key)
    rows = named(docs, text_key()).join(named(chosen, F.col("text_key")).select("_id", "_key"), ["_id", "_key"], how)
    return (rows.dropDuplicates(["_id", "_key"]) if once else rows).select(*docs.columns)


def with_place(df: DataFrame) -> DataFrame:
    """Adds where a row was read: `part` and `row`. Store the result before
    using it, so that both stay as they are."""
    row = F.monotonically_increasing_id()
    return df.withColumn("part", F.shiftright(row, 33)).withColumn("row", row)


def numbered(table: DataFrame, group: str, out: str) -> DataFrame:
    """Numbers the rows of every group from 0 without gaps, in (part, row) order.

    `table` is a stored table made by `with_place`. Rows are counted within each
    part, and the counts of earlier parts are added, so a group that holds most
    of the rows is numbered by as many tasks as it has parts.
    """
    counts = table.groupBy(group, "part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(group, "part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(group, "part").orderBy("row"))
    return (table.withColumn("_inside", inside).join(counts, [group, "part"])
            .withColumn(out, (F.col("_before") + F.col("_inside") - 1).cast("long")).drop("_before", "_inside"))
