"""Contiguous shards of near-equal byte size, cut on global prefix sums.

Documents are put in the order of their ids over range partitions. The byte total of each
partition gives the position at which it starts, so every document's global position follows from
one running sum within its own partition. Cutting the whole length into equal parts then gives
contiguous shards whose sizes differ by no more than one document at either end. Only ids, sizes
and checksums are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm.shared import written


def prefix_sums(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """Add ``bytes_before`` and ``rows_before``: sums over the rows that come earlier.

    ``rows`` has a size and a ``part`` column; parts are in order, and hold rows that are ordered
    among themselves by ``order``. With ``groups``, each group has sums of its own. No task reads
    more than one part of one group.
    """
    earlier = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*groups, "part").agg(F.sum("size").alias("b"), F.count("*").alias("n"))
    starts = totals.select(*[F.col(c).alias(f"of_{c}") for c in [*groups, "part"]],
                           F.coalesce(F.sum("b").over(earlier), F.lit(0)).alias("part_bytes"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_rows"))
    within = Window.partitionBy(*groups, "part").orderBy(*order)
    placed = rows.select("*", F.row_number().over(within).alias("nth"),
                         F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
                         .alias("so_far"))
    on = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in [*groups, "part"]]
    return placed.join(starts, on).select(
        *rows.columns, (F.col("part_bytes") + F.col("so_far") - F.col("size")).alias("bytes_before"),
        (F.col("part_rows") + F.col("nth") - 1).alias("rows_before"))


def balanced_shards(documents: DataFrame, n_shards: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, shard and slot.

    size is the number of UTF-8 bytes of the text plus one, so that empty and null texts count as
    well; text_crc32 is 0 for both. A document goes to the shard that its middle byte falls into.
    slot numbers the documents of a shard from 0 in the order of ids. Rows without an id come
    first; rows that share an id are ordered by checksum and size, and equal rows are
    interchangeable. A table without rows gives no rows, and fewer documents than shards leave
    some shards empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).alias("id"),
                            (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"))
    # Partition numbers hold only for one run of the plan, so they are written down with the rows.
    parts = written(rows.repartitionByRange("id", "text_crc32")
                    .withColumn("part", F.spark_partition_id()), "shard-parts")
    placed = prefix_sums(parts, [], ["id", "text_crc32", "size"])
    whole = parts.agg(F.sum("size")).first()[0] or 1
    middle = f"((2 * bytes_before + size) * {int(n_shards)}) div {2 * whole}"
    cut = placed.withColumn("shard", F.expr(middle).cast("int"))
    first = cut.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    return cut.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard",
        (F.col("rows_before") - F.col("first_row")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of ``documents`` with near-equal byte sizes."""
    shards = balanced_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), 16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
