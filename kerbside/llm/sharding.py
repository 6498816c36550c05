"""Shuffled training shards by a two-pass external shuffle.

Pass one scatters the records over buckets of bounded size with a seeded hash;
pass two shuffles each bucket in memory (Fisher-Yates) and writes it.  The shuffled
buckets, one after the other, are cut into shards of equal row counts, so a shard is
a run of whole buckets plus two cut ones and every slot number is known without a
global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kerbside.llm.components import stored


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int = 16,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write every row of ``docs`` in random order to ``shards`` folders below ``path``; return them as read back.

    The result holds the whole row in the struct ``record`` (so no column name can
    clash), its ``shard`` (0-based; row counts differ by at most one) and its ``slot``
    there (gapless from 0).  Rows are stored with a number each and scattered by the hash
    of ``key`` and number, so rows with one key, or without any, spread over all buckets,
    each in a slot of its own.  Null and empty texts count as no bytes.  An empty table gives an empty result.  Columns must be orderable (no maps).
    """
    record = F.struct(*[docs[f"`{c}`"] for c in docs.columns])
    size = F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(64)
    rows = stored(docs.select(record.alias("record"), F.col(key).alias("key"), size.alias("size"), F.monotonically_increasing_id().alias("number")), "numbered")
    total = rows.agg(F.sum("size")).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))

    bucket = F.pmod(F.xxhash64(F.lit(seed), "key", "number"), F.lit(buckets)).alias("bucket")
    counts = rows.select(bucket).groupBy("bucket").count()
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = counts.select(
        "bucket",
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"),
        F.sum("count").over(whole).alias("n_rows"),
    )

    shuffled = (
        rows.select(bucket, F.struct(F.xxhash64(F.lit(seed + 1), "key", "number").alias("order"), "number", "record").alias("r"))
        .groupBy("bucket")
        .agg(F.shuffle(F.sort_array(F.collect_list("r")), seed).alias("records"))
        .join(starts, "bucket")
        .select("first", "n_rows", F.posexplode("records").alias("pos", "r"))
    )
    place = F.col("first") + F.col("pos")
    placed = shuffled.select(F.col("r.record").alias("record"), place.alias("place"), "n_rows").select(
        "record",
        F.expr(f"cast(place * {shards} div n_rows as int)").alias("shard"),
        F.expr(f"place - ((place * {shards} div n_rows) * n_rows + {shards - 1}) div {shards}").alias("slot"),
    )
    placed.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    spark: SparkSession = docs.sparkSession
    return spark.read.schema(placed.schema).parquet(path)


def shard_listing(sharded: DataFrame, text: str = "text") -> DataFrame:
    """One row per document of written shards: its size and checksum, its shard and its slot.

    ``size`` is the text's UTF-8 length plus one separator byte; a null text counts as empty.
    """
    body = F.coalesce(F.col(f"record.{text}"), F.lit(""))
    return sharded.select(
        F.col("record.doc_id").alias("doc_id"),
        (F.octet_length(body) + F.lit(1)).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
