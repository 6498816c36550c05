"""The text jobs over a folder of tables: each takes (spark, base_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import decontamination, exact_dedup, jaccard_join, packing, quality, sharding, toxicity, urls, warc
from kerbside.session import hand_over_in_small_batches, scratch_path
from kerbside.sources.readers import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    hand_over_in_small_batches(spark)
    return spark.read.parquet(table_path(base_dir, name))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shuffled shards of equal row counts, listed as written."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return sharding.shard_listing(sharding.write_shards(docs, scratch_path(spark, "shards")))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stays of those with its text."""
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the group of near-duplicates that it belongs to."""
    return jaccard_join.near_duplicate_groups(read_table(spark, base_dir, "documents"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    docs, benchmark = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    return decontamination.contamination_report(docs, benchmark)


def rank_file(tokenizers: str | None = None) -> str:
    """The vocabulary's file in the folder ``tokenizers``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 ids."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), rank_file())


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to WARC archives in the shared folder, listed as read back."""
    return warc.archive_catalogue(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return urls.judge(read_table(spark, base_dir, "pages").select("page_id", "url"), urls.train(urls.labelled_urls(spark)))


def quality_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents drawn as good text, with their weights."""
    return quality.good_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by its id: its label is kept from training, to measure accuracy with."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has learned from the labels of those not held out."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    model = toxicity.train(toxicity.labelled_sample(docs, labels.where(~held_out())))
    scored = toxicity.with_predictions(toxicity.score_documents(docs, model))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
