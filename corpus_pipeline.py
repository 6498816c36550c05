"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, sf_dir): ``docs`` has the columns of the
documents table, ``sf_dir`` is the folder with the labels and the benchmark.  Its result
is written as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import decontamination, jaccard_join, packing, quality, toxicity
from kerbside.llm.components import stored
from kerbside.llm.jobs import rank_file, read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not."""
    model = toxicity.train(toxicity.labelled_sample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")))
    return toxicity.without_toxic(docs, model)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the sample of documents that is like those labelled as good."""
    return quality.good_rows(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep one row: that with the smallest id, one without an id only if none has any.

    The rows are stored with a number each, as ids may be null or repeated.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("number"))
    rows = stored(docs.select(F.struct("*").alias("document"), place.alias("place")), "numbered")
    groups = jaccard_join.near_duplicate_groups(rows, "place", "document.text")
    first = groups.where("place.number = component_id.number").select("place.number")
    return rows.join(first, F.col("place.number") == F.col("number"), "left_semi").select("document.*")


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    found = decontamination.benchmark_spans(docs, read_table(spark, sf_dir, "benchmark"))
    clean = found.select("row", decontamination.without_spans("text", "spans").alias("text"))
    made = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return clean.select(*[made.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences of 1024 ids."""
    return packing.pack_documents(docs, rank_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result but the last is stored in the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
