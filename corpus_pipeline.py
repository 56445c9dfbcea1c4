"""Prepares a corpus for training: filters it, removes copies, mixes its sources and encodes it.

Each stage takes the documents that the one before it returned. Between stages
they are written as Parquet, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm import bpe, exact_copies, mixing, quality_rules, simhash
from innsight.llm.batches import small_batches
from innsight.operators.lookup import sized_broadcast
from innsight.sources import storage, tables


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; they learn from the table ``labels``."""
    model = quality_rules.fit(docs, tables.load(spark, sf_dir, "labels"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(row.alias("row"), quality_rules.judge(F.col("text"), model).alias("result")).where("result.kept").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of those with the same text, and one row of it."""
    path = f"{storage.run_folder(spark, 'exact-copies')}/kept"
    exact_copies.find_copies(docs).where("kept").withColumn("full", F.when(F.col("group_size") > 1, F.sha2(F.coalesce("row.text", F.lit("")), 256))).write.parquet(path)
    kept = spark.read.parquet(path)
    # Rows of a group that share their id, or have none, are all kept up to here.
    repeated = sized_broadcast(kept.where("full is not null").groupBy("full").count().where("count > 1").select("full"))
    several = kept.join(repeated, "full", "left_semi").groupBy("full").agg(F.min("row").alias("row"))
    return kept.join(repeated, "full", "left_anti").select("row").union(several.select("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Ids may repeat or be missing, so rows are told apart by a number of their own. It
    is stored beside them, as it could change if the rows were computed again.
    """
    path = f"{storage.run_folder(spark, 'near-copies')}/docs"
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    docs.select(F.monotonically_increasing_id().alias("place"), row.alias("row"), simhash.simhash(F.col("text")).alias("fingerprint")).write.parquet(path)
    stored = spark.read.parquet(path)
    groups = simhash.near_duplicates(stored.select(F.col("place").alias("doc_id"), "fingerprint"))
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "place")
    ids = stored.select("place", F.col("row.doc_id").alias("id"))
    members = groups.select(F.col("doc_id").alias("place"), "component_id").where("place <> component_id")
    # Only documents that have company need a choice; the others are groups of their own.
    several = members.select("component_id").distinct()
    members = members.union(several.select("component_id", "component_id")).join(ids, "place")
    first = members.groupBy("component_id").agg(F.min(order).alias("first"))
    dropped = members.join(first, "component_id").where("place <> first.place").select("place")
    return stored.join(sized_broadcast(dropped), "place", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding them restores its text.

    They are stored here, as the size of batches holds for jobs and not for a DataFrame.
    """
    path = f"{storage.run_folder(spark, 'encoding')}/encoded"
    encoded = bpe.encode_and_compare(docs, bpe.ranks_path(), carry=["doc_id", "source"])
    with small_batches(spark):
        encoded.select("row.doc_id", "row.source", "ids", "restored").write.parquet(path)
    return spark.read.parquet(path)


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the encoded corpus."""
    folder = storage.run_folder(spark, "corpus")
    docs = tables.load(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
