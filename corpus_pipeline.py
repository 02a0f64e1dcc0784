"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those that
go on; the last one returns their token ids with their places in the training
sequences, which ``packing.join_sequences`` puts together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import language, near_texts, packing, quality, queries, secrets
from riskloom.llm.storage import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines, then documents that the quality rules reject."""
    judged = quality.judge_quality(docs, carry=["lang", "source"]).where("kept")
    return judged.select("doc_id", F.col("cleaned").alias("text"), "carried.*", F.length("cleaned").cast("long").alias("n_chars")).select(COLUMNS)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents without letters and label those that have no label.

    Documents whose language can't be told from the labelled ones stay unlabelled.
    """
    model = language.train(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    found = language.identify(docs, model, carry=["text", "lang", "source", "n_chars"]).where(F.col("lang_pred") != language.UNKNOWN)
    sure = F.when(F.col("score") >= model.least_score, F.col("lang_pred"))
    return found.select("doc_id", "carried.*", sure.alias("found")).withColumn("lang", F.coalesce("lang", "found")).select(COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Rows are told apart by a number of their own, as ids may be missing, repeated
    or shared by different texts.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), *COLUMNS), "rows")
    groups = stored(near_texts.near_text_groups(rows, id_col="row").select(F.col("doc_id").alias("row"), "component_id"), "groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "row")
    first = groups.join(rows.select("row", order.alias("order")), "row").groupBy("component_id").agg(F.min("order").alias("first"))
    copies = stored(groups.join(first.select("first.row"), "row", "left_anti").select("row"), "copies")
    copies = F.broadcast(copies) if copies.count() <= near_texts.MOST_BROADCAST else copies
    return rows.join(copies, "row", "left_anti").select(COLUMNS)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    ratios = secrets.likelihood_ratios(secrets.model_samples(docs))
    found = secrets.find_secrets(docs, ratios, carry=["lang", "source"])
    text = secrets.masked(F.col("text"), F.array_sort(F.concat("known", "random")))
    return found.select("doc_id", text.alias("text"), "carried.*").withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' token ids in training sequences; a row per piece."""
    return packing.pack(queries.document_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [("quality rules", clean), ("language", known_language), ("near copies", one_of_each), ("secrets", without_secrets), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read again by the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
