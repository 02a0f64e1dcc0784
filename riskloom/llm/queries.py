"""The operators applied to the tables of a data folder: ``documents``, ``pages`` and ``embeddings``.

Vocabulary files come from the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    byte_bpe,
    importance,
    language,
    licenses,
    near_texts,
    near_vectors,
    packing,
    phrases,
    quality,
    secrets,
    sharding,
    token_archive,
    url_rules,
)
from riskloom.llm.storage import scratch_path
from riskloom.llm.tokenize import token_ids

SEQUENCE_TOKENS = 1024
SITE_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def vocabulary_file(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archived_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as a Huffman-coded archive and check what reads back: place, number and CRC of each document's ids."""
    path = scratch_path(spark, "archive")
    token_archive.write_archive(token_ids(_table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.json"), end_id=0), path)
    return token_archive.read_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL, by site rules first and the categories of unwanted sites after."""
    rules = [url_rules.site_rule(*r) for r in SITE_RULES] + url_rules.category_rules()
    judged = url_rules.judge_urls(_table(spark, data_dir, "pages"), rules)
    by_site = F.col("level") == 1
    return judged.select("page_id", "host", "path", F.when(by_site, F.col("rule")).alias("rule"), "verdict", F.when(~by_site, F.col("rule")).alias("blocked_word"))


def judged_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each document by line and say whether enough of it is left to keep."""
    return quality.judge_quality(_table(spark, data_dir, "documents")).drop("cleaned", "carried")


def round_trip_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with a byte-pair vocabulary, decode the ids, and give digests of both."""
    ranks = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(_table(spark, data_dir, "documents"), ranks), ranks)
    digest = lambda c: F.sha2(F.col(c).cast("binary"), 256)
    return decoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), digest("id_list").alias("ids_sha256"), digest("decoded").alias("decoded_sha256"))


def found_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the secrets of each known form in each document and list the places of all secrets."""
    docs = _table(spark, data_dir, "documents")
    found = secrets.find_secrets(docs, secrets.likelihood_ratios(secrets.model_samples(docs)))
    kinds = [f.kind for f in secrets.FORMS]
    # A second parameter of the lambda, even one with a default, would receive the span's index.
    counts = [F.size(F.filter("known", lambda s: s["kind"] == k)).cast("long").alias(f"n_{kind}") for k, kind in enumerate(kinds)]
    names = [*kinds, "random"]
    return found.select("doc_id", *counts, F.sha2(secrets.described(F.col("known"), names).cast("binary"), 256).alias("base_sha256"), secrets.described(F.concat("known", "random"), names).alias("spans"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return near_texts.near_text_groups(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licence notices in all documents with their families."""
    docs = _table(spark, data_dir, "documents")
    return licenses.find_licenses(docs, licenses.train(licenses.sample_paragraphs(docs)))


def document_pieces(docs: DataFrame) -> DataFrame:
    """The documents' token ids in pieces of at most SEQUENCE_TOKENS, each with the CRC of its ids."""
    pieces = packing.cut_pieces(token_ids(docs, vocabulary_file("byte_bpe_50k.json"), end_id=2), SEQUENCE_TOKENS)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible; a row per piece, with the CRC of its ids."""
    return packing.pack(document_pieces(_table(spark, data_dir, "documents")).drop("ids"), SEQUENCE_TOKENS)


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model that has seen two thirds of the labels, and mark the other third."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each embedding's near copies and keep one vector of each group."""
    return near_vectors.near_vectors(_table(spark, data_dir, "embeddings"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the twentieth of the longer documents that looks most like the benchmark texts; a row per document."""
    drawn = importance.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def dealt_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards whose numbers of rows differ by one at most."""
    dealt = sharding.deal_rows(_table(spark, data_dir, "documents"), n_shards=8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mined_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each language's strongest phrases of two to four words."""
    return phrases.mine_phrases(_table(spark, data_dir, "documents"))
