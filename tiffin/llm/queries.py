"""The operators of this package over whole corpus tables, one function (spark, tables_dir) each."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm import (
    bpe,
    centroids,
    language,
    mixing,
    near_vectors,
    nearest,
    ngram_scores,
    sharding,
    shingle_join,
    substrings,
    token_alignment,
    token_counts,
)
from tiffin.llm.tables import read, stored

EMAIL = r"[A-Za-z0-9_.+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"


def tokenizer_path(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts_after_masking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, before and after its e-mail addresses are masked."""
    counted = token_counts.count_tokens(read(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_path())
    counted = (counted.withColumn("n_tokens", F.col("tree_tokens")[1])
               .withColumn("edits", token_counts.replacements(EMAIL, "<email>")("text")))
    return token_counts.apply_edits(counted, tokenizer_path()).select(
        "doc_id", "n_tokens", F.size("edits").alias("n_edits"), F.col("tree_tokens")[1].alias("n_tokens_after"), "chars_encoded")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents, with sources weighing 1, 2, 3 in turn, takes of each."""
    return mixing.mix(read(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "first_slot")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are at least 85 % alike."""
    return (shingle_join.near_duplicates(read(spark, tables_dir, "documents"), size=4, percent=85)
            .select("doc_id", "n_shingles", "component_id"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    encoded = bpe.encode_documents(read(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_path())
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier document, and a digest of the rest."""
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return (substrings.remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
            .select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256")))


def language_model(docs: DataFrame) -> language.Model:
    return language.train(docs.select("text", F.lower(F.substring("lang", 1, 2)).alias("language")))


def with_language(docs: DataFrame) -> DataFrame:
    """Language of each document from its text, its declared `lang` and its source's other documents."""
    return language.identify(docs, language_model(docs), F.col("text"), F.col("lang"), F.col("source"), F.lit(None).cast("string"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; `kept` is false where no known language is found."""
    found = with_language(read(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source"))
    return found.select("doc_id", "language", "confidence", F.coalesce(F.col("language") != language.UNKNOWN, F.lit(False)).alias("kept"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page from its words, its markup, its address suffix and its host."""
    pages = read(spark, tables_dir, "pages")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]{2})""", 1)
    words = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&[#\w]+;", " ")
    found = language.identify(pages, language_model(read(spark, tables_dir, "documents")), words, declared, host,
                              F.substring_index(host, ".", -1))
    return found.select("page_id", "url", "language", "confidence")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings for every twentieth one."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def close_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of at least 0.93."""
    return near_vectors.close_groups(read(spark, tables_dir, "embeddings"), cosine=0.93)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the other documents' runs of up to three words predict each document."""
    return ngram_scores.score(read(spark, tables_dir, "documents"))


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary cover every document, with a digest of the groups."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = token_alignment.align_documents(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("written") == "", "").otherwise(F.sha2("written", 256))
    counted = aligned.select("doc_id", "n_a", "n_b", F.size("groups").cast("long").alias("n_groups"), digest.alias("groups_sha256"), "links")
    return token_alignment.with_link_counts(counted).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty clusters of the embeddings with 64 components, with their inertia and a digest of each centroid."""
    rows, found = centroids.cluster(read(spark, tables_dir, "embeddings"), width=64)
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(found.tolist())]
    totals = (rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
              .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # one row for each cluster
              .join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster"))
    return rows.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """The shard of every document by its id, its place there, and its shard if there were one more."""
    raw = F.coalesce("text", F.lit("")).cast("binary")
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(raw) + 8).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"), F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), shards).alias("shard"), sharding.shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))
    return sharding.with_slots(stored(docs, "sharded-documents"), ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
