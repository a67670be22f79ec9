"""The corpus operators applied to a folder of Parquet tables, each with its production parameters.

Every function takes the session and the folder and covers the whole tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweave.llm import clustering, decontaminate, language, packing, pii, quality, repeats, resampling, scoring, simhash, topk, urls
from gridweave.llm.common import in_remainder, table
from gridweave.llm.tokens import vocabulary
from gridweave.llm.vectors import whole_numbers


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash over 3-word shingles, and the component of documents at most 3 bits apart."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), words=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled documents; the rest are held out."""
    docs = table(spark, folder, "documents")
    held_out = in_remainder(F.col("doc_id"), 4, 2)
    found = language.identify(docs, language.profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document among training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pieces(table(spark, folder, "documents"), vocabulary(), size=2048)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), size=2048)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a passage of the benchmark, with the item and how well it agrees."""
    return decontaminate.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document: counts of plain identifiers, and the places of disguised ones too."""
    return pii.find_personal_data(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics, and whether it passes the plain limits and is no outlier of its language and source."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
    return quality.judge(table(spark, folder, "documents")).select(*columns)


ALLOWED = ["com/", "www.example.com/en/"]
BLOCKED = ["example.com/en/", "net/es/", "net/fr/"]


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the rule that fits it, and whether the page is allowed.

    A page's url ends in the number of the document it shows; the document's toxicity label is the page's.
    """
    pages, labels = table(spark, folder, "pages").select("page_id", "url"), table(spark, folder, "labels")
    shown = F.regexp_extract(urls.path_of(F.col("url")), r"/([0-9]{1,18})(?:\.html)?/?$", 1)
    bad = labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("bad"))
    labelled = pages.withColumn("doc_id", F.try_to_number(shown, F.lit("9" * 18)).cast("long")).join(bad, "doc_id", "left")
    return urls.judge_urls(labelled, ALLOWED, BLOCKED).select("page_id", "host", "path", "rule", "verdict", "template")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages to remove from each document because they occur earlier, with a document that keeps them."""
    found = repeats.repeated_passages(table(spark, folder, "documents"))
    passage = F.struct("start", "end", "n_words", "first_doc_id")
    return found.groupBy("doc_id").agg(F.array_sort(F.collect_list(passage)).alias("passages"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language-model score, learned from four fifths of the documents; the rest are held out."""
    docs = table(spark, folder, "documents")
    held_out = in_remainder(F.col("doc_id"), 5, 1)
    found = scoring.score_documents(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner products for every hundredth embedding, exact in steps of 1/1024."""
    vectors = whole_numbers(table(spark, folder, "embeddings"), scale=1024)
    return topk.highest_products(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and the tenth of the documents drawn by it."""
    weighed = resampling.weigh(table(spark, folder, "documents"), table(spark, folder, "benchmark"), longest=1, buckets=10_000)
    return resampling.draw(weighed, percent=10, seed=2024).select("doc_id", "n_features", "weight", "score", "rank")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster among 16, its distance, and how tight its cluster and the whole clustering are."""
    vectors = whole_numbers(table(spark, folder, "embeddings"), scale=64, size=64)
    found, centroids = clustering.cluster(vectors, clustering.first_centroids(vectors, k=16, seed=1), rounds=3)
    names = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    tight = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = tight.agg(F.sum("cluster_inertia").alias("inertia")).first()[0]
    of_cluster = tight.join(spark.createDataFrame(names, "cluster int, centroid_sha256 string"), "cluster")
    return found.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")
