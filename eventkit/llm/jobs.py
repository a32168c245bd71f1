"""Jobs over the corpus tables: each reads ``<base_dir>/<table>.parquet`` whole."""

from __future__ import annotations

import hashlib
import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkit.llm import clusters, fingerprints, language, lines, manifest, mixing, near, packing, passages, search, secrets, warc
from eventkit.session import checkpoint_dir, scratch_dir, shuffle_partitions
from eventkit.sources.tables import table_path


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by a model that learned from two thirds of
    the documents' ids; ``held_out`` marks the others."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint, held against an edited form of its text and
    against another document."""
    return fingerprints.edited_likeness(spark.read.parquet(table_path(base_dir, "documents")))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens. The
    tokenizer is ``word_bpe_49k.json`` in ``TOKENIZER_DIR`` unless given."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    checkpoint_dir(docs.sparkSession)
    return packing.pack(packing.pieces(docs.select("doc_id", "text"), path).checkpoint())


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, packed."""
    return pack_documents(spark.read.parquet(table_path(base_dir, "documents")))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by 85 % or more."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return near.near_duplicates(docs, words=3, percent=85)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, by patterns and by a model of random strings that
    learned from what the patterns find."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    return secrets.scan(docs, secrets.train(secrets.labelled_tokens(docs)))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all pages as web archives under the checkpoint folder and returns what
    the archives say of each."""
    folder = scratch_dir(spark, "archives")
    warc.write_archives(spark.read.parquet(table_path(base_dir, "pages")), folder, shards=shuffle_partitions(spark))
    return warc.read_archives(spark, folder, payloads=False).drop("url", "payload")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that occurred before."""
    return lines.remove_repeated_lines(spark.read.parquet(table_path(base_dir, "documents")))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest inner product."""
    vectors = spark.read.parquet(table_path(base_dir, "embeddings")).select("vec_id", search.whole_vectors("embedding", 64).alias("vector"))
    return search.top_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, repeated so that sources count by the square root of their size."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return mixing.mix_sources(docs, mixing.tempered_weights(mixing.source_sizes(docs), 0.5))


def documents_without_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's words that are in no 13 words that an earlier document holds:
    how many go, and a digest of those that stay."""
    cut = passages.remove_repeated_passages(spark.read.parquet(table_path(base_dir, "documents")))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """A Merkle manifest of all documents by language, and whether it notices that the
    capitals A-Z of every third text or so became small."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    fields = ["doc_id", "source", "lang", "n_chars"]
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, manifest.row_digest(*fields, small))
    leaves = docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("place"), manifest.row_digest(*fields, "text").alias("leaf"), F.struct("doc_id", tampered.alias("tampered")).alias("row"))
    found = manifest.proofs(leaves).withColumn("folded_root", manifest.folded(F.coalesce("row.tampered", "leaf"), "siblings"))
    return found.select("row.doc_id", "leaf", "subroot", "root", manifest.proof_digest("siblings").alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def clustered_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """All vectors of 64 components in 8 clusters, after 10 rounds from vectors that a
    hash of their ids picks. Components count in steps of 1/1024; vectors with one of
    131,072 or more in size take no part, as their squared distances wouldn't fit."""
    vectors = spark.read.parquet(table_path(base_dir, "embeddings")).select("vec_id", search.whole_vectors("embedding", 1024).alias("vector"))
    fits = F.forall("vector", lambda x: F.abs(x) < clusters.LARGEST)
    vectors = vectors.where((F.size("vector") == clusters.COMPONENTS) & fits)
    picked = vectors.where("vec_id is not null").orderBy(F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256), "vector").limit(8)
    assigned, centroids = clusters.cluster(vectors, [r.vector for r in picked.collect()], rounds=10)
    assigned = assigned.checkpoint()
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # eight rows
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    of = lambda values, kind: F.element_at(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster") + 1)
    return assigned.select(
        "vec_id",
        "cluster",
        "distance",
        of([inertia.get(k, 0) for k in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of(digests, "string").alias("centroid_sha256"),
    )
