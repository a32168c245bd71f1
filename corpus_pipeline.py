"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table. All but the last
return the columns of ``docs``, so their results can be written and read again
between stages: a run that breaks off goes on from the last table written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkit.llm import language, lines, mixing, near
from eventkit.llm.jobs import pack_documents
from eventkit.session import checkpoint_dir, scratch_dir
from eventkit.sources.tables import table_path

# Below this probability a text's language is a guess.
LEAST_LANGUAGE_SCORE = 0.5
# Stranger texts are in none of the languages, even if one of them is the likeliest.
MOST_STRANGE = 1.0
# Ordinary texts have about as many common words of their language as its other texts, 1.
LEAST_FAMILIAR = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any letter, those whose language isn't clear, and those
    in a language that no document states. The model learns from the languages that the
    documents state."""
    checkpoint_dir(spark)
    sample = language.training_texts(docs)[0].checkpoint()
    model, words = language.train(sample), language.vocabularies(sample)
    return docs.where(language.in_known_language(docs, model, LEAST_LANGUAGE_SCORE, MOST_STRANGE, known_words=words, least_familiar=LEAST_FAMILIAR))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 50 words or more that occurred before. Documents that have
    no text left are dropped; ``n_chars`` follows the text."""
    cut = lines.remove_repeated_lines(docs).where("lines_removed = 0 or trim(text) != ''")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group with four fifths of their five-word
    shingles in common: the one with the smallest ``doc_id``."""
    return near.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents so that sources count by the square root of their size."""
    weights = mixing.tempered_weights(mixing.source_sizes(docs), 0.5)
    return mixing.mix_sources(docs, weights).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; the tables between them are written
    to the checkpoint folder."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
