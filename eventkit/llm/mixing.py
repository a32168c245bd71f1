"""Mixing sources to target weights by repeating documents.

Each source has a mean repetition rate that takes it to its target share. A
document's number of copies is drawn from a Poisson distribution with that mean:
a hash of the document picks a point between 0 and 1, and the distribution is
inverted there. So the draw is the same whenever and wherever it is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkit.session import checkpoint_dir, shuffle_partitions

# Rates of so many bytes at most are sent to every task; more are joined by source.
_SENT_BYTES = 16 << 20
# Larger rates are drawn as a sum of several draws: exp(-rate) must not vanish.
_LARGEST_RATE = 500


def tempered_weights(sizes: DataFrame, power: float) -> DataFrame:
    """``source`` and ``weight`` from ``source`` and ``size``: small sources get more
    than their share if ``power`` is below 1, and all the same if it is 0."""
    return sizes.where("size > 0").select("source", F.pow("size", F.lit(power)).alias("weight"))


def source_sizes(docs: DataFrame) -> DataFrame:
    """``source`` and ``size``, the characters of its texts."""
    return docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size"))


def repetition_rates(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """``source`` and its mean number of copies, ``rate``, with which the corpus
    keeps its size and the sources named in ``weights`` share what they had together
    in proportion to their weights. Other sources have the rate 1."""
    named = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")) & (F.col("w.weight") >= 0) & (F.col("size") > 0), "left").select("s.source", "size", "weight")
    totals = named.where("weight is not null").agg(F.sum("size").alias("_size"), F.sum("weight").alias("_weight"))
    rate = F.when(F.col("weight").isNotNull() & (F.col("_weight") > 0), F.col("weight") / F.col("_weight") * F.col("_size") / F.col("size"))
    # One row of totals.
    return named.join(F.broadcast(totals)).select("source", F.coalesce(rate, F.lit(1.0)).alias("rate"))


def _point(*of: Column) -> Column:
    """A number from 0 to below 1 that the values determine."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` repeated so that the sources have their target shares, in random
    order, with ``copy`` numbering a document's copies from 1.

    ``weights`` has ``source`` and ``weight``. Shares are of characters and hold on
    average: a document may have no copy, as its rate says. Sources without a weight,
    or without any text, are repeated at the rate 1; a null source is a source.
    Repeated rows have equally many copies.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / _LARGEST_RATE))
    rate = F.col("rate") / F.col("parts")
    # P(at most n copies) for n = 0, 1, ... as far as a point can tell it from 1.
    terms = F.sequence(F.lit(1), F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int"))
    step = F.aggregate(
        terms,
        F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("sums")),
        lambda s, n: F.struct((s["p"] * rate / n).alias("p"), F.concat(s["sums"], F.array(F.element_at(s["sums"], -1) + s["p"] * rate / n)).alias("sums")),
        lambda s: s["sums"],
    )
    rates = repetition_rates(source_sizes(docs).checkpoint(), weights).withColumn("parts", parts).select("source", "parts", step.alias("sums")).checkpoint()
    size = rates.agg(F.sum(F.size("sums") * 8 + F.coalesce(F.octet_length("source"), F.lit(0)) + 64)).first()[0] or 0

    # Each row stays in one column, so its own columns may have any name.
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    row = [F.lit(seed), F.col("row.doc_id"), F.col("row.text")]
    drawn = F.aggregate(F.sequence(F.lit(1), F.col("parts").cast("int")), F.lit(0), lambda n, part: n + F.size(F.filter("sums", lambda below: below <= _point(*row, part))))
    joined = rows.join(F.broadcast(rates) if size <= _SENT_BYTES else rates, F.col("row.source").eqNullSafe(F.col("source")))
    copies = joined.select("row", F.posexplode(F.array_repeat(F.lit(0), drawn)).alias("before", "nothing")).select("row", (F.col("before") + 1).alias("copy"))
    # A copy's place is random, and so is the task that it goes to.
    place = F.xxhash64(*row, "copy", F.lit("place"))
    return (
        copies.withColumn("place", place)
        .repartition(shuffle_partitions(spark), "place")
        .sortWithinPartitions("place")
        .select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != "copy"], "copy")
    )
