"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkit.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest id reachable, for every id in the
    columns ``a`` and ``b`` of ``links``. Repeated links and loops change nothing;
    ids that no link names are not in the result.

    In each round a node takes the smallest label among its neighbours, then that
    label's own label, so labels travel twice as far each time. Labels are written
    to the checkpoint folder after each round: a lost executor costs one round, and
    the joins read plain tables whose crowded keys Spark can split.
    """
    checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")).checkpoint()
    while True:
        heard = both.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "component")
        least = heard.union(labels).groupBy("node").agg(F.min("component").alias("component")).checkpoint()
        of = least.select(F.col("node").alias("component"), F.col("component").alias("_further"))
        further = least.join(of, "component").select("node", F.col("_further").alias("component")).checkpoint()
        # Labels only ever fall, so equal sums mean that none has changed.
        before, after = (t.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0] for t in (labels, further))
        labels = further
        if before == after:
            return labels
