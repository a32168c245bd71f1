"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of a tree for each of their groups; the groups' roots are the leaves
of one more tree. A proof holds a leaf's siblings on every level up to the root. Every
node starts with the segment that leads to its parent. Then the nodes are joined with
themselves: each appends the segment of the node that its own leads to, which doubles the
distance. So a few joins complete the proofs, however high the tree. Leaves below the
same parent share its proof and are joined with it last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventkit.operators.scan import number_rows
from eventkit.session import checkpoint_dir

# Nodes that have a parent in common.
RUN = 8
# So many groups' sizes are sent to every task; with more, rows are joined with them.
FEW_GROUPS = 10_000


def row_digest(*columns: Column | str) -> Column:
    """The SHA-256 of these columns: of each value's UTF-8 size, a colon and the value,
    or of a dash for a null."""
    parts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in parts]), 256)


def folded(leaf: Column | str, siblings: Column | str) -> Column:
    """The root that a leaf and its siblings lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, leaf, lambda below, at: F.sha2(F.concat(at["left"], below, at["right"]), 256))


def proof_digest(siblings: Column | str) -> Column:
    return F.sha2(F.array_join(F.transform(siblings, lambda at: F.concat(at["left"], at["right"])), ""), 256)


def _segment(digests: Column, position: Column) -> Column:
    """What stands to the left and right of one digest of a run."""
    left, right = F.slice(digests, 1, position), F.slice(digests, position + 2, RUN)
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _parent(place: Column | str) -> Column:
    place = F.col(place) if isinstance(place, str) else place
    return ((place - F.pmod(place, F.lit(RUN))) / RUN).cast("long")


def _node(tree: Column, level: int, place: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), F.lit(level).alias("level"), place.cast("long").alias("place"))


def _climbed(nodes: DataFrame, level: int, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Builds trees from the ``nodes`` of one level (``tree``, ``place``, ``digest`` and
    ``size``, the number of the tree's nodes on it, ``most`` at most). Returns the links
    from each node to its parent, and the trees' roots with their ``level``."""
    links, roots = [], []
    while True:
        roots.append(nodes.where("size = 1").select("tree", "digest", _node(F.col("tree"), level, F.col("place")).alias("node")))
        if most <= 1:
            return links, reduce(DataFrame.union, roots)
        runs = (
            nodes.where("size > 1")
            .groupBy("tree", _parent("place").alias("place"))
            .agg((_parent(F.any_value("size") - 1) + 1).alias("size"), F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("members"))
            .select("tree", "place", "size", F.col("members.digest").alias("digests"))
            .checkpoint()
        )
        each = runs.select("tree", "place", "digests", F.posexplode("digests").alias("at", "_"))
        links.append(
            each.select(
                _node(F.col("tree"), level, F.col("place") * RUN + F.col("at")).alias("node"),
                _node(F.col("tree"), level + 1, F.col("place")).alias("up"),
                F.array(_segment(F.col("digests"), F.col("at"))).alias("siblings"),
                F.lit(None).cast("string").alias("subroot"),
            )
        )
        nodes = runs.select("tree", "place", "size", F.sha2(F.array_join("digests", ""), 256).alias("digest"))
        level, most = level + 1, -(-most // RUN)


def _twice_as_far(links: DataFrame) -> DataFrame:
    """Each link, followed by the one that starts where it ends."""
    further = links.select(F.col("node").alias("up"), F.col("up").alias("_up"), F.col("siblings").alias("_siblings"), F.col("subroot").alias("_subroot"))
    return links.join(further, "up", "left").select(
        "node",
        F.coalesce("_up", "up").alias("up"),
        F.when(F.col("_up").isNull(), F.col("siblings")).otherwise(F.concat("siblings", "_siblings")).alias("siblings"),
        F.coalesce("subroot", "_subroot").alias("subroot"),
    )


def proofs(leaves: DataFrame) -> DataFrame:
    """Each of ``leaves`` with its proof: ``row``, ``leaf``, ``subroot``, ``root`` and
    ``siblings``, an array of ``left`` and ``right`` from the leaf's level upwards.

    ``leaves`` has ``tree`` (the group, whose values also order the groups, null first),
    ``place`` (the order in a group, null first; ties go by ``leaf``), ``leaf`` (a
    digest in hexadecimal) and ``row`` (a struct that is passed on). A group's nodes
    are hashed in runs of 8, level by level, until one is left; that of a single
    row is its leaf. The last run may be shorter.
    """
    checkpoint_dir(leaves.sparkSession)
    numbered = number_rows(leaves.select("tree", "place", "leaf", "row"), ["tree", "place", "leaf"], out="number")
    groups = numbered.groupBy("tree").agg(F.min("number").alias("first"), F.count("*").alias("size")).checkpoint()
    groups = number_rows(groups, ["tree"], out="group").withColumnRenamed("tree", "_tree")
    count, most = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    sizes = F.broadcast(groups) if count <= FEW_GROUPS else groups

    member = F.struct("number", "leaf", "row")
    runs = (
        numbered.join(sizes, F.col("tree").eqNullSafe(F.col("_tree")))
        .groupBy("group", _parent(F.col("number") - F.col("first")).alias("place"))
        .agg(F.any_value("size").alias("size"), F.sort_array(F.collect_list(member)).alias("members"))
        .checkpoint()
    )
    alone = F.col("size") == 1
    digest = F.when(alone, F.col("members")[0]["leaf"]).otherwise(F.sha2(F.array_join("members.leaf", ""), 256))
    nodes = runs.select(F.col("group").alias("tree"), "place", digest.alias("digest"), (_parent(F.col("size") - 1) + 1).alias("size"))
    links, subroots = _climbed(nodes, 1, -(-most // RUN))
    subroots = subroots.checkpoint()

    # The tree above the groups has number 0.
    top = F.lit(0)
    place = F.col("tree") - 1
    above, root = _climbed(subroots.select(top.alias("tree"), place.alias("place"), "digest", F.lit(count).alias("size")), 0, count)
    to_top = subroots.select("node", _node(top, 0, place).alias("up"), F.array().cast("array<struct<left:string,right:string>>").alias("siblings"), F.col("digest").alias("subroot"))
    paths = reduce(DataFrame.union, [*links, to_top, *above]).checkpoint()
    height = len(links) + 1 + len(above)
    reached = 1
    while reached < height:
        paths = _twice_as_far(paths).checkpoint()
        reached *= 2

    found = root.first()
    path = paths.where("node.level = 1 and node.tree > 0").select(F.col("node.tree").alias("group"), F.col("node.place").alias("place"), "siblings", "subroot")
    each = runs.join(path, ["group", "place"]).select("size", "siblings", "subroot", F.col("members.leaf").alias("digests"), F.posexplode("members").alias("at", "member"))
    own = F.array(_segment(F.col("digests"), F.col("at")))
    return each.select(
        "member.row",
        "member.leaf",
        "subroot",
        F.lit(found["digest"] if found else None).cast("string").alias("root"),
        F.when(alone, F.col("siblings")).otherwise(F.concat(own, "siblings")).alias("siblings"),
    )
