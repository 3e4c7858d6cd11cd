"""A manifest that proves every document of a dataset, as a tree of SHA-256 digests.

Each document is a leaf.  The leaves of one source form a tree, in which every three
neighbours have one parent, and the roots of all sources form the tree above them.  Whoever
knows the root of the whole can check a document with the digests beside its way up.

The built levels are stored as rows.  A row covers a stretch of the tree, 81 neighbouring
nodes and the three levels above them, and names its place in the row above.  A recursive
query climbs from every leaf to the root, one stretch at a time, collecting the siblings it
passes and folding the document's present digest into theirs.  A corpus of a billion
documents takes six steps, and no step needs more of the tree than the rows it climbs into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.operators.lineage import materialize
from newsflow.operators.lookup import broadcast_if_small
from newsflow.operators.ranking import dense_index, rank_within

# Neighbours that share a parent, and the levels that one row covers.
RUN, LEVELS = 3, 4
STRETCH = RUN ** LEVELS

# The number of the tree that holds the roots of all others.
TOP = -1

# One step up: each row's levels are climbed from below, with the place in them, the digest
# folded so far and the siblings' digests passed on.
CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT leaf_tree, leaf_number, id, leaf, leaf_tree AS tree, 0 AS level, leaf_number div {stretch} AS part,
         cast(leaf_number % {stretch} AS int) AS place, found AS digest, cast(NULL AS binary) AS siblings, 0 AS step
  FROM {leaves}
  UNION ALL
  SELECT leaf_tree, leaf_number, NULL, NULL, up.tree, up.level, up.part, up.place, way.digest, unhex(way.siblings), step + 1
  FROM (
    SELECT c.leaf_tree, c.leaf_number, c.step, n.up, aggregate(
      n.levels, named_struct('place', c.place, 'digest', c.digest, 'siblings', ''), (at, level) -> named_struct(
        'place', cast(at.place div {run} AS int),
        'digest', sha2(concat(array_join(slice(level, at.place - at.place % {run} + 1, at.place % {run}), ''), at.digest,
                              array_join(slice(level, at.place + 2, {run} - 1 - at.place % {run}), '')), 256),
        'siblings', concat(at.siblings, array_join(slice(level, at.place - at.place % {run} + 1, at.place % {run}), ''),
                           array_join(slice(level, at.place + 2, {run} - 1 - at.place % {run}), '')))) AS way
    FROM climb c JOIN {nodes} n ON c.tree = n.tree AND c.level = n.level AND c.part = n.part)
)
SELECT leaf_tree, leaf_number, id, leaf, digest, siblings, step FROM climb
"""


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _parents(level: Column) -> Column:
    last = F.floor((F.size(level) - 1) / RUN).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(F.array_join(F.slice(level, i * RUN + 1, RUN), ""), 256))


def build_nodes(leaves: DataFrame) -> DataFrame:
    """The stored rows of all trees in ``leaves`` (``tree, number, digest``), numbered from 0 in each tree.

    ``levels`` holds the digests of the row's levels, lowest first, ``top`` what they come
    to, and ``up`` the row above and the place in it, or NULL for the last row of a tree.
    """
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("nodes"))
    now, rows, level = leaves.join(broadcast_if_small(sizes), "tree"), None, 0
    while True:
        grouped = now.groupBy("tree", "nodes", F.floor(F.col("number") / STRETCH).alias("part")).agg(
            F.array_sort(F.collect_list(F.struct("number", "digest"))).alias("members"))
        # levels until one node is left, in a tree that ends here
        steps = sum(((F.col("nodes") > RUN ** i).cast("int") for i in range(LEVELS)), F.lit(0))
        climbed = F.aggregate(F.array_repeat(F.lit(0), steps), F.array(F.col("members.digest")),
                              lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))
        ends = F.col("nodes") <= STRETCH
        up = F.struct(F.col("tree"), F.lit(level + 1).alias("level"), F.floor(F.col("part") / STRETCH).alias("part"),
                      (F.col("part") % STRETCH).cast("int").alias("place"))
        built = materialize(grouped.select("tree", "nodes", "part", steps.alias("steps"), climbed.alias("climbed")).select(
            "tree", F.lit(level).alias("level"), "part", "nodes", F.slice("climbed", F.lit(1), F.col("steps")).alias("levels"),
            F.element_at("climbed", -1)[0].alias("top"), F.when(~ends, up).alias("up")))
        rows = built if rows is None else rows.union(built)
        rest = built.where(F.col("up").isNotNull())
        if rest.isEmpty():
            return rows.drop("nodes")
        now = rest.select("tree", F.col("part").alias("number"), F.col("top").alias("digest"),
                          F.ceil(F.col("nodes") / STRETCH).alias("nodes"))
        level += 1


def verify_rows(rows: DataFrame, group: str, order: str, recorded: Column, found: Column) -> DataFrame:
    """Build the manifest of ``rows`` from their ``recorded`` digests and prove the ``found`` ones against it.

    Gives ``(<order>, leaf, subroot, root, proof_sha256, folded_root, verified)`` for each
    row.  Its group's leaves stand in the order of ``order``, then of their digests; NULL
    comes last in a group, and the NULL group first of all.  Repeated rows are leaves of
    their own.  ``proof_sha256`` is the digest of the siblings from leaf to root.  A table
    without rows gives none.
    """
    spark = rows.sparkSession
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")  # its default would stop at a million rows
    leaves = materialize(rows.select(F.col(group).alias("group"), F.col(order).alias("id"),
                                     recorded.alias("leaf"), found.alias("found")))
    groups, _ = dense_index(leaves.select("group", F.col("group").isNotNull().alias("named")).distinct(), ["named", "group"], "tree")
    groups = groups.withColumnRenamed("group", "_group").drop("named")
    placed = leaves.join(broadcast_if_small(groups), F.col("group").eqNullSafe(F.col("_group"))).drop("group", "_group")
    placed = materialize(rank_within(placed, ["tree"], ["id", "leaf"], "number"))
    below = build_nodes(placed.select("tree", "number", F.col("leaf").alias("digest")))
    subroots = materialize(below.where(F.col("up").isNull()).select("tree", F.col("top").alias("subroot")))
    above = build_nodes(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("number"),
                                        F.col("subroot").alias("digest")))
    root = above.where(F.col("up").isNull()).select(F.col("top").alias("root"))
    joint = F.struct(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.floor(F.col("tree") / STRETCH).alias("part"),
                     (F.col("tree") % STRETCH).cast("int").alias("place"))
    nodes = below.withColumn("up", F.coalesce("up", joint)).union(above).drop("top")
    climbed = spark.sql(
        CLIMB_SQL, leaves=placed.select(F.col("tree").alias("leaf_tree"), F.col("number").alias("leaf_number"), "id", "leaf", "found"),
        nodes=nodes, run=RUN, stretch=STRETCH)
    way = F.array_sort(F.collect_list(F.when(F.col("siblings").isNotNull(), F.struct("step", F.hex("siblings").alias("siblings")))))
    proven = climbed.groupBy(F.col("leaf_tree").alias("tree"), "leaf_number").agg(
        F.max("id").alias(order), F.max("leaf").alias("leaf"), F.max_by("digest", "step").alias("folded_root"),
        F.sha2(F.lower(F.array_join(F.transform(way, lambda w: w["siblings"]), "")), 256).alias("proof_sha256"))
    return proven.join(broadcast_if_small(subroots), "tree").join(F.broadcast(root)).select(  # one root
        F.col(order), "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
