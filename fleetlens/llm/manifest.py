"""A Merkle manifest: one digest for a whole table, and a short proof for each row.

Every row is a leaf, the digest of its contents.  The leaves of a group, in key
order, form a tree: each run of ``fanout`` neighbours becomes the digest of
their digests, level by level, until one is left, the group's subroot.  The
subroots form a last tree in the same way, whose top is the root.

A level is built by a pivot: conditional aggregates spread the children of a
parent into one column per slot.  All columns joined and hashed are the parent;
all but a child's own column are what its proof needs.  Proofs are handed down
from the root, so that those of the rows are put together in the tasks that
hold the pivoted leaves, and never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import stored
from fleetlens.operators.ranking import with_position
from fleetlens.sources.trace import read_table

FANOUT = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of the values, each as its number of bytes, a colon and itself; NULL is ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def proof_digests(path: Column | str) -> Column:
    """All sibling digests of a ``path``, from the row up to the root, as one text."""
    return F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), "")


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``path``."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda h, run: F.sha2(F.concat(run["before"], h, run["after"]), 256))


def _grown(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees over ``nodes`` (``tree``, ``size``, ``place`` from 0, ``node``).

    ``node`` is a struct that begins with the ``digest``; ``size`` counts the
    nodes of the tree on this level.  Returns the pivoted levels, lowest
    first, and the tops (``tree``, ``level``, ``digest``)."""
    levels: list[DataFrame] = []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    tops = nodes.where("size = 1").select("tree", F.lit(0).alias("level"), "node.digest")
    while largest > 1:
        slot = F.pmod("place", F.lit(fanout))
        spread = [F.max(F.when(slot == k, F.col("node"))).alias(f"slot{k}") for k in range(fanout)]
        parents = nodes.where("size > 1").groupBy("tree", F.ceil(F.col("size") / fanout).alias("size"), F.expr(f"place div {fanout}").alias("place"))
        level = stored(parents.agg(*spread), "manifest-levels")
        levels.append(level)
        digest = F.sha2(F.concat_ws("", *(f"slot{k}.digest" for k in range(fanout))), 256).alias("digest")
        nodes = level.select("tree", "size", "place", F.struct(digest).alias("node"))
        tops = tops.union(nodes.where("size = 1").select("tree", F.lit(len(levels)), "node.digest"))
        largest = math.ceil(largest / fanout)
    return levels, tops


def _paths(levels: list[DataFrame], tops: DataFrame, bottom: DataFrame, fanout: int) -> DataFrame:
    """Hand paths down from ``tops`` (``tree``, ``level``, ``carried``, ``path``) to
    the lowest nodes; returns ``node``, ``carried`` and ``path`` of each.

    ``bottom`` are the lowest nodes, for trees that consist of a single one."""

    def at(level: int) -> DataFrame:
        return tops.where(F.col("level") == level).select("tree", F.lit(0).cast("bigint").alias("place"), "carried", "path")

    above = at(len(levels))
    for number in reversed(range(len(levels))):
        digests = [F.coalesce(F.col(f"slot{k}.digest"), F.lit("")) for k in range(fanout)]
        children = F.array(
            *(
                F.struct(
                    F.lit(k).alias("slot"),
                    F.col(f"slot{k}").alias("node"),
                    F.concat(F.lit(""), *digests[:k]).alias("before"),
                    F.concat(F.lit(""), *digests[k + 1 :]).alias("after"),
                )
                for k in range(fanout)
            )
        )
        found = levels[number].join(above, ["tree", "place"]).select("tree", "place", "carried", "path", F.explode(children).alias("child"))
        found = found.where("child.node IS NOT NULL").select(
            "tree",
            (F.col("place") * fanout + F.col("child.slot")).alias("place"),
            "child.node",
            "carried",
            F.concat(F.array(F.struct("child.before", "child.after")), "path").alias("path"),
        )
        above = found.drop("node").union(at(number)) if number else found
    single = bottom.where("size = 1").join(at(0), ["tree", "place"]).select("node", "carried", "path")
    return above.select("node", "carried", "path").union(single) if levels else single


def merkle_manifest(leaves: DataFrame, key: str, group: str, digest: str, fanout: int = FANOUT) -> DataFrame:
    """The columns of ``leaves`` as the struct ``row``, with ``subroot``, ``root`` and ``path``.

    ``digest`` names the column with the leaf digests.  Leaves of a ``group``
    stand in order of ``key`` and digest, NULL first; groups in order of their
    value, NULL first.  ``path`` lists, from the row's own run up to the root, the
    joined digests ``before`` and ``after`` it.  Equal rows are leaves of their
    own; an empty table gives no rows.  Columns must be of types that sort.
    """
    # Text that sorts like the group, NULL first, and never is NULL itself.
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"row.{group}").cast("string")), F.lit(""))
    rows = stored(leaves.select(F.struct("*").alias("row")).select(tree.alias("tree"), "row"), "manifest-leaves")
    order = [F.col(f"row.{key}").asc_nulls_first(), F.col(f"row.{digest}").asc()]
    sizes = rows.groupBy("tree").agg(F.count("*").alias("size"))
    placed = with_position(rows, order, groups=["tree"], name="position").join(sizes, "tree")
    node = F.struct(F.col(f"row.{digest}").alias("digest"), "row")
    bottom = stored(placed.select("tree", "size", (F.col("position") - 1).alias("place"), node.alias("node")), "manifest-leaves")
    levels, tops = _grown(bottom, fanout)
    tops = stored(tops, "manifest-tops")

    upper = with_position(tops, [F.col("tree").asc()], name="position")
    upper_node = F.struct("digest", "tree", "level")
    upper = upper.select(F.lit("").alias("tree"), F.lit(tops.count()).alias("size"), (F.col("position") - 1).alias("place"), upper_node.alias("node"))
    upper_levels, root = _grown(upper, fanout)
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    root = root.select("tree", "level", F.col("digest").alias("carried"), no_path.alias("path"))
    tops = _paths(upper_levels, root, upper, fanout).select(
        "node.tree", "node.level", F.struct(F.col("node.digest").alias("subroot"), F.col("carried").alias("root")).alias("carried"), "path"
    )
    return _paths(levels, stored(tops, "manifest-tops"), bottom, fanout).select("node.row", "carried.*", "path")


def proven_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The manifest of all stored documents, and whether each third document, with
    its text put into lower case, is told from the original."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    documents = read_table(spark, tables, "documents")
    changed = [F.translate("text", letters, letters.lower()) if c == "text" else F.col(c) for c in LEAF_COLUMNS]
    claimed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf_digest(*changed))
    leaves = documents.select("doc_id", "lang", leaf_digest(*LEAF_COLUMNS).alias("leaf"), claimed.alias("claimed"))
    proven = merkle_manifest(leaves, key="doc_id", group="lang", digest="leaf").select(
        "row.doc_id",
        "row.leaf",
        "subroot",
        "root",
        F.sha2(proof_digests("path"), 256).alias("proof_sha256"),
        folded(F.coalesce("row.claimed", "row.leaf"), "path").alias("folded_root"),
    )
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
