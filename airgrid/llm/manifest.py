"""Merkle manifest of a dataset: one digest for all rows, and short proofs that a row belongs to it.

Every group (a source, say) has its own tree of digests over its rows in key
order, and one more tree over the group roots gives the root of the dataset.
Only every fourth level of a tree is stored.  A proof needs the levels between
as well; they are computed again for each aligned subtree of up to 81 nodes from
its stored nodes, give the siblings, and are dropped.  The rows of a large group
are spread over its subtrees, so no task holds more than single subtrees.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.llm.texts import read_table, split_class
from airgrid.operators.joins import broadcast_if_small
from airgrid.sources.sinks import materialize

FAN_OUT = 3
STORED_EVERY = 4
_SUBTREE = FAN_OUT**STORED_EVERY
_PATH = "array<struct<left:string,right:string>>"


def _hash(text: Column) -> Column:
    return F.sha2(text, 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row's values: each ``-`` if null, else its length in UTF-8 bytes, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    return _hash(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


@dataclass
class Manifest:
    """Stored levels of the group trees and of the tree over their roots, rows first, roots last.

    Nodes are rows (tree, position, digest, height); the first level also holds the columns of the rows.
    """

    groups: list[DataFrame]
    top: list[DataFrame]

    def root(self) -> str | None:
        """The digest of the dataset; None if it has no rows."""
        found = self.top[-1].first()
        return found and found["digest"]


def _number(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's ``position`` in its tree, from 0, and the ``height`` of the tree.

    The nodes are sorted over all tasks and stored with running numbers; how many
    nodes of a tree earlier tasks hold then turns these into positions.
    """
    laid = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    laid = materialize(laid.withColumn("row", F.monotonically_increasing_id()), "manifest-rows")
    task = F.shiftright("row", 33)
    runs = laid.groupBy("tree", task.alias("task")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    size = F.sum("n").over(tree)
    height = sum((size > FAN_OUT**k).cast("int") for k in range(40))
    runs = materialize(runs.select("tree", "task", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), height.alias("height")), "manifest-runs")
    return (
        laid.withColumn("task", task).join(broadcast_if_small(runs), ["tree", "task"])
        .withColumn("position", F.col("row") + F.col("shift")).drop("row", "task", "shift")
    )


def _hash_runs(nodes: Column) -> Column:
    """Each run of three digests, the last maybe shorter, becomes the digest of their concatenation."""
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(FAN_OUT))
    return F.transform(starts, lambda i: _hash(F.array_join(F.slice(nodes, i, FAN_OUT), "")))


def _subtrees(nodes: DataFrame, base: int, *columns: str) -> DataFrame:
    """Subtrees over stored nodes of level ``base``: tree, subtree, height, their members and levels l0 to l4."""
    members = F.sort_array(F.collect_list(F.struct("position", "digest", *columns)))
    found = nodes.groupBy("tree", F.expr(f"position div {_SUBTREE}").alias("subtree")).agg(F.max("height").alias("height"), members.alias("members"))
    found = found.withColumn("l0", F.col("members.digest"))
    for k in range(STORED_EVERY):
        # A tree ends at its root; a lone node there isn't hashed again.
        found = found.withColumn(f"l{k + 1}", F.when(F.col("height") > base + k, _hash_runs(F.col(f"l{k}"))).otherwise(F.col(f"l{k}")))
    return found


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """Stored levels from the leaves to the roots."""
    levels = [leaves]
    highest = leaves.agg(F.max("height")).first()[0] or 0
    for base in range(0, highest, STORED_EVERY):
        root = F.element_at(f"l{STORED_EVERY}", 1)
        nodes = _subtrees(levels[-1].select("tree", "position", "digest", "height"), base)
        levels.append(materialize(nodes.select("tree", F.col("subtree").alias("position"), root.alias("digest"), "height"), "manifest-level"))
    return levels


def build_manifest(rows: DataFrame, group: str, order: list[str], digest: str) -> Manifest:
    """Build the trees over ``rows``, whose column ``digest`` holds each row's digest.

    Rows ascend by ``order`` within their group, and groups by their UTF-8 bytes;
    nulls come first in both and are a group of their own.  Rows that tie in
    ``order`` ascend by digest, so repeated rows count each and the root doesn't
    depend on how the table is split.  A group of one row has that row's digest
    as its root.  An empty table has no root.
    """
    columns = [c for c in rows.columns if c != digest]
    values = F.struct(*columns).alias("values") if columns else F.struct(F.lit(0).alias("none")).alias("values")
    keys = [F.col(c).alias(f"order{i}") for i, c in enumerate(order)]
    # The last key deals copies of one row to several tasks; which copy comes first doesn't matter.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = rows.select(tree.alias("tree"), F.col(digest).alias("digest"), values, *keys, F.monotonically_increasing_id().alias("copy"))
    ordered = [f"order{i}" for i in range(len(order))]
    leaves = materialize(_number(materialize(nodes, "manifest-leaves"), [*ordered, "digest", "copy"]).drop(*ordered, "copy"), "manifest-level")
    groups = _grow(leaves)
    roots = groups[-1].select(F.lit("").alias("tree"), "digest", F.col("tree").alias("group"))
    return Manifest(groups, _grow(materialize(_number(roots, ["group"]), "manifest-level")))


def _paths(levels: list[DataFrame], above: DataFrame, column: str) -> DataFrame:
    """Extend the paths of the roots in ``above`` (tree, position, path and others) down to the leaves."""
    passed = [c for c in above.columns if c not in ("tree", "position", "path")]
    for level in reversed(range(len(levels) - 1)):
        base, own = STORED_EVERY * level, [column] if level == 0 else []
        found = _subtrees(levels[level], base, *own).join(above.withColumnRenamed("position", "subtree"), ["tree", "subtree"])

        def siblings(i: Column, k: int) -> Column:
            place = F.floor(i / F.lit(FAN_OUT**k)).cast("int")
            rank = place % FAN_OUT
            left, right = F.slice(f"l{k}", place - rank + 1, rank), F.slice(f"l{k}", place + 2, FAN_OUT - 1 - rank)
            return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))

        def extend(member: Column, i: Column) -> Column:
            steps = F.slice(F.array(*[siblings(i, k) for k in range(STORED_EVERY)]), 1, F.greatest(F.col("height") - base, F.lit(0)))
            kept = [member[c].alias(c) for c in ("position", "digest", *own)]
            return F.struct(*kept, F.concat(steps, "path").alias("path"))

        above = found.select("tree", *passed, F.inline(F.transform("members", extend)))
    return above if len(levels) > 1 else above.join(levels[0].select("tree", "position", "digest", column), ["tree", "position"])


def prove(manifest: Manifest) -> DataFrame:
    """The proof of every row: ``row`` with its columns, ``digest``, ``group_root``, ``root`` and ``path``.

    ``path`` holds, level by level from the row to the root, the digests left and
    right of the row's own node, joined; levels where it has no sibling hold empty text.
    """
    start = manifest.top[-1].select("tree", "position", F.col("digest").alias("root"), F.array().cast(_PATH).alias("path"))
    groups = materialize(_paths(manifest.top, start, "group"), "manifest-paths")
    groups = groups.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), "root", F.col("digest").alias("group_root"), "path")
    return _paths(manifest.groups, groups, "values").select(F.col("values").alias("row"), "digest", "group_root", "root", "path")


def fold(digest: Column, path: Column) -> Column:
    """The root that a row's digest and its path lead to."""
    return F.aggregate(path, digest, lambda node, step: _hash(F.concat(step["left"], node, step["right"])))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document against the manifest; half of them have lost their line breaks since it was made.

    The others must lead to the root, and so must those that had none to lose.
    """
    head = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    joined = F.when(split_class(F.col("doc_id"), 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", row_digest(*head, F.col("text")).alias("leaf"), row_digest(*head, joined).alias("found")
    )
    proofs = prove(build_manifest(docs, "source", ["doc_id"], "leaf"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return proofs.select(
        "row.doc_id", F.col("digest").alias("leaf"), F.col("group_root").alias("subroot"), "root", _hash(siblings).alias("proof_sha256"),
        fold(F.col("row.found"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
