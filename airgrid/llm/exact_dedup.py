"""Exact deduplication of incoming documents against an immutable snapshot.

A snapshot holds one row per distinct text digest and, per shard of digests, a
static binary fuse filter.  The distinct digests of a new batch are grouped first
and screened by the filters; a group that no filter may hold is new and keeps
to itself.  The rest meet the snapshot's exact rows, and every match is
confirmed on the texts' bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.fuse_filter import FuseFilter
from airgrid.llm.texts import read_table, split_class
from airgrid.operators.joins import broadcast_if_small
from airgrid.sources.sinks import materialize

DIGESTS_PER_SHARD = 250_000


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(normalised(text), 256))


@dataclass
class Snapshot:
    """``groups``: digest, keep_id, copies, hash, shard.  ``filters``: one binary fuse filter per shard."""

    groups: DataFrame
    filters: DataFrame
    shards: int


def _groups(digests: DataFrame) -> DataFrame:
    """One row per distinct digest; copies are added up inside each task before the shuffle."""
    return digests.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("copies")).withColumn("hash", F.xxhash64("digest"))


def take_snapshot(digests: DataFrame, digests_per_shard: int = DIGESTS_PER_SHARD) -> Snapshot:
    """Store the distinct digests of (id, digest) rows with their filters."""
    groups = materialize(_groups(digests), "snapshot-groups")
    shards = max(1, -(-groups.count() // digests_per_shard))
    groups = groups.withColumn("shard", F.pmod("hash", F.lit(shards)).cast("int"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = FuseFilter.build(rows["hash"].to_numpy().view(np.uint64))
        return pd.DataFrame({"shard": rows["shard"][:1], "seed": [str(made.seed)], "segment": [made.segment], "slots": [made.slots.tobytes()]})

    filters = groups.select("shard", "hash").groupBy("shard").applyInPandas(build, "shard int, seed string, segment long, slots binary")
    return Snapshot(groups, materialize(filters, "snapshot-filters"), shards)


def screen(groups: DataFrame, snapshot: Snapshot, groups_per_task: int = DIGESTS_PER_SHARD) -> DataFrame:
    """The groups of a batch whose digest may be in the snapshot.

    A batch larger than its snapshot is dealt to several tasks per filter.
    """

    def probe(new: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if not len(new) or not len(filters):
            return new[:0]
        row = filters.iloc[0]
        held = FuseFilter(int(row["seed"]), int(row["segment"]), np.frombuffer(row["slots"], np.uint8))
        return new[held.may_contain(new["hash"].to_numpy().view(np.uint64))]

    parts = max(1, -(-groups.count() // (snapshot.shards * groups_per_task)))
    new = groups.select(
        "digest", "keep_id", "copies", "hash", F.pmod("hash", F.lit(snapshot.shards)).cast("int").alias("shard"),
        F.pmod(F.xxhash64("hash"), F.lit(parts)).cast("int").alias("part"),
    )
    filters = snapshot.filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return new.groupBy("shard", "part").cogroup(filters.groupBy("shard", "part")).applyInPandas(probe, new.schema)


def _different_bytes(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Digests whose two representatives don't have the same bytes."""
    ids = matches.select("digest", F.explode(F.array("keep_id", "old_id")).alias("id"))
    found = texts.join(broadcast_if_small(ids), "id").select("digest", normalised(F.col("text")).alias("line")).filter(F.unhex(F.sha2("line", 256)) == F.col("digest"))
    return found.groupBy("digest", "line").count().groupBy("digest").count().filter("count > 1").select("digest")


def group_batch(batch: DataFrame, snapshot: Snapshot, texts: DataFrame) -> DataFrame:
    """Groups of equal texts over the snapshot and a batch of (id, digest) rows: digest, new, keep_id, copies.

    ``texts`` (id, text) holds the documents of both.  ``new`` is true for a
    batch group whose digest meets different bytes in the snapshot; it then
    stays apart from the snapshot's group.
    """
    groups = materialize(_groups(batch), "batch-groups")
    old = snapshot.groups.select("digest", F.col("keep_id").alias("old_id"), F.col("copies").alias("old_copies"))
    matches = materialize(screen(groups, snapshot).join(old, "digest").select("digest", "keep_id", "copies", "old_id", "old_copies"), "batch-matches")
    apart = broadcast_if_small(materialize(_different_bytes(matches, texts), "batch-collisions"))
    met = materialize(matches.join(apart, "digest", "left_anti"), "batch-met")
    merged = met.select("digest", F.lit(False).alias("new"), F.least("keep_id", "old_id").alias("keep_id"), (F.col("copies") + F.col("old_copies")).alias("copies"))
    # What the filters let pass, and what the batch doesn't hold, keeps its own group.
    found = broadcast_if_small(met.select("digest"))
    kept = snapshot.groups.join(found, "digest", "left_anti").select("digest", F.lit(False).alias("new"), "keep_id", "copies")
    added = groups.join(found, "digest", "left_anti").join(apart.withColumn("new", F.lit(True)), "digest", "left")
    return merged.unionByName(kept).unionByName(added.select("digest", F.coalesce("new", F.lit(False)).alias("new"), "keep_id", "copies"))


def deduplicate(docs: DataFrame, incoming: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, keep_id, group_size, kept and text_sha256.

    Rows where ``incoming`` is true are the new batch, the others the snapshot.
    Texts are equal when they agree after each run of white space is one space;
    null counts as empty.  The smallest key of equal texts stays.  A row without
    a key never stays unless its text has no other row; rows that repeat the
    kept key with the same text are all marked kept.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    rows = docs.select(F.col(key).alias("id"), digest(F.col(text)).alias("digest"), F.coalesce(incoming, F.lit(True)).alias("incoming"))
    rows = materialize(rows, "text-digests")
    snapshot = take_snapshot(rows.filter("not incoming"))
    groups = group_batch(rows.filter("incoming"), snapshot, texts)
    repeated = materialize(groups.filter("copies > 1 or new"), "repeated-texts")
    # Only repeated texts need their group; all others stay as they are.
    new = repeated.filter("new").select("digest", F.col("keep_id").alias("new_id"), F.col("copies").alias("new_copies"))
    joined = rows.join(repeated.filter("not new").drop("new"), "digest", "left").join(new, "digest", "left")
    apart = F.col("incoming") & F.col("new_copies").isNotNull()
    return joined.select(
        F.col("id").alias(key),
        F.when(apart, F.col("new_id")).otherwise(F.coalesce("keep_id", "id")).alias("keep_id"),
        F.when(apart, F.col("new_copies")).otherwise(F.coalesce("copies", F.lit(1))).cast("long").alias("group_size"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    ).withColumn("kept", F.col(key).eqNullSafe(F.col("keep_id")))


def drop_copies(docs: DataFrame, incoming: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts; rows without a key stay.

    Where several rows have the same key, each text of theirs is judged apart.
    """
    marked = materialize(deduplicate(docs, incoming, key, text).filter(F.col(key).isNotNull()).select(key, "kept", "text_sha256"), "exact-marks")
    repeated = materialize(marked.groupBy(key).count().filter("count > 1").select(key), "repeated-keys")
    copies = marked.filter("not kept").select(key).union(repeated)
    single = docs.join(broadcast_if_small(copies), key, "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return single
    kept = marked.filter("kept").join(broadcast_if_small(repeated), key, "left_semi").select(F.col(key).alias("__key"), F.unhex("text_sha256").alias("__kept")).distinct()
    again = docs.join(broadcast_if_small(repeated), key, "left_semi").withColumn("__digest", digest(F.col(text)))
    again = again.join(kept, (F.col(key) == F.col("__key")) & (F.col("__digest") == F.col("__kept"))).dropDuplicates([key, "__digest"])
    return single.unionByName(again.select(*docs.columns))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, with every second one arriving as a batch after the others."""
    return deduplicate(read_table(spark, data_dir, "documents"), split_class(F.col("doc_id"), 2) != 0)
