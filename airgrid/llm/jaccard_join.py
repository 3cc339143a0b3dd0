"""Exact Jaccard join of documents on word shingles, in a metric space with pivots.

Two texts with a high Jaccard similarity share one of the rarest shingles of
either, so documents meet in regions, one per shared rare shingle.  Every document
also has a point: how many of its shingles fall in each of 64 or more hash ranges.  The
city-block distance of two points never exceeds the number of shingles that only one of
the documents has, which the similarity bounds.  In a region that is too large for
one task, every document that resembles a chosen centre is linked to it, and
leaves the region unless the triangle inequality allows it a partner among the
others; a family of near copies thus costs one link a member.  What is left is cut
around pivots: a document goes to its nearest pivot and to every other pivot whose
cell may hold a partner.  This repeats until regions fit, and whatever no pivot can
part is compared block by block.  Documents that pass are finally compared on their
whole shingle sets, where a large group meets its centre first as well.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.components import connected_components
from airgrid.llm.texts import broadcast_within, map_texts, mix, read_table, word_hashes
from airgrid.sources.sinks import materialize

POINT = 64
SKETCH_BITS = 18
PIVOT_LEVELS = 20
PIVOTS = 12
REGION_ROWS = 4096
REGION_SHINGLES = 4_000_000


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of each run of ``size`` words; of all words together when there are fewer."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = min(size, len(words))
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - n + 1 + i])
    return np.unique(out)


def set_digest(found: np.ndarray) -> tuple[int, int]:
    """A digest of a shingle set, as two 64-bit halves; equal sets have equal digests."""
    first = mix(found * np.uint64(0xD6E8FEB86659FD93)).sum(dtype=np.uint64) ^ np.uint64(len(found))
    return int(first.view(np.int64)), int(found.sum(dtype=np.uint64).view(np.int64))


def point_of(found: np.ndarray) -> bytes:
    """Shingles per hash range.  Longer sets have four times the ranges again and again, so that none holds many."""
    size = POINT
    while len(found) > 16 * size:
        size *= 4
    return np.minimum(np.bincount((found & np.uint64(size - 1)).astype(np.int64), minlength=size), 255).astype(np.uint8).tobytes()


class Points:
    """The points of a table's rows, comparable at the finest ranges that two of them share."""

    def __init__(self, column: pa.ChunkedArray | pa.Array) -> None:
        raw = column.to_pylist()
        sizes = np.array([len(p) for p in raw])
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        size = POINT
        while (sizes >= size).any():
            rows = np.full(len(raw), -1)
            held = np.flatnonzero(sizes >= size)
            rows[held] = np.arange(len(held))
            counts = np.empty((len(held), size), np.int16)
            for own in np.unique(sizes[held]):
                same = np.flatnonzero(sizes == own)
                fine = np.frombuffer(b"".join([raw[i] for i in same]), np.uint8)
                counts[rows[same]] = fine.reshape(len(same), own // size, size).sum(axis=1)
            self.levels.append((rows, counts))
            size *= 4

    @property
    def coarse(self) -> np.ndarray:
        return self.levels[0][1]

    def linked(self, n: np.ndarray, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Whether rows ``i`` and ``j`` with ``n`` shingles can be as similar as ``percent``."""
        i, j = np.broadcast_arrays(i, j)
        good = percent * np.maximum(n[i], n[j]) <= 100 * np.minimum(n[i], n[j])
        for rows, counts in self.levels:
            a, b = rows[i], rows[j]
            test = np.flatnonzero(good & (a >= 0) & (b >= 0))
            apart = np.abs(counts[a[test]] - counts[b[test]]).sum(axis=1, dtype=np.int64)
            good[test] = (100 + percent) * apart <= (100 - percent) * (n[i[test]] + n[j[test]])
        return good


def shingle_sketch(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """How many shingles of all documents fall in each of 2^18 hash cells."""
    rows, width = 64, (1 << SKETCH_BITS) // 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            found = [shingles(t, size) for t in batch.column(0).to_pylist() if t]
            if found:
                cells += np.bincount((np.concatenate(found) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(cells))
        if cells.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(rows)), pa.array([c.tobytes() for c in cells.reshape(rows, width)])], names=["part", "cells"])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(c.as_py(), np.int64) for c in table["cells"]], axis=0)
        return pa.table({"part": table["part"][:1], "cells": [total.tobytes()]})

    schema = "part long, cells binary"
    parts = docs.select(F.col(text).cast("binary").alias("text")).mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema)
    out = np.zeros((rows, width), np.int64)
    for r in parts.collect():  # 64 rows at most
        out[r["part"]] = np.frombuffer(r["cells"], np.int64)
    return out.ravel()


def profile(docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """Per row: id, n (set size), digest and check (of the set), point, and the rare shingles that any partner must share one of.

    Shingles are ordered by how full their sketch cell is where that is far above
    the average, then by hash, the same for all documents.  Of n shingles, the
    first n - ceil(percent * n / 100) + 1 suffice.
    """
    sketch = shingle_sketch(docs, text, size)
    usual = sketch.mean()
    common = docs.sparkSession.sparkContext.broadcast(np.where(sketch > usual + 6 * np.sqrt(usual) + 3, sketch, 0).astype(np.int32))

    def function():
        cells = common.value

        def one(content: bytes | None) -> tuple:
            found = shingles(content, size) if content else np.empty(0, np.uint64)
            n = len(found)
            if not n:
                return 0, None, None, None, []
            full = cells[(found >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
            keys = found[np.argsort(full, kind="stable")[: n - (percent * n + 99) // 100 + 1]]
            return n, *set_digest(found), point_of(found), keys.view(np.int64)

        names = ("n", "digest", "check", "point", "keys")
        return lambda texts: dict(zip(names, zip(*map(one, texts)))) if texts else {k: [] for k in names}

    return map_texts(docs, ["id"], text, function, "n long, digest long, check long, point binary, keys array<long>")


def _by_region(rows: DataFrame, function: Callable[[dict[str, np.ndarray], np.ndarray], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``function`` to whole regions, many at a time: it gets the columns and where each region starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            region = batch.column("region").to_numpy()
            if not len(region):
                continue
            last = int(np.searchsorted(region, region[-1], "left"))  # its last region may go on in the next batch
            if last or held and held[-1].column("region")[-1].as_py() != region[0]:
                ready = [*held, batch.slice(0, last)] if last else held
                yield from _whole(ready)
                held = []
            held.append(batch.slice(last))
        if held:
            yield from _whole(held)

    def _whole(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts)
        region = table["region"].to_numpy()
        made = function(table, np.flatnonzero(np.concatenate(([True], region[1:] != region[:-1]))))
        if made is not None and made.num_rows:
            yield made

    return rows.repartition("region").sortWithinPartitions("region").mapInArrow(run, schema)


def _shared(postings: DataFrame) -> DataFrame:
    """Rows (region, node) of the regions that hold at least two nodes."""

    def keep(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        sizes = np.diff(np.concatenate((starts, [table.num_rows])))
        return table.filter(pa.array(np.repeat(sizes > 1, sizes))).combine_chunks().to_batches()[0] if (sizes > 1).any() else None

    return _by_region(postings, keep, "region long, node long")


def fit_regions(rows: DataFrame, weight: Column, most: int, percent: int, measure: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, list[DataFrame]]:
    """Cut regions whose summed ``weight`` exceeds ``most``: the new regions, and links (a, b) found on the way.

    ``rows`` has region, node, n and point.  Partners still share a region
    afterwards, or are linked to one centre.  Levels alternate between two steps:

    - ``measure`` adds to each row its distance ``far`` from a centre of its region,
      the distance ``reach`` within which its partners lie, and whether it is ``linked`` to
      the centre.  A linked row stays only if a row that isn't linked may be its partner.
    - Around pivots, partners of a document with n shingles lie within
      r = n * (100 - percent) / percent of it, so it joins each pivot at most 2 r farther
      than its nearest one.

    Regions that pivots don't cut well, or not within PIVOT_LEVELS levels, are cut into blocks.
    """
    done: list[DataFrame] = []
    links: list[DataFrame] = []
    columns = ["region", "node", "n", "point"]
    for level in itertools.count():
        centre = F.min_by(F.struct("node", "n", "point"), F.xxhash64("node", F.lit(level))).alias("centre")
        sizes = rows.groupBy("region").agg(F.sum(weight).alias("size"), F.count("*").alias("rows"), centre).filter(F.col("size") > most)
        large = materialize(sizes, "large-regions")
        if large.isEmpty():
            return _union(rows, done), links
        done.append(rows.join(broadcast_within(large.select("region")), "region", "left_anti"))
        if level == PIVOT_LEVELS:
            small = done.pop()
            return _union(small, [*done, _in_blocks(rows.join(broadcast_within(large.select("region", "size")), "region"), most)]), links
        if level % 2 == 0:
            centres = broadcast_within(large.select("region", "centre"), F.octet_length("centre.point") + 64)
            measured = materialize(measure(rows.join(centres, "region")), "centre-distances")
            links.append(measured.filter("linked and node <> centre").select(F.col("centre").alias("a"), F.col("node").alias("b")))
            edge = measured.filter("not linked").groupBy("region").agg(F.min("far").alias("edge"))
            rows = measured.join(broadcast_within(edge), "region", "left").filter("not linked or far + reach >= edge").select(*columns)
            continue
        rows = rows.join(broadcast_within(large.select("region", "size", "rows"), 24), "region")
        chosen = F.pmod(F.xxhash64("node", "region", F.lit(level)), F.col("rows")) < PIVOTS
        pivots = rows.filter(chosen).groupBy("region").agg(F.slice(F.array_sort(F.collect_set("point")), 1, 2 * PIVOTS).alias("pivots"))
        pivots = materialize(pivots, "pivots")
        width = F.aggregate("pivots", F.lit(16), lambda total, point: total + F.octet_length(point))
        parted = materialize(_to_pivots(rows.join(broadcast_within(pivots, width), "region", "left"), percent), "pivot-regions")
        largest = parted.groupBy("region").agg(F.sum(weight).alias("size"), F.first("parent").alias("parent")).groupBy("parent").agg(F.max("size").alias("largest"))
        # Regions that hardly shrink are too dense for pivots.
        large = large.select("region", "size")
        dense = materialize(large.join(largest, large["region"] == largest["parent"]).filter("largest > 0.7 * size").select("region", "size"), "dense-regions")
        done.append(_in_blocks(rows.drop("size", "rows").join(broadcast_within(dense), "region"), most))
        rows = parted.join(broadcast_within(dense.select(F.col("region").alias("parent"))), "parent", "left_anti").drop("parent")


MEASURED = "region long, node long, n long, point binary, centre long, far double, reach double, linked boolean"


def _measured(batch: pa.RecordBatch, centre: np.ndarray, far: np.ndarray, reach: np.ndarray, linked: np.ndarray) -> pa.RecordBatch:
    columns = [*(batch.column(c) for c in ("region", "node", "n", "point")), pa.array(centre), pa.array(far, pa.float64()), pa.array(reach, pa.float64()), pa.array(linked)]
    return pa.RecordBatch.from_arrays(columns, names=["region", "node", "n", "point", "centre", "far", "reach", "linked"])


def _measure_points(rows: DataFrame, percent: int) -> DataFrame:
    """Distances of points from the centre of their region; linked are those whose points allow the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, (node, n, point) = batch.num_rows, batch.column("centre").flatten()
            if not size:
                continue
            points = Points(pa.chunked_array([batch.column("point"), point]))
            both = np.concatenate((batch.column("n").to_numpy(), n.to_numpy()))
            own = np.arange(size)
            far = np.abs(points.coarse[:size] - points.coarse[size:]).sum(axis=1, dtype=np.int64)
            reach = both[:size] * (100 - percent) / percent + 1e-6
            yield _measured(batch, node.to_numpy(), far, reach, points.linked(both, own, own + size, percent))

    return rows.select("region", "node", "n", "point", "centre").mapInArrow(run, MEASURED)


def _measure_sets(rows: DataFrame, percent: int, sets_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Jaccard distances of whole shingle sets from the centre of their region."""
    sets = materialize(sets_of(rows.select("node").distinct()), "large-group-sets")
    centres = rows.select("region", F.col("centre.node").alias("centre")).distinct()
    centres = materialize(centres.join(sets.withColumnRenamed("node", "centre"), "centre").withColumnRenamed("shingles", "middle"), "centre-sets")
    joined = rows.drop("centre").join(sets, "node").join(broadcast_within(centres, F.octet_length("middle") + 32), "region")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centre, common = batch.column("centre").to_numpy(), []
            sizes = np.array([len(m.as_buffer()) // 8 for m in batch.column("middle")], np.int64)
            last, middle = None, None
            for at, own in zip(centre, batch.column("shingles")):
                if at != last:
                    last, middle = at, np.frombuffer(batch.column("middle")[len(common)].as_buffer(), np.uint64)
                found = np.frombuffer(own.as_buffer(), np.uint64)
                place = np.minimum(np.searchsorted(middle, found), len(middle) - 1)
                common.append(int((middle[place] == found).sum()))
            common = np.array(common, np.int64)
            union = batch.column("n").to_numpy() + sizes - common
            yield _measured(batch, centre, 1 - common / union, np.full(len(common), 1 - percent / 100 + 1e-9), 100 * common >= percent * union)

    return joined.select("region", "node", "n", "point", "centre", "middle", "shingles").mapInArrow(run, MEASURED)


def _union(rows: DataFrame, done: list[DataFrame]) -> DataFrame:
    for more in done:
        rows = rows.unionByName(more.select(*rows.columns))
    return rows


def _to_pivots(rows: DataFrame, percent: int) -> DataFrame:
    """Copy each row to its nearest pivot and to those whose cells may hold a partner."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, n = Points(batch.column("point")).coarse, batch.column("n").to_numpy()
            regions, pivots = batch.column("region").to_numpy(), batch.column("pivots")
            take, cell = [], []
            for region in np.unique(regions):
                own = np.flatnonzero(regions == region)
                found = pivots[int(own[0])].as_py() or [bytes(POINT)]
                centres = Points(pa.array(found)).coarse
                far = np.stack([np.abs(points[own] - c).sum(axis=1, dtype=np.int64) for c in centres], axis=1)
                near = percent * (far - far.min(axis=1, keepdims=True)) <= 2 * (100 - percent) * n[own][:, None]
                i, k = np.nonzero(near)
                take.append(own[i])
                cell.append(mix(np.full(len(k), region).view(np.uint64) + k.astype(np.uint64) + np.uint64(1)).view(np.int64))
            index = np.concatenate(take) if take else np.empty(0, np.int64)
            part = batch.take(pa.array(index))
            columns = [pa.array(np.concatenate(cell) if cell else index), *(part.column(c) for c in ("node", "n", "point")), part.column("region")]
            yield pa.RecordBatch.from_arrays(columns, names=["region", "node", "n", "point", "parent"])

    return rows.select("region", "node", "n", "point", "pivots").mapInArrow(run, "region long, node long, n long, point binary, parent long")


def _in_blocks(rows: DataFrame, most: int) -> DataFrame:
    """Deal the rows of each region into blocks, and give every two blocks a region of their own."""
    blocks = F.ceil(2 * F.col("size") / most).cast("long")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return (
        rows.withColumn("blocks", blocks).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("region", F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other"))).drop("blocks", "own", "other", "size")
    )


def _near_points(percent: int) -> Callable:
    """Links between documents of a region whose points allow the similarity; large regions give trees, not all pairs."""

    def find(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        points, n, node = Points(table["point"]), table["n"].to_numpy(), table["node"].to_numpy()
        sizes = np.diff(np.concatenate((starts, [len(n)])))
        left, right = [], []
        for size in np.unique(sizes[(sizes > 1) & (sizes <= 40)]):
            a, b = np.triu_indices(size, 1)
            first = starts[sizes == size]
            for part in np.array_split(first, max(1, len(first) * len(a) // 200_000)):
                i, j = (part[:, None] + a).ravel(), (part[:, None] + b).ravel()
                good = points.linked(n, i, j, percent)
                left.append(node[i[good]])
                right.append(node[j[good]])
        for start, size in zip(starts[sizes > 40], sizes[sizes > 40]):
            rest = np.arange(start, start + size)
            while len(rest):
                queue, rest = [rest[0]], rest[1:]
                while queue and len(rest):
                    at = queue.pop()
                    good = points.linked(n, np.array([at]), rest, percent)
                    left.append(np.full(good.sum(), node[at]))
                    right.append(node[rest[good]])
                    queue.extend(rest[good])
                    rest = rest[~good]
        if not left:
            return None
        a, b = np.concatenate(left), np.concatenate(right)
        pairs = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b))), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    return find


def _similar_sets(percent: int) -> Callable:
    """Trees of exact links between the shingle sets of each region."""

    def find(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        left, right = [], []
        node = table["node"].to_numpy()
        for start, end in zip(starts, [*starts[1:], len(node)]):
            sets = [np.frombuffer(s, np.uint64) for s in table["shingles"][start:end].to_pylist()]
            n = np.array([len(s) for s in sets])
            _, flat = np.unique(np.concatenate(sets), return_inverse=True)
            first = np.concatenate(([0], np.cumsum(n)[:-1]))
            mark = np.zeros(flat.max() + 1, np.int32)
            rest = np.ones(len(sets), bool)
            for root in range(len(sets)):
                queue = [root] if rest[root] else []
                rest[root] = False
                while queue and rest.any():
                    at = queue.pop()
                    mine = flat[first[at] : first[at] + n[at]]
                    mark[mine] = 1
                    if rest.sum() * 4 < len(sets):
                        common = np.zeros(len(sets), np.int64)
                        for i in np.flatnonzero(rest):
                            common[i] = mark[flat[first[i] : first[i] + n[i]]].sum()
                    else:
                        common = np.add.reduceat(mark[flat], first)
                    mark[mine] = 0
                    good = np.flatnonzero(rest & (100 * common >= percent * (n + n[at] - common)))
                    left.append(np.full(len(good), node[start + at]))
                    right.append(node[start + good])
                    rest[good] = False
                    queue.extend(good)
        if not left:
            return None
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], names=["a", "b"])

    return find


def _found_in(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose id is in ``wanted``; a null id equals a null id."""
    wanted = broadcast_within(wanted)
    return rows.join(wanted, rows["id"].eqNullSafe(wanted["id"]), "left_semi")


def link_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: key, n_shingles and component_id, the smallest key it is linked with, directly or not.

    Documents link when their sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` / 100 at least.  A text with fewer words is one
    shingle; null texts and texts without words link with nothing.  Texts with
    equal sets are one node, so copies cost nothing.  ``key`` is an integer; a row without a
    key gets component_id null unless a linked document has one.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    profiles = materialize(profile(rows, "text", size, percent).withColumn("row", F.monotonically_increasing_id()), "shingle-profiles")
    # Equal sets are one node, named by its first row.
    nodes = profiles.filter("n > 0").groupBy("digest", "check").agg(F.min("row").alias("node"), F.min("id").alias("own_id"))
    nodes = materialize(nodes, "shingle-nodes")
    firsts = profiles.withColumnRenamed("row", "node").join(broadcast_within(nodes.select("node")), "node", "left_semi")
    shared = materialize(_shared(firsts.select(F.explode("keys").alias("region"), "node")), "shared-shingles")
    held = materialize(firsts.drop("keys").join(broadcast_within(shared.select("node").distinct()), "node", "left_semi"), "node-points")
    points = broadcast_within(held.select("node", "n", "point"), F.octet_length("point") + 32)
    regions = shared.join(points, "node").select("region", "node", "n", "point")
    regions, links = fit_regions(regions, F.lit(1), REGION_ROWS, percent, functools.partial(_measure_points, percent=percent))
    near = _union(_by_region(regions, _near_points(percent), "a long, b long"), links)
    groups = materialize(connected_components(near), "candidate-groups")

    def sets_of(wanted: DataFrame) -> DataFrame:
        """Rows (node, shingles) of the wanted nodes, from their texts."""
        chosen = materialize(held.join(broadcast_within(wanted), "node", "left_semi").select("id", "digest", "check", "node"), "wanted-sets")

        def function():
            def compute(texts: list) -> dict:
                sets = [shingles(t or b"", size) for t in texts]
                digests = [set_digest(s) for s in sets]
                return {"digest": [d for d, _ in digests], "check": [c for _, c in digests], "shingles": [s.tobytes() for s in sets]}

            return compute

        made = map_texts(_found_in(rows, chosen.select("id").distinct()), ["id"], "text", function, "digest long, check long, shingles binary")
        chosen = broadcast_within(chosen.withColumnRenamed("id", "own"), 32)
        # Rows that repeat a key and its text give their set once.
        return made.join(chosen, ["digest", "check"]).filter(F.col("id").eqNullSafe(F.col("own"))).select("node", "shingles").dropDuplicates(["node"])

    members = materialize(groups.join(held.select("node", "n", "point"), "node"), "candidate-members")
    members = members.select(F.col("component").alias("region"), "node", "n", "point")
    cells, links = fit_regions(members, F.col("n"), REGION_SHINGLES, percent, functools.partial(_measure_sets, percent=percent, sets_of=sets_of))
    cells = cells.select("region", "node")
    if links:
        cells = materialize(cells, "set-regions")
    sets = sets_of(cells.select("node").distinct())
    similar = _by_region(cells.join(sets, "node").select("region", "node", "shingles"), _similar_sets(percent), "a long, b long")
    parts = connected_components(_union(similar, links))
    named = parts.join(nodes, "node").groupBy("component").agg(F.min("own_id").alias("component_id"))
    named = parts.join(named, "component").select("node", "component_id")
    named = materialize(nodes.join(named, "node", "left").select("digest", "check", F.coalesce("component_id", "own_id").alias("component_id")), "similar-nodes")
    return profiles.select("id", "n", "digest", "check").join(named, ["digest", "check"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def drop_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of linked ones, that with the smallest key; rows without a key stay.

    Rows that share a key go together, and only when all of them have a smaller key in their group.
    """
    linked = link_similar(docs, key, text, **options).filter(F.col(key).isNotNull())
    copies = materialize(linked.groupBy(key).agg(F.every(F.col("component_id") != F.col(key)).alias("copy")).filter("copy").select(key), "near-copies")
    return docs.join(broadcast_within(copies), key, "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 four-word shingles."""
    return link_similar(read_table(spark, data_dir, "documents"), size=4, percent=85)
