"""Hard negatives for contrastive training, by a secondary-sort shuffle.

Every anchor is scored against all rows, block by block, as products of two matrices.
Scores travel as keys of anchor, falling score and id. One shuffle sorts them, and each
task then reads its anchors in one pass: a positive opens a window of scores, the
negatives that follow are emitted into the windows they fall in, and no anchor's list is
ever held. Each block sends only what its anchors can still use: its best rows of the
same label, and the best negatives of each window.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from prospecta.functions.shipping import ship_package
from prospecta.sources.sinks import materialize

ANCHORS_IN_BLOCK = 1024
ROWS_IN_BLOCK = 4096
VALUES_IN_BLOCK = 2**20
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_LOW, _TOP = -(2**63), 2**63 - 1
_KEY = np.dtype([("anchor", ">u8"), ("score", ">u8"), ("negative", "u1"), ("id", ">u8")])


def whole_components(vector: Column | str, scale: int = 256) -> Column:
    """The components of a vector times ``scale``, rounded down; null if one is null, NaN or infinite."""
    vector = F.col(vector) if isinstance(vector, str) else vector

    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.when(F.forall(vector, usable), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Up to ``size`` rows of vectors of one length as a single row, ordered by id; fewer if they are long."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("id")
            widths = pc.list_value_length(batch["vector"])
            for width in pc.unique(widths).to_pylist():
                same = batch.filter(pc.equal(widths, width))
                step = max(1, min(size, VALUES_IN_BLOCK // max(width, 1)))
                for start in range(0, len(same), step):
                    part = same.slice(start, step)
                    columns = [part["id"], part["label"].cast(pa.int64()), pc.list_flatten(part["vector"])]
                    packed = [np.asarray(c, dtype="<i8").tobytes() for c in columns]
                    positives = part["positives"].to_pylist()
                    yield pa.RecordBatch.from_pydict(
                        {"width": [width], "ids": [packed[0]], "labels": [packed[1]], "vectors": [packed[2]],
                         "positives": pa.array([positives], pa.list_(pa.list_(pa.list_(pa.int64()))))}
                    )

    return rows.mapInArrow(
        pack, "width long, ids binary, labels binary, vectors binary, positives array<array<array<bigint>>>"
    )


class _Scores:
    """The scores of an anchor block and a row block, as keys that sort by score, then smaller id."""

    def __init__(self, anchors: Row, rows: Row):
        self.ids, self.labels = (np.frombuffer(rows[c], "<i8") for c in ("ids", "labels"))
        self.anchors, self.anchor_labels = (np.frombuffer(anchors[c], "<i8") for c in ("ids", "labels"))
        left, right = (np.frombuffer(b["vectors"], "<i8").reshape(-1, b["width"]) if b["width"] else
                       np.zeros((len(i), 0), "<i8") for b, i in ((anchors, self.anchors), (rows, self.ids)))
        self.n = len(self.ids)
        largest = [max(int(m.max()), -int(m.min())) if m.size else 0 for m in (left, right)]
        self.bound = bound = largest[0] * largest[1] * max(left.shape[1], 1)
        # Floating-point products of whole numbers are exact within the mantissa, and fast.
        kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**50 else object
        scores = left.astype(kind) @ right.astype(kind).T
        whole = object if kind is object else np.int64
        self.keys = scores.astype(whole) * self.n + np.arange(self.n)[::-1].astype(whole)
        self.least = -(bound + 1) * self.n

    def best(self, allowed: np.ndarray, below: np.ndarray | None, count: int) -> list[np.ndarray]:
        """The first ``count`` allowed keys of each anchor, or of each anchor and bound of ``below``."""
        keys = np.sort(np.where(allowed, self.keys, self.least), axis=1)
        tops = [None] if below is None else [(below[:, k, None] + 1) * self.n for k in range(below.shape[1])]
        found = []
        for top in tops:
            ends = np.full(len(keys), self.n) if top is None else (keys < top).sum(1)
            at = ends[:, None] - 1 - np.arange(count)
            picked = np.take_along_axis(keys, np.maximum(at, 0), 1)
            found.append(np.where(at >= 0, picked, self.least))
        return found

    def decoded(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of keys; scores beyond 64 bits count as the nearest 64-bit number."""
        scores = np.clip(keys // self.n, _LOW, _TOP).astype(np.int64)
        return scores, self.ids[(self.n - 1 - keys % self.n).astype(np.int64)]


def _same_label(anchors: Row, rows: Row, count: int) -> Iterator[tuple[int, int, int]]:
    """Anchor, score and id of the best other rows of each anchor's label."""
    block = _Scores(anchors, rows)
    allowed = (block.anchor_labels[:, None] == block.labels) & (block.anchors[:, None] != block.ids)
    (keys,) = block.best(allowed, None, min(count, block.n))
    at, _ = found = np.nonzero(keys > block.least)
    scores, ids = block.decoded(keys[found])
    yield from zip(block.anchors[at].tolist(), scores.tolist(), ids.tolist())


def _packed(anchor: np.ndarray, score: np.ndarray, negative: bool, ids: np.ndarray) -> list[bytes]:
    """Keys whose bytes sort by anchor, falling score, positives first, and id."""
    keys = np.empty(len(ids), _KEY)
    flip = np.uint64(2**63)
    keys["anchor"], keys["id"] = anchor.astype(np.int64).view(np.uint64) ^ flip, ids.astype(np.int64).view(np.uint64) ^ flip
    keys["score"] = ~(score.astype(np.int64).view(np.uint64) ^ flip)
    keys["negative"] = negative
    packed, size = keys.tobytes(), _KEY.itemsize
    return [packed[i : i + size] for i in range(0, len(packed), size)]


def _openings(anchor: int, positives: list[list[int]]) -> list[bytes]:
    scores, ids = np.array(positives, np.int64).T
    return _packed(np.full(len(ids), anchor), scores, False, ids)


def _unpacked(key: bytes) -> tuple[int, int, bool, int]:
    anchor, score, ids = (int.from_bytes(key[a:b], "big") for a, b in ((0, 8), (8, 16), (17, 25)))
    return anchor + _LOW, _TOP - score, bool(key[16]), ids + _LOW


def _candidates(anchors: Row, rows: Row, least: int, most: int, count: int) -> list[bytes]:
    """Keys of the block's negatives that may stand in a window of their anchor."""
    block = _Scores(anchors, rows)
    open_scores = [[score for score, _ in p if score >= 0] for p in anchors["positives"]]
    n_windows = max(map(len, open_scores), default=0)
    if not n_windows:
        return []
    kind = block.keys.dtype
    # A missing window ends below all scores, and none needs to reach beyond them.
    floor, top = (np.full((len(open_scores), n_windows), -block.bound - 1).astype(kind) for _ in range(2))
    for i, found in enumerate(open_scores):
        for k, score in enumerate(found):
            floor[i, k] = min(-(-least * score // 100), block.bound + 1)
            top[i, k] = min(most * score // 100, block.bound)
    allowed = block.anchor_labels[:, None] != block.labels
    chosen = []
    for k, keys in enumerate(block.best(allowed, top, min(count, block.n))):
        at, _ = found = np.nonzero((keys > block.least) & (keys >= floor[:, k, None] * block.n))
        chosen.append(np.stack([at.astype(kind), keys[found]]))
    pairs = np.concatenate(chosen, axis=1)
    pairs = np.array(sorted(set(map(tuple, pairs.T.tolist()))), dtype=kind).reshape(-1, 2)
    scores, ids = block.decoded(pairs[:, 1])
    return _packed(block.anchors[pairs[:, 0].astype(np.int64)], scores, True, ids)


def _windows(keys: Iterable[tuple[bytes, None]], least: int, most: int, count: int) -> Iterator[tuple]:
    """Read sorted keys once; only the open windows of one anchor are held."""
    current, windows = None, []
    for packed, _ in keys:
        anchor, score, negative, row = _unpacked(packed)
        if anchor != current:
            current, windows = anchor, []
        if not negative:
            windows.append([row, score, 0])
            continue
        for window in windows:
            positive, positive_score, n = window
            if n < count and least * positive_score <= 100 * score <= most * positive_score:
                window[2] = n + 1
                yield anchor, positive, n + 1, row, positive_score, score


def _pairs(anchors: DataFrame, rows: DataFrame, use: Callable[[Row, Row], Iterable]) -> RDD:
    """``use`` applied to every anchor block with every row block whose vectors are as long."""
    left = anchors.select(F.struct("*").alias("anchors"))
    right = rows.select(F.struct("width", "ids", "labels", "vectors").alias("rows"))
    return left.crossJoin(right).rdd.flatMap(
        lambda pair: use(pair["anchors"], pair["rows"]) if pair["anchors"]["width"] == pair["rows"]["width"] else ()
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    row_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
) -> DataFrame:
    """For each anchor and each of its positives, the best negatives that aren't too similar.

    The score of two rows is the inner product of their vectors in whole steps (see
    ``whole_components``). An anchor's positives are its ``positives`` best other rows of its
    label. Its hard negatives for one of them are the first ``negatives`` rows of another
    label with ``least`` to ``most`` percent of the positive's score. Higher scores come
    first, and of equal ones the smaller id.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``. Rows without an id, a label or a usable vector take
    no part. Of rows that share an id, the one with the smallest label and vector counts.
    Vectors of different lengths aren't compared. Other columns are ignored.
    """
    ship_package()
    spark = vectors.sparkSession
    usable = vectors.select(
        F.col(row_id).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        whole_components(vector).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    usable = usable.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    usable = materialize(usable, "vectors")
    none = F.array().cast("array<array<bigint>>")
    rows = materialize(_blocks(usable.withColumn("positives", none), ROWS_IN_BLOCK), "vector-blocks")
    anchors = usable.where("anchor")

    first = _pairs(
        materialize(_blocks(anchors.withColumn("positives", none), ANCHORS_IN_BLOCK), "anchor-blocks"),
        rows,
        lambda a, r: _same_label(a, r, positives),
    )
    scored = spark.createDataFrame(first, "anchor_id long, score long, row long", verifySchema=False)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "row")
    best = materialize(
        scored.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= positives)
        .groupBy("anchor_id")
        .agg(F.collect_list(F.array("score", "row")).alias("positives")),
        "positives",
    )
    served = anchors.join(best, anchors["id"] == best["anchor_id"]).drop("anchor_id")
    second = _pairs(
        materialize(_blocks(served, ANCHORS_IN_BLOCK), "anchor-blocks"),
        rows,
        lambda a, r: _candidates(a, r, least, most, negatives),
    )
    opening = best.rdd.flatMap(lambda row: _openings(row["anchor_id"], row["positives"]))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = opening.union(second).map(lambda key: (key, None)).repartitionAndSortWithinPartitions(
        tasks, lambda key: zlib.crc32(key[:8])
    )
    return spark.createDataFrame(
        ordered.mapPartitions(lambda keys: _windows(keys, least, most, negatives)), RESULT, verifySchema=False
    )
