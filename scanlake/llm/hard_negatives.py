"""Hard negatives: rows of another label that score close below an anchor's best matches.

Rows are searched by inner product after Teflioudi et al. 2015, "LEMP".  They
are read in order of falling length, a few thousand at a time.  Such a length
bucket is left out for an anchor once its longest row cannot reach the
score still needed.  Otherwise the needed score bounds the coordinates of
a row's direction: for the anchor's largest coordinates, the bucket's sorted
coordinate lists give the rows in the feasible range, and their intersection is
scored exactly.  Where the ranges leave most of a bucket, the whole bucket is
scored with one matrix product instead, which gives the same result.

Anchors, in blocks, meet the rows in shards; both grow in number with the
table, and what each task finds is merged per anchor.

Components are scaled and rounded down to whole numbers, so scores are exact
and ties are broken by the smaller id.  Rows with a null id, label or vector, or
with a null or non-finite component, take no part; vectors are compared with those
of the same length only.  Of rows that repeat an id one takes part, the smallest by
label and vector.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanlake.llm.common import save

FOUND = "anchor_id long, band int, vec_id long, score long"
#: Coordinates looked at per anchor, and the share of a bucket below which its rows are scored one by one.
FOCUS, FEW = 3, 0.1
#: A little slack for ranges that are computed with rounding.
SLACK = 1e-6


def usable_vectors(rows: DataFrame, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """``vec_id``, ``label``, whole-number ``vector`` and its ``length`` of the rows that take part."""
    x = F.transform(F.col(vector_col), lambda v: F.floor(v.cast("double") * scale).cast("double"))
    finite = F.forall(F.col(vector_col), lambda v: F.coalesce(
        ~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    rows = rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), F.struct(F.col(label_col).cast("long").alias("label"), x.alias("vector")).alias("row"))
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v))
    return rows.withColumn("length", length)


def feasible_rows(lists: np.ndarray, order: np.ndarray, unit: np.ndarray, needed: float) -> np.ndarray:
    """Rows of a bucket whose direction can have at least the cosine ``needed`` with ``unit``.

    ``lists`` has the bucket's directions sorted per coordinate, ``order`` the rows in that order.
    """
    sets = []
    for f in np.argsort(-np.abs(unit))[:FOCUS]:
        half = np.sqrt(max(0.0, 1 - unit[f] ** 2) * max(0.0, 1 - needed ** 2)) + SLACK
        low, high = np.searchsorted(lists[:, f], [unit[f] * needed - half, unit[f] * needed + half])
        # With a higher cosine the range moves towards the anchor's own coordinate.
        if unit[f] > 0 and needed < unit[f]:
            high = len(lists)
        if unit[f] < 0 and needed < -unit[f]:
            low = 0
        sets.append(order[low:high, f])
    out = sets[0]
    for other in sets[1:]:
        out = np.intersect1d(out, other, assume_unique=True)
    return out


class Search:
    """The best ``k`` scores in each band of a block of anchors, over buckets of rows.

    A band is a closed range of scores.  ``same`` tells whether rows of the anchor's label are
    searched or those of others; an anchor never finds itself.
    """

    def __init__(self, ids, labels, vectors, low, high, k: int, same: bool):
        self.ids, self.labels, self.vectors, self.low, self.high = ids, labels, vectors, low, high
        self.k, self.same = k, same
        self.lengths = np.sqrt((vectors * vectors).sum(axis=1))
        # Per anchor and band: the best scores so far and their ids.
        self.scores = np.full((*low.shape, k), -np.inf)
        self.found = np.full((*low.shape, k), np.iinfo(np.int64).max)

    def needed(self) -> np.ndarray:
        """The least score that still counts, per anchor and band."""
        return np.maximum(self.low, self.scores[:, :, -1])

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        needed = np.where(self.low <= self.high, self.needed(), np.inf).min(axis=1)
        reach = self.lengths * lengths.max() * (1 + SLACK)
        alive = np.flatnonzero(needed <= reach)
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(reach > 0, needed / reach, -1.0)
        units = self.vectors / np.maximum(self.lengths, 1)[:, None]
        # A narrow range needs a high cosine; only then are sorted lists worth while.
        steep = alive[cosine[alive] > 0.9]
        if len(steep):
            directions = vectors / np.maximum(lengths, 1)[:, None]
            order = np.argsort(directions, axis=0)
            lists = np.take_along_axis(directions, order, axis=0)
            few = []
            for a in steep:
                rows = feasible_rows(lists, order, units[a], cosine[a])
                if len(rows) <= FEW * len(ids):
                    few.append(a)
                    self._score(np.array([a]), ids[rows], labels[rows], vectors[rows])
            alive = np.setdiff1d(alive, few)
        for at in range(0, len(alive), 256):
            self._score(alive[at:at + 256], ids, labels, vectors)

    def _score(self, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        if not len(ids):
            return
        scores = self.vectors[anchors] @ vectors.T
        out = (self.labels[anchors, None] == labels) != self.same
        if self.same:
            out |= self.ids[anchors, None] == ids
        scores[out] = np.nan
        needed = self.needed()[anchors]
        for band in range(self.low.shape[1]):
            a, r = np.nonzero((scores >= needed[:, band, None]) & (scores <= self.high[anchors, band, None]))
            if not len(a):
                continue
            touched = np.unique(a)
            who = np.concatenate([a, np.repeat(touched, self.k)])
            score = np.concatenate([scores[a, r], self.scores[anchors[touched], band].ravel()])
            row = np.concatenate([ids[r], self.found[anchors[touched], band].ravel()])
            order = np.lexsort((row, -score, who))
            starts = np.searchsorted(who[order], touched)
            best = order[starts[:, None] + np.arange(self.k)]
            self.scores[anchors[touched], band], self.found[anchors[touched], band] = score[best], row[best]

    def results(self) -> pa.RecordBatch:
        a, band, place = np.nonzero(np.isfinite(self.scores))
        columns = [self.ids[a], band.astype(np.int32), self.found[a, band, place],
                   self.scores[a, band, place].astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                          names=["anchor_id", "band", "vec_id", "score"])


def _matrix(column: pa.Array) -> np.ndarray:
    values = np.asarray(column.flatten(), float)
    return values.reshape(len(column), len(values) // len(column))


def best_in_bands(rows: DataFrame, anchors: DataFrame, k: int, same: bool, shards: int, blocks: int,
                  bucket: int = 4096) -> DataFrame:
    """The ``k`` best rows in each band of every anchor: rows of ``FOUND``.

    ``anchors`` has the columns of ``rows`` and arrays ``low`` and ``high`` with the bands.  Each task
    takes one block of anchors and streams one shard of the rows past them.
    """
    def search(batches):
        task, waiting, current = None, [], None
        for batch in batches:
            keys = np.asarray(batch.column(0)) * 2 + np.asarray(batch.column(1))
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            for at, end in zip(cuts, cuts[1:]):
                if at == end:
                    continue
                part = batch.slice(at, end - at)
                number, is_row = divmod(int(keys[at]), 2)
                if number != task:
                    if current is not None:
                        yield current.results()
                    task, waiting, current = number, [], None
                if not is_row:
                    waiting.append(part)
                    continue
                if current is None:
                    if not waiting:
                        continue
                    block = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                    current = Search(np.asarray(block.column(2)), np.asarray(block.column(3)), _matrix(block.column(4)),
                                     _matrix(block.column(6)), _matrix(block.column(7)), k, same)
                for first in range(0, len(part), bucket):
                    some = part.slice(first, bucket)
                    current.add(np.asarray(some.column(2)), np.asarray(some.column(3)), _matrix(some.column(4)))
        if current is not None:
            yield current.results()

    size = F.size("vector")
    none = F.lit(None).cast("array<double>")
    block, shard = (F.pmod(F.xxhash64("vec_id"), F.lit(n)) for n in (blocks, shards))
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    columns = ["vec_id", "label", "vector", "length"]
    left = anchors.select(*columns, "low", "high", block.alias("block"), every_shard.alias("shard"), F.lit(0).alias("is_row"))
    right = rows.select(*columns, none.alias("low"), none.alias("high"), every_block.alias("block"), shard.alias("shard"),
                        F.lit(1).alias("is_row"))
    # Vectors of another length form tasks of their own.
    task = (size.cast("long") * blocks + F.col("block")) * shards + F.col("shard")
    both = left.unionByName(right).select(task.alias("task"), F.col("is_row").cast("long"), *columns, "low", "high")
    return both.repartition(shards * blocks, "task").sortWithinPartitions("task", "is_row", F.desc("length")) \
        .mapInArrow(search, FOUND)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   lowest_percent: int = 30, highest_percent: int = 90, anchors_per_block: int = 16_384,
                   **columns) -> DataFrame:
    """For each anchor and positive, the highest-scoring rows of other labels within a share of its score.

    ``is_anchor`` is a condition on ``vec_id`` and ``label``.  Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    usable = save(usable_vectors(rows, **columns), "negatives-vectors")
    total, chosen = usable.agg(F.count(F.lit(1)), F.count_if(is_anchor)).first()
    # With shards of about sixteen times the square root of the rows, what tasks read and return grows alike.
    shards, blocks = int(total ** 0.5 / 16) + 1, -(-max(1, chosen) // anchors_per_block)
    anchors = usable.filter(is_anchor)
    everything = [F.array(F.lit(bound)).alias(name) for name, bound in (("low", -1e300), ("high", 1e300))]
    best = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")

    def ranked(found: DataFrame, most: int) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)

    near = save(ranked(best_in_bands(usable, anchors.select("*", *everything), positives, True, shards, blocks),
                       positives), "negatives-positives")
    scores = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("of"))
    # Every anchor gets the same number of bands; those of missing positives are empty.
    score = [F.get(F.col("of"), F.lit(i))["score"] for i in range(positives)]
    low = F.array(*[F.coalesce(F.ceil(s * lowest_percent / F.lit(100)).cast("double"), F.lit(1.0)) for s in score])
    high = F.array(*[F.coalesce(F.floor(s * highest_percent / F.lit(100)).cast("double"), F.lit(0.0)) for s in score])
    banded = anchors.join(scores, F.col("vec_id") == F.col("anchor_id")).select(
        *anchors.columns, low.alias("low"), high.alias("high"))
    found = ranked(best_in_bands(usable, banded, negatives, False, shards, blocks), negatives)
    of = near.select("anchor_id", (F.col("rank") - 1).alias("band"), F.col("vec_id").alias("positive_id"),
                     F.col("score").alias("positive_score"))
    return found.join(of, ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
