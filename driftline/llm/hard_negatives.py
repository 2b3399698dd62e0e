"""Hard negatives for contrastive training, by slot-decomposed selection.

A positive's score limits how similar its negatives may be.  The upper limits of an anchor's positives split the scores
into disjoint slots.  Tasks keep the best negatives of each slot, and each positive then takes the best of all slots from
its own limit downwards, so overlapping windows are answered by one search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.common import work_table

BLOCK_BYTES = 32 << 20  # most vector bytes of the anchors that are sent to the tasks at once
SCORES = 1 << 21  # scores computed at once
FOUND = "anchor_id long, slot long, vec_id long, score long"


class Best:
    """The first ``k`` entries of each group, by score from high to low, then by id."""

    def __init__(self, groups: int, k: int):
        self.k, self.entries = k, (np.zeros(0, np.int64),) * 3
        self.least = np.full(groups, np.iinfo(np.int64).min)  # scores below this cannot get in any more

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        group, score, ids = (np.concatenate(x) for x in zip(self.entries, (group, score, ids)))
        order = np.lexsort((ids, -score, group))
        sizes = np.bincount(group, minlength=len(self.least))
        first = np.cumsum(sizes) - sizes
        rank = np.arange(len(order)) - first[group[order]]
        kept = order[rank < self.k]
        self.entries = group[kept], score[kept], ids[kept]
        last = order[rank == self.k - 1]
        self.least[group[last]] = score[last]


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) of the rows without a missing part, with components in whole steps of 1 / ``scale``."""
    finite = F.forall("embedding", lambda x: (x > float("-inf")) & (x < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))


def search(vectors: DataFrame, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray,
           high: np.ndarray, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` other rows of equal (or different) label for each anchor and slot, found by each task.

    ``low`` and ``high`` hold the least and greatest score of each anchor's slots; a slot is named by its greatest score.
    """
    sent = vectors.sparkSession.sparkContext.broadcast((ids, labels, anchors, low, high))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, anchors, low, high = sent.value
        slots = low.shape[1]
        best = Best(low.size, k)
        for batch in batches:
            vec_id, label = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            rows = matrix(batch.column("vector"))
            width = min(rows.shape[1], anchors.shape[1])
            step = max(1, SCORES // max(len(rows), 1))
            for a in range(0, len(ids), step):
                part = slice(a, a + step)
                score = (anchors[part, :width] @ rows[:, :width].T).astype(np.int64)
                fits = ((labels[part, None] == label) == same_label) & (ids[part, None] != vec_id)
                for s in range(slots):
                    group = np.arange(len(ids))[part] * slots + s
                    floor = np.maximum(low[part, s], best.least[group])[:, None]
                    i, j = np.nonzero(fits & (score >= floor) & (score <= high[part, s][:, None]))
                    if len(i):
                        best.add(group[i], score[i, j], vec_id[j])
        group, score, found = best.entries
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[group // slots], high.ravel()[group], found, score)],
                                         ["anchor_id", "slot", "vec_id", "score"])

    return vectors.mapInArrow(scan, FOUND)


def first_of(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """``found`` with the rank by score inside each group of ``keys``, up to ``k``."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def windows(positive: DataFrame, low: int, high: int) -> DataFrame:
    """``positive`` with the least and greatest negative score: ``low`` and ``high`` per cent of the positive's own."""
    hundredth = lambda x: F.expr(f"({x} - pmod({x}, 100)) div 100")  # rounded down
    return positive.withColumns({"low": -hundredth(f"-score * {low}"), "high": hundredth(f"score * {high}")})


def slots_of(anchor_ids: np.ndarray, limits: pa.Table, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest scores of each anchor's disjoint slots, from the windows (anchor_id, low, high) of its positives.

    Windows with higher ends have higher starts, so a slot reaches down to the next window's end or its own start.
    """
    top = np.iinfo(np.int64).max
    low, high = np.full((len(anchor_ids), most), top), np.full((len(anchor_ids), most), -top)
    anchor, start, end = (limits[c].to_numpy() for c in ("anchor_id", "low", "high"))
    order = np.lexsort((start, -end, anchor))
    anchor, start, end = anchor[order], start[order], end[order]
    fresh = np.concatenate([[True], (anchor[1:] != anchor[:-1])])[:len(anchor)]
    new = fresh | np.concatenate([[True], end[1:] != end[:-1]])[:len(anchor)]
    anchor, start, end, fresh = anchor[new], start[new], end[new], fresh[new]
    first = np.flatnonzero(fresh)
    slot = np.arange(len(anchor)) - np.repeat(first, np.diff(np.append(first, len(anchor))))
    below = np.concatenate([np.where(fresh[1:], -top, end[1:]), [-top]])[:len(anchor)]
    row = np.searchsorted(anchor_ids, anchor)
    low[row, slot], high[row, slot] = np.maximum(start, below + 1), end
    return low, high


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score): negatives for each anchor and positive.

    ``vectors`` and ``anchors`` have vec_id, label and embedding.  The score of two vectors is the inner product of their
    components in whole steps of 1 / ``scale``; higher scores come first, then smaller ids.  An anchor's positives are the
    first ``positives`` other rows of its label.  A positive's negatives are the first ``negatives`` rows of other labels
    that score at least ``low`` and at most ``high`` per cent of the positive's score.

    Every anchor is compared with every row, in blocks of anchors of at most BLOCK_BYTES that are sent to all tasks; each
    block reads the vectors twice.  Scores are exact up to 2**53.

    Rows with a null id, label, vector or component, or a component that is not finite, take no part.  Components that a
    shorter vector lacks count as zero.  Repeated rows are ranked one after the other; of anchors that share an id the
    smallest row counts.  Positives with a negative score have no negatives; empty tables give an empty result.
    """
    rows = work_table(usable(vectors, scale), "vectors")
    sought = usable(anchors, scale).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("m")).select("vec_id", "m.*")
    sought = work_table(sought, "anchors")
    held = sought.agg(F.coalesce(F.sum(F.size("vector") + 2), F.lit(0)) * 8).first()[0]
    blocks, out = -(-held // BLOCK_BYTES), None
    for b in range(max(blocks, 1)):
        block = sought.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1))) == b).orderBy("vec_id").toArrow().combine_chunks()
        ids, labels = (block[c].to_numpy() for c in ("vec_id", "label"))
        vector = matrix(pa.concat_arrays(block["vector"].chunks)) if len(ids) else np.zeros((0, 0))
        top = np.iinfo(np.int64).max
        all_scores = np.full((len(ids), 1), top)
        positive = first_of(search(rows, ids, labels, vector, -all_scores, all_scores, True, positives), ["anchor_id"], positives)
        positive = work_table(windows(positive.drop("slot", "rank"), low, high).where("score >= 0"), "positives")
        limits = positive.select("anchor_id", "low", "high").toArrow()
        negative = search(rows, ids, labels, vector, *slots_of(ids, limits, positives), False, negatives)
        negative = first_of(negative, ["anchor_id", "slot"], negatives).drop("rank")
        positive = positive.select("anchor_id", "low", "high", F.col("vec_id").alias("positive_id"),
                                   F.col("score").alias("positive_score"))
        found = first_of(positive.join(negative, "anchor_id").where("slot <= high AND score >= low"),
                         ["anchor_id", "positive_id"], negatives)
        found = work_table(found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                                        "positive_score", F.col("score").alias("negative_score")), "negatives")
        out = found if out is None else out.unionByName(found)
    return out
