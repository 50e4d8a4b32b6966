"""Hard negatives for contrastive training: other classes' rows that score almost like an anchor's positives.

The search is Fagin's threshold algorithm. A block of rows keeps one sorted list per dimension. For
an anchor all lists are read side by side from the end that its sign favours; every row met there is
scored in full, and the scores that an unmet row could still reach fall from step to step. The search
ends once that threshold is strictly below the last place of every window asked for, so that no row
and no tie is missed, however the vectors are spread. Where the threshold falls slowly, as among
evenly spread vectors of many dimensions, reading the lists soon costs more than scoring the rows
that were not met; these are then scored together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.sources.warehouse import materialize

BLOCK_ROWS = 8192
"""Rows in a block of sorted lists, about."""

ANCHORS_AT_ONCE = 1024
"""Anchors that search a block in one task, about."""

SCALE = 256
FIRST_STEP = 16
LARGEST_COMPONENT = 1 << 26
"""Limit of a scaled component, so that scores of up to 2000 dimensions fit 64 bits."""


@dataclass
class Wanted:
    """The best rows wanted among those ``allowed`` whose score lies between ``least`` and ``most`` percent of ``of``."""

    allowed: np.ndarray
    of: int | None = None
    least: int = 0
    most: int = 0

    @property
    def lowest(self) -> int | None:
        return None if self.of is None else -(-self.least * self.of // 100)

    @property
    def highest(self) -> int | None:
        return None if self.of is None else self.most * self.of // 100

    def holds(self, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        held = self.allowed[rows]
        return held if self.of is None else held & (self.lowest <= scores) & (scores <= self.highest)

    def out_of_reach(self, threshold: int) -> bool:
        return self.of is not None and threshold < self.lowest


class SortedLists:
    """A block of vectors with its rows in the order of each dimension, by rising value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors

    @cached_property
    def order(self) -> np.ndarray:
        return np.argsort(self.vectors, axis=0, kind="stable")

    def only(self, rows: np.ndarray) -> SortedLists:
        return SortedLists(self.ids[rows], self.vectors[rows])

    def best(self, anchor: np.ndarray, windows: list[Wanted], count: int) -> list[list[tuple[int, int]]]:
        """The first ``count`` (score, id) of each window: highest score first, then smallest id."""
        rows, dimensions = self.vectors.shape
        rising = anchor < 0
        scores, met = np.zeros(rows, self.vectors.dtype), np.zeros(rows, bool)
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        waiting = list(range(len(windows)))
        bounds = [window.lowest for window in windows]
        depth, step = 0, FIRST_STEP
        while waiting and not met.all():
            threshold = None
            if step * dimensions < rows - np.count_nonzero(met):
                places = np.arange(depth, depth + step)[:, None]
                reached = self.order[np.where(rising, places, rows - 1 - places), np.arange(dimensions)]
                fresh = np.zeros(rows, bool)
                fresh[reached] = True
                fresh = np.flatnonzero(fresh & ~met)
                met[fresh] = True
                scores[fresh] = self.vectors[fresh] @ anchor
                threshold = int(self.vectors[reached[-1], np.arange(dimensions)] @ anchor)
                depth, step = depth + step, step * 4
            else:
                met[:] = True
                scores = self.vectors @ anchor
            seen = np.flatnonzero(met if None in bounds else met & (scores >= min(bounds)))
            for at in list(waiting):
                window = windows[at]
                held = seen[window.holds(seen, scores[seen])]
                if len(held) > count:
                    last = np.partition(-scores[held], count - 1)[count - 1]
                    held = held[-scores[held] <= last]
                held = held[np.lexsort((self.ids[held], -scores[held]))][:count]
                found[at] = [(int(scores[row]), int(self.ids[row])) for row in held]
                if threshold is not None and (window.out_of_reach(threshold) or len(held) == count and threshold < found[at][-1][0]):
                    waiting.remove(at)
        return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _multipliable(*matrices: np.ndarray) -> list[np.ndarray]:
    """The matrices as floats, which multiply faster, if every inner product of their rows is exact that way."""
    largest = [max(int(matrix.max()), -int(matrix.min())) for matrix in matrices]
    exact = largest[0] * largest[1] * matrices[0].shape[1] < 1 << 53
    return [matrix.astype(float) if exact else matrix for matrix in matrices]


def scaled_vectors(table: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """(id, label, vector) of the rows that take part, each component x as floor(scale * x)."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST_COMPONENT))
    rows = table.filter(F.coalesce(F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & usable, F.lit(False)))
    vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"), vector.alias("vector"))
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def hard_negatives(
    table: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    most_percent: int = 100,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Rows of other labels that score close to an anchor's positives.

    A row's score is its inner product with the anchor, in whole numbers; higher scores come first,
    ties by smaller id. An anchor's positives are its first other rows of the same label. For each
    of them the first rows of other labels are returned whose score is ``least_percent`` to
    ``most_percent`` of the positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score``, ``negative_score``. ``anchors`` names the ids to search for.

    Rows without a label or vector, or with a component that is null, not finite or beyond
    LARGEST_COMPONENT take no part. Vectors are only compared with others of their length. Of rows
    with the same id one takes part, the least by label and vector.
    """
    rows = materialize(scaled_vectors(table, id_col, label_col, vector_col).withColumn("size", F.size("vector")))
    wanted = rows.join(anchors.select(F.col(id_col).cast("bigint").alias("id")).distinct(), "id", "left_semi")
    blocks, groups = (max(-(-frame.count() // most), 1) for frame, most in ((rows, BLOCK_ROWS), (wanted, ANCHORS_AT_ONCE)))

    def dealt(frame: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """``frame`` in ``parts`` parts, each repeated for every part of the other side."""
        columns = [F.col(name).alias(name) for name in frame.columns]  # new columns, as both sides come from one table
        return frame.select(*columns).withColumns({own: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"), other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))})

    def searched(asking: DataFrame, search, schema: str) -> DataFrame:
        cell = ["size", "block", "part"]
        held = dealt(rows, "block", blocks, "part", groups)
        asking = dealt(asking, "part", groups, "block", blocks)

        def search_cell(asked: pa.Table, block: pa.Table) -> pa.Table:
            found = []
            if len(asked) and len(block):
                asked = asked.sort_by("label")
                vectors, sought = _multipliable(_matrix(block["vector"]), _matrix(asked["vector"]))
                lists, labels = SortedLists(block["id"].to_numpy(), vectors), block["label"].to_numpy()
                rows_asked = zip(asked.drop_columns(["vector"]).to_pylist(), sought, strict=True)
                for label, alike in groupby(rows_asked, lambda one: one[0]["label"]):
                    found += search(alike, lists, labels == label)
            return pa.Table.from_pylist(found, schema=fields)

        fields = pa.schema([(part.split()[0], pa.int64()) for part in schema.split(", ")])
        return asking.groupBy(*cell).cogroup(held.groupBy(*cell)).applyInArrow(search_cell, schema)

    def first_of(found: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
        place = Window.partitionBy(*keys).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(place).cast("int")).filter(F.col("rank") <= count)

    def search_positives(asked: Iterator[tuple[dict, np.ndarray]], lists: SortedLists, alike: np.ndarray) -> Iterator[dict]:
        lists = lists.only(alike)
        for row, vector in asked:
            (best,) = lists.best(vector, [Wanted(lists.ids != row["id"])], positives)
            yield from ({"anchor_id": row["id"], "positive_id": found, "positive_score": score} for score, found in best)

    def search_negatives(asked: Iterator[tuple[dict, np.ndarray]], lists: SortedLists, alike: np.ndarray) -> Iterator[dict]:
        for row, vector in asked:
            windows = [Wanted(~alike, one["positive_score"], least_percent, most_percent) for one in row["positives"]]
            for one, best in zip(row["positives"], lists.best(vector, windows, negatives), strict=True):
                yield from ({"anchor_id": row["id"], **one, "negative_id": found, "negative_score": score} for score, found in best)

    near = searched(wanted, search_positives, "anchor_id bigint, positive_id bigint, positive_score bigint")
    near = first_of(near, ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    found = searched(wanted.join(near, "id"), search_negatives, schema)
    found = first_of(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
