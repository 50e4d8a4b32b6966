"""Approximate nearest neighbours by cosine, over balanced posting lists.

Vectors are kept in posting lists around centroids. Balanced clustering keeps the lists of similar
length, and a vector near the boundary between lists is stored in each of them, so a search rarely
has to open many. The centroids are few enough for memory; a graph that links each to its nearest
ones is searched best-first. A query opens the lists whose centroid is not much further away than
the nearest (distance-ratio pruning), and compares itself with every vector in them.

Equal vectors are stored and searched once, however often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.sources.warehouse import materialize

LIST_VECTORS = 256
"""Wanted length of a posting list, before boundary copies."""

SAMPLE_VECTORS = 50_000
"""Centroids are fitted to at most this many vectors; every vector is stored in the lists."""

MOST_CENTROIDS = 6_000
PART_VECTORS = 20_000
"""A longer list is searched in parts of about this size, each by its own task."""

DIGITS = 12
"""Decimals of a cosine that count for the order; what lies beyond them is rounding error, hence a tie."""

COPIES, COPY_RATIO = 6, 1.12
BEAM, PROBE_RATIO, LEAST_PROBES = 48, 1.25, 12
LINKS = 16


@dataclass
class CentroidGraph:
    """Unit centroids, and for each the numbers of its nearest others."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    def nearest(self, vectors: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search: numbers and distances of up to ``beam`` near centroids, nearest first."""
        rows = np.arange(len(vectors))[:, None]
        beam = min(beam, len(self.centroids))
        near = np.full((len(vectors), len(self.centroids)), -np.inf, np.float32)
        near[:, self.entries] = vectors @ self.centroids[self.entries].T
        waiting = near.copy()
        for _ in range(len(self.centroids)):
            best = waiting.argmax(1)
            limit = np.partition(near, len(self.centroids) - beam, 1)[:, len(self.centroids) - beam]
            going = np.flatnonzero((waiting[rows[:, 0], best] > -np.inf) & (waiting[rows[:, 0], best] >= limit))
            if not len(going):
                break
            waiting[going, best[going]] = -np.inf
            linked = self.links[best[going]]
            fresh = near[going[:, None], linked] == -np.inf
            found = np.einsum("nld,nd->nl", self.centroids[linked], vectors[going])
            near[going[:, None], linked] = np.where(fresh, found, near[going[:, None], linked])
            waiting[going[:, None], linked] = np.where(fresh, found, waiting[going[:, None], linked])
        order = np.argsort(-near, 1, kind="stable")[:, :beam]
        return order, np.sqrt(np.maximum(2 - 2 * near[rows, order], 0))


def balanced_centroids(vectors: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means in which a cluster that outgrows the others becomes harder to join."""
    draw = np.random.default_rng(3)
    centroids = vectors[draw.choice(len(vectors), count, replace=False)]
    weight = np.zeros(count, np.float32)
    for _ in range(12):
        nearest = np.concatenate([(vectors[at : at + 4096] @ centroids.T - weight).argmax(1) for at in range(0, len(vectors), 4096)])
        sizes = np.bincount(nearest, minlength=count)
        weight += 0.02 * np.clip(sizes * count / len(vectors) - 1, -1, 2).astype(np.float32)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centroids).astype(np.float32)
    return centroids


def centroid_graph(centroids: np.ndarray) -> CentroidGraph:
    count = len(centroids)
    near = np.concatenate([np.argsort(-(centroids[at : at + 512] @ centroids.T), 1)[:, 1 : LINKS + 1] for at in range(0, count, 512)])
    further = np.random.default_rng(4).integers(0, count, (count, 2))  # shortcuts that keep the graph connected
    return CentroidGraph(centroids, np.concatenate([near, further], 1), np.unique(np.linspace(0, count - 1, 16).astype(int)))


def _unit(column: pa.Array) -> np.ndarray:
    matrix = np.stack([np.asarray(row, np.float64) for row in column.to_numpy(zero_copy_only=False)])
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def _assigned(vectors: DataFrame, graph, copies: int, ratio: float, least: int) -> DataFrame:
    """Rows of (a, b, vector) once for each list that they belong to or search: adds ``list``."""

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(at, 512) for batch in batches for at in range(0, len(batch), 512)):
            lists, distances = graph.value.nearest(_unit(batch.column(2)))
            lists, distances = lists[:, :copies], distances[:, :copies]
            chosen = (distances <= ratio * distances[:, :1]) | (np.arange(lists.shape[1]) < least)
            rows, at = np.nonzero(chosen)
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(lists[rows, at].astype(np.int32))], [*batch.schema.names, "list"])

    fields = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    return vectors.mapInArrow(assigned, f"{fields}, list int")


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector, a, b) of vectors with a direction: not null, not zero, all components finite.

    ``a`` and ``b`` are a 128-bit name of the vector's values.
    """
    vector = F.transform(vector_col, lambda x: x.cast("double") + F.lit(0.0))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    rows = rows.filter(F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
    return rows.withColumns({"a": F.xxhash64("vector"), "b": F.xxhash64(F.lit(1), "vector")})


def nearest_neighbours(
    table: DataFrame, queries: DataFrame, most: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``most`` rows of ``table`` with the largest cosine to each row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in double
    precision; ties, to DIGITS decimals, go to the smaller id and a row is never its own neighbour. Vectors that are
    null, zero or hold null or non-finite components take no part, nor do those whose length is not
    the most common one. Ids must be unique. Fewer candidates than ``most`` are all returned.
    """
    stored, asked = (usable_vectors(rows, id_col, vector_col) for rows in (table, queries))
    sizes = stored.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    wanted = F.size("vector") == (sizes["d"] if sizes else 0)
    stored, asked = stored.filter(wanted), asked.filter(wanted)
    # Of equal vectors only the smallest ids can be among the nearest, and one more for the query.
    first = F.row_number().over(Window.partitionBy("a", "b").orderBy("id"))
    distinct = stored.withColumn("nth", first).filter(F.col("nth") <= most + 1).groupBy("a", "b")
    distinct = materialize(distinct.agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids")))
    count = distinct.count()
    schema = "qa bigint, qb bigint, vec_id bigint, score double"
    sample = distinct.select("vector").orderBy("a", "b").limit(SAMPLE_VECTORS).toArrow()["vector"].combine_chunks() if count else None
    lists = min(max(count // LIST_VECTORS, 1), MOST_CENTROIDS)
    centroids = balanced_centroids(_unit(sample), lists) if count else np.ones((1, 1), np.float32)
    graph = table.sparkSession.sparkContext.broadcast(centroid_graph(centroids))  # at most MOST_CENTROIDS vectors

    postings = _assigned(distinct.select("a", "b", "vector", "ids"), graph, COPIES, COPY_RATIO, 1)
    postings = materialize(postings)
    parts = postings.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PART_VECTORS).cast("int").alias("parts"))
    parts = F.broadcast(parts)  # a row for each centroid
    searches = _assigned(asked.select("a", "b", "vector").dropDuplicates(["a", "b"]), graph, BEAM, PROBE_RATIO, LEAST_PROBES)
    searches = searches.join(parts, "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    postings = postings.join(parts, "list").withColumn("part", F.pmod("a", "parts").cast("int"))

    def compared(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(held):
            return pd.DataFrame({"qa": [], "qb": [], "vec_id": [], "score": []})
        held = held.sort_values(["a", "b"], ignore_index=True)
        vectors = np.stack(held["vector"].to_list())
        lengths = np.sqrt((vectors * vectors).sum(1))
        found = []
        for qa, qb, query in zip(asking["a"], asking["b"], asking["vector"], strict=True):
            rough = (vectors @ query) / lengths
            last = np.partition(rough, max(len(rough) - most - 1, 0))[max(len(rough) - most - 1, 0)]
            near = np.flatnonzero(rough >= last - 10.0**-DIGITS * np.sqrt((query * query).sum()))
            exact = (vectors[near] * query).sum(1) / (lengths[near] * np.sqrt((query * query).sum()))
            ids = held["ids"].to_numpy()[near]
            scored = sorted((-round(score, DIGITS), one, score) for own, score in zip(ids, exact.tolist(), strict=True) for one in own)
            found += [(qa, qb, one, score) for _, one, score in scored[: most + 1]]
        return pd.DataFrame(found, columns=["qa", "qb", "vec_id", "score"])

    found = searches.select("a", "b", "vector", "list", "part").groupBy("list", "part").cogroup(
        postings.select("a", "b", "vector", "ids", "list", "part").groupBy("list", "part")
    ).applyInPandas(compared, schema)
    found = found.groupBy("qa", "qb", "vec_id").agg(F.max("score").alias("score"))
    closest = Window.partitionBy("qa", "qb").orderBy(F.desc(F.round("score", DIGITS)), "vec_id")
    found = found.withColumn("nth", F.row_number().over(closest)).filter(F.col("nth") <= most + 1)
    answers = found.groupBy("qa", "qb").agg(F.sort_array(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("near"))
    asked = asked.select(F.col("id").alias("query_id"), F.col("a").alias("qa"), F.col("b").alias("qb"))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, most)
    ranked = asked.join(answers, ["qa", "qb"]).select("query_id", F.posexplode(others).alias("at", "x"))
    return ranked.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "x.vec_id", "x.score")


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, as a sample of the corpus's structure."""
    table = spark.read.parquet(f"{source}/embeddings.parquet")
    return nearest_neighbours(table, table.filter(F.col("vec_id") % 50 == 0))
