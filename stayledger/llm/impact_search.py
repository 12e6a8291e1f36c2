"""Exact top-k search by inner product over integer weights, from an impact-ordered index.

The index holds, for every dimension, segments of the vectors whose weight there is about the same.
A query adds up segments from the one that can move scores most to the one that moves them least,
and stops once all but a few vectors are proven to be outside its result; those few are rescored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.llm.storage import stored

SHARD_WEIGHTS = 1 << 21
QUERY_BLOCK = 1024
LEVELS = 32
RESCORED_SHARE = 1 / 64
PROOF_CHECKS = 24

_INDEX = "shard int, dim int, ids binary, weights binary, postings binary, segments binary"
_SEGMENT = np.dtype([("dim", np.int32), ("start", np.int64), ("stop", np.int64), ("low", np.int64), ("high", np.int64)])


def usable_weights(table: DataFrame) -> DataFrame:
    """(id, weights: array<bigint>) of the rows of ``table`` (id, weights) that can be searched.

    Left out are null ids, null weights and those holding a null, and weights whose squares add up
    to 2**62 or more, because their scores wouldn't fit a bigint. Of several rows with one id the
    smallest weights count. Empty weights stay: they score 0 with everything.
    """
    whole = F.forall("weights", lambda w: w.isNotNull())
    square = F.aggregate("weights", F.lit(0.0), lambda total, w: total + w.cast("double") * w.cast("double"))
    rows = table.select(F.col("id").cast("bigint").alias("id"), F.col("weights").cast("array<bigint>").alias("weights"))
    return rows.where(F.col("id").isNotNull() & whole & (square < 2.0**62)).groupBy("id").agg(F.min("weights").alias("weights"))


def _segments(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All rows of ``weights`` per dimension, ordered by weight, and the segments this order is cut into.

    The range of a dimension's weights is cut into LEVELS equal steps; a segment is the rows of one
    step, with the smallest and largest weight in it.
    """
    rows, dims = weights.shape
    order = np.argsort(weights, axis=0, kind="stable").T
    found = []
    for dim in range(dims):
        ranked = weights[order[dim], dim]
        low, high = int(ranked[0]), int(ranked[-1])
        edges = [low + (high - low) * step // LEVELS + 1 for step in range(LEVELS)]
        cuts = np.unique(np.concatenate([[0], np.searchsorted(ranked, edges), [rows]]))
        for start, stop in zip(cuts[:-1], cuts[1:]):
            found.append((dim, dim * rows + start, dim * rows + stop, ranked[start], ranked[stop - 1]))
    return order.astype(np.int32).reshape(-1), np.array(found, _SEGMENT)


def build_index(vectors: DataFrame, shard_weights: int = SHARD_WEIGHTS) -> DataFrame:
    """The impact-ordered index of ``vectors`` (id, weights), one row per shard.

    Vectors are dealt by the hash of their id to shards that hold about ``shard_weights`` weights.
    """
    weights = vectors.agg(F.sum(F.size("weights") + 1)).first()[0] or 0
    shards = max(1, -(-weights // shard_weights))

    def build(table: pa.Table) -> pa.Table:
        rows = table.combine_chunks().sort_by("id")
        dim = rows.column("dim")[0].as_py()
        weights = np.asarray(rows.column("weights").combine_chunks().flatten(), np.int64).reshape(rows.num_rows, dim)
        postings, segments = _segments(weights)
        columns = [np.asarray(rows.column("id"), np.int64), weights, postings, segments]
        return pa.table({
            "shard": pa.array([rows.column("shard")[0].as_py()], pa.int32()), "dim": pa.array([dim], pa.int32()),
            **{name: [column.tobytes()] for name, column in zip(("ids", "weights", "postings", "segments"), columns)},
        })

    dealt = vectors.select(
        "id", "weights", F.size("weights").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard")
    )
    return stored(dealt.groupBy("shard", "dim").applyInArrow(build, _INDEX), "impact-index")


class _Shard:
    """One row of the index, opened for searching."""

    def __init__(self, row: pa.RecordBatch):
        def column(name, kind):
            return np.frombuffer(row.column(name)[0].as_buffer(), kind)

        self.ids = column("ids", np.int64)
        self.weights = column("weights", np.int64).reshape(len(self.ids), row.column("dim")[0].as_py())
        self.postings = column("postings", np.int32).astype(np.intp)
        self.segments = column("segments", _SEGMENT)

    def best(self, query: np.ndarray, nearest: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and exact scores of at least the ``nearest`` best rows, ties at the end included.

        A segment adds the middle of what its rows can add, so a row's true score lies within
        ``doubt`` of its sum: half the spread of each dimension's segments or, where that is more,
        the most that an unread segment of the dimension can add or take. Reading ends early only
        once this proves that few rows can still be among the best.
        """
        rows, dims = self.weights.shape
        if rows <= nearest or not dims or not query.any():
            return self._exact(query, np.arange(rows), nearest)
        part = self.segments
        ends = query[part["dim"]].astype(np.float64)[:, None] * np.column_stack([part["low"], part["high"]])
        impact, middle = np.abs(ends).max(1), ends.mean(1)
        order = np.argsort(-impact, kind="stable")
        spread = np.zeros(dims)
        np.maximum.at(spread, part["dim"], np.abs(ends[:, 1] - ends[:, 0]) / 2)
        limit = np.zeros(dims)
        np.maximum.at(limit, part["dim"], impact)
        slack = 1 + 1e-12 * limit.sum()
        read = np.cumsum((part["stop"] - part["start"])[order])
        checks = np.unique(np.searchsorted(read, read[-1] * np.arange(PROOF_CHECKS // 2, PROOF_CHECKS + 1) / PROOF_CHECKS))
        begins, stops, added = part["start"][order].tolist(), part["stop"][order].tolist(), middle[order].tolist()
        sums = np.zeros(rows)
        place, least = 0, None
        for check in checks.tolist():
            for place in range(place, check + 1):
                sums[self.postings[begins[place] : stops[place]]] += added[place]
            place += 1
            unread = np.zeros(dims)
            np.maximum.at(unread, part["dim"][order[place:]], impact[order[place:]])
            doubt = np.maximum(unread, spread).sum() + slack
            if least is None or place == len(order):
                top = np.argpartition(-sums, nearest - 1)[:nearest]
                least = (self.weights[top] @ query).min()
            possible = np.flatnonzero(sums + doubt >= least)
            if len(possible) <= max(rows * RESCORED_SHARE, 4 * nearest):
                break
        return self._exact(query, possible, nearest)

    def _exact(self, query: np.ndarray, rows: np.ndarray, nearest: int) -> tuple[np.ndarray, np.ndarray]:
        scores = self.weights[rows] @ query
        if len(rows) > nearest:
            # Rows are in order of their ids, so a stable sort leaves ties to smaller ids.
            first = np.argsort(-scores, kind="stable")[:nearest]
            rows, scores = rows[first], scores[first]
        return rows, scores


def search_index(index: DataFrame, queries: DataFrame, nearest: int) -> DataFrame:
    """(query, id, score): from every shard its ``nearest`` best ids for each of ``queries`` (id, weights).

    Queries go in blocks, and each pair of a shard and a block is one piece of work.
    """
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    packed = (
        queries.select("id", "weights", F.size("weights").alias("dim"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"))
        .groupBy("block", "dim").agg(F.collect_list(F.struct("id", "weights")).alias("queries"))
    )
    work = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(packed, ["block", "dim"])

    def search(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                shard = _Shard(row)
                asked = row.column("queries").flatten()
                data = np.asarray(asked.field("weights").flatten(), np.int64).reshape(len(asked), shard.weights.shape[1])
                for query, weights in zip(asked.field("id").to_pylist(), data):
                    rows, scores = shard.best(weights, nearest)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), query)), pa.array(shard.ids[rows]), pa.array(scores)], names=["query", "id", "score"]
                    )

    pieces = work.select("dim", "ids", "weights", "postings", "segments", "queries").repartition(max(1, index.count() * blocks))
    return pieces.mapInArrow(search, "query bigint, id bigint, score bigint")


def highest_scores(table: DataFrame, queries: DataFrame, nearest: int = 10, shard_weights: int = SHARD_WEIGHTS) -> DataFrame:
    """The ``nearest`` highest inner products for each query, exactly: (query_id, rank, vec_id, score).

    ``table`` has (id, weights: array of integers) and ``queries`` the id values to search for. A
    query isn't its own result; equal scores rank by id; vectors of other lengths than the query's
    take no part in its search, nor do those that ``usable_weights`` leaves out. Fewer rows are
    returned only where there are fewer candidates. Other columns are ignored.
    """
    vectors = stored(usable_weights(table), "weights")
    found = search_index(build_index(vectors, shard_weights), vectors.join(queries.select("id").distinct(), "id", "left_semi"), nearest + 1)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.where("id <> query").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
    return ranked.select(F.col("query").alias("query_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")


def embedding_scores(spark, folder: str) -> DataFrame:
    """The 10 highest scores of every hundredth embedding of ``folder``, components in whole 1024ths.

    Vectors holding a NaN or an infinite component take no part.
    """
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2.0**50))
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    table = table.where(finite).select(F.col("vec_id").alias("id"), weights.alias("weights"))
    return highest_scores(table, table.where("id % 100 = 0"))
