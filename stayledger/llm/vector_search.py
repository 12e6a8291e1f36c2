"""Approximate nearest neighbours: one small-world graph per shard of vectors, results merged."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.llm.small_world_graph import SmallWorldGraph, build_graph, degree
from stayledger.llm.storage import stored

SHARD_VECTORS = 8192
QUERY_BLOCK = 2048
SEARCH_WIDTH = 160

_INDEX = "shard int, dim int, ids binary, vectors binary, layers array<binary>"


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, embedding: array<float>) of the rows whose vector can be compared.

    Left out are null ids and vectors that are null, empty, zero, or hold a null, a NaN or an
    infinite component. Repeated rows count once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).distinct()


def build_index(vectors: DataFrame, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """A graph per shard of ``vectors`` (id, embedding), stored as flat arrays, one row per shard.

    Vectors are dealt to shards of about ``shard_vectors`` by the hash of their id, so a task never
    holds more than one shard however many vectors there are.
    """
    shards = max(1, -(-vectors.count() // shard_vectors))

    def build(table: pa.Table) -> pa.Table:
        rows = table.combine_chunks().sort_by("id")
        dim = rows.column("dim")[0].as_py()
        data = np.asarray(rows.column("embedding").combine_chunks().flatten(), np.float32).reshape(-1, dim)
        graph, order = build_graph(data)
        ids = np.asarray(rows.column("id"), np.int64)[order]
        return pa.table({
            "shard": pa.array([rows.column("shard")[0].as_py()], pa.int32()),
            "dim": pa.array([dim], pa.int32()),
            "ids": [ids.tobytes()],
            "vectors": [graph.vectors.tobytes()],
            "layers": [[layer.astype(np.int32).tobytes() for layer in graph.layers]],
        })

    dealt = vectors.select(
        "id", "embedding", F.size("embedding").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard")
    )
    return stored(dealt.groupBy("shard", "dim").applyInArrow(build, _INDEX), "vector-index")


def search_index(index: DataFrame, queries: DataFrame, nearest: int, width: int = SEARCH_WIDTH) -> DataFrame:
    """(query, id, score): from every shard the ``nearest`` best ids found for each of ``queries`` (id, embedding).

    Queries go in blocks, and each pair of a shard and a block is one piece of work. Scores are
    inner products of the stored vectors in double precision.
    """
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    packed = (
        queries.select("id", "embedding", F.size("embedding").alias("dim"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"))
        .groupBy("block", "dim").agg(F.collect_list(F.struct("id", "embedding")).alias("queries"))
    )
    work = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(packed, ["block", "dim"])

    def search(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                dim = row.column("dim")[0].as_py()
                ids = np.frombuffer(row.column("ids")[0].as_buffer(), np.int64)
                vectors = np.frombuffer(row.column("vectors")[0].as_buffer(), np.float32).reshape(len(ids), dim + 1)
                layers = []
                for level, flat in enumerate(row.column("layers")[0].as_py()):
                    flat = np.frombuffer(flat, np.int32)
                    layers.append(flat.reshape(-1, degree(level)))
                graph = SmallWorldGraph(vectors, layers)
                asked = row.column("queries").flatten()
                query_ids = np.asarray(asked.field("id"), np.int64)
                data = np.asarray(asked.field("embedding").flatten(), np.float32).reshape(len(query_ids), dim)
                for start in range(0, len(data), 256):
                    part = data[start : start + 256]
                    found, _ = graph.search(np.column_stack([part, np.zeros(len(part), np.float32)]), max(width, nearest))
                    found = found[:, :nearest] if found.shape[1] > nearest else found
                    r, c = np.nonzero(found >= 0)
                    exact = np.einsum("ij,ij->i", vectors[found[r, c], :dim].astype(np.float64), part[r].astype(np.float64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query_ids[start + r]), pa.array(ids[found[r, c]]), pa.array(exact)], names=["query", "id", "score"]
                    )

    pairs = work.select("dim", "ids", "vectors", "layers", "queries").repartition(max(1, index.count() * blocks))
    return pairs.mapInArrow(search, "query bigint, id bigint, score double")


def nearest_vectors(table: DataFrame, queries: DataFrame, nearest: int = 20) -> DataFrame:
    """The ``nearest`` vectors by inner product for each query: (query_id, rank, vec_id, score).

    ``table`` has (vec_id, embedding) and ``queries`` the vec_id values to search for; a query is
    not its own neighbour. Equal scores rank by vec_id. Fewer rows are returned only where there
    are fewer other vectors of the query's length. Vectors that can't be compared take no part
    (see ``usable_vectors``); other columns are ignored.

    Equal vectors enter the graphs once, as any number of copies would only link to one another;
    their ids are brought back after the search, the smallest ``nearest`` + 1 being all that a
    result can hold.
    """
    vectors = usable_vectors(table)
    heads = stored(vectors.groupBy("embedding").agg(F.min("vec_id").alias("id")), "distinct-vectors")
    owners = stored(vectors.join(heads, "embedding").select("vec_id", "id"), "vector-owners")
    asked = owners.join(queries.select("vec_id").distinct(), "vec_id").select(F.col("vec_id").alias("query_id"), F.col("id").alias("query"))
    index = build_index(heads)
    found = search_index(index, heads.join(asked.select(F.col("query").alias("id")).distinct(), "id", "left_semi"), nearest + 1)

    def best(rows: DataFrame, key: str, tie: str, count: int) -> DataFrame:
        order = Window.partitionBy(key).orderBy(F.desc("score"), tie)
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    by_id = owners.withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy("vec_id")))
    members = by_id.where(F.col("place") <= nearest + 1).select("id", "vec_id")
    nearest_heads = best(found, "query", "id", nearest + 1).drop("rank").join(members, "id")
    candidates = best(nearest_heads, "query", "vec_id", nearest + 1).drop("rank", "id")
    own = asked.join(candidates, "query").where("vec_id <> query_id")
    return best(own, "query_id", "vec_id", nearest).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding of ``folder`` among all of them."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(table, table.where("vec_id % 20 = 0"))
