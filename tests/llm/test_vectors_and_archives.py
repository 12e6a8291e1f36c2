"""Vector search against brute force, and archives as exact round trips."""

import base64
import hashlib
import uuid

import numpy as np
from pyspark.sql import functions as F

from stayledger.llm.vector_search import nearest_vectors
from stayledger.llm.warc_archive import read_chunks, write_archives
from stayledger.session import new_folder

PAGES = "page_id bigint, url string, html string"


def test_most_true_neighbours_are_found(spark):
    data = np.random.default_rng(1).normal(size=(3000, 16)).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(data)]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (5004, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>").withColumn("rank", F.lit(1))
    found = nearest_vectors(table, table.where("vec_id % 50 = 0"), 10).toPandas()
    assert found.groupby("query_id").size().eq(10).all() and found["query_id"].nunique() == 60
    exact = data.astype(float) @ data.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    right = sum(len(set(np.argsort(-exact[q])[:10]) & set(own["vec_id"])) for q, own in found.groupby("query_id"))
    assert right >= 0.9 * 600
    assert np.allclose(found["score"], exact[found["query_id"], found["vec_id"]], atol=1e-12)


def test_equal_vectors_rank_by_id(spark):
    table = spark.createDataFrame([(k, [1.0, 0.0]) for k in range(40)] + [(99, [0.5, 0.0])], "vec_id bigint, embedding array<float>")
    found = nearest_vectors(table, table.where("vec_id in (0, 99)"), 5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, k) for k in range(1, 6)] + [(99, k) for k in range(5)]


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "vec_id bigint, embedding array<float>")
    assert [(r.query_id, r.vec_id, r.score) for r in nearest_vectors(table, table.where("vec_id = 1")).collect()] == [(1, 2, 2.0)]
    assert nearest_vectors(table.where("false"), table).count() == 0


def test_archives_hold_every_page_in_chunks(spark):
    texts = {1: "<p>a</p>", 2: "é" * 5000, 3: "<p>a</p>", 4: None, 5: "", 6: "line\r\n\r\nWARC/1.1\r\n"}
    pages = spark.createDataFrame([(k, "http://x.example/a b\n" if k % 2 else None, t) for k, t in texts.items()], PAGES)
    folder = new_folder(spark, uuid.uuid4().hex)
    rows = read_chunks(write_archives(pages.withColumn("last", F.lit(0)), folder), folder, chunk_bytes=999).collect()
    last = {r.page_id: r for r in rows if r["last"]}
    assert set(last) == set(texts)
    for key, text in texts.items():
        payload = (text or "").encode()
        assert last[key].payload_bytes == len(payload)
        assert last[key].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        own = sorted((r.chunk_no, bytes(r.data)) for r in rows if r.page_id == key)
        assert last[key].record_type == "revisit" or b"".join(d for _, d in own) == payload
    assert {k: r.refers_to for k, r in last.items() if r.record_type == "revisit"} == {1: 3, 4: 5}
    assert sum(r.page_id == 2 for r in rows) == 11


def test_short_payloads_are_stored_each(spark):
    pages = spark.createDataFrame([(1, None, "same"), (2, None, "same"), (2, None, "same")], PAGES)
    folder = new_folder(spark, "archives")
    assert [r.record_type for r in read_chunks(write_archives(pages, folder, revisit_from=5), folder).collect()] == ["response"] * 3


def test_no_pages_no_records(spark):
    folder = new_folder(spark, "archives")
    assert read_chunks(write_archives(spark.createDataFrame([], PAGES), folder), folder).count() == 0
