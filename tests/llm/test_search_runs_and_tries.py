"""Exact search, periodic runs and the conversation trie, against plain re-computations on small rows."""

import hashlib

import numpy as np
import pytest

from stayledger.llm.conversation_trie import conversation_trie
from stayledger.llm.impact_search import highest_scores
from stayledger.llm.periodic_runs import find_runs, periodic_runs

NO_ENDS = hashlib.sha256().hexdigest()


def plain_search(rows, queries, nearest):
    found = []
    for q in queries:
        others = [(-sum(a * b for a, b in zip(w, rows[q])), i) for i, w in rows.items() if i != q and len(w) == len(rows[q])]
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(others)[:nearest], 1)]
    return sorted(found)


@pytest.mark.parametrize("high, shard_weights", [(3, 1 << 21), (600, 4000), (10**9, 4000)])
def test_search_equals_plain_scores(spark, high, shard_weights):
    rng = np.random.default_rng(high)
    rows = {i: rng.integers(-high, high + 1, 6).tolist() for i in range(1500)}
    rows |= {i: rows[7] for i in range(2000, 2040)} | {3000: [], 3001: [], 3002: [1, 2], 3003: [0] * 6}
    table = spark.createDataFrame(list(rows.items()), "id bigint, weights array<bigint>")
    asked = [7, 8, 9, 2003, 3000, 3002, 3003]
    queries = spark.createDataFrame([(q,) for q in [*asked, 7, 99999]], "id bigint")
    found = highest_scores(table, queries, 10, shard_weights).collect()
    assert sorted(map(tuple, found)) == plain_search(rows, asked, 10)


def test_search_leaves_out_unusable_rows(spark):
    table = spark.createDataFrame(
        [(1, [1, 2], "x"), (1, [1, 2], "x"), (2, [3, None], "x"), (3, None, None), (None, [1, 1], "x"), (4, [5, 5], None), (5, [2**40, 0], "x")],
        "id bigint, weights array<bigint>, score string")
    assert [tuple(r) for r in highest_scores(table, table.select("id")).orderBy("query_id").collect()] == [(1, 1, 4, 15), (4, 1, 1, 15)]
    assert highest_scores(table.limit(0), table.select("id")).collect() == []


def plain_runs(codes):
    found, spans = [], set()
    for q in range(1, len(codes) // 4 + 1):
        same = [a == b for a, b in zip(codes, codes[q:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                span = (start, i - start + q)
                if i > start and span[1] >= max(6, 4 * q) and span not in spans:
                    spans.add(span)
                    found.append([*span, q])
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_plain_search():
    rng = np.random.default_rng(5)
    for _ in range(1500):
        codes = rng.integers(0, rng.integers(1, 5), rng.integers(0, 90))
        if len(codes) > 8:
            start, period = rng.integers(0, len(codes) - 4), rng.integers(1, 12)
            for i in range(start + period, len(codes)):
                codes[i] = codes[i - period]
        assert find_runs(codes).tolist() == plain_runs(codes.tolist())


def test_runs_of_texts(spark):
    texts = ["a b " * 4 + "c", None, "", " \t\n", "no repeats here", "x\u00a0y " * 6, "go " * 400_000, "a b " * 4 + "c"]
    docs = spark.createDataFrame([(i, t, "kept", i) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, runs int")
    found = periodic_runs(docs).orderBy("doc_id").collect()
    assert found[0].asDict(True) == {
        "doc_id": 0, "lang": "kept", "collapsed": "a b c",
        "runs": [{"start": 0, "length": 8, "period": 2}], "strongest": {"start": 0, "length": 8, "period": 2},
    }
    assert found[0][1:] == found[7][1:]
    assert [(r.runs, r.strongest, r.collapsed) for r in found[1:5]] == [([], None, "")] * 3 + [([], None, "no repeats here")]
    assert [(r.strongest.length, r.strongest.period, r.collapsed) for r in found[5:7]] == [(6, 1, "x\u00a0y"), (400_000, 1, "go")]
    assert periodic_runs(docs.limit(0)).collect() == []


def ends(*ids):
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


@pytest.mark.parametrize("container", [1, 2, 4096])
def test_trie_of_a_few_conversations(spark, container):
    # Made-up chats: 1, 2 and 12 are equal, 3 ends early, 4 opens alike in another role, 5 has no turn.
    turns = [(c, t, r, x, "-") for c in (12, 1, 2) for t, r, x in ((None, "user", "héllo"), (1, None, "abc"))]
    turns += [(3, 9, "user", "héllo", "-"), (4, 0, "system", "héllo", "-"), (None, 0, "user", "lost", "-")]
    turns = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string, depth string")
    everyone = spark.createDataFrame([(c,) for c in (1, 2, 3, 4, 5, 12, 5, None)], "conv_id bigint")
    found = sorted((tuple(r) for r in conversation_trie(turns, everyone, container).collect()), key=lambda r: (r[1], r[0]))
    assert found == [
        (1, 0, None, 6, 2, 2, 24, ends(5)),
        (1, 1, 1, 4, 1, 1, 24, ends(3)),
        (4, 1, 1, 1, 0, 1, 0, ends(4)),
        (1, 2, 1, 3, 0, 1, 6, ends(1, 2, 12)),
    ]


def test_trie_without_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).collect() == []
