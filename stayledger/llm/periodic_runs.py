"""Periodic runs: stretches of a text that repeat the same words over and over.

Looping model output, boilerplate tables and scraped menus repeat a group of words four times or
more. Every such run of a text is found, whatever its period, by internal pattern matching: blocks
of 2, 4, 8, ... words ask the suffix array for their next occurrences in a neighbouring window.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayledger.llm.suffix_index import WaveletMatrix, block_ranks, common_length
from stayledger.llm.text_arrays import slices

LEAST_WORDS = 6
LEAST_REPEATS = 4

_RUN = "struct<start: bigint, length: bigint, period: bigint>"
RUNS_SCHEMA = f"runs array<{_RUN}>, strongest {_RUN}, collapsed string"


def find_runs(codes: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``codes``, by start, then period.

    A run has a smallest period q and at least max(6, 4 q) codes, and can't be extended either way.
    Such a run holds a block of 2**k codes, aligned to a multiple of its length, that recurs q
    codes later, where q lies between 2/3 and 4/3 of that length. Blocks that recur in a window so
    narrow do so at equal distances. Three or more recurrences mean that the block itself has their
    distance d as a period; then q must carry the end or the start of the stretch with period d
    around the block to that of the stretch around its recurrences, which leaves two candidates.
    """
    none = np.zeros((0, 3), np.int64)
    if len(codes) < LEAST_WORDS:
        return none
    order, ranks = block_ranks(codes)
    if len(ranks) < 2:
        return none
    block, least, most, start, stop = [], [], [], [], []
    size = None
    for k in range(1, len(ranks)):
        width = 1 << k
        size = np.bincount(ranks[k], minlength=len(codes))
        at = np.arange(0, len(codes) - width + 1, width)
        at = at[size[ranks[k][at]] > 1]
        block.append(at)
        least.append(np.full(len(at), -(-(2 * width - 1) // 3)))
        most.append(np.full(len(at), (4 * width - 2) // 3))
        start.append(ranks[k][at].astype(np.int64))
        stop.append(start[-1] + size[ranks[k][at]])
    block, least, most, start, stop = map(np.concatenate, (block, least, most, start, stop))
    if not len(block):
        return none

    occurrences = WaveletMatrix(order)
    before = occurrences.count_below(start, stop, block + least)
    count = occurrences.count_below(start, stop, block + most + 1) - before
    some = count > 0
    block, least, most, start, stop, before, count = (a[some] for a in (block, least, most, start, stop, before, count))
    first = occurrences.smallest(start, stop, before)
    several = count > 1
    second = first.copy()
    second[several] = occurrences.smallest(start[several], stop[several], before[several] + 1)

    few = count <= 2
    at, period = [block[few], block[few]], [(first - block)[few], (second - block)[few]]
    own, again, inner = block[~few], first[~few], (second - first)[~few]
    for step in (1, -1):
        at.append(own)
        period.append(again - own + step * (common_length(ranks, again, again + inner, step) - common_length(ranks, own, own + inner, step)))
    at, period = np.concatenate(at), np.concatenate(period)
    at, period = at[period > 0], period[period > 0]

    inside = at + period < len(codes)
    at, period = at[inside], period[inside]
    begin = at - common_length(ranks, at, at + period, -1)
    length = at + period + common_length(ranks, at, at + period) - begin
    enough = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    begin, length, period = begin[enough], length[enough], period[enough]
    by_span = np.lexsort((period, length, begin))
    begin, length, period = begin[by_span], length[by_span], period[by_span]
    # Multiples of a run's period span the same words.
    smallest = np.ones(len(begin), bool)
    smallest[1:] = (begin[1:] != begin[:-1]) | (length[1:] != length[:-1])
    runs = np.column_stack([begin, length, period])[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _described(words: list[bytes], runs: np.ndarray) -> tuple[list[dict], dict | None, str]:
    if not len(runs):
        return [], None, b" ".join(words).decode()
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
    found = [dict(zip(("start", "length", "period"), run)) for run in runs.tolist()]
    strongest = max(found, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]))
    return found, strongest, b" ".join([words[i] for i in kept.tolist()]).decode()


def _runs_of_texts(texts: pa.Array) -> list[pa.Array]:
    """The columns of RUNS_SCHEMA for all ``texts``, searched together as one sequence of codes.

    Words of different texts get different codes, so no run reaches from one text into the next.
    """
    words = [(text or "").encode().split() for text in texts.to_pylist()]
    codes, used = [], 0
    for text in words:
        own = {word: code for code, word in enumerate(dict.fromkeys(text), used)}
        codes.append(np.fromiter(map(own.__getitem__, text), np.int64, len(text)))
        used += len(own)
    starts = np.cumsum([0, *map(len, words)])
    runs = find_runs(np.concatenate(codes))
    bounds = np.searchsorted(runs[:, 0], starts)
    rows = [_described(text, runs[a:b] - [s, 0, 0]) for text, s, a, b in zip(words, starts, bounds, bounds[1:])]
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.list_(run), run, pa.string()))]


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, but with its runs, the strongest of them and the text without repeats.

    Words are what lies between white space (ASCII), numbered from 0. ``runs`` lists every run by
    start, then period; ``strongest`` has the most repeats (ties: the first, then the shortest
    period) and is null without runs; ``collapsed`` keeps one period of each run, its words joined
    by single spaces. A null or empty text has no words, no runs and an empty ``collapsed``.
    Repeated rows give a row each. Columns of ``docs`` named like a result are replaced by it.

    A text is searched as a whole. Ordinary prose takes about 200 bytes of memory a word; a text
    that repeats itself throughout takes 4 bytes more for each doubling of its length.
    """
    results = ("runs", "strongest", "collapsed")
    kept = [c for c in docs.columns if c != text and c not in results]
    source = docs.select(*(f"`{c}`" for c in kept), docs[text].cast("string").alias("_text"))

    def search(batches):
        for batch in batches:
            for part in slices(batch, ["_text"]):
                columns = part.columns[:-1] + _runs_of_texts(part.column(part.num_columns - 1))
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *results])

    schema = source.drop("_text").schema
    for field in source.sparkSession.createDataFrame([], RUNS_SCHEMA).schema:
        schema = schema.add(field)
    return source.mapInArrow(search, schema)
