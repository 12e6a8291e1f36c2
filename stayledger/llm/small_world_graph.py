"""A hierarchical navigable small-world graph over one block of vectors, as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LINKS = 16
BUILD_WIDTH = 64
_BLOCK = 512
_OPENED = 4


def degree(level: int) -> int:
    """Places for neighbours per vector: twice as many in the lowest layer."""
    return LINKS if level else 2 * LINKS


@dataclass
class SmallWorldGraph:
    """``layers[l]`` holds the neighbour numbers of the first ``len(layers[l])`` vectors, -1 where there is none.

    Vectors stand in descending order of their top layer, so that every layer is a prefix and no
    other index is needed. ``vectors`` have one more component than the given ones, which makes
    them equally long: the largest inner product is then also the nearest neighbour.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query the ``width`` best vector numbers found (-1: fewer) and their inner products."""
        entry = np.zeros((len(queries), 1), np.int64)
        for links in self.layers[:0:-1]:
            entry = beam_search(self.vectors, links, entry, queries, 8)[0][:, :4]
        return beam_search(self.vectors, self.layers[0], entry, queries, width)


def beam_search(
    vectors: np.ndarray, links: np.ndarray, entry: np.ndarray, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of all queries side by side, from the ``entry`` numbers of each.

    Every step opens the best unopened vectors among each query's ``width`` best so far, and a
    query ends when all of these are opened. Results are sorted by falling inner product.
    """
    count = len(queries)
    found = np.full((count, width), -1)
    score = np.full((count, width), -np.inf, np.float32)
    opened = np.ones((count, width), bool)
    seen = np.zeros((count, len(links)), bool)
    near, rows = entry, np.arange(count)
    while True:
        near = np.sort(near, axis=1)
        fresh = near >= 0
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        fresh &= ~seen[rows[:, None], near]
        r, c = np.nonzero(fresh)
        node = near[r, c]
        seen[rows[r], node] = True
        value = np.full(near.shape, -np.inf, np.float32)
        value[r, c] = np.einsum("ij,ij->i", vectors[node], queries[rows[r]])
        all_score = np.concatenate([score[rows], value], axis=1)
        best = np.argpartition(-all_score, width - 1, axis=1)[:, :width]
        score[rows] = np.take_along_axis(all_score, best, 1)
        found[rows] = np.take_along_axis(np.concatenate([found[rows], near], axis=1), best, 1)
        opened[rows] = np.take_along_axis(np.concatenate([opened[rows], ~fresh], axis=1), best, 1)

        waiting = np.where(opened[rows], -np.inf, score[rows])
        going = waiting.max(axis=1) > -np.inf
        rows, waiting = rows[going], waiting[going]
        if not len(rows):
            break
        pick = np.argpartition(-waiting, min(_OPENED, width) - 1, axis=1)[:, :_OPENED]
        valid = np.take_along_axis(waiting, pick, 1) > -np.inf
        opened[rows[:, None], pick] = True
        near = np.where(valid[:, :, None], links[found[rows[:, None], pick]], -1).reshape(len(rows), -1)
    order = np.argsort(-score, axis=1, kind="stable")
    score = np.take_along_axis(score, order, 1)
    return np.where(score > -np.inf, np.take_along_axis(found, order, 1), -1), score


def _spread_out(vectors: np.ndarray, near: np.ndarray, score: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``keep`` of each row's candidates, best first, preferring those not closer to a chosen one.

    Links that lead in different directions keep separate clusters reachable; places left over go
    to the best of the others.
    """
    if len(near) > _BLOCK:
        parts = [_spread_out(vectors, near[k : k + _BLOCK], score[k : k + _BLOCK], keep) for k in range(0, len(near), _BLOCK)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    rows = np.arange(len(near))
    chosen = np.zeros(near.shape, bool)
    closest = np.full(near.shape, -np.inf, np.float32)
    alike = vectors[near] @ vectors[near].transpose(0, 2, 1)
    for c in range(near.shape[1]):
        take = (score[:, c] > closest[:, c]) & (chosen.sum(axis=1) < keep) & (near[:, c] >= 0)
        chosen[:, c] = take
        closest[take] = np.maximum(closest[take], alike[rows[take], c])
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :keep]
    return np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)


def _linked(vectors: np.ndarray, size: int, places: int, upper: SmallWorldGraph | None) -> np.ndarray:
    """The neighbour array of a layer over the first ``size`` vectors."""
    links = np.full((size, places), -1)
    value = np.full((size, places), -np.inf, np.float32)
    start = 0
    while start < size:
        stop = min(size, start + _BLOCK)
        block = vectors[start:stop]
        own = block @ block.T
        np.fill_diagonal(own, -np.inf)
        width = min(BUILD_WIDTH, len(block))
        near = np.argpartition(-own, width - 1, axis=1)[:, :width]
        score = np.take_along_axis(own, near, 1)
        near = np.where(score > -np.inf, near + start, -1)
        if start:
            entry = np.zeros((len(block), 1), np.int64)
            if upper:
                entry = upper.search(block, 8)[0][:, :4]
                entry[entry >= start] = 0
            old, old_score = beam_search(vectors, links[:start], entry, block, BUILD_WIDTH)
            near, score = np.concatenate([near, old], axis=1), np.concatenate([score, old_score], axis=1)
        order = np.argsort(-score, axis=1, kind="stable")[:, : 2 * places]
        near, score = _spread_out(vectors, np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1), places // 2)
        links[start:stop, : near.shape[1]], value[start:stop, : near.shape[1]] = near, score

        target = near.ravel()
        source, gain = np.repeat(np.arange(start, stop), near.shape[1]), score.ravel()
        real = target >= 0
        target, source, gain = target[real], source[real], gain[real]
        touched = np.unique(target)
        old = np.nonzero(links[touched] >= 0)
        target = np.concatenate([target, touched[old[0]]])
        source = np.concatenate([source, links[touched][old]])
        gain = np.concatenate([gain, value[touched][old]])
        order = np.lexsort((source, -gain, target))
        target, source, gain = target[order], source[order], gain[order]
        once = np.ones(len(target), bool)
        once[1:] = (target[1:] != target[:-1]) | (source[1:] != source[:-1])
        target, source, gain = target[once], source[once], gain[once]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        row = np.searchsorted(touched, target)
        most = min(place.max(initial=0) + 1, 2 * places)
        kept = place < most
        wide, wide_value = np.full((len(touched), most), -1), np.full((len(touched), most), -np.inf, np.float32)
        wide[row[kept], place[kept]], wide_value[row[kept], place[kept]] = source[kept], gain[kept]
        full = (wide >= 0).sum(axis=1) > places
        wide[full, :places], wide_value[full, :places] = _spread_out(vectors, wide[full], wide_value[full], places) if full.any() else (0, 0)
        cut = min(most, places)
        links[touched], value[touched] = -1, -np.inf
        links[touched, :cut], value[touched, :cut] = wide[:, :cut], wide_value[:, :cut]
        start = stop
    return links


def build_graph(vectors: np.ndarray, seed: int = 11) -> tuple[SmallWorldGraph, np.ndarray]:
    """The graph over ``vectors`` and the original number of each of its vectors."""
    size = len(vectors)
    top = np.floor(-np.log(1 - np.random.default_rng(seed).random(size)) / np.log(LINKS)).astype(int)
    order = np.argsort(-top, kind="stable")
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    extra = np.sqrt(np.maximum(squares.max() - squares, 0))
    lifted = np.column_stack([vectors, extra]).astype(np.float32)[order]
    graph = None
    layers: list[np.ndarray] = []
    for level in range(top.max(), -1, -1):
        layers.insert(0, _linked(lifted, int((top >= level).sum()), degree(level), graph))
        graph = SmallWorldGraph(lifted, layers)
    return graph, order
