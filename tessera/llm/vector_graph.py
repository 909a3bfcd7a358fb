"""A flat proximity graph of one shard of unit vectors, and range search in it.

Each node keeps a few neighbours, chosen by robust pruning: a candidate is dropped when a neighbour that was
chosen before is much closer to it than the node itself, so that the edges lead in many directions. A
search walks greedily from the shard's medoids until it meets a vector in range, and then expands from
vector to vector for as long as they are in range.
"""

from __future__ import annotations

import numpy as np

DEGREE = 32
CANDIDATES = 64
PRUNE = 1.2
#: Range search also passes through vectors that miss the range by this much, without reporting them.
SLACK = 0.02


def pruned_neighbours(vectors: np.ndarray, seed: int = 0, block: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Edges (from, to) of the graph over the rows of ``vectors``."""
    n, draw = len(vectors), np.random.default_rng(seed)
    near = min(n - 1, CANDIDATES * 3 // 4)
    if near < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    heads, tails = [], []
    for low in range(0, n, block):
        own = np.arange(low, min(n, low + block))
        cosines = vectors[own] @ vectors.T
        cosines[np.arange(len(own)), own] = -np.inf
        closest = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
        far = draw.integers(0, n, (len(own), CANDIDATES - near))  # far candidates keep distant regions connected
        candidates = np.concatenate((closest, far), axis=1)
        distance = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(cosines, candidates, axis=1)))
        distance[candidates == own[:, None]] = np.inf
        points = vectors[candidates]
        between = np.sqrt(np.maximum(0, 2 - 2 * (points @ points.transpose(0, 2, 1))))
        rows = np.arange(len(own))
        for _ in range(DEGREE):
            best = distance.argmin(axis=1)
            found = np.isfinite(distance[rows, best])
            if not found.any():
                break
            heads.append(own[found])
            tails.append(candidates[rows, best][found])
            covered = PRUNE * between[rows, best] <= distance
            covered[rows, best] = True
            distance[covered] = np.inf
    return np.concatenate(heads), np.concatenate(tails)


def padded(heads: np.ndarray, tails: np.ndarray, n: int, most: int = 3 * DEGREE) -> np.ndarray:
    """Neighbour lists of ``n`` nodes as rows of equal width that end in -1; at most ``most`` neighbours each."""
    order = np.argsort(heads, kind="stable")
    heads, tails = heads[order], tails[order]
    place = np.arange(len(heads)) - np.searchsorted(heads, heads)
    lists = np.full((n, most), -1, np.int64)
    lists[heads[place < most], place[place < most]] = tails[place < most]
    return lists[:, : max(1, int(place.max(initial=0)) + 1)]


def medoids(vectors: np.ndarray, count: int = 8) -> np.ndarray:
    """The row nearest to the middle, then rows far from those chosen before."""
    chosen = [int((vectors @ vectors.mean(axis=0)).argmax())]
    nearest = vectors @ vectors[chosen[0]]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    return np.unique(chosen)


def _entries(vectors: np.ndarray, lists: np.ndarray, own: np.ndarray, starts: np.ndarray, least: float, width: int) -> np.ndarray:
    """For each row of ``own`` the best rows of a greedy walk that ends when one is in range."""
    asked = vectors[own]
    beam = np.broadcast_to(starts, (len(own), len(starts))).copy()
    score = asked @ vectors[starts].T
    spent = np.zeros(beam.shape, bool)
    while True:
        open_score = np.where(spent, -np.inf, score)
        best = open_score.argmax(axis=1)
        active = np.nonzero((score.max(axis=1) < least) & np.isfinite(open_score.max(axis=1)))[0]
        if not len(active):
            return beam
        spent[active, best[active]] = True
        new = lists[beam[active, best[active]]]
        known = (new[:, :, None] == beam[active][:, None, :]).any(axis=2) | (new < 0)
        gained = np.einsum("qrd,qd->qr", vectors[new], asked[active])
        gained[known] = -np.inf
        if beam.shape[1] < width:
            more = width - beam.shape[1]
            beam = np.pad(beam, ((0, 0), (0, more)), constant_values=-1)
            score = np.pad(score, ((0, 0), (0, more)), constant_values=-np.inf)
            spent = np.pad(spent, ((0, 0), (0, more)), constant_values=True)
        ids = np.concatenate((beam[active], new), axis=1)
        scores = np.concatenate((score[active], gained), axis=1)
        used = np.concatenate((spent[active], known), axis=1)
        keep = np.argpartition(-scores, width - 1, axis=1)[:, :width]
        beam[active], score[active], spent[active] = (np.take_along_axis(x, keep, axis=1) for x in (ids, scores, used))


def in_range(
    vectors: np.ndarray, lists: np.ndarray, own: np.ndarray, starts: np.ndarray, least: float, width: int = 24
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (position in ``own``, row) with a cosine of at least ``least``, without the row itself."""
    n = len(vectors)
    met = np.zeros(len(own) * n, bool)
    beam = _entries(vectors, lists, own, starts, least, width)
    rows, columns = np.nonzero(beam >= 0)
    frontier = np.unique(rows * n + beam[rows, columns])
    met[frontier] = True
    found = []
    while len(frontier):
        reached = []
        for low in range(0, len(frontier), 50_000):  # bounds the memory of a dense neighbourhood
            part = frontier[low : low + 50_000]
            asks, at = part // n, part % n
            cosines = np.einsum("id,id->i", vectors[own[asks]], vectors[at])
            found.append(part[(cosines >= least) & (own[asks] != at)])
            near = cosines >= least - SLACK
            new = lists[at[near]]
            keys = (asks[near][:, None] * n + new)[new >= 0]
            keys = np.unique(keys[~met[keys]])
            met[keys] = True
            reached.append(keys)
        frontier = np.concatenate(reached)
    pairs = np.concatenate(found)
    return pairs // n, pairs % n
