"""Approximate nearest neighbours by counting collisions of projections.

Every vector is projected on a number of random directions, and the values of
each direction are kept sorted.  A query opens a window around its own value in
every sorted list.  A vector that lies in enough windows is likely near: it is
verified by its exact cosine.  If fewer than wanted are found within the
windows' reach, the windows grow by a factor and counting goes on (virtual
rehashing: the same lists serve every radius).

Vectors are compared at unit length, where the distance of two vectors follows
from their cosine.
"""

from __future__ import annotations

from math import erf, sqrt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.vector_blocks import search_blocks, usable_vectors

GROWTH = 1.25


def _inside(reach: float, distance: float) -> float:
    """How likely a vector at ``distance`` lies in a window of half-width ``reach``."""
    return erf(reach / distance / sqrt(2))


class CollisionIndex:
    """Sorted projections of unit vectors."""

    def __init__(self, unit: np.ndarray, directions: int = 48, seed: int = 11):
        self.axes = np.random.default_rng(seed).normal(size=(unit.shape[1], directions))
        values = unit @ self.axes
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.sorted = np.sort(values, axis=0).T.copy()

    def candidates(self, query: np.ndarray, distance: float, sure: float = 2.0) -> np.ndarray:
        """Numbers of the vectors that collide with ``query`` as often as one
        at ``distance`` does, less ``sure`` standard deviations."""
        m, reach = len(self.order), distance
        p = _inside(reach, distance)
        least = max(1.0, m * p - sure * sqrt(m * p * (1 - p)))
        at = query @ self.axes
        inside = [
            ids[np.searchsorted(v, x - reach) : np.searchsorted(v, x + reach, "right")]
            for ids, v, x in zip(self.order, self.sorted, at)
        ]
        return np.flatnonzero(np.bincount(np.concatenate(inside), minlength=self.order.shape[1]) >= least)


def nearest_by_collisions(
    vectors: DataFrame, is_query: Column, k: int = 5, start: float = 0.5,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest vectors found for each row that ``is_query`` (a
    condition on ``id``) selects: ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the exact cosine.

    NULL and zero vectors and those with a NULL or non-finite component take no
    part.  Equal vectors have equal scores, and ties go to the smaller id.
    Rows that repeat an id count as one vector.  An empty table has an empty
    result.
    """

    def search(query_ids, queries, ids, stored):
        norms = np.sqrt((stored * stored).sum(1))
        index = CollisionIndex(stored / norms[:, None])
        found = []
        for n, (own, query) in enumerate(zip(query_ids, queries)):
            norm, distance = np.sqrt((query * query).sum()), start
            while True:
                near = index.candidates(query / norm, distance)
                near = near[ids[near] != own]
                score = (stored[near] * query).sum(1) / (norms[near] * norm)
                # The distance d of unit vectors has the cosine 1 - d * d / 2.
                if np.count_nonzero(score >= 1 - distance * distance / 2) >= k or distance > 2:
                    break
                distance *= GROWTH
            best = np.lexsort((near, -score))[:k]
            found.append((np.full(len(best), n), near[best], score[best]))
        return tuple(map(np.concatenate, zip(*found)))

    usable = usable_vectors(vectors, id_col, vector_col).filter(F.exists("vector", lambda x: x != 0))
    return search_blocks(usable, is_query, search, k, "double")
