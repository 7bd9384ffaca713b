"""Eigendecomposition of a scatter matrix that grows by one vector at a time."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps
MOST_STEPS = 200


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - x))``, one right of each pole.

    ``poles`` rise, ``weights`` are positive.  Returns the roots and the matrix ``poles[i] - root[j]``,
    whose small entries are exact because each root is sought as a distance to the nearer of its poles.
    """
    n = len(poles)
    widths = np.append(np.diff(poles), weights.sum())
    left = np.arange(n)[:, None] >= np.arange(n)  # [root, pole]: poles left of a root
    middle = poles + widths / 2
    near = np.arange(n)
    near[:-1] += 1 + (weights / (poles - middle[:-1, None])).sum(axis=1) < 0
    apart = poles - poles[near, None]
    low = np.where(near > np.arange(n), -widths / 2, 0.0)
    high = np.where(near > np.arange(n), 0.0, np.append(widths[:-1] / 2, widths[-1]))
    at = (low + high) / 2
    rows = np.arange(n)
    for _ in range(MOST_STEPS):
        gaps = apart - at[:, None]
        terms = weights / gaps
        value = 1 + terms.sum(axis=1)
        right = value > 0
        high, low = np.where(right, at, high), np.where(right, low, at)
        slopes = terms / gaps
        here = (slopes * left).sum(axis=1)
        beyond = slopes.sum(axis=1) - here
        # the next point solves the equation of the two poles beside the root, weighted to fit value and slopes
        back = gaps[rows, rows]
        ahead = np.append(gaps[rows[:-1], rows[1:]], back[-1] + widths[-1])
        c = value - back * here - ahead * beyond
        a = (back + ahead) * value - back * ahead * (here + beyond)
        b = back * ahead * value
        root = np.sqrt(np.abs(a * a - 4 * b * c))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        new = at + step
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        done = (np.abs(value) <= 4 * n * EPS * (1 + np.abs(terms).sum(axis=1))) | (np.abs(new - at) <= EPS * np.abs(at))
        if done.all():
            break
        at = np.where(done, at, new)
    return poles[near] + at, (apart - at[:, None]).T


class Spectrum:
    """Count, entry sums and scatter matrix about the mean of a list of whole-number vectors.

    The scatter matrix is held as its eigenvalues, rising, and eigenvectors, one a column.
    """

    def __init__(self, count: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.count, self.sums, self.values, self.vectors = count, sums, values, vectors

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, dtype=np.int64), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        """Takes in one vector: its distance to the mean is a rank-one update."""
        if self.count:
            self.update((vector * self.count - self.sums) / self.count, self.count / (self.count + 1))
        self.count += 1
        self.sums = self.sums + vector

    def merge(self, other: Spectrum) -> None:
        """Takes in another list: a rank-one update for each of its eigenvectors and one for the means' distance."""
        if self.count and other.count:
            apart = other.sums / other.count - self.sums / self.count
            self.update(apart, self.count * other.count / (self.count + other.count))
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.update(vector, value)
        self.count += other.count
        self.sums = self.sums + other.sums

    def update(self, vector: np.ndarray, weight: float) -> None:
        """Adds ``weight`` times the outer product of ``vector`` with itself."""
        part = np.sqrt(weight) * (vector @ self.vectors)
        least = 8 * EPS * max(self.values[-1], part @ part)
        # deflation: of equal eigenvalues one eigenvector is turned to hold the group's whole part
        starts = np.flatnonzero(np.append(True, np.diff(self.values) > least))
        ends = np.append(starts[1:], len(part))
        for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            mirror = part[start:end].copy()
            length = np.copysign(np.sqrt(mirror @ mirror), mirror[-1])
            if length:
                mirror[-1] += length
                group = self.vectors[:, start:end]
                group -= np.outer(group @ mirror, mirror * (2 / (mirror @ mirror)))
                part[start:end] = 0
                part[end - 1] = -length
        # and eigenvectors without a part stay as they are
        active = np.flatnonzero(np.abs(part) * np.sqrt(part @ part) > least)
        if not len(active):
            return
        poles, part = self.values[active], part[active]
        roots, gaps = secular_roots(poles, part * part)
        # parts for which the roots are exact: eigenvectors made from them are orthogonal
        between = poles - poles[:, None]
        np.fill_diagonal(between, 1.0)
        exact = np.copysign(np.sqrt(np.abs((gaps / between).prod(axis=1))), part)
        turn = exact[:, None] / gaps
        turn /= np.sqrt((turn * turn).sum(axis=0))
        self.vectors[:, active] = self.vectors[:, active] @ turn
        self.values[active] = roots
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

