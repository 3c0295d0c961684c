"""Plans for packing pieces of whole-number lengths into as few bins of equal room as possible.

Large pieces are ordered by length and cut into groups of equally many. All lengths of a group
count as its largest, so only a few sizes are left, for which good configurations (how many
pieces of each size share a bin) are found by linear programming. Actual pieces then take the
places of the rounded ones. What they leave free is filled by best fit with the small pieces.

All this works on how many pieces there are of each length, never on the pieces themselves, so
its time and the size of a plan depend on the room of a bin and not on the data.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

# Groups of large pieces.
GROUPS = 16
# Pieces of up to a sixth, a quarter ... of a bin count as small; the plan with the fewest bins is taken.
SMALL = (6, 4, 3, 2)
# Least gain per bin for which a further configuration is added.
GAIN = 1e-6


def best_configuration(sizes: np.ndarray, worth: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable set of pieces that fits into a bin: its worth, and how many of each size."""
    best, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(int(sizes.min()), room + 1):
        fitting = np.where(sizes <= space, worth + best[np.maximum(space - sizes, 0)], 0)
        k = int(fitting.argmax())
        best[space], choice[space] = best[space - 1], -1
        if fitting[k] > best[space]:
            best[space], choice[space] = fitting[k], k
    counts, space = np.zeros(len(sizes)), room
    while space > 0:
        if choice[space] < 0:
            space -= 1
        else:
            counts[choice[space]] += 1
            space -= sizes[choice[space]]
    return best[room], counts


def configurations(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """(bins, pieces of each size in such a bin) that hold at most ``demand`` pieces in all.

    These are the whole bins of the best fractional solution, found by the simplex method; each
    new configuration is the one worth most at the current prices of the sizes.
    """
    basis = np.diag(room // sizes).astype(float)
    cost = np.ones(len(sizes))
    while True:
        prices = np.linalg.solve(basis.T, cost)
        used = np.linalg.solve(basis, demand)
        if prices.min() < -GAIN:  # more places than pieces are allowed for this size
            column, price = -np.eye(len(sizes))[int(prices.argmin())], 0.0
        else:
            worth, column = best_configuration(sizes, prices, room)
            price = 1.0
            if worth <= 1 + GAIN:
                break
        direction = np.linalg.solve(basis, column)
        ratio = np.where(direction > 1e-9, np.maximum(used, 0) / np.where(direction > 1e-9, direction, 1), np.inf)
        out = int(ratio.argmin())
        basis[:, out], cost[out] = column, price
    return [(int(n + 1e-6), basis[:, k].astype(int)) for k, n in enumerate(used) if cost[k] and n + 1e-6 >= 1]


class Plan:
    """Places for all pieces. ``counts[n]`` is how many pieces have length n, from 1 to ``room``.

    The pieces of a length are numbered from 0. ``places`` holds rows of whole numbers: length,
    number of the first piece, pieces, first bin, pieces in each bin, and offset in the bin.
    """

    def __init__(self, counts: np.ndarray, room: int, small: int, groups: int = GROUPS):
        self.room, self.bins = room, 0
        self.places: list[tuple[int, int, int, int, int, int]] = []
        self.free = defaultdict(list)  # free room: ranges of bins (first, number)
        runs = [(n, 0, int(counts[n])) for n in range(room, 0, -1) if counts[n]]
        few = [r for r in runs if r[0] <= room // small]
        large = [r for r in runs if r[0] > room // small]
        left = self._configure(self._groups(large, groups)) if large else []
        for length, first, n in sorted(left + few, reverse=True):
            self._best_fit(length, first, n)

    def _groups(self, runs: list, groups: int) -> list[list]:
        """``runs`` of pieces, longest first, cut into groups of equally many pieces."""
        total = sum(n for _, _, n in runs)
        ends = [total * (k + 1) // groups for k in range(groups)]
        cut, at, k = [[] for _ in ends], 0, 0
        for length, first, n in runs:
            while n:
                while at >= ends[k]:
                    k += 1
                part = min(n, ends[k] - at)
                cut[k].append((length, first, part))
                first, n, at = first + part, n - part, at + part
        return [g for g in cut if g]

    def _configure(self, groups: list[list]) -> list:
        """Fill bins by the best configurations of the rounded sizes; returns the pieces left over."""
        sizes = np.array([g[0][0] for g in groups])
        demand = np.array([float(sum(n for _, _, n in g)) for g in groups])
        for bins, pattern in configurations(sizes, demand, self.room):
            slots = [self._take(groups[k], bins) for k, pieces in enumerate(pattern) for _ in range(pieces)]
            done = 0
            while done < bins:  # a range of bins whose slots hold pieces of the same lengths
                same, used = min(slot[0][2] for slot in slots), 0
                for slot in slots:
                    length, first, n = slot[0]
                    self.places.append((length, first, same, self.bins + done, 1, used))
                    used += length
                    slot[0] = (length, first + same, n - same)
                    if n == same:
                        slot.pop(0)
                self.free[self.room - used].append((self.bins + done, same))
                done += same
            self.bins += bins
        return [run for g in groups for run in g]

    @staticmethod
    def _take(group: list, n: int) -> list:
        """Remove the ``n`` longest pieces from a group."""
        taken = []
        while n:
            length, first, there = group.pop(0)
            part = min(n, there)
            taken.append((length, first, part))
            if part < there:
                group.insert(0, (length, first + part, there - part))
            n -= part
        return taken

    def _best_fit(self, length: int, first: int, n: int) -> None:
        """Put pieces into the bins with the least free room that still holds one, or into new ones."""
        while n:
            room = min((r for r in self.free if r >= length and self.free[r]), default=None)
            if room is None:
                room, bins = self.room, -(-n // (self.room // length))
                self.free[room].append((self.bins, bins))
                self.bins += bins
            start, bins = self.free[room].pop()
            each = min(n, room // length)
            filled = min(bins, n // each)
            if filled < bins:
                self.free[room].append((start + filled, bins - filled))
            self.free[room - each * length].append((start, filled))
            self.places.append((length, first, filled * each, start, each, self.room - room))
            first, n = first + filled * each, n - filled * each


def best_plan(counts: np.ndarray, room: int) -> Plan:
    """The plan with the fewest bins among those with different limits for small pieces."""
    return min((Plan(counts, room, small) for small in SMALL), key=lambda plan: plan.bins)
