"""A K2-treap: a compressed quadtree over a grid of terms and documents that keeps each quarter's largest value."""

from __future__ import annotations

import numpy as np

# Document ranges that are opened at once, the most promising ones.
OPENED = 512

_BITS = np.array([bin(mask).count("1") for mask in range(16)], np.int64)


def _spread(values: np.ndarray) -> np.ndarray:
    """Each number's 32 bits, moved apart by one."""
    values = values.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        values = (values | (values << np.uint64(shift))) & np.uint64(mask)
    return values


class K2Treap:
    """Values above 0 at (row, column), none twice.

    A node is a square of the grid that holds a value: which of its four
    quarters do, where the first of these stands among all nodes, and the
    largest value. Empty quarters take no room. Node 0 stands for all of them,
    node 1 is the whole grid.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.levels = int(max(rows.max(initial=0), columns.max(initial=0))).bit_length()
        place = (_spread(rows) << np.uint64(1)) | _spread(columns)
        order = np.argsort(place)
        place, largest = place[order], values[order]
        levels = [(np.zeros(len(place), np.uint8), np.zeros(len(place), np.int64), largest)]
        for _ in range(self.levels):
            above = place >> np.uint64(2)
            first = np.nonzero(np.r_[True, above[1:] != above[:-1]])[0] if len(above) else np.zeros(0, np.int64)
            if len(above):
                quarters = np.bitwise_or.reduceat(np.uint8(1) << (place & np.uint64(3)).astype(np.uint8), first)
                largest = np.maximum.reduceat(largest, first)
            else:
                quarters = np.zeros(0, np.uint8)
            levels.append((quarters, first, largest))
            place = above[first]
        levels.reverse()
        starts = np.cumsum([1, *(len(level[0]) for level in levels)])
        self.quarters = np.concatenate([np.zeros(1, np.uint8), *(quarters for quarters, _, _ in levels)])
        self.first = np.concatenate([np.zeros(1, np.int64), *(first + start for (_, first, _), start in zip(levels, starts[1:]))])
        self.largest = np.concatenate([np.zeros(1, np.int64), *(largest for _, _, largest in levels)])

    def _below(self, nodes: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """The given quarter of each node."""
        held = self.quarters[nodes]
        return np.where((held >> quarter) & 1, self.first[nodes] + _BITS[held & ((1 << quarter) - 1)], 0)

    def best_columns(self, rows: np.ndarray, times: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` columns with the largest sums over ``rows``, each row counted ``times``, and these sums.

        Sums of 0 are left out; of equal sums the smaller column comes first.
        All rows' paths go down together over one range of columns. Its bound is
        the sum of their nodes' largest values. The ranges with the highest
        bounds are halved first, until none can beat what has been found.
        """
        columns, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        inside = rows >> self.levels == 0
        rows, times = rows[inside], times[inside]
        if len(self.largest) == 1 or not len(rows):
            return columns, sums
        nodes, start, level = np.ones((1, len(rows)), np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        bound = self.largest[nodes] @ times
        while len(bound):
            best = np.argpartition(-bound, OPENED)[:OPENED] if len(bound) > OPENED else np.arange(len(bound))
            whole = level[best] == self.levels
            done, opened = best[whole], best[~whole]
            if len(done):
                columns, sums = np.concatenate([columns, start[done]]), np.concatenate([sums, bound[done]])
                order = np.lexsort([columns, -sums])[:most]
                columns, sums = columns[order], sums[order]
            shift = self.levels - 1 - level[opened]
            row_bit = ((rows[None] >> shift[:, None]) & 1) << 1
            halves = [self._below(nodes[opened], row_bit | half) for half in (0, 1)]
            rest = np.ones(len(bound), bool)
            rest[best] = False
            nodes = np.concatenate([nodes[rest], *halves])
            start = np.concatenate([start[rest], start[opened], start[opened] + (1 << shift)])
            level = np.concatenate([level[rest], level[opened] + 1, level[opened] + 1])
            bound = np.concatenate([bound[rest], *(self.largest[half] @ times for half in halves)])
            least, last = (sums[-1], columns[-1]) if len(sums) == most else (0, -1)
            stays = (bound > least) | ((bound == least) & (start < last))
            nodes, start, level, bound = nodes[stays], start[stays], level[stays], bound[stays]
        return columns, sums
