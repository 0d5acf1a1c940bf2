"""Suffix trees of number sequences, and constant-time longest common extensions on them."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The suffix tree of ``text`` (whole numbers from 1 up) and an end mark 0, built left to right.

    ``order`` has the suffixes in ascending order, ``shared[i]`` the length of the longest common
    prefix of ``order[i - 1]`` and ``order[i]``: the depth at which a tour of the tree turns back
    between the two leaves.
    """

    def __init__(self, text: np.ndarray):
        symbols = [*text.tolist(), 0]
        start, end, child = _grow(symbols, int(text.max(initial=0)) + 1)
        self.order, self.shared = _tour(len(symbols), start, end, child, int(text.max(initial=0)) + 1)
        self.rank = np.empty(len(symbols), np.int64)
        self.rank[self.order] = np.arange(len(symbols))
        #: least[j][i]: the least of shared[i:i + 2**j].
        self.least = [self.shared]
        while 2 << len(self.least) - 1 <= len(symbols):
            last, step = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-step], last[step:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b`` (two different places each) have in common."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for j in np.unique(level):
            at = level == j
            out[at] = np.minimum(self.least[j][low[at]], self.least[j][high[at] - (1 << j)])
        return out


def _grow(symbols: list[int], width: int) -> tuple[list[int], list[int], dict[int, int]]:
    """Ukkonen's construction: per node, where its edge's label starts and ends, and the children by node and symbol.

    Node 0 is the root.  Leaves end with the text.  ``child`` is keyed by node * width + symbol.
    """
    n = len(symbols)
    start, end, link = [0], [0], [0]
    child: dict[int, int] = {}
    node = edge = length = pending = 0
    for i, symbol in enumerate(symbols):
        pending += 1
        inner = 0
        while pending:
            if not length:
                edge = i
            key = node * width + symbols[edge]
            down = child.get(key)
            if down is None:
                child[key] = len(start)
                start.append(i)
                end.append(n)
                link.append(0)
                if inner:
                    link[inner] = node
                    inner = 0
            else:
                size = min(end[down], i + 1) - start[down]
                if length >= size:
                    edge += size
                    length -= size
                    node = down
                    continue
                first = start[down]
                if symbols[first + length] == symbol:
                    if inner:
                        link[inner] = node
                    length += 1
                    break
                split = len(start)
                start += [first, i]
                end += [first + length, n]
                link += [0, 0]
                child[key] = split
                child[split * width + symbol] = split + 1
                start[down] = first + length
                child[split * width + symbols[first + length]] = down
                if inner:
                    link[inner] = split
                inner = split
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - pending + 1
    return start, end, child


def _tour(n: int, start: list[int], end: list[int], child: dict[int, int], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Leaves in the order of a tour that takes children by their symbols, and the least depth between neighbours."""
    keys = np.fromiter(child.keys(), np.int64, len(child))
    nodes = np.fromiter(child.values(), np.int64, len(child))
    by_symbol = np.argsort(-keys, kind="stable")
    children = nodes[by_symbol].tolist()
    first = np.searchsorted(keys[by_symbol[::-1]], np.arange(len(start) + 1) * width)
    first = (len(keys) - first).tolist()
    order, shared = [], []
    turn = 0
    # Each entry is a node and the depth above its edge.
    stack = [(node, 0) for node in children[first[1]:first[0]]]
    while stack:
        node, above = stack.pop()
        turn = min(turn, above)
        depth = above + end[node] - start[node]
        if first[node] == first[node + 1]:
            order.append(n - depth)
            shared.append(turn)
            turn = depth
        else:
            stack += [(below, depth) for below in children[first[node + 1]:first[node]]]
    return np.array(order, np.int64), np.array(shared, np.int64)
