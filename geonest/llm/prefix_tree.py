"""A prefix tree over ordered shingle sets, searched for similar sets.

Every set is a path of elements, the most common first, so that sets that
resemble each other share the beginning of their paths.  One walk compares a
set with all others: the overlap along a shared path is counted once, and a
subtree is left as soon as its remaining length can't reach the similarity.
"""

from __future__ import annotations

import numpy as np


class PrefixTree:
    """Tree of distinct, non-empty sets; a node holds a run of elements, not just one."""

    def __init__(self, sets: list[np.ndarray]):
        elements, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(elements), dtype=np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(elements))
        bounds = np.cumsum([0] + [len(s) for s in sets])
        ranked = rank[inverse]
        self.paths = [np.sort(ranked[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        self.sizes = np.diff(bounds)
        self.present = np.zeros(len(elements), dtype=np.int64)
        self._build()

    def _build(self) -> None:
        order = sorted(range(len(self.paths)), key=lambda i: self.paths[i].astype(">u4").tobytes())
        # A node: (parent, depth where its run begins, where it ends, a set that runs through it, set that ends here).
        nodes: list[list[int]] = []
        branch: list[int] = []
        previous = np.empty(0, dtype=np.int64)
        for i in order:
            path = self.paths[i]
            n = min(len(path), len(previous))
            differs = np.flatnonzero(path[:n] != previous[:n])
            shared = int(differs[0]) if len(differs) else n
            while branch and nodes[branch[-1]][1] >= shared:
                branch.pop()
            if branch and nodes[branch[-1]][2] > shared:
                # The run is split: its lower part keeps the node, a new node takes the upper part.
                lower = branch.pop()
                upper = len(nodes)
                nodes.append([nodes[lower][0], nodes[lower][1], shared, nodes[lower][3], -1])
                nodes[lower][0], nodes[lower][1] = upper, shared
                branch.append(upper)
            if shared < len(path):
                nodes.append([branch[-1] if branch else -1, shared, len(path), i, i])
                branch.append(len(nodes) - 1)
            previous = path
        table = np.array(nodes, dtype=np.int64)
        self.end_depth, self.set_here = table[:, 2], table[:, 4]
        lengths = table[:, 2] - table[:, 1]
        self.run_start = np.cumsum(lengths) - lengths
        self.run_length = lengths
        self.runs = np.concatenate([self.paths[s][a:b] for _, a, b, s, _ in nodes])
        parents = table[:, 0]
        by_parent = np.argsort(parents, kind="stable")
        self.children = by_parent
        self.first_child = np.searchsorted(parents[by_parent], np.arange(-1, len(nodes) + 1))
        # Sizes of the sets below each node; the deepest nodes pass theirs up first.
        self.largest = np.where(self.set_here >= 0, self.sizes[self.set_here], 0)
        self.smallest = np.where(self.set_here >= 0, self.sizes[self.set_here], 1 << 60)
        for node in np.argsort(-self.end_depth, kind="stable"):
            if (p := parents[node]) >= 0:
                self.largest[p] = max(self.largest[p], self.largest[node])
                self.smallest[p] = min(self.smallest[p], self.smallest[node])

    def _below(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Children of the nodes, and for each child the position of its parent in ``nodes``."""
        first, end = self.first_child[nodes + 1], self.first_child[nodes + 2]
        at = np.repeat(np.arange(len(nodes)), end - first)
        return self.children[_ranges(first, end - first)], at

    def similar(self, i: int, percent: int) -> np.ndarray:
        """Sets whose intersection with set ``i`` is at least ``percent`` hundredths of the union."""
        path, size = self.paths[i], len(self.paths[i])
        self.present[path] = 1
        found = []
        nodes, _ = self._below(np.array([-1]))
        above = np.zeros(len(nodes), dtype=np.int64)
        while len(nodes):
            lengths = self.run_length[nodes]
            hits = self.present[self.runs[_ranges(self.run_start[nodes], lengths)]]
            overlap = above + np.add.reduceat(hits, np.cumsum(lengths) - lengths)
            reachable = overlap + np.minimum(size - overlap, self.largest[nodes] - self.end_depth[nodes])
            keep = (100 + percent) * reachable >= percent * (size + self.smallest[nodes])
            nodes, overlap = nodes[keep], overlap[keep]
            here = self.set_here[nodes]
            full = (here >= 0) & ((100 + percent) * overlap >= percent * (size + self.sizes[here]))
            found.append(here[full])
            nodes, at = self._below(nodes)
            above = overlap[at]
        self.present[path] = 0
        return np.concatenate(found)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of the distinct sets, a set that stands for all it reaches over links."""
    group = np.arange(len(sets))
    for members in _possible_groups(sets, percent):
        group[members] = members[_walk([sets[i] for i in members], percent)]
    return group


def _possible_groups(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """Groups of two sets or more outside which there can be no link.

    Linked sets share one of their rarest elements: of so many that the others
    are too few for the similarity.
    """
    elements, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(elements), dtype=np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(elements))
    ends = np.cumsum([len(s) for s in sets])
    rarest = [np.sort(rank[inverse[e - len(s) : e]])[: len(s) - -(-percent * len(s) // 100) + 1] for s, e in zip(sets, ends)]
    owner = np.repeat(np.arange(len(sets)), [len(r) for r in rarest])
    flat = np.concatenate(rarest)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    same = np.flatnonzero(flat[1:] == flat[:-1])
    above = list(range(len(sets)))

    def top(i: int) -> int:
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    for a, b in zip(owner[same].tolist(), owner[same + 1].tolist()):
        above[top(a)] = top(b)
    tops = np.array([top(i) for i in range(len(sets))])
    by_top = np.argsort(tops, kind="stable")
    groups = np.split(by_top, np.flatnonzero(np.diff(tops[by_top])) + 1)
    return [g for g in groups if len(g) > 1]


def _walk(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that it reaches over links, by walks through their tree."""
    group = np.full(len(sets), -1, dtype=np.int64)
    tree = PrefixTree(sets)
    left = len(sets)
    for seed in range(len(sets)):
        if group[seed] >= 0:
            continue
        group[seed] = seed
        left -= 1
        waiting = [seed]
        while waiting and left:
            near = tree.similar(waiting.pop(), percent)
            near = near[group[near] < 0]
            group[near] = seed
            left -= len(near)
            waiting += near.tolist()
    return group
