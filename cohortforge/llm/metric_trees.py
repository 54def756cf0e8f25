"""Metric trees by the anchors hierarchy (Moore, 2000), for assigning points to centres.

A tree is built middle-out. About sqrt(n) anchors are chosen, each the point
furthest from its anchor so far, which takes over the points that are nearer to
it. Upwards, the two balls that fit into the smallest common ball are joined
until one is left; downwards, every anchor's points are divided the same way.
Each ball caches the sum and the number of its points.

To assign points, balls inherit their parent's list of centres and drop those
that another centre beats everywhere in the ball. A ball left with one centre is
owned by it whole: its cached sum is used and its points are not looked at.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

LEAF = 48  # points of a ball that is not divided further
SURE = 1e-9  # relative margin for rounding: centres nearer to a tie than this stay on a ball's list


@dataclass
class MetricTree:
    points: np.ndarray  # the integer points, those of a ball side by side
    order: np.ndarray  # place of each of them in the data given
    centre: np.ndarray
    radius: np.ndarray
    total: np.ndarray  # sum of a ball's points
    span: np.ndarray  # first and end of a ball's points
    child: np.ndarray  # its two balls, -1 for a leaf; the last ball holds all points

    def pack(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self.__dict__)
        return out.getvalue()

    @classmethod
    def unpack(cls, data: bytes) -> MetricTree:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**arrays)

    def assign(self, centres: np.ndarray):
        """(balls, their centre) for balls owned whole, and (points, their centre)
        for all others. Equal distances go to the centre of lower index."""
        apart = np.sqrt(((centres[:, None] - centres).astype(float) ** 2).sum(2))
        first = np.array([not (centres[:i] == c).all(1).any() for i, c in enumerate(centres)])  # later equals never win
        balls, listed = np.array([len(self.radius) - 1]), first[None]
        owned, owners, loose, lists = [], [], [], []
        while len(balls):
            far = np.where(listed, ((self.centre[balls, None] - centres) ** 2).sum(2), np.inf)
            best = far.argmin(1)
            least, reach = far[np.arange(len(balls)), best][:, None], 2 * self.radius[balls, None] * apart[best]
            # Over the whole ball, far - least changes by at most `reach`.
            listed = listed & ~(far - least > reach + SURE * (least + reach + 1))
            one, leaf = listed.sum(1) == 1, self.child[balls, 0] < 0
            owned.append(balls[one])
            owners.append(best[one])
            loose.append(balls[leaf & ~one])
            lists.append(listed[leaf & ~one])
            down = ~one & ~leaf
            balls, listed = self.child[balls[down]].ravel(), np.repeat(listed[down], 2, axis=0)
        ends = self.span[np.concatenate(loose)]
        points = ranges(ends)
        allowed = np.repeat(np.concatenate(lists), ends[:, 1] - ends[:, 0], axis=0)
        nearest = np.where(allowed, relative_distances(self.points[points], centres), np.inf).argmin(1) if len(points) else points
        return (np.concatenate(owned), np.concatenate(owners)), (points, nearest)


def ranges(ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges (first, end), joined."""
    sizes = ends[:, 1] - ends[:, 0]
    return np.arange(sizes.sum()) + np.repeat(ends[:, 0] - (sizes.cumsum() - sizes), sizes)


def relative_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centre, less the point's own square; exact."""
    most = max(np.abs(points).max(initial=0), np.abs(centres).max(initial=0))
    kind = float if 3 * most * most * points.shape[1] < 2**53 else np.int64  # float products are fast, and exact below this
    centres = centres.astype(kind)
    return (centres**2).sum(1) - 2 * (points.astype(kind) @ centres.T)


def choose_anchors(data: np.ndarray) -> np.ndarray:
    """For every point, the number of its anchor."""
    owner, away = np.zeros(len(data), np.int64), np.sqrt(((data - data[0]) ** 2).sum(1))
    anchors = [data[0]]
    for new in range(1, int(np.ceil(np.sqrt(len(data))))):
        pivot = data[away.argmax()]
        if not away.any():
            break
        # A point nearer to its anchor than half the way between the anchors stays.
        near = np.flatnonzero(away * 2 > np.sqrt(((np.array(anchors) - pivot) ** 2).sum(1))[owner])
        there = np.sqrt(((data[near] - pivot) ** 2).sum(1))
        taken = there < away[near]
        owner[near[taken]], away[near[taken]] = new, there[taken]
        anchors.append(pivot)
    return owner


def build_tree(points: np.ndarray) -> MetricTree:
    """The metric tree of integer points, at least one."""
    data = points.astype(float)
    centre, radius, total, child, leaves = [], [], [], [], {}

    def ball(middle, reach, added, parts) -> int:
        centre.append(middle)
        radius.append(reach)
        total.append(added)
        child.append(parts)
        return len(centre) - 1

    def grow(rows: np.ndarray) -> int:
        owner = choose_anchors(data[rows]) if len(rows) > LEAF else np.zeros(1, np.int64)
        if not owner.any():
            middle = data[rows].mean(0)
            made = ball(middle, np.sqrt(((data[rows] - middle) ** 2).sum(1).max()), points[rows].sum(0), (-1, -1))
            leaves[made] = rows
            return made
        groups = [rows[owner == a] for a in np.unique(owner)]
        return join([grow(g) for g in groups], [len(g) for g in groups])

    def join(balls: list[int], counts: list[int]) -> int:
        """Join balls two by two, always the pair with the smallest common ball."""
        balls, counts = np.array(balls), np.array(counts)
        middle, reach = np.array([centre[b] for b in balls]), np.array([radius[b] for b in balls])

        def common(i):
            between = np.sqrt(((middle - middle[i]) ** 2).sum(1))
            size = np.maximum((between + reach + reach[i]) / 2, np.maximum(reach, reach[i]))
            return np.where((balls < 0) | (np.arange(len(balls)) == i), np.inf, size)

        sizes = np.array([common(i) for i in range(len(balls))])
        for _ in range(len(balls) - 1):
            i, j = np.unravel_index(sizes.argmin(), sizes.shape)
            both = counts[i] + counts[j]
            joined = (middle[i] * counts[i] + middle[j] * counts[j]) / both
            held = max(np.sqrt(((middle[k] - joined) ** 2).sum()) + reach[k] for k in (i, j))
            balls[i] = ball(joined, held, total[balls[i]] + total[balls[j]], (int(balls[i]), int(balls[j])))
            balls[j], counts[i], middle[i], reach[i] = -1, both, joined, held
            sizes[j], sizes[:, j] = np.inf, np.inf
            sizes[i] = sizes[:, i] = common(i)
        return len(centre) - 1

    root = grow(np.arange(len(data)))
    span, order, at, stack = np.zeros((len(centre), 2), np.int64), [], 0, [(root, False)]
    while stack:
        b, closed = stack.pop()
        if closed:
            span[b] = span[child[b][0], 0], span[child[b][1], 1]
        elif b in leaves:
            span[b] = at, at + len(leaves[b])
            at += len(leaves[b])
            order.append(leaves[b])
        else:
            stack += [(b, True), (child[b][1], False), (child[b][0], False)]
    order = np.concatenate(order)
    return MetricTree(points[order], order, np.array(centre), np.array(radius), np.array(total), span, np.array(child))
