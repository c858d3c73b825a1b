"""Small sequential models of the samplers and of farthest-first, for comparisons."""

import hashlib
import math


def u(seed, tag, seq):
    digest = hashlib.md5(f"{seed}:{tag}:{seq}".encode()).hexdigest()
    return int(digest[:13], 16) / 2**52


def reservoir(stream, phi, seed):
    """stream: list of (seq, item) in position order -> {slot: (seq, pos, item)}."""
    s = math.ceil(1 / phi)
    slots = {}
    for pos, (seq, item) in enumerate(stream):
        if pos < s:
            slots[pos] = (seq, pos, item)
        elif u(seed, "admit", seq) <= s / (pos + 1):
            slots[math.floor(u(seed, "slot", seq) * s)] = (seq, pos, item)
    return slots


def sticky(stream, n, phi, eps, delta, seed):
    """-> {item: (first_seq, est_freq)} over the first n items of the stream."""
    r = math.log(1 / (delta * phi)) / eps
    table = {}
    for seq, item in stream[:n]:
        if item in table:
            table[item][1] += 1
        elif u(seed, "sticky", seq) <= r / n:
            table[item] = [seq, 1]
    return {k: tuple(v) for k, v in table.items()}


def farthest_first(points, k):
    """points: list of (id, x, y) -> ids of the centers in order of choice."""
    pts = sorted(points)
    chosen = [0]
    nearest = [math.inf] * len(pts)
    for _ in range(1, k):
        cx, cy = pts[chosen[-1]][1], pts[chosen[-1]][2]
        for i, (_, x, y) in enumerate(pts):
            dx, dy = x - cx, y - cy
            nearest[i] = min(nearest[i], dx * dx + dy * dy)
        best = max(range(len(pts)), key=lambda i: (nearest[i], -i))
        if not nearest[best] > 0:
            break
        chosen.append(best)
    return [pts[i][0] for i in chosen]
