"""A literal, single-machine statement of the recommender for tiny tables.

Used only by tests: it refits from scratch for every fold, the slow way the
Spark plan avoids.
"""

from __future__ import annotations

import math
from collections import defaultdict


def cells_of(rows):
    """(user, song, count) rows -> {(user, song): summed count}."""
    cells = defaultdict(int)
    for u, s, c in rows:
        cells[(u, s)] += c
    return dict(cells)


def recommend(cells, user, m, k, weighted):
    by_song = defaultdict(dict)
    for (u, s), c in cells.items():
        by_song[s][u] = c
    sq = {s: sum(c * c for c in v.values()) for s, v in by_song.items()}
    pop = {s: sum(v.values()) for s, v in by_song.items()}
    heard = {s: c for (u, s), c in cells.items() if u == user}
    if not heard:
        order = sorted(pop, key=lambda s: (-pop[s], s))
        return order[:k]

    def neighbours(i):
        sims = []
        for j in by_song:
            if j == i:
                continue
            dot = sum(c * by_song[j].get(u, 0) for u, c in by_song[i].items())
            if dot > 0:
                sims.append((round(dot / math.sqrt(sq[i] * sq[j]), 12), j, dot / math.sqrt(sq[i] * sq[j])))
        sims.sort(key=lambda t: (-t[0], t[1]))
        return [(j, sim) for _, j, sim in sims[:m]]

    scores = defaultdict(float)
    for i, c in heard.items():
        for j, sim in neighbours(i):
            if j not in heard:
                scores[j] += sim * (math.log1p(c) if weighted else 1.0)
    if scores:
        order = sorted(scores, key=lambda s: (-round(scores[s], 9), s))
        return order[:k]
    order = sorted((s for s in pop if s not in heard), key=lambda s: (-pop[s], s))
    return order[:k]


def leave_one_out(cells, m, k, weighted, latest=None):
    """{user: (held song, list)} by literal refit on each fold."""
    users = sorted({u for u, _ in cells})
    out = {}
    for u in users:
        mine = {s: c for (v, s), c in cells.items() if v == u}
        if latest is None:
            h = sorted(mine, key=lambda s: (-mine[s], s))[0]
        else:
            h = sorted(mine, key=lambda s: (-latest[(u, s)], s))[0]
        fold = {key: c for key, c in cells.items() if key != (u, h)}
        out[u] = (h, recommend(fold, u, m, k, weighted))
    return out
