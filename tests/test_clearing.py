"""Streets to clear against a plain search in the order of their rank."""

from __future__ import annotations

import random

from rubblemap.operators.clearing import streets_to_clear

ENDS = "id long, blocked boolean, ax double, ay double, bx double, by double"


def plain_choice(ends: list[tuple], costs: dict[int, int]) -> set[int]:
    root: dict = {}

    def top(c):
        while root.setdefault(c, c) != c:
            c = root[c]
        return c

    at: dict = {}
    for street, _, ax, ay, bx, by in ends:
        at.setdefault((ax, ay), set()).add(street)
        at.setdefault((bx, by), set()).add(street)
    parts: dict = {}
    for street, blocked, ax, ay, bx, by in ends:
        parts.setdefault(street, (blocked, []))[1].append(((ax, ay), (bx, by)))
    chosen = set()
    order = sorted(parts, key=lambda s: (parts[s][0], costs.get(s, 0), s))
    for street in order:
        corners = {c for part in parts[street][1] for c in part if len(at[c]) > 1}
        before = {c: top(c) for c in corners}
        for a, b in parts[street][1]:
            root[top(a)] = top(b)
        if parts[street][0] and any(before[a] != before[b] and top(a) == top(b) for a in corners for b in corners):
            chosen.add(street)
    return chosen


def test_choice_on_a_street_grid(spark):
    rng = random.Random(6)
    ends, costs = [], {}
    for i in range(12):
        for j in range(12):
            for di, dj in ((1, 0), (0, 1)):
                street, blocked = len(costs), rng.random() < 0.7
                costs[street] = rng.randint(1, 4)
                a, b = (float(i), float(j)), (float(i + di), float(j + dj))
                if rng.random() < 0.3:  # two parts that meet halfway
                    middle = ((a[0] + b[0]) / 2, (a[1] + b[1]) / 2)
                    ends += [(street, blocked, *a, *middle), (street, blocked, *b, *middle)]
                elif rng.random() < 0.9:
                    ends.append((street, blocked, *a, *b))
    ends += [(900, True, 50.0, 0.0, 51.0, 0.0), (901, True, 60.0, 0.0, 60.0, 0.0)]
    costs |= {900: 1, 901: 1}
    found = streets_to_clear(spark.createDataFrame(ends, ENDS), spark.createDataFrame(list(costs.items()), "id long, buildings long"))
    want = plain_choice(ends, costs)
    assert {r["id"] for r in found.collect()} == want and len(want) > 20
