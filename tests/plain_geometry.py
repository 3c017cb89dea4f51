"""Plain versions of distances and components, to compare results with."""

import math

from stratus.functions.geo import EARTH_RADIUS_KM


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def plain_components(pts, near):
    """The smallest index reachable from each point over pairs for which ``near`` holds."""
    found = list(range(len(pts)))
    for start in range(len(pts)):
        if found[start] == start:
            reached = [start]
            for i in reached:
                for j in range(start + 1, len(pts)):
                    if found[j] == j and near(i, j):
                        found[j] = start
                        reached.append(j)
    return dict(enumerate(found))
