import random

import pytest

from reviewlake.operators import duplicates


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _metres(a, b):
    import math
    (lat, lon), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    part = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, part)))


def _edited(r, name):
    for _ in range(r.randint(0, 3)):
        at = r.randint(0, len(name))
        name = name[:at] + r.choice(["", "é", "b", "ab"]) + name[at + r.randint(0, 1):]
    return name


@pytest.mark.parametrize("full_cell", [0, 500])
def test_groups_match_all_pairs(spark, tmp_path, monkeypatch, full_cell):
    monkeypatch.setattr(duplicates, "FULL_CELL", full_cell)  # with 0, every cell is searched by pieces of names
    r = random.Random(4)
    names = ["".join(r.choice("abc é") for _ in range(r.choice([0, 3, 6, 11, 19, 27]))) for _ in range(6)]
    centres = [(0.0, 0.0), (48.1, 11.5), (89.9999, 5.0), (-33.0, 180.0)]
    rows = []
    for i in range(300):
        lat, lon = r.choice(centres)
        lat, lon = min(90.0, lat + r.uniform(-0.0006, 0.0006)), lon + r.uniform(-0.0006, 0.0006)
        rows.append((f"{r.choice('+-aZ')}{i}", _edited(r, r.choice(names)).upper(), lat, lon - 360 if lon > 180 else lon))
    rows += [("none", None, 0.0, 0.0), ("nowhere", names[5], None, 1.0), rows[0], (rows[1][0], *rows[2][1:])]
    root = {row[0]: row[0] for row in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    linked = 0
    for i, a in enumerate(rows):
        for b in rows[:i]:
            if None not in a + b and _metres(a[2:], b[2:]) <= 100 and 5 * _distance(a[1].lower(), b[1].lower()) <= max(len(a[1]), len(b[1])):
                low, high = sorted((find(a[0]), find(b[0])))
                root[high] = low
                linked += 1
    want = {}
    for x in root:
        want.setdefault(find(x), []).append(x)
    assert linked > 300 and max(map(len, want.values())) > 5

    stars = [(r.choice(rows)[0], r.choice([None, 1, 4, 5])) for _ in range(500)] + [("other", 5), (None, 3)]
    got = duplicates.merge_duplicate_businesses(
        spark.createDataFrame(rows, "business_id string, name string, latitude double, longitude double"),
        spark.createDataFrame(stars, "business_id string, stars long"), str(tmp_path)).collect()
    assert {g.business_id: g.merged_ids for g in got} == {k: sorted(set(x) - {k}) for k, x in want.items()}
    for g in got:
        own = [s for b, s in stars if b in want[g.business_id]]
        rated = [s for s in own if s is not None]
        assert g.reviews == len(own) and g.avg_stars == (pytest.approx(sum(rated) / len(rated)) if rated else None)
