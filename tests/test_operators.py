"""Generic operators checked against brute-force versions on small inputs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from careflow.operators.graph import connected_components
from careflow.operators.sessionize import episodes
from careflow.operators.temporal import band_anti, band_join, band_semi
from careflow.plans.reports import nearest_rank_percentiles

BASE = dt.date(2026, 1, 1)


def _rows(seed, n, keys):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        # One hot key holds most rows; None is a key of its own.
        key = "hot" if rng.random() < 0.5 else rng.choice(keys)
        day = None if rng.random() < 0.05 else BASE + dt.timedelta(days=rng.randint(0, 60))
        out.append((i, key, day))
    return out


def test_band_join_matches_brute_force(spark):
    left = _rows(1, 300, ["a", "b", None])
    right = _rows(2, 300, ["a", "b", None, "c"])
    for low, high, null_safe in [(0, 7, True), (0, 7, False), (-3, 30, True), (2, 2, False)]:
        ldf = spark.createDataFrame(left, "lid int, lkey string, ld date")
        rdf = spark.createDataFrame(right, "rid int, rkey string, rd date")
        got = {
            (r.lid, r.rid)
            for r in band_join(
                ldf, rdf, left_key="lkey", right_key="rkey", left_date="ld", right_date="rd",
                low=low, high=high, null_safe=null_safe,
            ).collect()
        }
        want = {
            (li, ri)
            for li, lk, ld in left for ri, rk, rd in right
            if ld is not None and rd is not None
            and (lk == rk if (null_safe or lk is not None) else False)
            and (lk is not None or null_safe)
            and low <= (rd - ld).days <= high
        }
        assert got == want, (low, high, null_safe)


def test_band_join_pairs_each_once(spark):
    left = spark.createDataFrame([(1, "k", BASE)], "lid int, lkey string, ld date")
    right = spark.createDataFrame(
        [(i, "k", BASE + dt.timedelta(days=i)) for i in range(10)], "rid int, rkey string, rd date"
    )
    out = band_join(left, right, left_key="lkey", right_key="rkey", left_date="ld",
                    right_date="rd", low=0, high=7)
    assert sorted(r.rid for r in out.collect()) == list(range(8))


def test_band_anti(spark):
    left = spark.createDataFrame(
        [(1, None, BASE), (2, "x", BASE), (3, "y", BASE)], "lid int, lkey string, ld date"
    )
    right = spark.createDataFrame(
        [(None, BASE + dt.timedelta(days=1)), ("y", BASE + dt.timedelta(days=9))],
        "rkey string, rd date",
    )
    kept = band_anti(left, right, left_key="lkey", right_key="rkey", left_date="ld",
                     right_date="rd", low=0, high=7, null_safe=True)
    assert sorted(r.lid for r in kept.collect()) == [2, 3]


def test_band_existence_matches_brute_force(spark):
    left = _rows(3, 200, ["a", "b", None])
    right = _rows(4, 60, ["a", None, "c"])
    ldf = spark.createDataFrame(left + left[:5], "lid int, lkey string, ld date")
    rdf = spark.createDataFrame(right + right[:5], "rid int, rkey string, rd date")
    for low, high, null_safe in [(0, 7, True), (0, 7, False), (-3, 12, True), (2, 2, True)]:
        band = dict(left_key="lkey", right_key="rkey", left_date="ld", right_date="rd",
                    low=low, high=high, null_safe=null_safe, condition=F.col("rid") > 9)
        want = {
            li for li, lk, ld in left for ri, rk, rd in right
            if ri > 9 and ld is not None and rd is not None
            and lk == rk and (null_safe or lk is not None) and low <= (rd - ld).days <= high
        }
        assert want
        semi = band_semi(ldf, rdf, **band)
        assert sorted(r.lid for r in semi.collect()) == sorted(want)
        anti = [r.lid for r in band_anti(ldf, rdf, **band).collect()]
        assert sorted(anti) == sorted({r[0] for r in left} - want)
        assert "Inner" not in semi._jdf.queryExecution().optimizedPlan().toString()


def _episodes_brute(rows, gap):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[2], r[1], r[3] or dt.date.min))
        no, cur_max, members = 0, None, []
        for r in items:
            e = r[3] or r[2]
            if cur_max is None or r[2] > cur_max + dt.timedelta(days=gap):
                no += 1
                cur_max = e
                members.append([])
            else:
                cur_max = max(cur_max, e)
            members[-1].append(r)
            out[(r[0], r[1])] = no
        result = {}
        for i, group in enumerate(members, start=1):
            for r in group:
                result[(r[0], r[1])] = (i, group[0][2], len(group))
        out.update(result)
    return out


def test_episodes_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        key = 1 if rng.random() < 0.6 else rng.randint(2, 6)
        start = BASE + dt.timedelta(days=rng.randint(0, 200))
        end = None if rng.random() < 0.1 else start + dt.timedelta(days=rng.randint(-1, 12))
        rows.append((key, i, start, end))
    df = spark.createDataFrame(rows, "k long, v long, s date, e date")
    for chunks in (1, 3, 16):
        got = episodes(df, key="k", order=("s", "v", "e"), start="s", end="e", gap_days=7,
                       chunks=chunks).collect()
        want = _episodes_brute(rows, 7)
        assert {(r.k, r.v): (r.episode_no, r.episode_start, r.episode_visits) for r in got} == want


def _components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    nodes = {n for e in edges for n in e}
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    # A long chain (large diameter), a hub and random edges.
    edges = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(60)]
    edges += [("hub", f"s{i:03d}") for i in range(40)]
    edges += [(f"r{rng.randint(0, 80):03d}", f"r{rng.randint(0, 80):03d}") for _ in range(60)]
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = _components_brute([e for e in edges if e[0] != e[1]])
    assert got == want


def test_nearest_rank_percentiles(spark):
    rng = random.Random(5)
    rows = [(g, rng.randint(0, 7)) for g in range(4) for _ in range(rng.randint(1, 40))]
    df = spark.createDataFrame(rows, "g int, d int")
    got = {r.g: (r.n, r.p50, r.p90) for r in
           nearest_rank_percentiles(df, "g", "d", {"p50": 0.5, "p90": 0.9}).collect()}
    for g in range(4):
        vals = sorted(d for gg, d in rows if gg == g)
        n = len(vals)

        def rank(p):
            import math

            return vals[max(1, math.ceil(p * n)) - 1]

        assert got[g] == (n, rank(0.5), rank(0.9))
