"""Sketches, graph jobs and models, each against an exact brute-force answer
computed in the test."""

import math

from pyspark.sql import functions as F
from collections import defaultdict

import numpy as np

from quaystone.operators.graph import bipartite_components, weighted_pagerank
from quaystone.plans import analytics, lakehouse


def _union_find(pairs):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in pairs:
        ra, rb = find(("e", a)), find(("s", b))
        if ra != rb:
            parent[ra] = rb
    groups = defaultdict(set)
    for node in list(parent):
        groups[find(node)].add(node)
    return groups


def test_components_on_hand_graph(spark):
    # A chain e1-s1-e2-s2-e3, a hub serial shared by four e-mails, a loner.
    edges = [("e1", "s1"), ("e2", "s1"), ("e2", "s2"), ("e3", "s2"),
             ("h1", "hub"), ("h2", "hub"), ("h3", "hub"), ("h4", "hub"), ("solo", "s9")]
    df = spark.createDataFrame(edges, "email string, serial string")
    got = {r["node"]: r["component"] for r in bipartite_components(df, "email", "serial").collect()}
    assert got == {"e1": "e1", "e2": "e1", "e3": "e1", "h1": "h1", "h2": "h1", "h3": "h1",
                   "h4": "h1", "solo": "solo"}


def test_sharing_groups_match_union_find(spark, sf_small, duck):
    got = {r["email"]: r for r in analytics.device_sharing_groups(spark, sf_small).collect()}
    pairs = duck.execute("SELECT DISTINCT email, serialNumber FROM device_customers").fetchall()
    expected = {}
    for members in _union_find(pairs).values():
        emails = sorted(n for k, n in members if k == "e")
        serials = {n for k, n in members if k == "s"}
        for e in emails:
            expected[e] = (emails[0], len(emails), len(serials))
    assert {e: (r["group_id"], r["group_size"], r["devices"]) for e, r in got.items()} == expected


def _power_iteration(nodes, edges, d=0.85, iters=1000):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for s, _, w in edges:
        out[s] += w
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        new = np.full(n, (1 - d) / n)
        dangling = sum(r[idx[v]] for v in nodes if out[v] == 0)
        new += d * dangling / n
        for s, t, w in edges:
            new[idx[t]] += d * r[idx[s]] * w / out[s]
        r = new
    return {v: r[idx[v]] for v in nodes}


def test_pagerank_matches_power_iteration(spark):
    nodes = ["a", "b", "c", "d", "e"]
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "c", 3.0)]
    got = {r["node"]: r["rank"] for r in weighted_pagerank(
        spark.createDataFrame(edges, "src string, dst string, weight double"),
        spark.createDataFrame([(n,) for n in nodes], "node string")).collect()}
    want = _power_iteration(nodes, edges)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert math.isclose(got[v], want[v], abs_tol=1e-9)


def test_song_transition_rank_matches_power_iteration(spark, sf_small, duck):
    rows = analytics.song_transition_rank(spark, sf_small).collect()
    plays = """SELECT DISTINCT * EXCLUDE (log_file) FROM listen_events
        WHERE page = 'NextSong' AND sessionId IS NOT NULL AND artist IS NOT NULL
          AND song IS NOT NULL"""
    nodes = [tuple(r) for r in duck.execute(f"SELECT DISTINCT artist, song FROM ({plays})").fetchall()]
    edges = duck.execute(f"""SELECT a, s, na, ns, count(*) FROM (
        SELECT artist AS a, song AS s,
               lead(artist) OVER w AS na, lead(song) OVER w AS ns
        FROM ({plays}) WINDOW w AS (PARTITION BY sessionId ORDER BY itemInSession, ts))
        WHERE na IS NOT NULL GROUP BY ALL""").fetchall()
    want = _power_iteration(nodes, [((a, s), (na, ns), float(w)) for a, s, na, ns, w in edges])
    got = {(r["artist"], r["song"]): r["rank"] for r in rows}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert math.isclose(got[k], v, abs_tol=1e-9)


def test_regression_matches_least_squares(spark, sf_small):
    ml = lakehouse.machine_learning_curated(spark, sf_small)
    got = analytics.step_distance_regression(spark, sf_small).first()
    data = np.array([(r["x"], r["y"], r["z"], r["distancefromobject"]) for r in ml.collect()
                     if None not in (r["x"], r["y"], r["z"], r["distancefromobject"])], dtype=float)
    x = np.column_stack([np.ones(len(data)), data[:, :3]])
    beta, *_ = np.linalg.lstsq(x, data[:, 3], rcond=None)
    rmse = math.sqrt(np.mean((x @ beta - data[:, 3]) ** 2))
    assert got["n_rows"] == len(data)
    assert np.allclose([got["intercept"], got["bx"], got["by"], got["bz"]], beta, rtol=1e-6, atol=1e-6)
    assert math.isclose(got["rmse"], rmse, rel_tol=1e-6)


def test_regression_minimum_norm_when_not_unique(spark):
    # x always equals y: the fit is not unique, the minimum-norm one splits it.
    phone = spark.createDataFrame([(i, float(i), float(i), 0.0) for i in range(10)],
                                  "timestamp long, x double, y double, z double")
    device = spark.createDataFrame([(i, 3 * i + 1) for i in range(10)],
                                   "sensorreadingtime long, distancefromobject int")
    got = analytics.fit_distance_regression(phone, device).first()
    assert math.isclose(got["bx"], 1.5, abs_tol=1e-6) and math.isclose(got["by"], 1.5, abs_tol=1e-6)
    assert math.isclose(got["intercept"], 1.0, abs_tol=1e-6) and got["rmse"] < 1e-6


def test_sketches_within_bounds(spark, sf_small, duck):
    est = {(r["artist"], r["song"]): r["listeners_est"]
           for r in analytics.approx_listeners_per_song(spark, sf_small).collect()}
    exact = {(a, s): n for a, s, n in duck.execute(
        """SELECT artist, song, count(DISTINCT CASE WHEN userId <> '' THEN userId END)
           FROM listen_events WHERE page = 'NextSong' GROUP BY 1, 2""").fetchall()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert (est[k] == 0) if n == 0 else abs(est[k] - n) <= 0.15 * n
    days = {r[0]: r[1] for r in analytics.approx_daily_active_users(spark, sf_small).collect()}
    exact_days = dict(duck.execute(
        """SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE),
                  count(DISTINCT CASE WHEN userId <> '' THEN userId END)
           FROM listen_events GROUP BY 1""").fetchall())
    assert set(days) == set(exact_days)
    assert all(abs(days[d] - n) <= 0.05 * n for d, n in exact_days.items())
    values = sorted(v for (v,) in duck.execute(
        "SELECT length FROM listen_events WHERE page = 'NextSong' AND length IS NOT NULL").fetchall())
    n = len(values)
    for r in analytics.approx_play_length_quantiles(spark, sf_small).collect():
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["length_est"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_artists(spark, sf_small, duck):
    got = {r["artist"]: r["plays_est"] for r in analytics.approx_heavy_artists(spark, sf_small).collect()}
    counts = dict(duck.execute("""SELECT artist, count(*) FROM listen_events
        WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY 1""").fetchall())
    n = sum(counts.values())
    for a, c in counts.items():
        if c >= 0.01 * n:
            assert a in got
        if c < 0.009 * n:
            assert a not in got
    assert all(abs(got[a] - counts[a]) <= 0.001 * n for a in got)


def test_step_detector_learns_across_people(spark):
    # Made-up readings of 40 people: strong acceleration along x means a near
    # step, but for one reading in ten.
    rng = np.random.default_rng(3)
    x, y, z = rng.normal(size=(3, 4000)).tolist()
    near = (np.array(x) > 0) ^ (np.arange(4000) % 10 == 0)
    rows = [(f"u{i // 100}", x[i], y[i], z[i], 100 if near[i] else 300) for i in range(4000)]
    table = spark.createDataFrame(rows, "user string, x double, y double, z double, distancefromobject int")
    r = analytics.fit_step_detector(table).first()
    assert r["n_train"] + r["n_test"] == 4000
    assert r["n_train"] % 100 == 0 and r["n_test"] >= 100  # people are held out whole
    assert 0.85 < r["accuracy"] < 0.95 and r["auc"] > 0.85 and r["coef_x"] > 0
    nothing = analytics.fit_step_detector(table.limit(0)).first()
    assert tuple(nothing)[:4] == (0, 0, None, None)


def test_successor_across_blocks_matches_sorting(spark):
    from quaystone.operators.sequence import with_successor
    import random
    rng = random.Random(3)
    # Made-up sessions: one long session, short ones, gaps in the positions,
    # ties on position broken by time, and a row without a position.
    rows = [(1, i * 3, i, f"s{i}") for i in range(40)]
    rows += [(2, 0, 5, "a"), (2, 0, 4, "b"), (2, 7, 1, "c"), (3, 2, 0, "solo"), (4, None, 0, "x")]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g int, pos int, ts int, v string")
    got = {(r["g"], r["value"]): r["nxt"] for r in
           with_successor(df, "g", "pos", ["ts"], F.col("v"), "nxt", block_size=4).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == g and r[1] is not None), key=lambda r: (r[1], r[2]))
        for a, b in zip(seq, seq[1:] + [None]):
            want[(g, a[3])] = b[3] if b else None
    assert got == want


def test_components_on_a_long_chain(spark):
    # A chain of 300 e-mails linked pairwise by serials: far longer than the
    # number of rounds, so only pointer jumping finishes it quickly.
    edges = [(f"e{i:04d}", f"s{i:04d}") for i in range(300)]
    edges += [(f"e{i + 1:04d}", f"s{i:04d}") for i in range(299)]
    df = spark.createDataFrame(edges, "email string, serial string")
    got = {r["node"]: r["component"] for r in bipartite_components(df, "email", "serial").collect()}
    assert len(got) == 300 and set(got.values()) == {"e0000"}
