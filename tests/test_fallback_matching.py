"""Fallback matching checked against brute-force versions on real tables."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tieout.operators import fingerprint
from tieout.plans import jobs
from tieout.plans import reconcile as R
from tieout.sources.tables import Tables

from .builders import maps, source_df, target_df
from .conftest import data_dir


def _inputs(spark, root):
    t = Tables(spark, root)
    norm = R.looked_up_sources(t.source_trades, t.account_map, t.security_map)
    return norm, R.sources_in_window(t.source_trades), R.targets_in_window(t.target_trades)


def python_greedy(cands):
    taken_s, taken_t, out = set(), set(), []
    for d, s, t in sorted((c["price_diff"], c["source_trade_id"], c["target_trade_id"]) for c in cands):
        if s not in taken_s and t not in taken_t:
            taken_s.add(s)
            taken_t.add(t)
            out.append((s, t, d))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_assignment_equals_sequential_greedy(spark, scale):
    norm, sw, tw = _inputs(spark, data_dir(scale))
    c = fingerprint.candidate_pairs(norm, sw, tw)
    cands = c.groupBy("source_trade_id", "target_trade_id").agg(
        F.min(F.abs(F.col("t_price") - F.col("s_price")).cast("decimal(21,10)")).alias("price_diff")).collect()
    got = sorted(tuple(r) for r in fingerprint.fingerprint_assignment(norm, sw, tw).collect())
    assert got == python_greedy([r.asDict() for r in cands])
    assert len({s for s, _, _ in got}) == len(got) and len({t for _, t, _ in got}) == len(got)


def test_greedy_prefers_closest_price_on_a_made_up_chain(spark):
    # Made-up candidates: a chain where the greedy order matters.
    rows = [("S1", "T1", "0.0001"), ("S1", "T2", "0.0000"), ("S2", "T2", "0.00005"), ("S2", "T3", "0.0001"),
            ("S3", "T3", "0.00002"), ("S3", "T1", "0.0000")]
    df = spark.createDataFrame([(a, b, Decimal(c)) for a, b, c in rows],
                               "source_trade_id string, target_trade_id string, price_diff decimal(21,10)")
    got = sorted((r[0], r[1]) for r in fingerprint.greedy_assignment(df).collect())
    want = [(s, t) for s, t, _ in python_greedy(
        [{"source_trade_id": a, "target_trade_id": b, "price_diff": Decimal(c)} for a, b, c in rows])]
    assert got == sorted(want)


def _sequential(sources, targets):
    """Brute force over made-up ``(id, price)`` lists."""
    return python_greedy([dict(source_trade_id=s, target_trade_id=t, price_diff=abs(Decimal(p) - Decimal(q)))
                          for s, p in sources for t, q in targets if abs(Decimal(p) - Decimal(q)) <= Decimal("0.0001")])


def _assigned(spark, sources, targets):
    s = source_df(spark, [dict(source_trade_id=i, price=p) for i, p in sources])
    t = target_df(spark, [dict(target_trade_id=i, price=p) for i, p in targets])
    return sorted(tuple(r) for r in fingerprint.fingerprint_assignment(R.looked_up_sources(s, *maps(spark)), s, t).collect())


def test_equal_trades_at_close_prices_pair_by_rank_in_few_rounds(spark, monkeypatch):
    """1000 made-up trades at each of three close prices, unevenly dealt to the target side."""
    listed, rounds = [], []
    greedy, stars = fingerprint.greedy_assignment, fingerprint._next_stars
    monkeypatch.setattr(fingerprint, "greedy_assignment", lambda c: listed.append(c.count()) or greedy(c))
    monkeypatch.setattr(fingerprint, "_next_stars", lambda p: rounds.append(1) or stars(p))
    prices = ["50", "50.0001", "50.0002"]
    sources = [(f"S{i * 7919 % 3000:04}", prices[i % 3]) for i in range(3000)]
    targets = [(f"T{i * 6007 % 3000:04}", prices[0 if i < 700 else 1 if i < 2100 else 2]) for i in range(3000)]
    assert _assigned(spark, sources, targets) == _sequential(sources, targets)
    assert listed == [0] and len(rounds) <= 3


@pytest.mark.parametrize("seed, step, shared", [(5, "0.0001", []), (6, "0.00004", []), (7, "0.00003", [("S03", "50.0001")])])
def test_assignment_over_uneven_and_chained_prices(spark, seed, step, shared):
    """Made-up prices a few steps apart, among them chains of equal distances, and an id with two prices."""
    rng = random.Random(seed)
    price = lambda: str(50 + Decimal(step) * rng.randrange(7))
    sources = [(f"S{i:02}", price()) for i in range(40)] + shared
    targets = [(f"T{i:02}", price()) for i in range(35)]
    assert _assigned(spark, sources, targets) == _sequential(sources, targets)


def test_assignment_along_a_chain_of_equal_distances(spark):
    chain = [("S1", "50"), ("S2", "50"), ("S3", "50.0002")], [("T1", "50.0001"), ("T2", "50.0003"), ("T3", "50.0001")]
    assert _assigned(spark, *chain) == _sequential(*chain)


def test_groups_of_equal_trades_need_one_edge_a_trade(spark, monkeypatch):
    edges = []
    whole = fingerprint.connected_groups
    monkeypatch.setattr(fingerprint, "connected_groups", lambda n, e: edges.append(e.count()) or whole(n, e))
    s = source_df(spark, [dict(source_trade_id=f"S{i}", price="50") for i in range(300)]
                  + [dict(source_trade_id=f"X{i}", price="70") for i in range(2)])
    t = target_df(spark, [dict(target_trade_id=f"T{i}", price="50.0001") for i in range(200)])
    got = fingerprint.match_groups(R.looked_up_sources(s, *maps(spark)), s, t).collect()
    assert Counter((r.group_id, r.group_size) for r in got) == {("S:S0", 500): 500, ("S:X0", 1): 1, ("S:X1", 1): 1}
    assert edges == [501]


def test_groups_follow_only_links_that_can_join_groups(spark, monkeypatch):
    """Of made-up targets that carry a source's id, only the one found under two ids goes through the rounds."""
    edges = []
    whole = fingerprint.connected_groups
    monkeypatch.setattr(fingerprint, "connected_groups", lambda n, e: edges.append(e.count()) or whole(n, e))
    s = source_df(spark, [dict(source_trade_id=f"S{i}") for i in range(20)])
    t = target_df(spark, [dict(target_trade_id=f"T{i}", legacy_trade_id=f"S{i}") for i in range(20)]
                  + [dict(target_trade_id="T3", legacy_trade_id="S5"), dict(target_trade_id="U", legacy_trade_id="S5")])
    got = {r.node_id: (r.group_id, r.group_size) for r in fingerprint.match_groups(
        R.looked_up_sources(s, *maps(spark)), s, t).collect()}
    joined = {"S:S3", "S:S5", "T:T3", "T:T5", "T:U"}
    assert got == {f"{side}:{side}{i}": (f"S:S{i}", 2) for side in "ST" for i in range(20)} | dict.fromkeys(joined, ("S:S3", 5))
    assert edges == [2]


def union_find_groups(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for n in nodes:
        comp[find(n)].append(n)
    out = {}
    for members in comp.values():
        g = min(members)
        for n in members:
            out[n] = (g, len(members))
    return out


@pytest.mark.parametrize("scale", ["odd"])
def test_match_groups_equal_union_find(spark, scale):
    root = data_dir(scale)
    got = {r.node_id: (r.group_id, r.group_size) for r in jobs.match_groups(spark, root).collect()}
    norm, sw, tw = _inputs(spark, root)
    nodes = {"S:" + r[0] for r in sw.select("source_trade_id").collect()} | \
        {"T:" + r[0] for r in tw.select("target_trade_id").collect()}
    edges = [("S:" + r[0], "T:" + r[1]) for r in jobs.match_by_key(spark, root).collect()]
    edges += [("S:" + r[0], "T:" + r[1]) for r in jobs.fingerprint_match(spark, root).collect()]
    assert got == union_find_groups(nodes, edges)
