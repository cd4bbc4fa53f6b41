"""Fallback matching by economic fingerprint, one-to-one assignment and
connected reconciliation groups.

Candidates agree on trade date, side, quantity and the mapped account and
security, with prices within the price tolerance.  The tolerance becomes an
equi-join: each price falls in a bucket of width ``price_tol`` and a target is
offered to its own and both neighbouring buckets, so the join only meets
prices that can be within tolerance and the exact test runs on those.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.config import ReconConfig, STANDARD
from tieout.functions.text import is_blank_id
from tieout.operators.components import connected_components
from tieout.operators.numbering import ranked

FP_KEYS = ["trade_date", "side", "quantity", "account_id", "security_id"]


def price_bucket(price, tol: Decimal):
    """Any width from the tolerance up finds all pairs, so a tolerance of 0 takes a small one."""
    return F.floor(price / F.lit(tol or STANDARD.price_tol)).cast("long")


def _content_key(cols):
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def unmatched_sources(norm: DataFrame, tw: DataFrame) -> DataFrame:
    keys = tw.where(~is_blank_id(F.col("legacy_trade_id"))).select(F.col("legacy_trade_id").alias("_l")).distinct()
    mapped = norm.where(F.col("exp_account_id").isNotNull() & F.col("exp_security_id").isNotNull())
    return mapped.join(keys, mapped["source_trade_id"] == keys["_l"], "left_anti")


def unmatched_targets(sw: DataFrame, tw: DataFrame) -> DataFrame:
    ids = sw.select(F.col("source_trade_id").alias("_s")).distinct()
    return tw.join(ids, tw["legacy_trade_id"] == ids["_s"], "left_anti")


def candidate_pairs(norm: DataFrame, sw: DataFrame, tw: DataFrame, cfg: ReconConfig = STANDARD) -> DataFrame:
    """Distinct candidate pairs of row contents with their multiplicities.

    Columns: ``sk``/``tk`` (row-content keys), ``ms``/``mt`` (how often that
    row is repeated), ids, prices.  Identical repeated rows are joined once and
    counted, so a replayed trade does not multiply the join.
    """
    s = unmatched_sources(norm, tw).where(F.col("price").isNotNull())
    s_cols = [F.col(c) for c in s.columns]
    s = s.groupBy(*s.columns).agg(F.count(F.lit(1)).alias("ms")).withColumn("sk", _content_key(s_cols))
    s = s.select(
        "sk", "ms", "source_trade_id", F.col("price").alias("s_price"),
        *[F.col(c).alias("fp_" + c) for c in ("trade_date", "side", "quantity")],
        F.col("exp_account_id").alias("fp_account_id"), F.col("exp_security_id").alias("fp_security_id"),
        price_bucket(F.col("price"), cfg.price_tol).alias("fp_bucket"),
    )
    t = unmatched_targets(sw, tw).where(F.col("price").isNotNull())
    t_cols = [F.col(c) for c in t.columns]
    t = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("mt")).withColumn("tk", _content_key(t_cols))
    b = price_bucket(F.col("price"), cfg.price_tol)
    t = t.select(
        "tk", "mt", "target_trade_id", F.col("price").alias("t_price"),
        *[F.col(c).alias("fp_" + c) for c in FP_KEYS],
        F.explode(F.array(b - 1, b, b + 1)).alias("fp_bucket"),
    )
    keys = ["fp_" + c for c in FP_KEYS] + ["fp_bucket"]
    j = s.join(t, keys)
    return j.where(F.abs(F.col("t_price") - F.col("s_price")) <= F.lit(cfg.price_tol)).select(
        "sk", "ms", "source_trade_id", "s_price", "tk", "mt", "target_trade_id", "t_price"
    )


def fingerprint_match(norm: DataFrame, sw: DataFrame, tw: DataFrame, cfg: ReconConfig = STANDARD) -> DataFrame:
    """One row per candidate pair of rows; MATCHED when both rows have one candidate."""
    c = candidate_pairs(norm, sw, tw, cfg)
    # Candidate counts per row are grouped sums joined back rather than
    # windows, so a row with very many candidates is summed map-side and its
    # join can be split by adaptive skew handling instead of filling one task.
    per_s = c.groupBy("sk").agg(F.sum("mt").alias("_ns"))
    per_t = c.groupBy("tk").agg(F.sum("ms").alias("_nt"))
    c = c.join(per_s, "sk").join(per_t, "tk")
    status = F.when((F.col("_ns") == 1) & (F.col("_nt") == 1), "MATCHED").otherwise("AMBIGUOUS")
    return c.select(
        "source_trade_id", "target_trade_id", status.alias("match_status"),
        F.explode(F.array_repeat(F.lit(1), (F.col("ms") * F.col("mt")).cast("int"))).alias("_r"),
    ).drop("_r")


def _cut(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    return df.checkpoint(eager=True)


def greedy_assignment(cands: DataFrame) -> DataFrame:
    """One-to-one matches taken greedily by (price_diff, source id, target id).

    Runs in rounds: a candidate that is the smallest remaining edge at both its
    source and its target is exactly one greedy would accept, so all of those
    are accepted at once and every edge touching them is dropped.  Each round
    is two grouped minima and two anti-joins; lineage is cut every round.
    """
    order = F.struct("price_diff", "source_trade_id", "target_trade_id")
    edges = _cut(cands.select("source_trade_id", "target_trade_id", "price_diff"))
    accepted = []
    while not edges.isEmpty():
        bs = edges.groupBy("source_trade_id").agg(F.min(order).alias("e")).select("e")
        bt = edges.groupBy("target_trade_id").agg(F.min(order).alias("e")).select("e")
        dom = _cut(bs.join(bt, "e").select("e.source_trade_id", "e.target_trade_id", "e.price_diff"))
        accepted.append(dom)
        edges = _cut(
            edges.join(dom.select("source_trade_id"), "source_trade_id", "left_anti")
            .join(dom.select("target_trade_id"), "target_trade_id", "left_anti")
        )
    if not accepted:
        return cands.select("source_trade_id", "target_trade_id", "price_diff").limit(0)
    out = accepted[0]
    for a in accepted[1:]:
        out = out.unionByName(a)
    return out


def _priced(rows: DataFrame, trade_id: str, price: str, account: str, security: str) -> DataFrame:
    """Distinct ``(trade_id, fingerprint, price)`` of the rows that have all of them."""
    return _cut(rows.select(
        trade_id, "trade_date", "side", "quantity", F.col(account).alias("account_id"),
        F.col(security).alias("security_id"), F.col("price").alias(price)).dropna().distinct())


def _price_pairs(s: DataFrame, t: DataFrame, tol: Decimal) -> DataFrame:
    """``(fingerprint, s_price, t_price)`` within tolerance, once however many trades share them."""
    b = price_bucket(F.col("t_price"), tol)
    left = s.select(*FP_KEYS, "s_price").distinct().withColumn("_b", price_bucket(F.col("s_price"), tol))
    right = t.select(*FP_KEYS, "t_price").distinct().withColumn("_b", F.explode(F.array(b - 1, b, b + 1)))
    return left.join(right, [*FP_KEYS, "_b"]).drop("_b").where(F.abs(F.col("t_price") - F.col("s_price")) <= F.lit(tol))


def _without_shared(pairs: DataFrame, s: DataFrame, t: DataFrame) -> DataFrame:
    """Price pairs of fingerprints in which every trade id stands under one fingerprint and price only."""
    for rows, trade_id in ((s, "source_trade_id"), (t, "target_trade_id")):
        repeated = rows.groupBy(trade_id).count().where("count > 1").select(trade_id)
        shared = rows.join(repeated, trade_id, "left_semi").select(*FP_KEYS).distinct()
        pairs = pairs.join(shared, FP_KEYS, "left_anti")
    return pairs


def _next_stars(pairs: DataFrame) -> DataFrame:
    """Price pairs that come before every other pair of their prices, with the price ``hub`` they share.

    A price's nearest pairs are those with its smallest difference.  Where one
    price is nearest to one or two others, and these have no pair as near
    elsewhere, its trades and theirs can be matched whatever happens around them.
    Windows run over the prices within tolerance of one price, never over trades.
    """
    by_s, by_t = (Window.partitionBy(*FP_KEYS, price) for price in ("s_price", "t_price"))
    near_s, near_t = F.col("diff") == F.col("min_s"), F.col("diff") == F.col("min_t")
    at = pairs.withColumn("min_s", F.min("diff").over(by_s)).withColumn("min_t", F.min("diff").over(by_t))
    at = at.withColumn("clear_s", F.every(~near_s | near_t).over(by_s)).withColumn(
        "clear_t", F.every(~near_t | near_s).over(by_t))
    at = at.withColumn("single_s", F.col("clear_s") & (F.count_if(near_s).over(by_s) == 1)).withColumn(
        "single_t", F.col("clear_t") & (F.count_if(near_t).over(by_t) == 1))
    at = at.withColumn("s_hub", F.col("clear_s") & F.every(~near_s | F.col("single_t")).over(by_s)).withColumn(
        "t_hub", F.col("clear_t") & F.every(~near_t | F.col("single_s")).over(by_t))
    return at.where(near_s & near_t & (F.col("s_hub") | F.col("t_hub"))).select(
        *FP_KEYS, "s_price", "t_price",
        F.when(F.col("s_hub"), F.struct(F.lit("S").alias("side"), F.col("s_price").alias("price")))
        .otherwise(F.struct(F.lit("T").alias("side"), F.col("t_price").alias("price"))).alias("hub"))


def fingerprint_assignment(norm: DataFrame, sw: DataFrame, tw: DataFrame, cfg: ReconConfig = STANDARD) -> DataFrame:
    """One-to-one matches of unmatched trades, closest price first, then smaller ids.

    Trades that agree in fingerprint and price are interchangeable but for their
    ids.  So each round finds the price pairs that are next in order and pairs
    their trades by rank, without a list of trade pairs.  A round uses up all
    trades of at least one price in every pair it takes, so there are never more
    rounds than prices within reach of each other, however many trades share them.

    Two cases go through ``greedy_assignment``, which lists pairs of trades:
    fingerprints with a trade id that stands under several of them or several
    prices, and chains of four or more prices the same distance apart.
    """
    s = _priced(unmatched_sources(norm, tw), "source_trade_id", "s_price", "exp_account_id", "exp_security_id")
    t = _priced(unmatched_targets(sw, tw), "target_trade_id", "t_price", "account_id", "security_id")
    diff = F.abs(F.col("t_price") - F.col("s_price")).cast("decimal(21,10)")
    pairs = _cut(_price_pairs(s, t, cfg.price_tol).withColumn("diff", diff))
    left = _cut(_without_shared(pairs, s, t))
    shared = pairs.join(left.select(*FP_KEYS).distinct(), FP_KEYS, "left_anti")
    s_key, t_key = [*FP_KEYS, "s_price"], [*FP_KEYS, "t_price"]
    hub = [*FP_KEYS, "hub"]
    matched = []
    while not left.isEmpty():
        stars = _cut(_next_stars(left))
        if stars.isEmpty():
            break
        s_rank = ranked(s.join(stars.select(*s_key, "hub").distinct(), s_key), hub, "source_trade_id", "_rank")
        t_rank = ranked(t.join(stars.select(*t_key, "hub").distinct(), t_key), hub, "target_trade_id", "_rank")
        found = _cut(s_rank.join(t_rank, [*hub, "_rank"]).select(
            "source_trade_id", "target_trade_id", diff.alias("price_diff")))
        matched.append(found)
        s = _cut(s.join(found, "source_trade_id", "left_anti"))
        t = _cut(t.join(found, "target_trade_id", "left_anti"))
        left = _cut(left.join(s.select(*s_key).distinct(), s_key, "left_semi")
                    .join(t.select(*t_key).distinct(), t_key, "left_semi"))
    others = shared.unionByName(left).join(s, s_key).join(t, t_key)
    out = greedy_assignment(others.groupBy("source_trade_id", "target_trade_id").agg(F.min("diff").alias("price_diff")))
    for found in matched:
        out = out.unionByName(found)
    return out


def connected_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node_id, group_id, group_size)``: connected components, named by their smallest node.

    ``nodes`` has each ``node_id`` once with the node it is ``at``: itself, or a
    smaller one whose group it belongs to.  Only nodes of ``edges`` take part in the rounds.
    """
    linked = connected_components(nodes.sparkSession, edges)
    named = nodes.join(linked, F.col("at") == F.col("node"), "left").select(
        "node_id", F.coalesce("component", "at").alias("group_id"))
    sizes = named.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return named.join(sizes, "group_id").select("node_id", "group_id", "group_size")


def _price_links(s: DataFrame, t: DataFrame, tol: Decimal) -> DataFrame:
    """Edges ``(a, b)`` that connect all trades with a price pair through one node for each side's price.

    Equal trades so cost one edge each instead of one for each pair.  The names of
    price nodes start with '~' and sort behind all trades.
    """
    pairs = _cut(_price_pairs(s, t, tol))

    def node(side: str):
        return F.concat(F.lit(f"~{side}:"), _content_key([*FP_KEYS, f"{side}_price"]))

    edges = pairs.select(node("s").alias("a"), node("t").alias("b"))
    for rows, side, trade_id in ((s, "s", "source_trade_id"), (t, "t", "target_trade_id")):
        key = [*FP_KEYS, f"{side}_price"]
        linked = rows.join(pairs.select(*key).distinct(), key, "left_semi")
        edges = edges.unionByName(linked.select(
            F.concat(F.lit(f"{side.upper()}:"), trade_id).alias("a"), node(side).alias("b")))
    return edges


def match_groups(norm: DataFrame, sw: DataFrame, tw: DataFrame, cfg: ReconConfig = STANDARD) -> DataFrame:
    """Trades linked by legacy id or fingerprint, as connected groups; unlinked trades are groups of one.

    A target that carries one source's id and has no other link belongs to that
    source's group and cannot join two of them, nor name one, as 'S:' sorts before
    'T:'.  So only the links of all other trades go through connected components.
    """
    s_node, t_node = F.concat(F.lit("S:"), "source_trade_id"), F.concat(F.lit("T:"), "target_trade_id")
    keyed = tw.where(~is_blank_id(F.col("legacy_trade_id"))).select("target_trade_id", "legacy_trade_id")
    by_key = _cut(sw.select("source_trade_id").distinct().join(
        keyed, F.col("source_trade_id") == F.col("legacy_trade_id")).select(s_node.alias("a"), t_node.alias("b")))
    s = _priced(unmatched_sources(norm, tw), "source_trade_id", "s_price", "exp_account_id", "exp_security_id")
    t = _priced(unmatched_targets(sw, tw), "target_trade_id", "t_price", "account_id", "security_id")
    links = _cut(_price_links(s, t, cfg.price_tol))

    alone = F.lit(None).cast("string").alias("source")
    nodes = _cut(sw.select(s_node.alias("node_id"), alone).unionByName(tw.select(t_node.alias("node_id"), alone)).unionByName(
        by_key.select(F.col("b").alias("node_id"), F.col("a").alias("source"))).groupBy("node_id").agg(
            F.min("source").alias("source"), F.max("source").alias("last")))
    tangled = nodes.where("source <> last").select("node_id").unionByName(links.select(F.col("a").alias("node_id"))).distinct()
    edges = by_key.join(tangled, F.col("b") == F.col("node_id"), "left_semi").unionByName(links)
    return connected_groups(nodes.select("node_id", F.coalesce("source", "node_id").alias("at")), edges)
