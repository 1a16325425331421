"""Budgets of a source tree against a plain computation, and whole prefixes of documents."""

from __future__ import annotations

from collections import defaultdict

from panelcast.llm.mixing import mix_sources, plan_shares

LEVELS = ["domain", "source"]


def plain_split(budget, nodes):
    """nodes: name -> (weight, capacity). Fill by weight; what a full node leaves is split again."""
    share, left = dict.fromkeys(nodes, 0.0), budget
    while left > 1e-9 and (open_nodes := [n for n in nodes if share[n] < nodes[n][1] - 1e-9 and nodes[n][0] > 0]):
        total = sum(nodes[n][0] for n in open_nodes)
        given = {n: min(left * nodes[n][0] / total, nodes[n][1] - share[n]) for n in open_nodes}
        for n, more in given.items():
            share[n] += more
        left -= sum(given.values())
    return share


def test_shortage_goes_to_siblings_first(spark):
    leaves = [("a", "x", 10), ("a", "y", 500), ("a", "z", 500), ("b", "x", 30), ("b", "y", 20), ("c", "x", 900), ("d", "x", 900)]
    weights = {("a",): 0.3, ("b",): 0.5, ("c",): 0.2, ("d",): 0.0, ("a", "x"): 2.0}
    table = spark.createDataFrame(leaves, "one string, two string, capacity long")
    got = {(r.one, r.two): r.share for r in plan_shares(table, ["one", "two"], weights, 400.0).collect()}
    capacity = defaultdict(int)
    for one, _, size in leaves:
        capacity[one] += size
    top = plain_split(400.0, {one: (weights[(one,)], size) for one, size in capacity.items()})
    assert ("d", "x") not in got
    for domain in "abc":
        below = plain_split(top[domain], {two: (weights.get((one, two), 1.0), size) for one, two, size in leaves if one == domain})
        for source, share in below.items():
            assert abs(got[(domain, source)] - share) < 1e-6


def rows_for_mix():
    rows = [(i, " ".join(["w"] * (i % 7 + 1)), "a" if i % 3 else "b", f"s{i % 2}", 0) for i in range(600)]
    return rows + [(900, None, None, "s0", 0), (901, "", "b", None, 0), (902, "one two", None, None, 0)]


def test_epochs_are_whole_prefixes(spark):
    rows = rows_for_mix()
    frame = spark.createDataFrame(rows, "doc_id long, text string, domain string, source string, epoch int")
    mixed = mix_sources(frame, LEVELS, {("a",): 0.2, ("b",): 0.8}, 0.9, epochs=3)
    assert mixed.columns == ["doc_id", "text", "domain", "source", "epoch"]
    words = {r[0]: len((r[1] or "").split()) for r in rows}
    chosen = mixed.collect()
    total = sum(words.values())
    taken, by_leaf = 0, defaultdict(lambda: defaultdict(set))
    for r in chosen:
        taken += words[r.doc_id]
        assert r.doc_id not in by_leaf[r.domain, r.source][r.epoch]
        by_leaf[r.domain, r.source][r.epoch].add(r.doc_id)
    assert 0.9 * total - 7 * len(by_leaf) <= taken <= 0.9 * total + 1e-6
    for (domain, source), epochs in by_leaf.items():
        everything = {r[0] for r in rows if (r[2], r[3]) == (domain, source)}
        assert all(epochs[e] == everything for e in range(1, max(epochs)))
    again = mix_sources(frame, LEVELS, {("a",): 0.2, ("b",): 0.8}, 0.9, epochs=3).collect()
    assert sorted((r.doc_id, r.epoch) for r in again) == sorted((r.doc_id, r.epoch) for r in chosen)
    assert mix_sources(frame.limit(0), LEVELS, {}).count() == 0


def test_shut_leaf_leaves_no_budget_behind(spark):
    table = spark.createDataFrame([("a", "shut", 100), ("a", "open", 10), ("b", "x", 100)], "one string, two string, capacity long")
    got = {(r.one, r.two): r.share for r in plan_shares(table, ["one", "two"], {("a", "shut"): 0.0}, 110.0).collect()}
    assert got == {("a", "open"): 10.0, ("b", "x"): 100.0}
