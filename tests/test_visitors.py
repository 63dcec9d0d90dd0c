"""Visitor identities against union-find, chains of links, and estimated visitor counts against exact ones."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from sessionlens.jobs import visitors as jobs
from sessionlens.jobs.hits import load_hits
from sessionlens.operators import visitors


def components(groups):
    """Smallest member reachable from each member of ``groups``."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for first, *rest in groups:
        find(first)
        for other in rest:
            a, b = sorted((find(first), find(other)))
            root[b] = a
    return {x: find(x) for x in root}


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_people_behind_fingerprints(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    by_ip, by_agent, ids = defaultdict(dict), defaultdict(dict), set()
    for id_, ip, agent in load_hits(spark, data_dir).select("id", "ip", "user_agent").collect():
        by_ip[ip][agent] = by_agent[agent][ip] = id_
        ids.add(id_)
    groups = [set(g.values()) for g in by_ip.values() if len(g) <= 10] + [set(g.values()) for g in by_agent.values() if len(g) <= 3]
    rows = jobs.visitor_identities(spark, data_dir).collect()
    assert len(rows) == len(ids)
    assert {tuple(r) for r in rows} == set(components([*groups, *([i] for i in ids)]).items())


def test_components_of_a_chain_a_hub_and_a_node_alone(spark):
    # Numbers in an order that makes the smallest node of the chain far from most others.
    chain = [(i * 37 % 101 + 1000, (i + 1) * 37 % 101 + 1000) for i in range(100)]
    links = chain + [(500, i) for i in range(1, 60)] + [(7, 7), (2000, 2000)]
    found = visitors.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(tuple(r) for r in found.collect()) == sorted(components(links).items())
    assert visitors.connected_components(found.limit(0).toDF("a", "b")).count() == 0


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_visitors_of_spans_are_close_to_exact(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    seen = defaultdict(set)
    for id_, second in load_hits(spark, data_dir).where("request_timestamp IS NOT NULL").select("id", "epoch_s").collect():
        seen[second // 3600].add(id_)
    rows = jobs.visitors_in_any_range(spark, data_dir).collect()
    assert len(rows) == len(seen) * len(jobs.SPAN_HOURS)
    for hour, span, estimate in rows:
        end = int(hour.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600
        exact = len(set().union(*(seen.get(h, ()) for h in range(end - span + 1, end + 1))))
        assert abs(estimate - exact) <= 0.05 * exact


def test_a_repeated_hour_replaces_only_its_own_summary(spark, tmp_path):
    # Made-up hits: two hours, the second of which is run again with fewer visitors.
    def hits(*rows):
        return spark.createDataFrame([(v, dt.datetime(2026, 5, 4, hour)) for v, hour in rows], "id string, request_timestamp timestamp")

    path = str(tmp_path / "hours")
    visitors.store_hourly_visitors(hits(("a", 1), ("b", 1), ("b", 2), ("c", 2), ("d", 2)), path)
    visitors.store_hourly_visitors(hits(("c", 2)), path)
    found = {(r.hour.hour, r.span_hours): round(r.visitors) for r in visitors.visitors_in_spans(spark, path, (1, 2)).collect()}
    assert found == {(1, 1): 2, (1, 2): 2, (2, 1): 1, (2, 2): 3}
