"""Chains of pages and price estimates, on rows made up for the tests."""

import math
import random

import pytest

from sabana.plans import listings as L
from sabana.plans.page_chain import page_chain


def walk(links):
    """The chain page by page."""
    nodes = links | {t: None for t in links.values() if t is not None and t not in links}
    out = {}
    for url in nodes:
        seen, at = [url], url
        while nodes[at] is not None and nodes[at] not in seen:
            at = nodes[at]
            seen.append(at)
        endless = nodes[at] is not None
        in_loop = endless and nodes[at] == url
        out[url] = ["loop" if in_loop else "cached" if url in links else "missing", nodes[url], None, None if endless else at, None if endless else len(seen) - 1]
    on_loop = {u for u, row in out.items() if row[0] == "loop"}
    for url in nodes:
        at, steps = url, 0
        while at is not None and steps <= len(nodes):
            if at not in on_loop:
                out[at][2] = max(out[at][2] or 1, steps + 1)
            at, steps = nodes[at], steps + 1
    return {u: tuple(row) for u, row in out.items()}


@pytest.mark.parametrize(
    "links",
    [
        {f"p{i}": f"p{i + 1}" for i in range(21)} | {"q1": "p5", "q0": "q1", "alone": None},
        {"a": "b", "b": "c", "c": "a", "in": "b", "far": "in", "self": "self", "to self": "self", "x": "gone", "y": "gone"},
        {"only": None},
    ],
)
def test_chain_equals_a_walk(spark, links):
    rows = list(links.items())
    random.Random(1).shuffle(rows)
    got = {r.page_url: tuple(r)[1:] for r in page_chain(spark.createDataFrame(rows, "page_url string, next_url string")).collect()}
    assert got == walk(links)


def test_price_estimate_leaves_out_the_own_price(spark):
    schema = "listing_id long, price_usd double, brand string, model string, year int"
    rows = [(1, 100.0, "a", "x", 2010), (2, 120.0, "a", "x", 2010), (3, None, "a", None, None), (4, 9000.0, "b", "y", 2020), (5, 0.0, "b", "y", 2020)]
    got = {r.listing_id: r for r in L.used_price_estimate(spark.createDataFrame(rows, schema)).collect()}
    assert got[3].price_ratio is None and got[3].estimated_usd > 0 and got[5].price_ratio == 0
    changed = {r.listing_id: r for r in L.used_price_estimate(spark.createDataFrame([(1, 7.0, *rows[0][2:]), *rows[1:]], schema)).collect()}
    assert math.isclose(changed[1].estimated_usd, got[1].estimated_usd) and changed[2].estimated_usd < got[2].estimated_usd
    alone = L.used_price_estimate(spark.createDataFrame(rows[:1] + [(9, None, "c", "z", 2000)], schema)).orderBy("listing_id").collect()
    assert alone[0].estimated_usd is None and math.isclose(alone[1].estimated_usd, 100.0)
