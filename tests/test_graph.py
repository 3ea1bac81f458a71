"""Tests for graph operators on small graphs with difficult topologies."""

import random

from tests.frames import make_df, rows, make_scored_df
from tests.samples import scored_row
from txrisk.operators import components, graph
from txrisk.operators.components import connected_components


def test_connected_components_of_chain_ring_and_star(
    spark, configured, as_if_large, monkeypatch
):
    nodes = [f"n{i:03d}" for i in random.Random(1).sample(range(130), 130)]
    chain = nodes[:70]
    ring = nodes[70:90]
    star = nodes[90:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *((leaf, max(star)) for leaf in star),
        (None, chain[0]),
        (ring[0], None),
    ]
    expected = [
        (node, min(component))
        for component in (chain, ring, star)
        for node in component
        if node != min(component)
    ]
    # Tiny batches limit the map-side combine, so the joins have to merge the components.
    monkeypatch.setattr(components, "_LINKS_PER_BLOCK", 2)
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        assert rows(
            connected_components(make_df(spark, "a string, b string", *edges))
        ) == sorted(expected)


def test_exposure_hops_traverse_entire_chain(spark):
    chain = [
        scored_row("t", None, f"w{i:02d}", f"w{i + 1:02d}", None) for i in range(18)
    ]
    ledger_df = make_scored_df(
        spark, *chain, scored_row("free", 0, "w00", "w09", None, eth=0.0)
    )
    exposure_df = graph.compute_exposure_hops(
        ledger_df, make_df(spark, "wallet_hash string", ("w00",))
    )
    assert rows(exposure_df) == [(f"w{i:02d}", i, "w00") for i in range(19)]


def test_shortest_path_can_differ_from_earliest_arrival_path(spark):
    scored_df = make_scored_df(
        spark,
        scored_row("direct but late", 50, "listed", "b", 99.0),
        scored_row("first leg", 1, "listed", "a", 99.0),
        scored_row("second leg", 2, "a", "b", None),
        scored_row("only after the detour", 3, "b", "c", None),
        scored_row("same instant", 3, "c", "d", None),
    )
    traced_rows = rows(
        graph.trace_funds_forward(
            scored_df, make_df(spark, "wallet_hash string", ("listed",))
        )
    )
    arrivals = [
        (wallet, arrival_time.second, hops)
        for wallet, arrival_time, hops in traced_rows
    ]
    assert arrivals == [("a", 1, 1), ("b", 2, 1), ("c", 3, 3)]
