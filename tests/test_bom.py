"""Tests for BOM jobs: edge-case graphs checked against brute force, and in-place corrections."""

import random

import pytest

from supplyloom.plans.bom import jobs
from supplyloom.sources.bronze import Bronze
from supplyloom.sources.output import Output
from supplyloom.statements import load_statement
from tests.comparing import assert_matches_sql
from tests.sample_rows import bom_row, collect_sorted, purchase

GRAPH_SHAPES = {
    "self loop": "aa ba bc",
    "path between two loops": "ab ba bc cd de ed ef",
    "lowest id outside the loops": "ad de ef fd fb bc cb",
    "ring": "ca ae eb bd dc",
    "shortcut and repeat": "ab ab bc cd ad",
}


def make_edge_case_bom_rows():
    rng = random.Random(6)
    graphs = {site: edges.split() for site, edges in GRAPH_SHAPES.items()}
    for i in range(40):
        edges = [rng.sample("abcdefg", 2) for _ in range(rng.randint(3, 10))]
        graphs[f"random {i}"] = edges if i % 2 else list(map(sorted, edges))
    return [
        bom_row(f"{site} {index}", *edge, rng.choice(["0.5", 2, 0, -1]), site)
        | dict(supplier_id=rng.choice(["X", "Y", None]))
        | dict(is_critical=rng.choice(["yes", "no"]))
        for site, edges in graphs.items()
        for index, edge in enumerate(edges)
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.multi_level_bom,
        jobs.bom_levels_and_loops,
        jobs.bom_cost_rollup,
        jobs.critical_supplier_exposure,
    ],
)
def test_graph_jobs_match_brute_force_path_enumeration(spark, given, job):
    prices = [
        purchase(item, material_id=item, quantity=2, unit_price_ex_tax=7)
        for item in "dfg"
    ]
    folder = given(bom_master=make_edge_case_bom_rows(), po_item=prices)
    assert_matches_sql(job(spark, folder), load_statement(job.__name__), folder)


def test_counts_paths_without_enumerating_them(spark, given, output):
    levels = [
        ["car"],
        *([f"{depth}{suffix}" for suffix in "abcdef"] for depth in range(11)),
        ["bolt"],
    ]
    edges = [
        (a, b)
        for parents, children in zip(levels, levels[1:])
        for a in parents
        for b in children
    ]
    edges += [("van", "knot"), ("knot", "knot")]
    folder = given(bom_master=[bom_row(i, *edge) for i, edge in enumerate(edges)])
    flattened_df = jobs.multi_level_bom(spark, folder, output.folder)
    assert collect_sorted(flattened_df) == [
        ("S000000", "car", "bolt", 6**11, 6**11, 12)
    ]
    assert collect_sorted(output.read("bom_roots_with_loops")) == [("S000000", "van")]


def test_detects_cycles_in_long_chain_of_self_loops(spark, given):
    chain = [f"{i:02d}" for i in (*range(0, 14, 2), *range(13, 0, -2))]
    cyclic_items = [item for item in chain if item != "06"]
    edges = [*zip(chain, chain[1:]), *zip(cyclic_items, cyclic_items)]
    folder = given(bom_master=[bom_row(i, *edge) for i, edge in enumerate(edges)])
    items = collect_sorted(
        jobs.bom_levels_and_loops(spark, folder), "item_id", "on_loop"
    )
    assert items == [(item, item in cyclic_items) for item in sorted(chain)]


def test_in_place_corrections_are_cumulative(spark, given):
    name = "Alvo (+) 組立工程 - seat"
    folder = given(
        bom_master=[
            bom_row("BOM-ALV-B1-S1-999", "ALV-B1", "seat", 1, "S1", bom_name=name)
        ],
        item_master=[
            dict(product_id="ALV-B1", product_name="Alvo (+)", item_group="suv")
        ],
    )
    components = {"suv": [("seat", 5), ("winch", 1)]}
    jobs.fix_bom_names(spark, folder, folder)
    results = [
        jobs.extend_bom(spark, folder, folder, components=components) for _ in range(2)
    ]
    assert [df.filter("added").count() for df in results] == [1, 0]
    jobs.fix_bom_names(spark, folder, folder)
    jobs.fix_bom_ids(spark, folder, folder)
    assert collect_sorted(Bronze(spark, folder).bom_master, "bom_id", "bom_name") == [
        ("BOM-ALV-B1-1000", "ALV - winch"),
        ("BOM-ALV-B1-999", "ALV - seat"),
    ]
    jobs.bom_profile(spark, folder, folder)
    assert collect_sorted(Output(spark, folder).read("bom_totals")) == [(2, 1, 2)]
