"""Tests for order-driven purchasing, forecast-based plans and stock policies (vs. brute force)."""

import math
import random
import re
from collections import defaultdict
from datetime import date
from itertools import product
from pathlib import Path
from statistics import NormalDist

import pytest

from supplyloom.operators import ordering, stock_policy
from supplyloom.operators.materials import PurchaseTerms
from supplyloom.plans.planning import jobs
from supplyloom.plans.procurement import jobs as procurement
from supplyloom.sources.bronze import Bronze
from supplyloom.statements import load_statement
from tests.comparing import assert_matches_sql
from tests.executed_plans import recorded_plans
from tests.rough_tables import generate_dirty_rows, write_table
from tests.sample_rows import bom_row, header, line, collect_sorted, purchase, update
from tests.stopping import stopped_at


def forecast(p10, p50, p90, product_id="P", site_id="L"):
    dates = dict(forecast_week="2025-06-01", snapshot_date="2025-05-03")
    return dict(
        dates, product_id=product_id, site_id=site_id, p10=p10, p50=p50, p90=p90
    )


@pytest.fixture
def small_plant(given):
    return given(
        order_header=[header("1"), header("undated", None)],
        order_item=[
            line("1", 3),
            line("1", product_id="Q"),
            line("undated"),
            line("lost"),
        ],
        bom_master=[
            bom_row("1", "P", "steel", "1.5", supplier_id="S"),
            bom_row("2", "P", "paint", "0.25", supplier_id="S"),
            bom_row("3", "P", "never bought", supplier_id="S"),
            bom_row("4", "P", "steel"),
        ],
        po_item=[
            purchase(m, material_id=m, unit_price_ex_tax="104.5")
            for m in ("steel", "paint")
        ],
    )


def test_requirements_are_numbered_and_skipped_lines_counted(
    spark, small_plant, output
):
    terms = PurchaseTerms(lead_days=14)
    requirements = jobs.material_requirements(
        spark, small_plant, output.folder, terms=terms
    )
    assert collect_sorted(requirements, "purchase_order_id", "quantity", "ship_date")[
        :2
    ] == [
        ("PO-2025-000001", 4, date(2025, 1, 27)),
        ("PO-2025-000002", 0, date(2025, 1, 27)),
    ]
    counts = collect_sorted(
        output.read("material_requirement_counts"), "outcome", "count"
    )
    assert counts == [
        ("no_bill", 1),
        ("no_date", 1),
        ("no_header", 1),
        ("processed", 1),
    ]


def test_draft_header_totals_match_lines(spark, small_plant, output):
    drafts = jobs.draft_purchase_orders(spark, small_plant, output.folder)
    assert collect_sorted(drafts, "line_count", "tax_amount", "total_incl_tax") == [
        (1, 41, 459)
    ]
    assert collect_sorted(
        output.read("draft_purchase_line"), "line_total_incl_tax"
    ) == [(459,)]
    counts = output.read("draft_purchase_counts").filter(
        "unit = 'component_need' AND count = 1"
    )
    outcomes = {row.outcome for row in counts.collect()}
    assert outcomes == {"drafted", "no_price", "no_quantity", "no_supplier"}


def test_duplicate_line_keys_are_numbered_by_bom_id_and_quantity(spark, given):
    folder = given(
        order_header=[header("1")],
        order_item=[
            line("1", 3),
            line("1", 2),
            line("1", 7, product_id="Q"),
            line("1", line_number="2"),
        ],
        bom_master=[
            bom_row("a", "P", "x"),
            bom_row("b", "Q", "y"),
            bom_row("c", "P", "z", -1),
        ],
    )
    requirements = collect_sorted(
        jobs.material_requirements(spark, folder),
        "purchase_order_id",
        "bom_id",
        "quantity",
    )
    expected = [("a", 2), ("a", 3), ("b", 7), ("c", -3), ("c", -2), ("a", 1), ("c", -1)]
    assert requirements == [
        (f"PO-2025-00000{n}", *row) for n, row in enumerate(expected, 1)
    ]


def test_booked_purchases_are_compatible_with_purchase_tables(
    spark, small_plant, output
):
    write_table(
        Path(small_plant), "po_header", [dict(purchase_order_id="PO-2019-0999999")]
    )
    booked = jobs.book_purchase_orders(spark, small_plant, output.folder)
    order = ("PO-2025-1000000", 1, date(2025, 1, 15), "S000000", "S")
    assert collect_sorted(booked) == [(*order, "P", "steel", 4, 104.5, 41, 459, 459)]
    new_lines = output.read("po_item").filter("supplier_id = 'S'")
    terms = collect_sorted(
        new_lines, "material_type", "currency", "expected_delivery_date"
    )
    assert terms == [("direct", "JPY", date(2025, 1, 22))]
    findings = procurement.purchase_amount_audit(spark, output.folder)
    assert findings.join(booked, "purchase_order_id").isEmpty()
    assert collect_sorted(output.read("booking_summary")) == [
        (1, 1, 459, 1, 1, order[2], order[2])
    ]
    append_summary = procurement.append_new_purchase_lines(
        spark, small_plant, batch=new_lines
    )
    assert collect_sorted(append_summary, "rows_added") == [(1,)]


@pytest.mark.usefixtures("many_partitions")
def test_booked_lines_are_shuffled_once_without_amount_columns(
    spark, small_plant, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    with recorded_plans(spark) as plans:
        jobs.book_purchase_orders(spark, small_plant)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", "".join(plans))
    [columns] = [
        cols
        for cols in shuffle_inputs
        if "bom_id" in cols and "unit_price_ex_tax" in cols
    ]
    assert "line_total_incl_tax" not in columns and "material_category" not in columns


@pytest.mark.usefixtures("many_partitions")
def test_booking_matches_sql_for_orders_above_window_size_threshold(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(ordering, "MOST_ROWS_PER_WINDOW", 5)
    booked = jobs.book_purchase_orders(spark, sample_dir)
    assert not booked.filter("line_number > 5").isEmpty()
    assert_matches_sql(booked, load_statement("book_purchase_orders"), sample_dir)


@pytest.mark.parametrize(
    "commit", ["booked_purchases/_commits", "po_header/_commits/000002"]
)
def test_requirements_are_booked_exactly_once_after_interrupted_commit(
    spark, small_plant, commit
):
    def run_booking():
        return collect_sorted(
            jobs.book_purchase_orders(spark, small_plant, small_plant), "quantity"
        )

    with stopped_at(commit):
        run_booking()
    assert run_booking() == [(4,)]
    write_table(
        Path(small_plant), "order_item", [line("1", 3), line("1", 4, line_number="2")]
    )
    assert run_booking() == [(1,), (4,), (6,)]
    bronze = Bronze(spark, small_plant)
    order_ids = [("PO-2025-000001",), ("PO-2025-000002",)]
    booked = bronze.po_item.filter("supplier_id = 'S'")
    assert collect_sorted(booked, "purchase_order_id") == [*order_ids, order_ids[1]]
    assert collect_sorted(bronze.table("po_header"), "purchase_order_id") == order_ids


def test_incremental_booking_matches_full_load(spark, small_plant, output):
    def run_booking(quantities, output_dir):
        write_table(
            Path(small_plant), "order_item", [line("1", qty) for qty in quantities]
        )
        booked = jobs.book_purchase_orders(spark, small_plant, output_dir)
        return collect_sorted(booked, "material_id", "quantity")

    run_booking([2], output.folder)
    expected = run_booking([2, 2, 2, 5], None)
    assert (
        run_booking([2, 2, 2, 5], output.folder)
        == expected
        == run_booking([2, 2, 2, 5], output.folder)
    )
    assert ("component_need", "booked_before", len(expected)) in collect_sorted(
        output.read("booking_counts")
    )


def test_stock_terms_set_product_weeks_of_cover_and_site_capacity(spark, given):
    def make_terms(product_id, lead_weeks):
        costs = dict(unit_holding_cost=1, unit_shortage_cost=1_000_000, cycle_weeks=1)
        return dict(
            costs, subject_id=product_id, subject_type="product", lead_weeks=lead_weeks
        )

    folder = given(
        demand_forecast=[
            forecast(6, 10, 14, name, site) for name in "PQR" for site in "LM"
        ],
        stock_terms=[
            make_terms("P", 3),
            make_terms("Q", -1),
            dict(subject_id="L", subject_type="site", capacity_units="48.5"),
        ],
    )
    # Median four-week demand for P is 40; the four tolerances give targets of 44, 48, 49 and 49.98.
    policies = collect_sorted(
        jobs.stock_policy_by_terms(spark, folder), "site_id", "product_id", "spaces"
    )
    assert policies == [("L", "P", 48), ("M", "P", 50)]


def test_site_mapping_and_lead_days_are_configurable(spark, given):
    folder = given(
        order_header=[header("1")],
        order_item=[line("1")],
        partner_master=[dict(partner_id="far", partner_category="tier2_supplier")],
        bom_master=[
            bom_row(name, "P", "steel", 1, "B", supplier_id=name)
            for name in ("far", "near")
        ],
        po_item=[purchase("A", material_id="steel", unit_price_ex_tax=100)],
    )
    job_kwargs = dict(
        site_map=spark.sql("SELECT 'L' AS location_id, 'B' AS site_id"),
        terms=PurchaseTerms(lead_days_by_category={"tier2_supplier": 14}),
    )
    expected = [("far", "B", date(2025, 1, 29)), ("near", "B", date(2025, 1, 22))]
    requirements = jobs.material_requirements(spark, folder, **job_kwargs)
    assert (
        collect_sorted(requirements, "bom_id", "site_id", "expected_delivery_date")
        == expected
    )
    drafts = jobs.draft_purchase_orders(spark, folder, **job_kwargs)
    assert (
        collect_sorted(drafts, "supplier_id", "site_id", "expected_delivery_date")
        == expected
    )


def test_net_material_plan_subtracts_stock_and_reports_missing_boms(
    spark, given, output
):
    folder = given(
        demand_forecast=[forecast(0, "2.1", 9), forecast(0, 1, 9, "Q")],
        inventory_record=[update("2025-12-01", 3)],
        bom_master=[bom_row("1", "P", "wheel", 4)],
    )
    plan = jobs.net_material_plan(spark, folder, output.folder)
    assert collect_sorted(plan) == [("S000000", "wheel", 24, 1)]
    assert collect_sorted(output.read("builds_without_bill")) == [("Q", "S000000", 4)]


def test_percentiles_are_linearly_interpolated_and_extrapolated(spark, given):
    folder = given(demand_forecast=[forecast(100, 140, 220)])
    result = jobs.forecast_percentiles(spark, folder, percentiles=[5, 40, 75])
    actual = collect_sorted(result, "percentile", "interpolated", "extrapolated")
    assert actual == [(40, 130, 130), (5, None, 95), (75, 190, 190)]


def test_policy_costs_match_normal_demand_model(spark, given):
    rows = generate_dirty_rows("demand_forecast", seed=3)
    valid_rows = [r for r in rows if None not in (r["p10"], r["p50"], r["p90"])]
    valid_rows = [r for r in valid_rows if 0 <= r["p10"] <= r["p50"] <= r["p90"]]
    valid_rows.sort(key=lambda r: (r["forecast_week"], r["snapshot_date"]))
    latest_forecasts = {(r["product_id"], r["site_id"]): r for r in valid_rows}
    costs = stock_policy.UnitCosts(holding=7, shortage=90)
    grid = jobs.stock_policy_grid(spark, given(demand_forecast=rows), costs=costs)
    options_by_key = defaultdict(list)
    for row in sorted(grid.collect()):
        options_by_key[row.product_id, row.site_id].append(row)
    assert options_by_key.keys() == latest_forecasts.keys()
    for key, options in options_by_key.items():
        p10, p50, p90 = (
            float(latest_forecasts[key][name]) for name in ("p10", "p50", "p90")
        )
        demand = NormalDist(p50, (p90 - p10) / 2.5631)
        totals = []
        for tolerance in (0.001, 0.05, 0.1, 0.3):
            target = p50 + (0.5 - tolerance) / 0.4 * (p90 - p50)
            shortage = 0
            if demand.stdev:
                stockout_prob = 1 - demand.cdf(target)
                shortage = (
                    demand.variance * demand.pdf(target)
                    - (target - p50) * stockout_prob
                )
            totals.append(7 * target + 90 * shortage)
        assert [row.total_cost for row in options] == pytest.approx(totals, rel=1e-11)
        assert [n for n, row in enumerate(options) if row.cheapest] == [
            totals.index(min(totals))
        ]


def brute_force_min_cost(option_groups, capacity):
    """Return the minimum cost of one (spaces, cost) option per group, trying every space total."""
    min_costs = {0: 0}
    for options in option_groups:
        next_costs = defaultdict(lambda: math.inf)
        for (used, total_cost), (spaces, cost) in product(min_costs.items(), options):
            next_costs[used + spaces] = min(
                next_costs[used + spaces], total_cost + cost
            )
        min_costs = next_costs
    limit = math.inf if capacity is None else max(capacity, min(min_costs))
    return min(total_cost for used, total_cost in min_costs.items() if used <= limit)


def test_optimize_within_capacity_matches_brute_force(spark, many_partitions):
    rng, sites = random.Random(8), {}
    for i in range(150):
        max_spaces, product_count = rng.choice(
            [(2, 60), (3, 40), (6, 5), (30, 8), (9, 1)]
        )
        option_groups = [
            [(rng.randint(0, max_spaces), rng.randint(0, 40)) for _ in range(4)]
            for _ in range(product_count)
        ]
        capacity = sum(min(group)[0] for group in option_groups) + rng.randint(
            -1, max_spaces + product_count // 3
        )
        sites[f"S{i}"] = option_groups, None if i % 20 == 0 else capacity
    options = [
        (
            f"P{product_index}",
            site,
            option_index,
            max(spaces - 0.5, 0.0),
            0.0,
            float(cost),
            False,
        )
        for site, (option_groups, _) in sites.items()
        for product_index, group in enumerate(option_groups)
        for option_index, (spaces, cost) in enumerate(group)
    ]
    columns = "product_id site_id stockout_tolerance target_stock holding_cost total_cost cheapest"
    limits = [
        (site, capacity)
        for site, (_, capacity) in sites.items()
        if capacity is not None
    ]
    policies = stock_policy.optimize_within_capacity(
        spark.createDataFrame(options, columns.split()),
        spark.createDataFrame(limits, ["site_id", "capacity"]),
    ).collect()
    for site, (option_groups, capacity) in sites.items():
        site_rows = [row for row in policies if row.site_id == site]
        within_capacity = (
            capacity is None or sum(row.spaces for row in site_rows) <= capacity
        )
        assert (
            len({row.product_id for row in site_rows})
            == len(site_rows)
            == len(option_groups)
        )
        assert sum(row.total_cost for row in site_rows) == brute_force_min_cost(
            option_groups, capacity
        )
        assert {row.fits for row in site_rows} == {within_capacity}


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_fits_flag_reflects_default_site_capacity(spark, request, tables):
    folder = request.getfixturevalue(tables)
    policies = jobs.stock_policy_under_capacity(spark, folder).collect()
    assert len(policies) == jobs.stock_policy_grid(spark, folder).count() / 4
    for row in policies:
        used_spaces = sum(
            other.spaces for other in policies if other.site_id == row.site_id
        )
        assert row.fits == (row.capacity is None or used_spaces <= row.capacity)
