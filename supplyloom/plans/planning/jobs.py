"""Jobs that derive purchases, build quantities and stock targets from orders and forecasts.

Each manufacturing plant builds its own orders, unless a ``site_map`` maps each ``location_id`` to
the ``site_id`` that builds for it. All other locations default to ``main_plant``.

Forecast-based jobs read the planners' ``demand_forecast`` by default. They also accept a
``forecast`` with the same schema, such as ``current_forecast`` (loaded from the planners' files) or
``learnt_demand_forecast``.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from supplyloom.as_of import FIRST_FORECAST_WEEK, LAST_COMPLETE_WEEK
from supplyloom.learning import demand
from supplyloom.operators import (
    booking,
    forecasts,
    inventory,
    materials,
    ordering,
    stock_policy,
)
from supplyloom.operators.assembly import align_to_stored_schema
from supplyloom.operators.audits import count_outcomes
from supplyloom.operators.joins import require_unique_value_per_key
from supplyloom.operators.materials import MAIN_PLANT, Plants, PurchaseTerms
from supplyloom.operators.stock_policy import UnitCosts
from supplyloom.runtime import checkpoint, run_in_parallel, measured
from supplyloom.sources.bronze import ORDER_TABLES, Bronze
from supplyloom.sources.output import Output
from supplyloom.sources.schemas import declared_columns
from supplyloom.sources.tables import Delivery


def material_requirements(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    terms: PurchaseTerms = PurchaseTerms(),
    main_plant: str = MAIN_PLANT,
    site_map: DataFrame | None = None,
) -> DataFrame:
    """Explode order lines into scheduled purchase lines using each plant's bill of materials (BOM).

    Returns one row per dated order line and single-level BOM row, with the quantity truncated to an
    integer. Purchase orders are numbered consecutively by sales order, line and BOM row. Also
    writes the counts of processed and skipped lines to ``material_requirement_counts``.
    """
    items, headers, bom, partners = Bronze(spark, input_dir).tables(
        *ORDER_TABLES, "bom_master", "partner_master"
    )
    plants = _resolve_plants(partners, site_map, main_plant)
    lines = ordering.add_row_id(
        materials.build_production_lines(items, headers, bom, plants)
    )
    requirements = materials.build_numbered_requirements(lines, bom)
    written = Output(spark, output_dir).write_all(
        material_requirements=materials.schedule_purchases(
            requirements, partners, terms
        ),
        material_requirement_counts=count_outcomes(order_line=lines),
    )
    return written["material_requirements"]


def draft_purchase_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    terms: PurchaseTerms = PurchaseTerms(),
    main_plant: str = MAIN_PLANT,
    site_map: DataFrame | None = None,
) -> DataFrame:
    """Group component requirements into one priced purchase order per supplier, site and day.

    Each component uses its latest purchase price. Requirements without a supplier, a price or a
    positive quantity cannot be ordered. Writes ``draft_purchase_header`` and
    ``draft_purchase_line``, and the number of dropped order lines and requirements by reason to
    ``draft_purchase_counts``.
    """
    items, headers, bom, partners, po_items = Bronze(spark, input_dir).tables(
        *ORDER_TABLES, "bom_master", "partner_master", "po_item"
    )
    output = Output(spark, output_dir)
    plants = _resolve_plants(partners, site_map, main_plant)
    lines = checkpoint(materials.build_production_lines(items, headers, bom, plants))
    prices = measured(materials.get_latest_prices(po_items))
    requirements = materials.price_requirements(
        materials.explode_component_requirements(lines, bom), prices
    )
    written = output.write_all(
        draft_purchase_line=materials.build_draft_lines(requirements, terms),
        draft_purchase_counts=count_outcomes(
            order_line=lines, component_need=requirements
        ),
    )
    headers = materials.build_draft_headers(
        written["draft_purchase_line"], partners, terms
    )
    return output.write("draft_purchase_header", headers)


def book_purchase_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    terms: PurchaseTerms = PurchaseTerms(),
    main_plant: str = MAIN_PLANT,
    site_map: DataFrame | None = None,
) -> DataFrame:
    """Number the draft purchase orders and append them to ``po_item`` and ``po_header``.

    The first run initializes both tables from the input. Numbering continues from the highest ID in
    either table. ``booked_purchases`` acts as a write-ahead log: each booking is recorded there,
    with the requirement each line fulfils, before it is appended to the two tables. An interrupted
    run is therefore completed by the next one, and later runs book only new requirements, including
    additional rows for an already booked order line.

    Returns all lines booked so far and writes their ``booking_summary``. Also writes the number of
    order lines and requirements dropped in this run, by reason, to ``booking_counts``.
    """
    bronze = Bronze(spark, input_dir)
    output = Output(spark, output_dir)
    items, headers, bom, partners, po_items, po_headers = bronze.tables(
        *ORDER_TABLES, "bom_master", "partner_master", "po_item", "po_header"
    )
    journal = output.table("booked_purchases")
    plants = _resolve_plants(partners, site_map, main_plant)
    lines = materials.build_production_lines(items, headers, bom, plants)
    lines, prices = run_in_parallel(
        spark, measured, [lines, materials.get_latest_prices(po_items)]
    )
    requirements = booking.rename_sales_keys(
        materials.explode_component_requirements(lines, bom)
    )
    requirements = measured(materials.price_requirements(requirements, prices))
    last_booking_id = 0
    if journal.exists():
        last_booking_id = journal.read().agg(F.max("booking")).first()[0] or 0
        requirements = measured(
            booking.mark_already_booked(requirements, journal.read())
        )
    existing_po_dfs = _post_booking(bronze, output, last_booking_id)

    max_po_number = booking.get_max_order_number(po_items, po_headers, *existing_po_dfs)
    draft_lines = materials.build_draft_lines(requirements, terms)
    po_lines = booking.build_po_lines(draft_lines, partners, max_po_number, terms)
    journal.append(po_lines.withColumn("booking", lit(last_booking_id + 1)))
    if not draft_lines.isEmpty():
        _post_booking(bronze, output, last_booking_id + 1)
    output.write_all(
        booking_summary=booking.summary(journal.read()),
        booking_counts=count_outcomes(order_line=lines, component_need=requirements),
    )
    return journal.read().select(
        *(
            "purchase_order_id",
            "line_number",
            "order_date",
            "location_id",
            "supplier_id",
        ),
        *(
            "product_id",
            "material_id",
            "quantity",
            "unit_price_ex_tax",
            "line_tax_amount",
        ),
        *("line_total_incl_tax", "order_total_incl_tax"),
    )


def net_material_plan(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    forecast: DataFrame | None = None,
    weeks: int = 4,
    main_plant: str = MAIN_PLANT,
    site_map: DataFrame | None = None,
) -> DataFrame:
    """Compute each plant's component requirements from the forecast, net of current vehicle stock.

    A site's target stock is ``weeks`` times its latest median forecast. The build quantity is the
    shortfall, rounded up to whole vehicles. Returns one row per plant and component from a
    single-level BOM explosion. Builds without a usable BOM are written to ``builds_without_bill``.
    """
    bronze = Bronze(spark, input_dir)
    records, bom, partners = bronze.tables(
        "inventory_record", "bom_master", "partner_master"
    )
    latest_forecasts = forecasts.get_furthest_week_forecasts(
        _load_demand_forecast(bronze, forecast).filter(col("p50").isNotNull())
    )
    stock = inventory.current_stock(records)
    plants = _resolve_plants(partners, site_map, main_plant)
    builds = checkpoint(
        materials.compute_build_quantities(latest_forecasts, stock, plants, weeks)
    )
    bom_keys = (
        materials.filter_complete_bom_rows(bom).select(*materials.BOM_KEY).distinct()
    )
    written = Output(spark, output_dir).write_all(
        net_material_plan=materials.plan_component_requirements(builds, bom),
        builds_without_bill=builds.join(bom_keys, materials.BOM_KEY, "left_anti"),
    )
    return written["net_material_plan"]


def forecast_percentiles(
    spark: SparkSession,
    input_dir: str,
    *,
    forecast: DataFrame | None = None,
    percentiles: Sequence[int] = (40, 75, 95),
) -> DataFrame:
    """Linearly interpolate additional demand percentiles from each forecast's p10, p50 and p90.

    Returns one row per forecast and percentile. Percentiles below 10 or above 90 have only an
    ``extrapolated`` value. Quantile crossing is not corrected.
    """
    return forecasts.interpolate_percentiles(
        _load_demand_forecast(Bronze(spark, input_dir), forecast), percentiles
    )


def repeat_latest_forecast(
    spark: SparkSession,
    input_dir: str,
    *,
    forecast: DataFrame | None = None,
    weeks: int = 12,
) -> DataFrame:
    """Extend the planning horizon by repeating the latest forecast for each product and site.

    The latest forecast issued for the furthest week is copied unchanged to the next ``weeks``
    weeks.
    """
    return forecasts.extend_horizon(
        _load_demand_forecast(Bronze(spark, input_dir), forecast), weeks
    )


def forecast_accuracy(
    spark: SparkSession,
    input_dir: str,
    *,
    forecast: DataFrame | None = None,
    last_finished_week: date = LAST_COMPLETE_WEEK,
) -> DataFrame:
    """Evaluate issued forecasts against actual orders for each product and site.

    Each finished week is compared with the latest complete forecast issued before it.
    ``error_share`` is the absolute error of p50 divided by actual units. ``coverage`` is the
    fraction of weeks with actuals between p10 and p90, which should be about 0.8.
    """
    bronze = Bronze(spark, input_dir)
    items, headers = bronze.tables(*ORDER_TABLES)
    return forecasts.compute_accuracy(
        _load_demand_forecast(bronze, forecast), items, headers, last_finished_week
    )


def learn_demand_quantiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_week: date = FIRST_FORECAST_WEEK,
    weeks: int = 4,
) -> DataFrame:
    """Forecast weekly p10, p50 and p90 per product and site from the orders before ``first_week``.

    Each product-site pair uses its own historical weekly demand distribution, adjusted for
    network-wide seasonality. Writes ``learnt_demand_forecast`` in the ``demand_forecast`` schema.
    ``demand_forecast_losses`` holds the pinball losses of the model and a simple baseline against
    actual orders, which are meaningful only once the forecast weeks have passed.
    """
    history = checkpoint(
        demand.aggregate_weekly_demand(*Bronze(spark, input_dir).tables(*ORDER_TABLES))
    )
    predictions = checkpoint(demand.forecast(history, first_week, weeks))
    Output(spark, output_dir).write_all(
        learnt_demand_forecast=demand.to_demand_forecast(
            predictions, first_week - timedelta(days=1)
        ),
        demand_forecast_losses=demand.compute_pinball_losses(predictions, history),
    )
    return predictions.select(*forecasts.FORECAST_WEEK_KEY, *forecasts.QUANTILES)


def stock_policy_grid(
    spark: SparkSession,
    input_dir: str,
    *,
    forecast: DataFrame | None = None,
    costs: UnitCosts = UnitCosts(),
) -> DataFrame:
    """Compute the cost of each allowed stockout tolerance per product and site; flag the cheapest.

    Target stock is the demand percentile that is exceeded with the tolerated probability. Total
    cost is holding cost plus expected shortage cost, assuming normally distributed demand around
    the latest valid forecast.
    """
    return stock_policy.compute_cost_options(
        _load_demand_forecast(Bronze(spark, input_dir), forecast), costs
    )


def stock_policy_under_capacity(
    spark: SparkSession,
    input_dir: str,
    *,
    forecast: DataFrame | None = None,
    costs: UnitCosts = UnitCosts(),
    cover_weeks: int = 4,
    capacity: DataFrame | None = None,
) -> DataFrame:
    """Select one stockout tolerance per product to minimize each site's total cost within capacity.

    Stock must cover ``cover_weeks`` of demand between replenishments. ``capacity`` lists parking
    spaces per ``site_id``; if omitted, it is estimated from each site's mean month-end stock.
    """
    bronze = Bronze(spark, input_dir)
    if capacity is None:
        capacity = stock_policy.estimate_capacity(bronze.inventory_record)
    else:
        capacity = require_unique_value_per_key(capacity, "site_id", "capacity")
    options = stock_policy.compute_cost_options(
        _load_demand_forecast(bronze, forecast), costs, cover_weeks
    )
    return stock_policy.optimize_within_capacity(options, capacity)


def stock_policy_by_terms(
    spark: SparkSession, input_dir: str, *, forecast: DataFrame | None = None
) -> DataFrame:
    """Optimize as in ``stock_policy_under_capacity``, using ``stock_terms`` per product and site.

    Each product has its own holding and shortage costs, and its stock must cover the lead time plus
    the replenishment cycle. Products whose terms are missing, incomplete, negative or cover zero
    weeks are excluded. Sites without a declared capacity are unconstrained.
    """
    bronze = Bronze(spark, input_dir)
    terms = bronze.table("stock_terms")
    options = stock_policy.compute_cost_options_by_terms(
        _load_demand_forecast(bronze, forecast), terms
    )
    return stock_policy.optimize_within_capacity(
        options, stock_policy.get_declared_capacity(terms)
    )


def _post_booking(bronze: Bronze, output: Output, booking_id: int) -> list[DataFrame]:
    """Apply a booking to ``po_item`` and ``po_header`` and return both tables.

    Missing tables are initialized from the input. A ``booking_id`` of 0 means no booking yet.
    """

    def post_to_table(table_name: str) -> DataFrame:
        table = output.table(table_name)
        existing = (
            table.read() if table.exists() else table.replace(bronze.whole(table_name))
        )
        if booking_id:
            booked_lines = output.read("booked_purchases").filter(
                col("booking") == booking_id
            )
            new_rows = (
                booked_lines
                if table_name == "po_item"
                else booking.build_po_headers(booked_lines)
            )
            table.append(
                align_to_stored_schema(
                    existing, declared_columns(new_rows, table_name)
                ),
                Delivery("booking", booking_id),
            )
        return table.read()

    return run_in_parallel(bronze.spark, post_to_table, ["po_item", "po_header"])


def _load_demand_forecast(bronze: Bronze, forecast: DataFrame | None) -> DataFrame:
    if forecast is None:
        return bronze.demand_forecast
    return declared_columns(forecast, "demand_forecast")


def _resolve_plants(
    partners: DataFrame, site_map: DataFrame | None, main_plant: str
) -> Plants:
    if site_map is None:
        return Plants.from_partners(partners, main_plant)
    return Plants(
        require_unique_value_per_key(site_map, "location_id", "site_id"), main_plant
    )
