"""Jobs for spend analysis, purchase line validation and maintenance of the purchase table.

Spend is the amount charged, including tax. Orders of any status are included unless a job states
otherwise.
"""

import uuid
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from supplyloom.as_of import LATENESS_CUTOFF
from supplyloom.functions.dates import date_literal
from supplyloom.learning import late_receipts
from supplyloom.learning.late_receipts import LatenessModel
from supplyloom.operators import (
    ordering,
    profiling,
    purchase_orders,
    purchase_updates,
    relations,
    spend,
)
from supplyloom.operators.assembly import align_to_stored_schema
from supplyloom.operators.joins import require_unique_value_per_key, merge_totals_by_key
from supplyloom.operators.purchase_orders import LINE_KEY
from supplyloom.operators.purchase_updates import ORDER_BLOCK_COLUMN
from supplyloom.plans import quality_check
from supplyloom.runtime import checkpoint, measured
from supplyloom.sources import files
from supplyloom.sources.bronze import Bronze
from supplyloom.sources.output import Output
from supplyloom.sources.schemas import conform_to_schema
from supplyloom.sources.tables import Delivery


def procurement_verification(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize a purchase extract in one row: size, amounts, dates and empty key fields.

    Run this on a new extract before any downstream job. Duplicate rows are counted. Also writes
    ``purchase_row_counts`` per material type and per material category.
    """
    lines = Bronze(spark, input_dir).po_item
    unpivoted = lines.unpivot(
        [], ["material_type", "material_category"], "column_name", "column_value"
    )
    written = Output(spark, output_dir).write_all(
        procurement_verification=spend.summarize_extract_health(lines),
        purchase_row_counts=unpivoted.groupBy(*unpivoted.columns).agg(
            F.count("*").alias("row_count")
        ),
    )
    return written["procurement_verification"]


def material_cost_analysis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split purchase spend into direct and indirect, and break down indirect spend by category.

    ``share`` is a row's fraction of its ``breakdown`` ('type' or 'category'). ``ratio_to_direct``
    shows whether overhead is proportionate to production. Other material types are excluded.
    """
    return spend.summarize_by_material_type(Bronze(spark, input_dir).po_item)


def indirect_po_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the count and total amount of indirect material lines per purchase order.

    Also writes ``indirect_po_counts``: the counts of all rows, indirect rows and indirect orders.
    """
    lines = Bronze(spark, input_dir).po_item
    output = Output(spark, output_dir)
    summary = spend.summarize_by_purchase_order(
        spend.filter_by_material_type(lines, "indirect")
    )
    summary = output.write("indirect_po_summary", summary)
    indirect_counts = summary.selectExpr(
        "line_count AS indirect_rows", "1 AS indirect_orders"
    )
    counts = merge_totals_by_key([], lines.selectExpr("1 AS all_rows"), indirect_counts)
    output.write("indirect_po_counts", counts)
    return summary


def spend_by_part_category(
    spark: SparkSession,
    input_dir: str,
    *,
    rules: Sequence[tuple[str, str]] = spend.PART_CATEGORIES,
) -> DataFrame:
    """Aggregate direct spend by part category, using ordered (ID prefix, category) rules.

    The ID is more reliable than the category that buyers enter manually. IDs that match no rule
    are classified as 'Other Parts'.
    """
    return spend.summarize_by_part_category(
        spend.filter_by_material_type(Bronze(spark, input_dir).po_item, "direct"), rules
    )


def top_purchased_products(
    spark: SparkSession, input_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the products with the most purchase lines, along with their spend.

    Ranks start at 1, and ties are broken by ascending product ID.
    """
    return spend.get_most_purchased_products(Bronze(spark, input_dir).po_item, count)


def unit_cost_by_product(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each product's purchase cost per ordered vehicle, ranked from highest to lowest.

    Unit cost is total spend divided by total units ordered, for products that have both. Also
    writes the mean, minimum and maximum across products to ``unit_cost_summary``.
    """
    costs = spend.compute_unit_costs(
        *Bronze(spark, input_dir).tables("po_item", "order_item")
    )
    ranked = ordering.add_rank(costs, "cost_rank", [desc("cost_per_unit")])
    written = Output(spark, output_dir).write_all(
        unit_cost_by_product=ranked,
        unit_cost_summary=profiling.summarize_column(ranked, "cost_per_unit"),
    )
    return written["unit_cost_by_product"]


def order_cost_estimate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the component cost of each order from its products' purchase cost per unit.

    Returns one row per order and product. Unit costs are computed as in ``unit_cost_by_product``;
    products without a unit cost are excluded.
    """
    po_items, order_items = Bronze(spark, input_dir).tables("po_item", "order_item")
    return spend.estimate_order_costs(
        order_items, spend.compute_unit_costs(po_items, order_items)
    )


def supplier_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute spend, on-time performance and fill rate per supplier and year.

    Lines are deduplicated and cancelled orders are excluded. Rates cover the lines received so
    far, and early receipts count as 0 days late.
    """
    return spend.supplier_scorecard(
        *Bronze(spark, input_dir).tables("po_item", "partner_master")
    )


def location_purchase_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a monthly ledger of ordered, received, paid and outstanding amounts per location.

    Returns one row per location and month with any order, receipt or payment. ``on_order`` is
    ordered but not received by month end, and ``payable`` is received but not paid. Each line is
    counted once, at its full amount and never before its order date. Cancelled and undated lines
    are excluded.
    """
    return spend.build_location_ledger(Bronze(spark, input_dir).po_item)


def approx_purchase_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate quartiles of line amounts per material category, without sorting.

    Count, minimum and maximum are exact. Each quartile is an observed amount, with a rank error of
    at most 0.5% of the lines.
    """
    lines = Bronze(spark, input_dir).po_item
    group_cols = ["material_category"]
    return profiling.compute_approximate_quantiles(
        lines, group_cols, "line_total_incl_tax", profiling.QUARTILES
    )


def approx_purchase_distincts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct orders, suppliers and supply relations per month, per year and overall.

    A supply relation is a (supplier, material) pair. Estimates are usually within 2% and are not
    affected by duplicates or row order. The 'all' row is returned even if no line has a date.
    """
    return spend.estimate_distinct_counts(Bronze(spark, input_dir).po_item)


def approx_supply_relation_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    size_bits: int = relations.SKETCH_LG_NOM_ENTRIES,
) -> DataFrame:
    """Estimate the supply relations retained, gained and lost between any two months or years.

    A relation is a (supplier, material) pair with a dated purchase line. Purchases are scanned
    once to write one sketch per month to ``supply_relation_sketches``, and all comparisons use
    those sketches. Results are exact for periods with fewer than 2 ** ``size_bits`` relations.
    """
    sketches = relations.build_monthly_sketches(
        Bronze(spark, input_dir).po_item, size_bits
    )
    stored_sketches = Output(spark, output_dir).write(
        "supply_relation_sketches", sketches
    )
    return relations.compare_periods(stored_sketches, size_bits)


def compare_supply_periods(
    *,
    sketches: DataFrame,
    before: tuple[str, str],
    after: tuple[str, str],
    size_bits: int = relations.SKETCH_LG_NOM_ENTRIES,
) -> DataFrame:
    """Compare the supply relations of two month ranges without scanning the purchase table.

    ``sketches`` is the stored ``supply_relation_sketches`` table. Each range is given by its first
    and last month, e.g. ["2024-04", "2025-03"] for a fiscal year.
    """
    return relations.compare_month_ranges(sketches, before, after, size_bits)


@quality_check("NOT consistent")
def purchase_order_totals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate lines into ``purchase_order_header`` and flag mismatches with the stated totals.

    Writes one row per order, after deduplicating lines. The shipping fee excludes tax and is
    truncated to whole yen. An order without a stated total is not ``consistent``.
    """
    headers = purchase_orders.compute_order_totals(Bronze(spark, input_dir).po_item)
    return Output(spark, output_dir).write("purchase_order_header", headers)


@quality_check()
def purchase_amount_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find stored subtotals, taxes and totals that don't match quantity, price and tax rate.

    Returns one row per line and mismatched or missing amount. Each expected amount is derived from
    the preceding recomputed amounts, so one wrong value is reported only once. Also writes the
    counts of checked, failed and uncheckable lines to ``purchase_amount_summary``.
    """
    audit = purchase_orders.audit_amounts(Bronze(spark, input_dir).po_item)
    written = Output(spark, output_dir).write_all(
        purchase_amount_audit=audit.violations, purchase_amount_summary=audit.summary
    )
    return written["purchase_amount_audit"]


@quality_check()
def price_out_of_band(
    spark: SparkSession,
    input_dir: str,
    *,
    bands: Mapping[str, tuple[int, int]] = purchase_orders.PRICE_BANDS,
) -> DataFrame:
    """Find direct purchases priced outside the expected band for their component type.

    ``bands`` maps material ID prefixes to a minimum and maximum price; the longest matching prefix
    applies. This catches data entry errors such as a tenfold price. Each line is reported once.
    """
    direct_lines = spend.filter_by_material_type(
        Bronze(spark, input_dir).po_item, "direct"
    )
    return purchase_orders.find_out_of_band_prices(direct_lines, bands)


def purchase_lead_time_audit(
    spark: SparkSession,
    input_dir: str,
    *,
    lead_days: Mapping[str, int] = purchase_orders.LEAD_DAYS,
) -> DataFrame:
    """Count, per supplier type, the orders planned with the agreed lead time for that type.

    The on-time receiving rate is measured against these planned dates, so padded dates inflate it.
    """
    po_items, partners = Bronze(spark, input_dir).tables("po_item", "partner_master")
    return purchase_orders.compute_lead_time_compliance(po_items, partners, lead_days)


def rescale_purchase_amounts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    general_factor: Decimal | None = Decimal(3),
    class_factors: Mapping[str, Decimal] | None = purchase_orders.CLASS_FACTORS,
    product_factors: DataFrame | None = None,
    restatement_id: str | None = None,
) -> DataFrame:
    """Rescale all purchase amounts by a general factor and then by a per-product factor.

    A product's ``factor`` comes from ``product_factors`` if provided, otherwise from its vehicle
    class. A step is skipped if its factors are None. Each step truncates every amount to whole yen
    independently. Writes the corrected ``po_item`` and ``rescaled_amount_summary``. For in-place
    updates, the table records ``restatement_id`` (derived from the factors by default) as an
    idempotency key, so a restarted job never scales a row twice.
    """
    bronze = Bronze(spark, input_dir)
    output = Output(spark, output_dir)
    in_place = files.qualify_path(spark, bronze.folder) == files.qualify_path(
        spark, output.folder
    )
    if in_place and product_factors is not None and not restatement_id:
        raise ValueError(
            "rescaling in place by a table of factors needs a restatement_id"
        )
    lines = bronze.whole("po_item").drop("factor")
    if general_factor is not None:
        lines = purchase_orders.rescale(lines, general_factor)
    if product_factors is not None:
        factors = require_unique_value_per_key(product_factors, "product_id", "factor")
        lines = purchase_orders.rescale_by_product(lines, factors)
    elif class_factors is not None:
        factors = purchase_orders.build_factors_by_class(
            bronze.item_master, class_factors
        )
        lines = purchase_orders.rescale_by_product(lines, factors)
    default_restatement_id = (
        f"rescale {general_factor} {sorted((class_factors or {}).items())}"
    )
    restatement = (
        Delivery(restatement_id or default_restatement_id) if in_place else None
    )
    table = output.table(
        "po_item", ORDER_BLOCK_COLUMN if ORDER_BLOCK_COLUMN in lines.columns else None
    )
    corrected = table.rewrite(lines, restatement)
    output.write(
        "rescaled_amount_summary",
        profiling.summarize_column(corrected, "line_total_incl_tax"),
    )
    result_cols = [*LINE_KEY, "factor", *purchase_orders.AMOUNT_COLUMNS]
    return corrected.select(
        *(name for name in result_cols if name in corrected.columns)
    )


def append_new_purchase_lines(
    spark: SparkSession, output_dir: str, *, batch: DataFrame
) -> DataFrame:
    """Append a batch to the stored ``po_item``, skipping purchase orders that already exist.

    Columns are matched by name. Existing files are not rewritten, and replaying a batch adds no
    rows. Returns an append report per material type.
    """
    table = Output(spark, output_dir).take_over(
        "po_item", partition_by=ORDER_BLOCK_COLUMN
    )
    batch = purchase_updates.with_block(conform_to_schema(batch, "po_item"))
    existing_lines = table.read() if table.exists() else batch.limit(0)
    new_lines = purchase_updates.filter_new_order_lines(
        batch, table.partitions_of(batch)
    )
    table.append(align_to_stored_schema(existing_lines, new_lines))
    return purchase_updates.build_append_report(existing_lines, batch, table.read())


def merge_purchase_receipts(
    spark: SparkSession, output_dir: str, *, delivery: DataFrame
) -> DataFrame:
    """Upsert new purchase lines and subsequent goods receipts into the stored ``po_item``.

    An incoming line replaces the stored line with the same key, so replays are idempotent. The
    table is partitioned by blocks of order numbers, and only the affected partitions are
    rewritten. Returns a summary of the table per order month.
    """
    table = Output(spark, output_dir).take_over(
        "po_item", partition_by=ORDER_BLOCK_COLUMN
    )
    delivery = purchase_updates.with_block(conform_to_schema(delivery, "po_item"))
    if (
        table.exists()
        and ORDER_BLOCK_COLUMN not in (stored_lines := table.read()).columns
    ):
        table.rewrite(purchase_updates.with_block(stored_lines))
    incoming_keys = measured(
        purchase_orders.deduplicate_lines(delivery, "order_date", ORDER_BLOCK_COLUMN)
    )
    existing_lines = table.partitions_of(incoming_keys)
    table.merge(
        delivery, partial(purchase_updates.upsert, delivered_keys=incoming_keys)
    )
    return purchase_updates.build_merge_report(
        existing_lines, incoming_keys, table.read()
    )


def learn_late_receipts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = LATENESS_CUTOFF,
) -> DataFrame:
    """Train a late receipt model and score the lines ordered on or after ``cutoff``.

    The scores let buyers expedite lines before emergency transport is needed. The model is trained
    only on lines received before ``cutoff``, then saved and reloaded for scoring. Writes
    ``late_receipt_scores`` and ``late_receipt_evaluation``, which records the model directory and
    compares the model's ROC AUC with a baseline of per-supplier late rates.
    """
    bronze = Bronze(spark, input_dir)
    output = Output(spark, output_dir)
    lines = checkpoint(
        late_receipts.build_labeled_po_lines(
            *bronze.tables("po_item", "partner_master")
        )
    )
    model_dir = f"{output.folder}/late_receipt_models/{cutoff}-{uuid.uuid4().hex[:8]}"
    LatenessModel.fit(late_receipts.filter_settled_before(lines, cutoff)).save(
        model_dir
    )
    holdout_lines = lines.filter(col("order_date") >= date_literal(cutoff))
    scores = LatenessModel.load(spark, model_dir).score(holdout_lines)
    scores = scores.select(
        *LINE_KEY, "supplier_id", "was_late", "late_probability", "baseline"
    )
    scores = output.write("late_receipt_scores", scores)
    auc_metrics = late_receipts.compute_roc_auc(
        scores, ["late_probability", "baseline"]
    )
    output.write(
        "late_receipt_evaluation", auc_metrics.withColumn("model_dir", lit(model_dir))
    )
    return scores.select(*LINE_KEY, "was_late", "late_probability")


def score_open_purchases(
    spark: SparkSession, input_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Predict the probability of late receipt for each open line, so buyers know what to expedite.

    Uses the model that ``learn_late_receipts`` saved in ``model_dir`` if provided, otherwise
    trains one on all lines received so far.
    """
    po_items, partners = Bronze(spark, input_dir).tables("po_item", "partner_master")
    lines = late_receipts.build_labeled_po_lines(po_items, partners)
    if model_dir:
        model = LatenessModel.load(spark, model_dir)
    else:
        model = LatenessModel.fit(checkpoint(lines.filter("received_date IS NOT NULL")))
    scores = model.score(lines.filter("received_date IS NULL"))
    return scores.select(*LINE_KEY, "supplier_id", "late_probability")
