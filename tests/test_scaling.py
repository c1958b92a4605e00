"""Check physical plans for the properties that the jobs rely on at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, count_if, expr

from supplyloom import runtime
from supplyloom.cli import discover_jobs
from supplyloom.functions.ids import DOCUMENTS_PER_BLOCK, LOCATIONS_PER_BLOCK
from supplyloom.operators import joins, ordering
from supplyloom.plans.gold import jobs as gold
from supplyloom.plans.pricing import jobs as pricing
from supplyloom.plans.procurement import jobs as procurement
from supplyloom.sources.bronze import Bronze
from supplyloom.sources.output import Output
from supplyloom.sources.schemas import SCHEMAS
from supplyloom.streaming import jobs as streaming
from tests.executed_plans import recorded_plans
from tests.rough_tables import write_table
from tests.sample_rows import purchase, update


def executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


@pytest.fixture
def tiny_skew_threshold(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
        }
    )


@pytest.mark.usefixtures("tiny_skew_threshold")
def test_lookup_join_splits_skewed_partition_against_aggregated_table(spark):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(60_000).groupBy(expr("id % 30000 AS key")).count()
    assert "skew=true" not in executed_plan(skewed_df.join(lookup_df, "key", "left"))
    assert "skew=true" in executed_plan(
        joins.lookup_join(skewed_df, lookup_df, ["key"])
    )


def test_lookup_join_matches_int_and_bigint_keys(spark):
    df = spark.range(5).selectExpr("int(id) AS key")
    lookup_df = spark.range(3).toDF("key")
    assert joins.lookup_join(df, lookup_df, ["key"], "inner").count() == 3


def test_first_per_group_limits_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS key")
    plan = executed_plan(ordering.get_first_per_group(df, ["key"], ["id"]))
    assert re.search(r"Exchange .*WindowGroupLimit .*Partial", plan, re.DOTALL)


@pytest.mark.usefixtures("many_partitions")
def test_pricing_avoids_broadcast_and_cartesian_joins(spark, sample_dir):
    plan = executed_plan(pricing.priced_order_lines(spark, sample_dir))
    assert "Broadcast" not in plan and "Cartesian" not in plan


def test_kpi_scan_pushes_down_filters_and_prunes_columns(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = executed_plan(gold.gross_margin_by_product(spark, sample_dir))
    scan = next(line for line in plan.splitlines() if "po_item.parquet" in line)
    assert "In(material_type, [direct,indirect])" in scan
    scanned_columns = set(re.findall(r"(\w+):", scan.split("ReadSchema: ")[1]))
    assert scanned_columns == {
        "material_type",
        "product_id",
        "line_total_incl_tax",
        "order_date",
    }


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("ebitda_by_product", "po_item"),
        ("inventory_rotation", "inventory_record"),
        ("monthly_profit_and_loss", "order_item"),
        ("on_time_shipping", "shipment_item"),
        ("on_time_shipping", "order_item"),
        ("location_purchase_ledger", "po_item"),
        ("value_counts", "shipment_item"),
    ],
)
def test_large_table_is_scanned_once(spark, sample_dir, settings, name, table):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    assert (
        executed_plan(discover_jobs()[name](spark, sample_dir)).count(
            f"{table}.parquet"
        )
        == 1
    )


def test_validation_scans_each_input_once(spark, sample_dir, settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    with recorded_plans(spark) as plans:
        discover_jobs()["order_shipment_validation"](spark, sample_dir)
    for table in ("order_header", "order_item", "shipment_item"):
        assert "".join(plans).count(f"{table}.parquet") == 1


@pytest.mark.usefixtures("many_partitions")
def test_integrity_checks_do_not_shuffle_source_columns_of_valid_rows(
    spark, sample_dir
):
    with recorded_plans(spark) as plans:
        discover_jobs()["referential_integrity"](spark, sample_dir)
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", "".join(plans)
    )
    shuffled_columns = set(re.findall(r"(\w+)#", "".join(exchange_inputs)))
    assert "key" in shuffled_columns
    assert not shuffled_columns & {
        name for schema in SCHEMAS.values() for name in schema.names
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    even_ids_df = spark.range(0, 1_000_000, 2)
    flagged_df = joins.flag_key_might_exist(
        spark.range(1_000_000), even_ids_df, ["id"], "maybe"
    )
    hits_by_parity = dict(
        flagged_df.groupBy(col("id") % 2).agg(count_if("maybe")).collect()
    )
    assert hits_by_parity[0] == 500_000 and hits_by_parity[1] < 500


def test_requirements_are_sorted_before_bom_explosion(spark, sample_dir):
    with recorded_plans(spark) as plans:
        discover_jobs()["material_requirements"](spark, sample_dir)
    [bom_plan] = [plan for plan in plans if "bom_id" in plan]
    assert "rangepartitioning" not in bom_plan and "material_requirements" in bom_plan


def rows_written_since(earlier, table):
    return table.spark.read.parquet(
        *set(table.read().inputFiles()) - set(earlier)
    ).count()


def test_small_merge_rewrites_one_block_regardless_of_table_size(
    spark, given, tmp_path
):
    def merge_receipts(output, indices):
        id_step = DOCUMENTS_PER_BLOCK // 512
        input_dir = given(
            po_item=[purchase(f"PO-2025-{index * id_step:09d}") for index in indices]
        )
        procurement.merge_purchase_receipts(
            spark, output.folder, delivery=Bronze(spark, input_dir).po_item
        )

    for size in (1024, 10240):
        output = Output(spark, tmp_path / str(size))
        merge_receipts(output, range(size))
        files_before = output.read("po_item").inputFiles()
        merge_receipts(output, [size - 1])
        assert rows_written_since(files_before, output.table("po_item")) == 512


def test_small_batch_rewrites_one_stock_block_and_only_appends_dedup_keys(
    spark, tmp_path, output
):
    def ingest_batch(name, indices):
        id_step = LOCATIONS_PER_BLOCK // 16
        stock = [
            update("2025-12-01", 1, location_id=f"S{index * id_step:06d}")
            for index in indices
        ]
        costs = [
            dict(cost_id=f"TC-2025-{n + len(name):09d}", billing_date="2025-01-31")
            for n in indices
        ]
        write_table(
            tmp_path / "inventory_record.parquet", "inventory_record", stock, name
        )
        write_table(tmp_path / "transport_cost.parquet", "transport_cost", costs, name)
        streaming.stream_current_inventory(spark, str(tmp_path), output.folder)
        streaming.stream_emergency_transport(spark, str(tmp_path), output.folder)

    tables = [output.table("current_stock"), output.table("emergency_transport/_seen")]
    ingest_batch("first", range(160))
    files_before = [table.read().inputFiles() for table in tables]
    ingest_batch("second", [159])
    assert list(map(rows_written_since, files_before, tables)) == [16, 1]


def test_checkpoints_use_shared_scratch_dir(spark):
    runtime.checkpoint(spark.range(3))
    scratch_dir = runtime.get_scratch_dir(spark).removeprefix("file:")
    assert scratch_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
