"""Payslip and labour cost operators."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    get,
    greatest,
    least,
    lit,
    when,
)

from supplyloom.functions.amounts import (
    PRICE_TYPE,
    money,
    null_to_zero,
    safe_divide,
    total,
    sum_where,
    truncate,
)
from supplyloom.functions.dates import year_month
from supplyloom.functions.ids import split_id
from supplyloom.operators.audits import AuditResult, run_audit
from supplyloom.operators.facts import gross_pay
from supplyloom.operators.joins import lookup_join

# Typical (min, max) share of base and overtime pay deducted for insurance and taxes combined.
EXPECTED_DEDUCTION_RANGE = (Decimal("0.22"), Decimal("0.27"))


@dataclass(frozen=True)
class PayRates:
    """Factory overtime rates in yen, and deduction rates applied to base and overtime pay."""

    overtime_per_order: int = 4_000
    overtime_per_extra_unit: int = 500
    units_without_overtime: int = 50
    least_overtime: int = 20_000
    most_overtime: int = 150_000
    # Health insurance, pension, employment insurance, income tax and resident tax.
    deduction_rates: tuple[Decimal, ...] = (
        Decimal("0.05"),
        Decimal("0.09"),
        Decimal("0.006"),
        Decimal("0.06"),
        Decimal("0.06"),
    )


def compute_factory_overtime(
    order_count: Column, ordered_units: Column, rates: PayRates
) -> Column:
    """Compute a factory worker's monthly overtime pay from the location's order volume."""
    extra_units = greatest(ordered_units - rates.units_without_overtime, lit(0))
    raw_overtime = (
        order_count * rates.overtime_per_order
        + extra_units * rates.overtime_per_extra_unit
    )
    uncapped_overtime = greatest(raw_overtime, lit(rates.least_overtime))
    return truncate(least(uncapped_overtime, lit(rates.most_overtime)))


def recompute_payslips(
    payroll: DataFrame, volume: DataFrame, rates: PayRates = PayRates()
) -> DataFrame:
    """Deduplicate payslips and recompute pay, using monthly location ``volume`` for overtime."""
    key_columns = ["payroll_id", "employee_id", "payment_period"]
    payslips = payroll.select(
        *key_columns, "department", "base_salary", "overtime_pay", "allowances"
    )
    join_keys = {
        "location_id": get(split_id("employee_id"), 1),
        "year_month": col("payment_period"),
    }
    factory_overtime = compute_factory_overtime(
        null_to_zero("order_count"), null_to_zero("units"), rates
    )
    is_factory_worker = col("department") == "manufacturing"
    overtime = (
        when(is_factory_worker, factory_overtime)
        .otherwise(null_to_zero("overtime_pay"))
        .cast(PRICE_TYPE)
    )
    deduction_base = null_to_zero("base_salary") + col("overtime_pay")
    deductions = sum(
        (truncate(deduction_base * rate) for rate in rates.deduction_rates), lit(0)
    )
    return (
        lookup_join(payslips.distinct().withColumns(join_keys), volume, list(join_keys))
        .withColumn("overtime_pay", overtime)
        .select(
            *key_columns,
            "overtime_pay",
            money(gross_pay()).alias("gross_pay"),
            money(deductions).alias("deductions"),
        )
        .withColumn("net_salary", money(col("gross_pay") - col("deductions")))
    )


def audit_payslips(
    payroll: DataFrame,
    deduction_range: tuple[Decimal, Decimal] = EXPECTED_DEDUCTION_RANGE,
) -> AuditResult:
    """Check that each payslip is complete, reconciles, and has deductions in the expected range."""
    amount_columns = [
        "base_salary",
        "overtime_pay",
        "allowances",
        "deductions",
        "net_salary",
    ]
    difference = expr(
        "net_salary - (base_salary + overtime_pay + allowances - deductions)"
    )
    lower, upper = (
        expr("base_salary + overtime_pay") * rate for rate in deduction_range
    )
    # A correction payslip can have negative pay, which swaps the lower and upper bounds.
    is_in_range = col("deductions").between(least(lower, upper), greatest(lower, upper))
    finding = (
        when(difference.isNull(), "incomplete")
        .when(difference != 0, "does_not_add_up")
        .when(~is_in_range, "unusual_deductions")
    )
    payslips = payroll.select(
        "payroll_id", "payment_period", *amount_columns
    ).distinct()
    return run_audit(
        payslips.withColumn("finding", finding), col("finding").isNotNull()
    )


def summarize_by_department(payroll: DataFrame) -> DataFrame:
    """Aggregate payslip count, headcount, gross pay and stored net pay per department."""
    totals = payroll.groupBy("department").agg(
        count("*").alias("slips"),
        count_distinct("employee_id").alias("employees"),
        money(total(gross_pay())).alias("gross_total"),
        money(total("net_salary")).alias("net_total"),
    )
    return totals.withColumn("net_mean", safe_divide("net_total", "slips"))


def compute_labour_cost(pay_items: DataFrame) -> DataFrame:
    """Aggregate monthly pay per ``cost_center`` from ``posting_date`` and signed ``amount``."""
    return (
        pay_items.filter(col("posting_date").isNotNull())
        .groupBy(year_month("posting_date").alias("year_month"), "cost_center")
        .agg(
            count("*").alias("item_count"),
            money(sum_where("amount", "amount > 0")).alias("gross_pay"),
            money(sum_where("-amount", "amount < 0")).alias("withheld"),
        )
        .withColumn("net_pay", money(col("gross_pay") - col("withheld")))
    )
