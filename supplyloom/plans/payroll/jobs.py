"""Jobs that recompute and audit payslips and aggregate labour cost."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from supplyloom.operators import orders, payroll
from supplyloom.operators.payroll import PayRates
from supplyloom.plans import quality_check
from supplyloom.sources.bronze import ORDER_TABLES, Bronze
from supplyloom.sources.output import Output


def payroll_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rates: PayRates = PayRates(),
) -> DataFrame:
    """Recompute factory overtime, deductions and net pay, and write the result to ``pay_slips``.

    Returns one row per payslip. A factory worker's overtime is derived from their site's order and
    unit counts for the month, where the site is the second segment of the employee ID. Overtime is
    unchanged for other employees. Each deduction is truncated to whole yen separately.
    """
    items, headers, source_payslips = Bronze(spark, input_dir).tables(
        *ORDER_TABLES, "payroll"
    )
    payslips = payroll.recompute_payslips(
        source_payslips, orders.location_month_volume(items, headers), rates
    )
    return Output(spark, output_dir).write("pay_slips", payslips)


@quality_check()
def pay_slip_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    usual_deductions: tuple[Decimal, Decimal] = payroll.EXPECTED_DEDUCTION_RANGE,
) -> DataFrame:
    """Find payslips with missing amounts, inconsistent totals or an out-of-range deduction rate.

    Reports treat a missing amount as 0, so an incomplete payslip understates labour cost. Each
    payslip appears once, with its first ``finding``. Also writes counts to ``pay_slip_summary``.
    """
    audit = payroll.audit_payslips(Bronze(spark, input_dir).payroll, usual_deductions)
    written = Output(spark, output_dir).write_all(
        pay_slip_audit=audit.violations, pay_slip_summary=audit.summary
    )
    return written["pay_slip_audit"]


def payroll_by_department(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate headcount, gross pay and net pay by department.

    Covers all periods and uses net pay as recorded on the payslips.
    """
    return payroll.summarize_by_department(Bronze(spark, input_dir).payroll)


def payroll_long_layout(*, pay_items: DataFrame) -> DataFrame:
    """Compute monthly labour cost per cost centre from long-format payroll (one row per pay item).

    ``pay_items`` must have ``posting_date``, ``cost_center`` and a signed ``amount``: positive for
    gross pay and negative for deductions. Items without a posting date are excluded.
    """
    return payroll.compute_labour_cost(pay_items)
