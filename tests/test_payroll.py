"""Tests for pay slips and labour cost. All pay figures are synthetic."""

from datetime import date
from decimal import Decimal

from supplyloom.operators.payroll import PayRates
from supplyloom.plans.payroll import jobs
from tests.sample_rows import header, line, collect_sorted


def test_only_manufacturing_overtime_depends_on_order_volume(spark, given):
    slip = dict(
        employee_id="EMP-L-X-1",
        payment_period="2025-01",
        base_salary=1000,
        overtime_pay=7,
    )
    folder = given(
        order_header=[header("1"), header("without lines")],
        order_item=[line("1", 52)],
        payroll=[
            dict(slip, payroll_id=d, department=d) for d in ("manufacturing", "sales")
        ],
    )
    rates = PayRates(least_overtime=0, deduction_rates=(Decimal("0.1"), Decimal("0.1")))
    slips = jobs.payroll_run(spark, folder, rates=rates)
    assert collect_sorted(
        slips, "payroll_id", "overtime_pay", "deductions", "net_salary"
    ) == [
        ("manufacturing", 9000, 2000, 8000),
        ("sales", 7, 200, 807),
    ]


def test_negative_pay_items_count_as_deductions(spark):
    payday = date(2025, 1, 25)
    items = [
        (payday, "K1", 100),
        (payday, "K1", -30),
        (payday, None, 0),
        (None, "K1", 999),
    ]
    pay_items = spark.createDataFrame(
        items, "posting_date date, cost_center string, amount int"
    )
    costs = collect_sorted(jobs.payroll_long_layout(pay_items=pay_items))
    assert costs == [("2025-01", "K1", 2, 100, 30, 70), ("2025-01", None, 1, 0, 0, 0)]


def test_pay_slip_audit_flags_nulls_wrong_totals_and_unusual_deductions(
    spark, given, output
):
    amounts = {
        "sound": (1000, 0, 50, 220, 830),
        "sound correction": (0, -100, 0, -25, -75),
        "incomplete": (1000, None, 50, 220, 830),
        "does_not_add_up": (1000, 0, 50, 220, 831),
        "unusual_deductions": (1000, 0, 50, 271, 779),
    }
    columns = ["base_salary", "overtime_pay", "allowances", "deductions", "net_salary"]
    slips = [
        dict(zip(columns, values), payroll_id=name) for name, values in amounts.items()
    ]
    findings = jobs.pay_slip_audit(spark, given(payroll=slips * 2), output.folder)
    invalid_ids = sorted(name for name in amounts if not name.startswith("sound"))
    assert collect_sorted(findings, "payroll_id", "finding") == list(
        zip(invalid_ids, invalid_ids)
    )
    assert collect_sorted(output.read("pay_slip_summary"), "checked", "failed") == [
        (5, 3)
    ]
