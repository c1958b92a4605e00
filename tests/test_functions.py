"""Tests for column expressions against hand-calculated results."""

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from statistics import NormalDist

import pytest
from pyspark.sql.functions import lit

from supplyloom.functions import amounts, dates, ids, statistics
from supplyloom.operators.payroll import PayRates, compute_factory_overtime
from supplyloom.operators.purchase_orders import compute_line_amounts
from supplyloom.operators.shipping import delivery_status


@pytest.fixture
def values(spark):
    return lambda *columns: list(spark.sql("SELECT 1").select(*columns).collect()[0])


def number(text):
    return lit(Decimal(text))


def moment(text):
    return lit(text).cast("timestamp_ntz")


def test_truncation_rounds_toward_zero_and_division_is_exact(values):
    assert values(
        amounts.truncate(number("1.99")),
        amounts.truncate(number("-1.99")),
        amounts.truncated_divide(number("4400"), number("1.1")),
        amounts.truncated_divide(number("-4401"), number("1.1")),
    ) == [1, -1, 4000, -4000]


def test_money_avoids_double_rounding(values):
    # 0.004545 with tax is 0.0049995, which would become 0.01 if first rounded to six places.
    net = number("0.004545").cast("decimal(38,6)")
    assert values(
        amounts.money(amounts.add_tax(net)), amounts.money(number("-0.005"))
    ) == [
        Decimal("0.00"),
        Decimal("-0.01"),
    ]


def test_ratios_round_half_up_and_return_null_for_zero_denominator(values):
    assert values(
        amounts.rounded_ratio(number("1.1"), number("704")),
        amounts.rounded_ratio(number("1"), number("0")),
        amounts.safe_divide(number("1"), number("0")),
    ) == [0.001563, None, None]


def test_prorate_preserves_precision_for_large_amounts(spark):
    rng = random.Random(5)

    def random_decimal(digits):
        return Decimal(f"{rng.randrange(-(10**digits), 10**digits) or 1}e-6")

    cases = [
        (random_decimal(n), random_decimal(n - 1), random_decimal(n))
        for n in [8, 14, 20, 24] * 25
    ]
    df = spark.createDataFrame(
        cases, "a decimal(34,10), p decimal(38,6), w decimal(38,6)"
    )
    for a, p, w, share in df.select("*", amounts.prorate("a", "p", "w")).collect():
        assert abs(
            Fraction(share) - Fraction(a) * Fraction(p) / Fraction(w)
        ) < Fraction(1, 10**10)


def test_billing_date_is_end_of_next_month(values):
    ship_times = [moment("2025-01-31 23:59:59"), moment("2025-12-10 00:00:00")]
    assert values(*map(dates.billing_date, ship_times)) == [
        date(2025, 2, 28),
        date(2026, 1, 31),
    ]


def test_month_helpers():
    assert dates.last_day("2024-02") == date(2024, 2, 29)
    assert dates.previous_month("2025-01") == "2024-12"
    with pytest.raises(ValueError):
        dates.first_day("2025-1")


def test_hours_ignore_daylight_saving(values):
    hours = dates.whole_hours_between(
        moment("2025-03-09 01:00:00"), moment("2025-03-09 04:59:59")
    )
    assert values(hours) == [3]


def test_parse_timestamp_accepts_only_complete_valid_dates(values):
    cases = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024/2/29": datetime(2024, 2, 29),
        " 2024年12月1日 7:05 ": datetime(2024, 12, 1, 7, 5),
        "2023/02/30": None,
        "2023-01-01 25:00": None,
        "2023": None,
        "不明": None,
    }
    assert values(*(dates.parse_timestamp(lit(text)) for text in cases)) == list(
        cases.values()
    )


def test_zero_pad_does_not_truncate(values):
    assert values(*(ids.zero_pad(lit(n), 3) for n in (7, 999, 1000))) == [
        "007",
        "999",
        "1000",
    ]


def test_drop_id_segment_only_changes_five_segment_ids(values):
    inputs = ["BOM-AAA-B11-S1-001", "BOM-X-001", "a-b-c--"]
    shortened = values(*(ids.drop_id_segment(lit(text), 4, of=5) for text in inputs))
    assert shortened == ["BOM-AAA-B11-001", "BOM-X-001", "a-b-c-"]


def test_map_by_prefix_uses_first_matching_rule(values):
    rules = [("INT-", "interior"), ("INT-SEAT-", "seat")]
    inputs = [lit("INT-SEAT-1"), lit("int-1"), lit(None).cast("string")]
    actual = values(*(ids.map_by_prefix(value, rules, "other") for value in inputs))
    assert actual == ["interior", "other", "other"]


@pytest.mark.parametrize(
    ("first", "length"), [(512, 512), (1 << 20, 1024), (1 << 34, 1 << 24)]
)
def test_id_block_groups_contiguous_ids_with_same_prefix(values, first, length):
    same_block_ids = [f"PO-2025-{first:09d}", f"PO-2025-{first + length - 1}"]
    other_ids = [
        f"PO-2025-{first + length:09d}",
        f"PO-2025-{first - 1:09d}",
        f"PO-2024-{first:09d}",
    ]
    other_ids += ["no digits", "", "9" * 30]
    blocks = values(
        *(ids.id_block(lit(value), 512) for value in same_block_ids + other_ids)
    )
    assert blocks[0] == blocks[1] and len(set(blocks)) == 1 + len(other_ids)


def test_normal_loss(values):
    normal = NormalDist()
    z_scores = [-3.0, 0.0, 0.5, 1.28, 3.2, 4.0]
    expected = [normal.pdf(z) - z * (1 - normal.cdf(z)) for z in z_scores]
    actual = values(*(statistics.normal_loss(f"double({z})") for z in z_scores))
    assert actual == pytest.approx(expected, abs=1e-13)


def test_line_amounts(values):
    line_amounts = compute_line_amounts(
        number("3"), number("1235"), Decimal("0.1"), surcharge=500 - 100
    )
    assert values(*line_amounts.values()) == [3705, 370, 4075, 4475]


def test_delivery_is_delayed_only_after_promised_time(values):
    promised_at = moment("2025-01-01 17:00:00")
    arrivals = [moment(None), promised_at, moment("2025-01-01 17:00:01")]
    statuses = values(*(delivery_status(arrival, promised_at) for arrival in arrivals))
    assert statuses == ["in_transit", "delivered", "delayed"]


def test_overtime_is_clamped_to_limits(values):
    volumes = [(8, 70), (1, 1), (40, 40)]
    pay = values(
        *(
            compute_factory_overtime(lit(n), lit(units), PayRates())
            for n, units in volumes
        )
    )
    assert pay == [42_000, 20_000, 150_000]
