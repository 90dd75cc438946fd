"""Test that order totals are aggregated in tasks of bounded size."""

from decimal import Decimal

from shelfmate.operators.revenue import order_totals
from tests.helpers import get_plan_operators, rows, table


def totals(session):
    order_lines = [("big", n % 2, "2") for n in range(20)] + [
        ("a", 1, "3"),
        ("a", None, "1"),
    ]
    order_lines += [("b", 0, "1"), (None, 1, "1")]
    orders_df = table(
        session, order_lines, "order_id string, product_key bigint, quantity string"
    )
    return order_totals(
        orders_df, table(session, [(1, "1.50")], "product_key bigint, price string")
    )


def test_totals_for_regular_and_large_orders(session):
    expected = [
        ("big", 20, 2, 10, 30),
        ("a", 2, 1, 1, Decimal("4.5")),
        ("b", 1, 1, 1, None),
    ]
    assert rows(totals(session)) == dict.fromkeys(expected, 1)


def test_no_partial_aggregation_before_shuffle(spark):
    pre_shuffle_plan = get_plan_operators(totals(spark)).split("Exchange", 1)[1]
    assert "Aggregate" not in pre_shuffle_plan
