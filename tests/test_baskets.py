"""Tests that basket suggestion votes are exploded and aggregated without a shuffle in between."""

from shelfmate.operators.baskets import suggest_basket_items
from tests.helpers import get_plan_operators, rows, table


def test_exploded_votes_are_not_shuffled_for_large_catalogue(cramped):
    order_lines = [
        ("a", 1),
        ("a", 2),
        ("a", 3),
        ("b", 1),
        ("b", 2),
        ("b", 2),
        ("c", 1),
        ("d", 9),
    ]
    result_df = suggest_basket_items(
        table(cramped, order_lines, "order_id string, product_key bigint")
    )
    above_explode, *below_explode = get_plan_operators(result_df).split("Generate")
    assert below_explode and "Exchange" not in above_explode
    assert rows(result_df) == {("b", 3, 2): 1, ("c", 2, 2): 1}
