"""Test input line validation and invalid line handling. All malformed input is synthetic."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from shelfmate.functions import parsing
from shelfmate.operators import ingest
from shelfmate.plans import loading
from tests.helpers import rows, table

RATING_LINES = {
    "1,2,3": (1, 2, 3.0),
    "+1,02, 3\t": (1, 2, 3.0),
    "-9223372036854775808,-2147483648,.5": (-(2**63), -(2**31), 0.5),
    '000000000000000000000007,0,5.,"x,,': (7, 0, 5.0),
    "1,2,-4.5E+1": (1, 2, -45.0),
    "": "bad_user",
    "user,item,rating": "bad_user",
    " 1,2,3": "bad_user",
    "1 ,2,3": "bad_user",
    "9223372036854775808,2,3": "bad_user",
    "1": "bad_item",
    "1, 2,3": "bad_item",
    "1,2147483648,x": "bad_item",
    "1,2": "bad_rating",
    "1,2,,4": "bad_rating",
    **{
        f"1,2,{r}": "bad_rating"
        for r in ["NaN", "Infinity", "1e999", "4f", "0x1p2", "４", "."]
    },
}

SHOP_LINES = {
    "1 pen 2.50": ("product", 1),
    "+01  2.50  ": ("product", 1),
    "0 tea tin\t 3": ("product", 0),
    "2147483648 big 1": ("product", None),
    "9 20240105 -3 2": ("order", -3),
    " 20240105 17 3": ("order", 17),
    "4 red pen 3": ("order", None),
    "9  20240105 3 1": ("unknown", None),
    "1\tpen\t2": ("unknown", None),
    "   ": ("unknown", None),
}


def make_numbered_lines_df(spark, lines):
    return table(spark, list(enumerate(lines)), "seq bigint, line string")


def test_every_rating_line_is_loaded_or_quarantined(spark, tmp_path):
    loaded = loading.load_ratings(
        make_numbered_lines_df(spark, RATING_LINES), f"{tmp_path}/out", strict=False
    )
    cases = list(enumerate(RATING_LINES.items()))
    valid = [(seq, *result) for seq, (_, result) in cases if isinstance(result, tuple)]
    invalid = [
        (seq, line, result) for seq, (line, result) in cases if isinstance(result, str)
    ]
    assert rows(loaded.table) == Counter(valid)
    assert rows(loaded.quarantine) == Counter(invalid)


def test_shop_lines_are_classified_by_field_count_only(spark):
    records_df = ingest.derive_join_key(
        ingest.classify_records(make_numbered_lines_df(spark, SHOP_LINES))
    )
    assert {
        row.line: (row.kind, row.product_key) for row in records_df.collect()
    } == SHOP_LINES


def test_shop_load_preserves_raw_fields_and_quarantines_invalid_keys(spark, tmp_path):
    lines_df = make_numbered_lines_df(spark, SHOP_LINES)
    products = loading.load_products(lines_df, str(tmp_path / "products"), strict=False)
    orders = loading.load_orders(lines_df, str(tmp_path / "orders"), strict=False)
    assert set(rows(products.table)) == {
        (0, 1, "pen", "2.50"),
        (1, 1, "", "2.50"),
        (2, 0, "tea tin\t", "3"),
    }
    assert set(rows(orders.table)) == {
        (4, "9", "20240105", "-3", "2", -3),
        (5, "", "20240105", "17", "3", 17),
    }
    assert rows(products.quarantine) == {(3, "2147483648 big 1"): 1}
    assert rows(orders.quarantine) == {(6, "4 red pen 3"): 1}


@pytest.mark.parametrize(
    "load, good, bad",
    [
        (loading.load_ratings, "1,2,3", "1,2,NaN"),
        (loading.load_products, "4 red pen 3", "P1 pen 3"),
        (loading.load_orders, "P1 pen 3", "4 red pen 3"),
    ],
)
def test_strict_load_fails_only_on_invalid_lines_of_its_record_type(
    spark, tmp_path, load, good, bad
):
    with pytest.raises(PySparkException, match=bad):
        load(make_numbered_lines_df(spark, [good, bad]), str(tmp_path / "out"))
    assert list(tmp_path.iterdir()) == []
    assert (
        load(
            make_numbered_lines_df(spark, [good]), str(tmp_path / "out")
        ).quarantine.count()
        == 0
    )


def test_strict_validation_is_not_optimised_away_by_downstream_join(spark):
    ratings_df = ingest.ingest_ratings(
        make_numbered_lines_df(spark, ["1,2,3", "x,2,3"])
    )
    with pytest.raises(PySparkException, match="invalid rating line: x,2,3"):
        ratings_df.join(spark.range(5).toDF("user_id"), "user_id").count()


@pytest.mark.parametrize(
    "parse, valid, invalid",
    [
        (
            parsing.parse_quantity,
            {"02": 2, "-3": -3},
            ["+2", " 2", "2\n", "1.5", "1234567890", ""],
        ),
        (
            parsing.parse_price,
            {"4": 4, "2.1": Decimal("2.1")},
            ["1.999", "-1", "1e2", "2.", "2\n"],
        ),
        (
            parsing.parse_day,
            {"20240229": date(2024, 2, 29), "2024-12-31": date(2024, 12, 31)},
            ["20230229", "2024-1-5", "2024-0105", "00000101", "2024-01-05 ", "202401"],
        ),
    ],
)
def test_order_field_parsers_require_full_match(spark, parse, valid, invalid):
    parsed_df = make_numbered_lines_df(spark, [*valid, *invalid]).select(
        "line", parse(col("line"))
    )
    assert dict(parsed_df.collect()) == {**valid, **dict.fromkeys(invalid)}
