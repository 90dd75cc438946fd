"""Daily counts are repartitioned before being expanded into their sliding windows."""

from shelfmate.streaming.activity import TrendingItems
from tests.helpers import NEW_YEAR, make_events_df, get_plan_operators


def test_window_totals_are_aggregated_without_shuffle(spark, tmp_path):
    events_df = make_events_df(
        spark, [(n, n, n % 3 // 2, 1.0, NEW_YEAR) for n in range(9)]
    )
    rankings_df = (
        TrendingItems(spark, str(tmp_path / "charts"))
        .changes(events_df)["charts"]
        .upserted
    )
    aggregate_subplan = get_plan_operators(rankings_df).split("HashAggregate", 1)[1]
    assert "Exchange" not in aggregate_subplan.split("Join")[0]
    actual = rankings_df.select("rank", "item_id", "n_events").collect()
    assert sorted(actual) == [(1, 0, 6)] * 7 + [(2, 1, 3)] * 7
