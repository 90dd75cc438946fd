"""End-to-end tests of the text file jobs against hand-computed results. Bad lines are synthetic."""

import pytest
from pyspark.errors import PySparkException

from shelfmate import cli
from shelfmate.plans import staged
from shelfmate.plans.enrichment import enrich_order_files
from shelfmate.plans.recommendation import recommend_from_files
from shelfmate.sources.stages import persist_stage
from shelfmate.sources.text import scan_text_lines
from tests.helpers import read_part_lines, rows, snapshot_mtimes, table, write_files
from tests.losses import losing_shuffle_output

SHOP_LINES = [
    "1 pen 2.50",
    "1001 20240105 1 3",
    "1002 20240105 2 1",
    "2 ink 10",
    "3 pad 4.0",
    "junk",
    "",
    "1003 2024-01-06 001 2",
    "a b c d e",
    "1002 20240105 2 1",
]
EXPECTED_ENRICHED_LINES = [
    "1001 20240105 1 pen 2.50 3",
    "1003 2024-01-06 001 pen 2.50 2",
    "1002 20240105 2 ink 10 1",
    "1002 20240105 2 ink 10 1",
]
RATINGS = {
    "first": ["1,10,5.0", "1,20,3.0", "2,10,2.0,1700000000", "2,20,5.0", "2,30,4.0"],
    "second": ["2,20,2.5", "3,30,4.5", "3,40,1.0", "4,50,3.0", "3000000000,1,10000000"],
}
EXPECTED_RECOMMENDATIONS = [
    "1\t10:16.0 20:16.0 30:8.0",
    "2\t10:13.0 20:13.0 30:12.5 40:4.0",
    "3\t30:10.0 40:5.5 10:4.5 20:4.5",
    "4\t50:3.0",
    "3000000000\t1:1.0E7",
]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_enriches_orders_with_products(session, tmp_path, output):
    enrich_order_files(session, write_files(tmp_path / "in", shop=SHOP_LINES), output)
    assert read_part_lines(output) == EXPECTED_ENRICHED_LINES


def test_uses_product_from_last_file_and_accepts_zero_key(spark, tmp_path, output):
    later_lines = ["1 quill 9", "0 clip 1", "1005 20240108 0 7  "]
    enrich_order_files(
        spark, write_files(tmp_path / "in", a=SHOP_LINES, b=later_lines), output
    )
    updated_lines = [
        line.replace("pen 2.50", "quill 9") for line in EXPECTED_ENRICHED_LINES
    ]
    assert read_part_lines(output) == ["1005 20240108 0 clip 1 7", *updated_lines]


@pytest.mark.parametrize(
    "line, problem",
    [
        ("1004 20240107 99 1", "order 1004 names unknown product 99"),
        ("4 red pen 3", "invalid product id in order line"),
        ("2147483648 big 1", "invalid product id in product line"),
    ],
)
def test_invalid_line_fails_strict_run_and_is_skipped_in_lenient_run(
    spark, tmp_path, output, line, problem
):
    input_dir = write_files(tmp_path / "in", shop=[*SHOP_LINES, line])
    with pytest.raises(PySparkException, match=problem):
        enrich_order_files(spark, input_dir, output)
    assert [path.name for path in tmp_path.iterdir()] == ["in"]
    enrich_order_files(spark, input_dir, output, strict=False)
    assert read_part_lines(output) == EXPECTED_ENRICHED_LINES


def test_strict_run_fails_without_products(session, tmp_path, output):
    with pytest.raises(PySparkException, match="unknown product 1"):
        enrich_order_files(
            session, write_files(tmp_path / "in", shop=["7 day 1 1"]), output
        )


def test_large_feed_is_scanned_twice_and_hot_product_spans_part_files(
    spark, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def scan_with_row_count(*args):
        lines_df = scan_text_lines(*args)
        return lines_df.mapInArrow(count_rows, lines_df.schema)

    keys = [-(2**31), *range(-50, 50), 2**31 - 2, 2**31 - 1]
    order_product_keys = [
        keys[n % len(keys)] if n % 2 else keys[-2] for n in range(60_000)
    ]
    feed = [
        *(f"{n} day {key} 1" for n, key in enumerate(order_product_keys)),
        *(f"{k} pen 2" for k in keys),
    ]
    monkeypatch.setattr(
        "shelfmate.plans.enrichment.scan_text_lines", scan_with_row_count
    )
    enrich_order_files(
        spark, write_files(tmp_path / "in", shop=feed), str(tmp_path / "out")
    )
    assert rows_read.value == 2 * len(feed)

    output_lines = read_part_lines(str(tmp_path / "out"))
    assert sorted(output_lines) == sorted(
        f"{n} day {key} pen 2 1" for n, key in enumerate(order_product_keys)
    )
    assert [int(line.split()[2]) for line in output_lines] == sorted(order_product_keys)
    line_counts = [
        part.read_text().count("\n") for part in (tmp_path / "out").glob("part-*")
    ]
    assert max(line_counts) < len(order_product_keys) / 4


def test_both_jobs_recover_from_lost_shuffle_output(spark, tmp_path):
    shop_dir = write_files(tmp_path / "a", shop=SHOP_LINES)
    ratings_dir = write_files(tmp_path / "b", **RATINGS)
    with losing_shuffle_output(spark):
        enrich_order_files(spark, shop_dir, f"{shop_dir}-out")
        recommend_from_files(spark, ratings_dir, f"{ratings_dir}-out")
    assert (
        read_part_lines(f"{shop_dir}-out"),
        read_part_lines(f"{ratings_dir}-out"),
    ) == (EXPECTED_ENRICHED_LINES, EXPECTED_RECOMMENDATIONS)


def test_writes_one_recommendation_line_per_user(session, tmp_path, output):
    scratch_dir = write_files(tmp_path / "scratch", keep=["somebody else's file"])
    recommend_from_files(
        session, write_files(tmp_path / "in", **RATINGS), output, scratch_dir
    )
    assert read_part_lines(output) == EXPECTED_RECOMMENDATIONS
    assert [path.name for path in snapshot_mtimes(scratch_dir)] == ["keep.txt"]


def test_full_range_user_ids_are_sorted_across_part_files(spark, tmp_path, output):
    range_starts = -(2**63), -500, 2**53 - 2000, 2**63 - 5000
    users = [start + n for start in range_starts for n in range(5000)]
    input_dir = write_files(
        tmp_path / "in", all=[f"{user},{user % 7},2" for user in users[::-1]]
    )
    recommend_from_files(spark, input_dir, output)
    assert [int(line.split("\t")[0]) for line in read_part_lines(output)] == users
    assert len(list((tmp_path / "out").glob("part-*"))) > 2


def test_strict_recommendation_run_fails_without_writing_output(
    spark, tmp_path, output
):
    input_dir = write_files(tmp_path / "in", header=["user,item,rating"], **RATINGS)
    with pytest.raises(PySparkException, match="invalid rating line: user,item,rating"):
        recommend_from_files(spark, input_dir, output)
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


@pytest.mark.parametrize("job", [enrich_order_files, recommend_from_files])
def test_empty_input_produces_empty_output(spark, tmp_path, output, job):
    job(spark, write_files(tmp_path / "in", empty=[]), output)
    assert read_part_lines(output) == [] and (tmp_path / "out" / "_SUCCESS").exists()


@pytest.mark.parametrize(
    "job", [enrich_order_files, recommend_from_files, staged.store_user_vectors]
)
def test_existing_output_directory_is_rejected_and_unchanged(spark, tmp_path, job):
    existing_dir = write_files(tmp_path / "out", keep=["earlier output"])
    mtimes_before = snapshot_mtimes(existing_dir)
    with pytest.raises(FileExistsError):
        job(spark, write_files(tmp_path / "in", empty=[]), existing_dir)
    assert snapshot_mtimes(existing_dir) == mtimes_before


def test_item_in_only_one_stage_table_gets_empty_arrays(spark, tmp_path, output):
    counts_dir = str(tmp_path / "counts")
    ratings_dir = str(tmp_path / "ratings")
    counts_schema = "item_id int, other_item_ids array<int>, n_users array<bigint>"
    persist_stage(table(spark, [(1, [1, 5], [2, 1])], counts_schema), counts_dir)
    rating_rows = [(2, 9, 1.0), (2, 8, 4.0)]
    persist_stage(
        table(spark, rating_rows, "item_id int, user_id bigint, rating double"),
        ratings_dir,
    )
    assert set(
        rows(staged.store_item_profiles(spark, counts_dir, ratings_dir, output))
    ) == {
        (1, (), (), (1, 5), (2, 1)),
        (2, (8, 9), (4.0, 1.0), (), ()),
    }


def test_restart_reuses_completed_stages_and_reruns_incomplete_stage(
    spark, tmp_path, output
):
    input_dir = write_files(tmp_path / "in", **RATINGS)
    scratch_dir = tmp_path / "scratch"
    first_job = staged.StagedRecommendation(spark, input_dir, str(scratch_dir))
    first_job.run(until="count_vectors")
    assert first_job.report == {"user_vectors": "ran", "count_vectors": "ran"}
    write_files(
        next(scratch_dir.iterdir()) / "item_ratings" / "attempt-0001", part=["cut off"]
    )
    mtimes_before = snapshot_mtimes(scratch_dir)

    restarted_job = staged.StagedRecommendation(spark, input_dir, str(scratch_dir))
    restarted_job.write(output)
    assert list(restarted_job.report.values()) == [
        "reused",
        "reused",
        "ran",
        "ran",
        "ran",
    ]
    assert mtimes_before.items() <= snapshot_mtimes(scratch_dir).items()
    assert read_part_lines(output) == EXPECTED_RECOMMENDATIONS


def test_changed_input_invalidates_stages_and_failure_is_reported(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", **RATINGS)
    scratch_dir = str(tmp_path / "scratch")
    staged.StagedRecommendation(spark, input_dir, scratch_dir).run(until="user_vectors")
    write_files(tmp_path / "in", third=["not a rating"])
    job = staged.StagedRecommendation(spark, input_dir, scratch_dir)
    with pytest.raises(PySparkException):
        job.run()
    assert job.report == {"user_vectors": "failed"}


def test_cli_runs_both_jobs_and_reports_invalid_files(spark, tmp_path):
    shop_dir = write_files(tmp_path / "shop", shop=[*SHOP_LINES, "4 red pen 3"])
    ratings_dir = write_files(tmp_path / "ratings", **RATINGS)
    assert cli.main(["enrich-orders", shop_dir, f"{tmp_path}/a", "--lenient"]) == 0
    assert (
        cli.main(
            [
                "recommend",
                ratings_dir,
                f"{tmp_path}/b",
                f"{tmp_path}/scratch",
                "-k",
                "1",
            ]
        )
        == 0
    )
    assert cli.main(["validate", "shop", shop_dir, f"{tmp_path}/c"]) == 1
    assert cli.main(["validate", "ratings", ratings_dir, f"{tmp_path}/d"]) == 0
    assert read_part_lines(tmp_path / "a") == EXPECTED_ENRICHED_LINES
    assert read_part_lines(tmp_path / "b") == [
        line.split(" ")[0] for line in EXPECTED_RECOMMENDATIONS
    ]


def test_cli_writes_named_query_result(spark, data_root, output):
    assert cli.main(["query", "latest_products", f"{data_root}/sf0.001", output]) == 0
    assert spark.read.parquet(output).columns == ["product_key", "seq", "name", "price"]
