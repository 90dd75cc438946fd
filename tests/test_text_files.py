"""Line order, file names and sorted output are preserved when files span many partitions."""

import pytest

from shelfmate.operators.validation import validate_rating_files, validate_shop_files
from shelfmate.sources.tables import LINES_SCHEMA
from shelfmate.sources.text import (
    restore_line_files,
    scan_text_lines,
    write_sorted_lines,
)
from tests.helpers import read_part_lines, rows, table, write_files


@pytest.fixture(scope="module")
def splitting(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def read_ordered_lines(session, path):
    return [row.line for row in scan_text_lines(session, path).orderBy("seq").collect()]


def test_seq_orders_by_file_name_then_position(splitting, tmp_path):
    line_counts = {"a b": 9, "a!": 700, "b": 3}
    files = {
        name: [f"{name} {n}" for n in range(n_lines)]
        for name, n_lines in line_counts.items()
    }
    files["b"] += ["", "  ", "茶杯\t"]
    assert read_ordered_lines(splitting, write_files(tmp_path, **files)) == sum(
        files.values(), []
    )


@pytest.mark.parametrize("keep_names", [False, True])
def test_archive_round_trips_through_text_files(splitting, tmp_path, keep_names):
    lines = [f" line\t{n} " if n % 9 else "" for n in range(300)]
    archive = [(7 * n, f"week{n // 200}.txt", line) for n, line in enumerate(lines)]
    restore_line_files(
        table(splitting, archive[::-1], LINES_SCHEMA), str(tmp_path / "out"), keep_names
    )
    assert read_ordered_lines(splitting, str(tmp_path / "out")) == lines


@pytest.mark.parametrize("keep_names", [False, True])
def test_leading_byte_order_mark_is_preserved(splitting, tmp_path, keep_names):
    lines = [f"\ufeff{n}" for n in range(60)]
    archive = [(n, f"week{n // 11}.txt", line) for n, line in enumerate(lines)]
    restore_line_files(
        table(splitting, archive, LINES_SCHEMA), str(tmp_path / "out"), keep_names
    )
    assert read_ordered_lines(splitting, str(tmp_path / "out")) == lines


def test_output_is_sorted_numerically_across_files_and_hot_key_is_split(
    splitting, tmp_path
):
    skewed_df = splitting.range(0, 900, 1, 6).selectExpr(
        "if(id % 3 > 0, 17, 50 - id DIV 9) AS key"
    )
    write_sorted_lines(
        skewed_df.selectExpr("key", "string(key) AS line"), "key", str(tmp_path / "out")
    )
    assert [*map(int, read_part_lines(tmp_path / "out"))] == sorted(
        row.key for row in skewed_df.collect()
    )
    assert (
        max(len(part.read_text().split()) for part in (tmp_path / "out").glob("part-*"))
        < 400
    )


def test_first_invalid_line_number_is_relative_to_its_file(splitting, tmp_path):
    valid_lines = ["1,2,3"] * 500
    input_dir = write_files(
        tmp_path,
        **{
            "a+b 1": [*valid_lines, "1,x,3", *valid_lines, "", "1,2"],
            "c": valid_lines[:2],
        },
    )
    assert set(rows(validate_rating_files(scan_text_lines(splitting, input_dir)))) == {
        ("a+b 1.txt", 1003, 1000, 1, 1, 1, 501, False),
        ("c.txt", 2, 2, 0, 0, 0, None, True),
    }


def test_orphan_order_check_matches_products_across_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path, a=["9 d 01 1", "junk"], b=["1 pen 2", "9 d 2 1"], c=["x pen 2"]
    )
    assert set(rows(validate_shop_files(scan_text_lines(spark, input_dir)))) == {
        ("a.txt", 2, 0, 1, 0, 1, 0, True),
        ("b.txt", 2, 1, 1, 0, 0, 1, False),
        ("c.txt", 1, 0, 0, 1, 0, 0, False),
    }
