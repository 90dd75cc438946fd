"""Small synthetic inputs and pure-Python reference implementations for the tests."""

import math
import random
from collections import Counter, defaultdict
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmate.sources.tables import RATING_EVENTS_SCHEMA

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)


def make_arrow_table(records, ddl):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )


def table(spark, records, ddl):
    return spark.createDataFrame(make_arrow_table(records, ddl))


def rows(frame):
    """Collect a DataFrame as a multiset of tuples, converting list values to tuples."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in frame.collect()
    )


def fail_first_task_attempt(frame):
    """Make every task that reads the DataFrame fail at the end of its first attempt."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    return frame.mapInArrow(yield_then_fail, frame.schema)


def write_files(directory, **files):
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / f"{name}.txt").write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
    return str(directory)


def read_part_lines(directory):
    parts = sorted(Path(directory).glob("part-*"))
    return [line for part in parts for line in part.read_text("utf-8").split("\n")[:-1]]


def snapshot_mtimes(directory):
    """Map every file under a directory to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def generate_events(seed=0, n_events=360, first_seq=0):
    """Generate ratings with hot keys, isolated users, re-ratings, duplicates and invalid rows."""
    rng = random.Random(seed)
    rating_values = [-1.0, 0.0, 0.5, 1.0, 2.5, 3.0, 3.75, 4.0, 5.0]
    events = []
    for seq in range(first_seq, first_seq + n_events):
        user = (
            7
            if rng.random() < 0.3
            else rng.choice([-5, 5_000_000_000, *range(10, 40 + seed)])
        )
        item = (
            0
            if rng.random() < 0.3
            else rng.randrange(-2, 26 if user == 7 else 16 + seed)
        )
        offset = timedelta(days=rng.choice([0, 3, 30]), minutes=15 * rng.randrange(90))
        event = [seq, user, item, rng.choice(rating_values), NEW_YEAR + offset]
        if rng.random() < 0.08:
            event[rng.randrange(1, 5)] = None
        if rng.random() < 0.04:
            event[3] = rng.choice([math.nan, math.inf, -math.inf])
        events.append(tuple(event))
    isolated_ratings = [(90, 100, 0.0), (91, 101, 2.0), (91, 102, -2.0)]
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    events += [
        (first_seq + n_events + n, *record, epoch)
        for n, record in enumerate(isolated_ratings)
    ]
    events += rng.sample(events, n_events // 10)
    rng.shuffle(events)
    return events


def make_events_df(spark, events):
    return table(spark, events, RATING_EVENTS_SCHEMA)


def filter_valid_events(events):
    return [e for e in events if None not in e[1:4] and math.isfinite(e[3])]


def get_latest_ratings(events):
    """Return ``{(user, item): rating}``, using the first event with the highest ``seq``."""
    sorted_events = sorted(
        reversed(filter_valid_events(events)), key=lambda event: event[0]
    )
    return {(user, item): rating for _, user, item, rating, _ in sorted_events}


def make_ratings_df(spark, ratings):
    records = [(*pair, rating) for pair, rating in ratings.items()]
    return table(spark, records, "user_id bigint, item_id bigint, rating double")


def group_by_first(pairs):
    """Group ``(key, value)`` pairs into a mapping from each key to its set of values."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def count_cooccurrences(ratings):
    return Counter(
        (i, j)
        for items in group_by_first(ratings).values()
        for i in items
        for j in items
    )


def compute_expected_scores(ratings):
    scores = defaultdict(float)
    counts = count_cooccurrences(ratings)
    neighbors = group_by_first(counts)
    for (user, item), rating in ratings.items():
        for neighbor in neighbors[item]:
            scores[user, neighbor] += rating * counts[item, neighbor]
    return dict(scores)


def top_k_per_group(values, k=10):
    """Return top-k ``(group, rank, member, value)`` rows from ``{(group, member): value}``."""
    return Counter(
        (group, rank, member, values[group, member])
        for group, members in group_by_first(values).items()
        for rank, member in enumerate(
            sorted(members, key=lambda m: (-values[group, m], m))[:k], 1
        )
    )


def get_plan_operators(frame):
    """Return the operator tree of a DataFrame's physical plan as text, root first."""
    with redirect_stdout(StringIO()) as output:
        frame.explain("formatted")
    return output.getvalue().split("\n\n")[0]
