"""List-based counts of pairs that occur in multiple groups match a brute-force count."""

import random
from collections import Counter

from shelfmate.operators.pairs import symmetrize, count_repeated_pairs
from shelfmate.session import HOT_KEY_ROWS, PAIR_TILE_SIDE
from tests.helpers import count_cooccurrences, rows, table


def test_counts_are_exact_with_small_batches_hot_keys_large_groups_and_duplicates(
    spark,
):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    session.conf.set(HOT_KEY_ROWS.key, 25)
    session.conf.set(PAIR_TILE_SIDE.key, 8)
    groups = [{10, 20, *rng.sample(range(60), 3 if n else 11)} for n in range(70)]
    members = [
        (n, item) for n, items in enumerate(groups + groups[1:30]) for item in items
    ]
    counts, large_groups = count_repeated_pairs(
        table(session, members, "group_id bigint, item_id int")
    )
    expected = Counter(
        (*pair, n) for pair, n in count_cooccurrences(members).items() if n > 1
    )
    assert large_groups is None and rows(symmetrize(counts)) == expected
