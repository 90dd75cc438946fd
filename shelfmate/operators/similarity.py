"""Pairs of users or items with a high Jaccard similarity, found without comparing all pairs.

A filter generates candidate pairs, and every candidate is then verified exactly. Items use prefix
filtering on their rarest raters, which has no false negatives. Users, whose rarest items may still
be popular, use MinHash LSH (Broder, 1997), which misses a qualifying pair with a small, known
probability.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shelfmate.operators.joins import fan_out_partitions, lookup_join, many_to_many_join
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import (
    filter_rows,
    inherit_size_bound,
    project,
    aggregate_by_keys,
)

# Accepted false negative rate for a pair exactly at the threshold. It is lower for closer pairs.
MISS_RATE = 0.005
# Spark disables code generation for an aggregation that is much wider than this.
HASHES_PER_ROW = 16
# Bitmap filter: each element of a set flips one bit of these words. Two sets differ in at least as
# many elements as their words do in bits (Sandes, Teodoro and Melo, 2020), which prunes most false
# positives.
PARITIES = ["parity_0", "parity_1"]

# Takes ``(set_id, size, element)`` rows and the threshold. Returns each set's ``bucket`` rows as
# the smaller set of a pair, with the number of shared buckets ``needed``, and as the larger set.
CandidateFilter = Callable[[DataFrame, float], tuple[DataFrame, DataFrame]]


def similar_items(
    ratings: DataFrame, threshold: float = 0.4, min_raters: int = 5
) -> DataFrame:
    """Find all item pairs whose rater sets have a Jaccard similarity of at least ``threshold``."""
    members = project(ratings, set_id="item_id", element="user_id")
    pairs = similar_sets(members, threshold, min_raters, rarest_elements)
    return pairs.toDF("item_id", "other_item_id", "n_users", "jaccard")


def similar_users(
    ratings: DataFrame, threshold: float = 0.8, min_items: int = 10
) -> DataFrame:
    """Find pairs of users who rated nearly the same items.

    The LSH bands are wide, so that sharing a few popular items does not make a pair a candidate.
    """
    members = project(ratings, set_id="user_id", element="item_id")
    lsh_filter = partial(minhash_bands, band_width=8, n_bands=32)
    pairs = similar_sets(members, threshold, min_items, lsh_filter)
    return pairs.toDF("user_id", "other_user_id", "n_items", "jaccard")


def set_fingerprint(element_col: str) -> Column:
    """Aggregate distinct elements into a 128-bit hash, which in practice only equal sets share."""
    hashes = (
        bit_xor(xxhash64(lit(seed), element_col)).alias(f"half_{seed}")
        for seed in (0, 1)
    )
    return struct(*hashes)


def similar_sets(
    members: DataFrame,
    threshold: float,
    min_size: int,
    candidate_filter: CandidateFilter,
) -> DataFrame:
    """Find similar sets among distinct ``(set_id, element)`` rows.

    Returns ``(set_id, other_set_id, n_shared, jaccard)``. Equal sets are deduplicated before the
    search, with the smallest id as their representative, so that duplicates do not skew every
    bucket.
    """
    members = materialize(members)
    sets = materialize(
        members.groupBy("set_id")
        .agg(count("*").alias("size"), set_fingerprint("element").alias("fingerprint"))
        .filter(col("size") >= min_size)
    )
    representatives = materialize(
        sets.groupBy("fingerprint", "size").agg(F.min("set_id").alias("leader"))
    )
    elements = lookup_join(
        members, project(representatives, "size", set_id="leader"), "set_id"
    )
    candidates = _candidate_pairs(
        *candidate_filter(inherit_size_bound(members, elements), threshold), threshold
    )
    similar_pairs = _count_shared_elements(materialize(candidates), members).filter(
        col("jaccard") >= threshold
    )

    with_self_pairs = similar_pairs.union(
        representatives.select("leader", "leader", "size", lit(1.0))
    )
    duplicates = lookup_join(sets, representatives, ["fingerprint", "size"]).select(
        "leader", "set_id"
    )
    return _expand_duplicate_sets(materialize(with_self_pairs), materialize(duplicates))


def rarest_elements(
    elements: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Bucket each set by its rarest elements, for prefix filtering (Wang, Li and Feng, 2012).

    If two sets share ``n`` elements, the ``c`` rarest of those are among the ``size - n + c``
    rarest of each set. An element that is in every set sorts last, and so is excluded.
    """
    frequencies = aggregate_by_keys(elements, "element", n_sets="count(*)")
    elements = materialize(lookup_join(elements, materialize(frequencies), "element"))
    histogram = aggregate_by_keys(elements, "set_id", "size", "n_sets", n="count(*)")
    n_rarer = expr("sum(n) OVER (PARTITION BY set_id ORDER BY n_sets) - n")
    histogram = histogram.withColumn("rarer", n_rarer)
    min_matches = f"ceil({threshold / 2}D * size)"

    def max_prefix_frequency(min_overlap_ratio: float) -> str:
        min_overlap = f"ceil({min_overlap_ratio}D * size - 1e-6)"
        return f"max(if(rarer < size - {min_overlap} + {min_matches}, n_sets, 0))"

    cutoffs = {
        "short": max_prefix_frequency(2 * threshold / (1 + threshold)),
        "long": max_prefix_frequency(threshold),
    }
    prefixes = lookup_join(
        elements,
        materialize(aggregate_by_keys(histogram, "set_id", **cutoffs)),
        "set_id",
    )
    prefixes = materialize(
        prefixes.filter("n_sets BETWEEN 2 AND long").selectExpr(
            "set_id",
            "size",
            "element AS bucket",
            f"{min_matches} AS needed",
            "n_sets <= short AS early",
        )
    )
    return filter_rows(prefixes, "early"), prefixes


def minhash_bands(
    elements: DataFrame, threshold: float, band_width: int, n_bands: int
) -> tuple[DataFrame, DataFrame]:
    """Bucket each set by the hashes of its MinHash bands."""
    min_matches = _min_matching_bands(threshold, band_width, n_bands)
    buckets = materialize(_lsh_buckets(elements, band_width, n_bands))
    return project(buckets, "*", needed=str(min_matches)), buckets


def _min_matching_bands(threshold: float, band_width: int, n_bands: int) -> int:
    """Return the largest number of matching bands that can be required within ``MISS_RATE``."""
    p_match = threshold**band_width
    binomial_pmf = (
        math.comb(n_bands, n) * p_match**n * (1 - p_match) ** (n_bands - n)
        for n in range(n_bands)
    )
    min_matches = sum(cdf <= MISS_RATE for cdf in accumulate(binomial_pmf))
    if min_matches == 0:
        raise ValueError(
            f"{n_bands} bands of {band_width} would miss pairs at {threshold}"
        )
    return min_matches


def _candidate_pairs(
    smaller: DataFrame, larger: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs of similar size that share enough buckets, with the smaller set first."""
    parity_aliases = {
        f"other_{name}": name for name in PARITIES if name in larger.columns
    }
    other_buckets = project(
        larger, "bucket", other_set_id="set_id", other_size="size", **parity_aliases
    )
    hamming_distance = " + ".join(
        [
            "0",
            *(f"bit_count({name} ^ {alias})" for alias, name in parity_aliases.items()),
        ]
    )
    return (
        many_to_many_join(smaller, other_buckets, "bucket", "set_id")
        .filter(
            f"{hamming_distance} <= (size + other_size) * {(1 - threshold) / (1 + threshold)}D + 1e-6"
        )
        .filter("size < other_size OR (size = other_size AND set_id < other_set_id)")
        .filter(col("size") / col("other_size") >= threshold)
        .groupBy(
            "set_id", "other_set_id", expr("size + other_size").alias("sizes"), "needed"
        )
        .count()
        .filter("count >= needed")
        .drop("count", "needed")
    )


def _lsh_buckets(elements: DataFrame, band_width: int, n_bands: int) -> DataFrame:
    """Assign each set one ``bucket`` per band, computing a batch of bands per ``sheet`` row."""
    bands_per_row = math.gcd(n_bands, max(1, HASHES_PER_ROW // band_width))

    def band_hash_expr(band: int) -> str:
        min_hashes = (
            f"min(xxhash64(seed, {band * band_width + n}))" for n in range(band_width)
        )
        return f"xxhash64({', '.join(min_hashes)})"

    bit_index = f"int(pmod(xxhash64(element), {64 * len(PARITIES)}))"
    parities = (
        expr(
            f"bit_xor(if({bit_index} DIV 64 = {n}, shiftleft(1L, {bit_index} % 64), 0L)) AS {name}"
        )
        for n, name in enumerate(PARITIES)
    )
    # Repartition by set first: an element is far cheaper to shuffle than its hashes.
    return (
        elements.repartition(fan_out_partitions(elements), "set_id")
        .selectExpr("*", f"explode(sequence(1, {n_bands // bands_per_row})) AS sheet")
        .withColumn("seed", xxhash64("element", "sheet"))
        .groupBy("set_id", "size", "sheet")
        .agg(
            expr(
                f"array({', '.join(map(band_hash_expr, range(bands_per_row)))}) AS buckets"
            ),
            *parities,
        )
        .select("set_id", "size", *PARITIES, explode("buckets").alias("bucket"))
    )


def _count_shared_elements(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Count each pair's shared elements by semi-joining the first set's elements to the second."""
    probes = many_to_many_join(members, candidates, "set_id", ["set_id", "element"])
    other_members = project(members, "element", other_set_id="set_id")
    return (
        lookup_join(probes, other_members, ["other_set_id", "element"], "left_semi")
        .groupBy("set_id", "other_set_id", "sizes")
        .agg(count("*").alias("n_shared"))
        .withColumn("jaccard", expr("n_shared / (sizes - n_shared)"))
        .drop("sizes")
    )


def _expand_duplicate_sets(pairs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Expand each pair of representatives to all their duplicates, with the smaller id first."""
    left_duplicates = project(duplicates, set_id="leader", first="set_id")
    right_duplicates = project(duplicates, other_set_id="leader", second="set_id")
    left_expanded = many_to_many_join(left_duplicates, pairs, "set_id", "first")
    expanded = many_to_many_join(
        left_expanded, right_duplicates, "other_set_id", "first"
    )
    return expanded.filter("set_id != other_set_id OR first < second").select(
        least("first", "second").alias("set_id"),
        greatest("first", "second").alias("other_set_id"),
        "n_shared",
        "jaccard",
    )
