"""Near-duplicate detection using SimHash with deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some
segment differs in at most one bit. Each distinct segment value is therefore indexed under all of
its single-bit wildcard variants, and an equi-join on the variants finds values one bit apart. A
variant matches at most two values, so the join cannot be skewed.

Fingerprints that share a variant or a segment value form a bucket (the ``cell`` column). Each
bucket is verified by exact Hamming distance in one task, which emits a spanning forest rather than
all pairs. Oversized buckets are split recursively on the bits outside their segment, so no edge is
missed at any bucket size.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shelfmate.llm.components import (
    connected_components,
    contract_links,
    label_local_components,
)
from shelfmate.llm.workers import map_texts, prepare_workers
from shelfmate.operators.joins import fan_out_partitions, lookup_join
from shelfmate.operators.windows import top_k
from shelfmate.sources.scratch import materialize, materialize_with_metrics
from shelfmate.sources.sizes import filter_rows, project, aggregate_by_keys

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 3
# Maximum number of fingerprints compared pairwise in one task. At the default distance, no bucket
# exceeds this after the third split, when only eight bits and three wildcards can still vary.
MAX_BUCKET_SIZE = 2048
SMALL_BUCKET_SIZE = 16
HASH_BATCH_SIZE = 1 << 15
SEGMENT_KEY_COLUMNS = ["value", "segment", "scope"]


def simhash(text: Column | str, shingle_words: int = SHINGLE_SIZE) -> Column:
    """Return the 64-bit SimHash of a text as a signed integer.

    The text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, duplicates included. A text shorter than one shingle
    is treated as a single shingle, and a text with no words has a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        partial(_compute_fingerprint, shingle_words=shingle_words), "bigint", text
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    ``component_id`` is the smallest id reachable via edges of Hamming distance at most
    ``max_distance``. Rows with a null id are linked like any other, and ``component_id`` is null
    only if every id in the component is null. Empty input returns an empty result.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    with_roots = _with_component_roots(fingerprints, max_distance)
    component_ids = aggregate_by_keys(with_roots, "root", component_id="min(doc_id)")
    return lookup_join(with_roots, component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    Null ids sort last. Ties on id are broken by the smallest text hash, and exact duplicates are
    reduced to a single row.
    """
    key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("hash")
    )
    fingerprint = simhash("text", shingle_words)
    fingerprints = materialize(
        docs.select(key.alias("key"), fingerprint.alias("fingerprint"))
    )
    with_roots = _with_component_roots(fingerprints, max_distance)
    components = with_roots.groupBy("root").agg(
        F.min("key").alias("winner"), count("*").alias("n")
    )
    duplicate_keys = materialize(
        lookup_join(with_roots, materialize(components.filter("n > 1")), "root")
        .groupBy("key")
        .agg(count_if(col("key") == col("winner")).alias("n_winning"))
        .filter("n_winning != 1")
    )
    keyed_rows = docs.select(struct("*").alias("row"), key.alias("key"))
    unique_rows = lookup_join(
        keyed_rows, project(duplicate_keys, "key"), "key", "left_anti"
    )
    tied_rows = lookup_join(
        keyed_rows,
        project(filter_rows(duplicate_keys, "n_winning > 1"), "key"),
        "key",
        "left_semi",
    )
    deduplicated = top_k(tied_rows, "key", [col("key")], 1)
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``fingerprint`` edges with the same connectivity as all pairs within ``max_distance``."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    n_segments = max_distance // 2 + 1
    width = FINGERPRINT_BITS
    distinct = materialize(aggregate_by_keys(fingerprints, "fingerprint"))
    pending = project(distinct, "fingerprint", scope="0L", bits="fingerprint")
    final_assignments = []
    while True:
        assignments, metrics = materialize_with_metrics(
            _assign_buckets(pending, width, n_segments),
            {"largest": "coalesce(max(size), 0)"},
        )
        width -= width // n_segments
        if metrics["largest"] <= max_bucket_size or width < n_segments:
            final_assignments.append(assignments)
            break
        final_assignments.append(assignments.filter(col("size") <= max_bucket_size))
        oversized = filter_rows(assignments, col("size") > max_bucket_size)
        pending = project(oversized, "fingerprint", scope="cell", bits="other_bits")

    prepare_workers()
    buckets = (
        reduce(DataFrame.union, final_assignments)
        .groupBy("cell")
        .agg(collect_list("fingerprint"))
    )
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    return buckets.drop("cell").mapInArrow(
        find_edges, "fingerprint bigint, linked bigint"
    )


def _with_component_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``root``, the representative fingerprint of each row's connected component."""
    roots = connected_components(build_fingerprint_edges(fingerprints, max_distance))
    joined = lookup_join(
        fingerprints, project(roots, "root", fingerprint="node"), "fingerprint", "left"
    )
    return materialize(joined.withColumn("root", coalesce("root", "fingerprint")))


def _assign_buckets(fingerprints: DataFrame, width: int, n_segments: int) -> DataFrame:
    """Bucket the fingerprints within each scope by the segments of their low ``width`` bits."""
    bounds = [width * n // n_segments for n in range(n_segments + 1)]
    segments = array(
        *(
            _extract_segment(n, *bit_range)
            for n, bit_range in enumerate(pairwise(bounds))
        )
    )
    exploded = fingerprints.select("scope", "fingerprint", inline(segments))
    value_counts = materialize(
        exploded.groupBy(*SEGMENT_KEY_COLUMNS, "width").agg(count("*").alias("size"))
    )

    repartitioned = value_counts.repartition(
        fan_out_partitions(value_counts), *SEGMENT_KEY_COLUMNS
    )
    variants = repartitioned.withColumn(
        "wildcard", explode(sequence(lit(0), col("width") - 1))
    )
    variants = variants.selectExpr(
        "value & ~shiftleft(1L, wildcard) AS variant",
        "wildcard",
        "segment",
        "scope",
        "size",
        "getbit(value, wildcard) AS hidden",
    )
    join_keys = ["variant", "wildcard", "segment", "scope"]
    bit_unset = variants.filter("hidden = 0").select(*join_keys, "size")
    bit_set = variants.filter("hidden = 1").select(
        *join_keys, col("size").alias("other_size")
    )
    one_bit_matches = bit_unset.join(bit_set.hint("merge"), join_keys).selectExpr(
        "explode(array(variant, variant | shiftleft(1L, wildcard))) AS value",
        "segment",
        "scope",
        "xxhash64(variant, wildcard, segment, scope) AS cell",
        "size + other_size AS size",
    )
    exact_matches = value_counts.filter("size > 1").selectExpr(
        *SEGMENT_KEY_COLUMNS, "xxhash64(value, -1, segment, scope) AS cell", "size"
    )
    assignments = lookup_join(
        exploded,
        materialize(one_bit_matches.unionByName(exact_matches)),
        SEGMENT_KEY_COLUMNS,
    )
    return assignments.select("cell", "size", "fingerprint", "other_bits")


def _extract_segment(segment_index: int, low: int, high: int) -> Column:
    """Extract the range ``[low, high)`` from ``bits`` and pack the rest into ``other_bits``."""

    def low_bits(bits: Column, n: int) -> Column:
        return bits.bitwiseAND((1 << n) - 1) if n < FINGERPRINT_BITS else bits

    high_bits = (
        shiftleft(shiftrightunsigned("bits", high), low)
        if high < FINGERPRINT_BITS
        else lit(0)
    )
    return struct(
        lit(segment_index).alias("segment"),
        lit(high - low).alias("width"),
        low_bits(shiftrightunsigned("bits", low), high - low).alias("value"),
        low_bits(col("bits"), low).bitwiseOR(high_bits).alias("other_bits"),
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify each bucket and contract the edges, since a matching pair appears in many buckets."""
    edges = (
        bucket_edges
        for batch in batches
        for bucket_edges in _find_bucket_edges(batch[0], max_distance)
    )
    for star_edges in contract_links(
        pa.record_batch(endpoints, ["high", "low"]) for endpoints in edges
    ):
        yield star_edges.rename_columns(["fingerprint", "linked"])


def _find_bucket_edges(
    buckets: pa.ListArray, max_distance: int
) -> Iterator[list[np.ndarray]]:
    """Yield the endpoint arrays of edges that connect near-duplicates within each bucket."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bits = members.view(np.uint64)
    ends = sizes.cumsum()
    # Vectorize across small buckets: compare each member with the one at offset 1, 2, and so on.
    indices = np.flatnonzero((sizes <= SMALL_BUCKET_SIZE).repeat(sizes))
    bucket_ends = ends.repeat(sizes)
    for offset in range(1, SMALL_BUCKET_SIZE):
        indices = indices[indices + offset < bucket_ends[indices]]
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
        ]
        yield [members[matches], members[matches + offset]]
    for bucket in map(
        slice,
        (ends - sizes)[sizes > SMALL_BUCKET_SIZE],
        ends[sizes > SMALL_BUCKET_SIZE],
    ):
        matches = np.bitwise_count(bits[bucket, None] ^ bits[bucket]) <= max_distance
        yield [
            members[bucket],
            members[bucket][label_local_components(len(matches), *np.nonzero(matches))],
        ]


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
    words = text.encode().lower().split()
    shingles = zip(
        *(islice(words, n, None) for n in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )
