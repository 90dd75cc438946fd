"""Resolve a crawl's "not modified" revisit records to their original full responses.

On an HTTP 304, a crawler stores a revisit record without a payload. Its content comes from the
latest earlier full response for the same canonical URL, provided the validators match. Its headers
are that response's headers, updated according to HTTP caching rules (RFC 9111, 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    exists,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    split,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from shelfmate.functions.parsing import evaluate_once
from shelfmate.llm.urls import canonical_url
from shelfmate.llm.warc import header, header_values
from shelfmate.operators.joins import fits_broadcast, lookup_join
from shelfmate.operators.windows import with_preceding_aggregate
from shelfmate.sources.scratch import materialize
from shelfmate.sources.sizes import (
    SizeEstimate,
    filter_rows,
    project,
    cache_size_estimate,
    get_size,
    aggregate_by_keys,
)

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Headers that a 304 never updates: hop-by-hop headers and those describing the stored payload.
PROTECTED_HEADERS = [
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit, joined to its original response.

    ``records`` has the ``parse_records`` schema. A revisit is included if it has the not-modified
    profile or status 304; a full response is a response record with status 200. The result has
    ``record_id``, ``url``, ``date`` and an ``outcome``:

    - ``resolved``: ``headers`` and ``payload`` hold the page as of the revisit; otherwise null.
    - ``validator_mismatch``: the ETags differ or, as a fallback, the Last-Modified dates do.
    - ``unverifiable``: validators exist but the records have no validator type in common, or
      either record's headers are null (e.g. because they could not be parsed).
    - ``no_earlier_response``: also used for a revisit with no URL or no date.

    ``original_id`` and ``original_date`` identify the latest strictly earlier full response, with
    ties broken by the greatest id. Duplicate revisits are preserved, duplicate responses count
    once, a null payload is treated as empty, and empty input returns no rows.

    The input is evaluated once. The as-of join shuffles only timestamps and splits hot URLs into
    ranges to handle skew. Each payload is shuffled at most once.
    """
    is_full_response = (col("type") == "response") & (col("status") == 200)
    is_not_modified = col("profile").endswith(NOT_MODIFIED_PROFILE) | (
        col("status") == 304
    )
    payload = coalesce("payload", lit(b""))
    # The hash is a deterministic tiebreaker; the materialized row id identifies the payload.
    payload_key = struct(xxhash64(payload), monotonically_increasing_id())
    staged = materialize(
        records.withColumn("full", evaluate_once(is_full_response))
        .filter(col("full") | ((col("type") == "revisit") & is_not_modified))
        .select(
            "record_id",
            "url",
            "date",
            "headers",
            canonical_url("url").alias("resource"),
            unix_micros("date").alias("moment"),
            when(col("full"), payload_key).alias("payload_key"),
            when(col("full"), payload).alias("payload"),
        )
    )
    classified = materialize(
        _classify_revisits(_join_original_responses(staged.drop("payload")))
    )

    resolved = filter_rows(classified, "payload_key IS NOT NULL")
    payloads = project(staged, "payload_key", "payload")
    if fits_broadcast(resolved_keys := aggregate_by_keys(resolved, "payload_key")):
        # Reuse the known size of all payloads to avoid a scan just to measure this subset.
        matched_payloads = payloads.join(
            broadcast(resolved_keys), "payload_key", "left_semi"
        )
        payloads = cache_size_estimate(
            matched_payloads, SizeEstimate(get_size(payloads), exact=True)
        )
    with_payloads = lookup_join(resolved, payloads, "payload_key")
    unresolved = classified.filter("payload_key IS NULL")
    return with_payloads.unionByName(unresolved, allowMissingColumns=True).drop(
        "payload_key"
    )


def validators_match(stored_headers: Column, revisit_headers: Column) -> Column:
    """Return whether a 304's validators match a stored response's, or null if not comparable.

    A strong ETag matches only the same strong ETag; a weak one matches any ETag with its value.
    Two responses with no validators match, provided both have non-null headers.
    """
    old_etag = header(stored_headers, "etag")
    new_etag = header(revisit_headers, "etag")
    old_date = header(stored_headers, "last-modified")
    new_date = header(revisit_headers, "last-modified")
    etags_match = (new_etag == old_etag) | (new_etag == concat(lit("W/"), old_etag))
    no_validators = coalesce(old_etag, new_etag, old_date, new_date).isNull()
    has_headers = stored_headers.isNotNull() & revisit_headers.isNotNull()
    return coalesce(
        etags_match, old_date == new_date, when(no_validators & has_headers, True)
    )


def merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Update stored headers with those of a 304, except protected and hop-by-hop headers."""
    connection_options = lower(
        array_join(header_values(revisit_headers, "connection"), ",")
    )
    hop_by_hop = split(connection_options, r"\s*,\s*")

    def is_updatable(field: Column) -> Column:
        name = lower(field["name"])
        return ~name.isin(PROTECTED_HEADERS) & ~array_contains(hop_by_hop, name)

    def is_overridden(field: Column) -> Column:
        in_revisit = exists(
            revisit_headers, lambda other: lower(other["name"]) == lower(field["name"])
        )
        return coalesce(in_revisit & is_updatable(field), lit(False))

    return concat(
        F.filter(stored_headers, lambda field: ~is_overridden(field)),
        F.filter(revisit_headers, is_updatable),
    )


def _join_original_responses(metadata: DataFrame) -> DataFrame:
    """As-of join each revisit to ``original``, the latest earlier full response for its URL."""
    joinable = metadata.filter("resource IS NOT NULL AND moment IS NOT NULL")
    timestamps = materialize(
        joinable.groupBy("resource", "moment").agg(
            expr("bool_or(payload_key IS NOT NULL) AS answered"),
            expr("bool_or(payload_key IS NULL) AS revisited"),
        )
    )
    response_ts = when(col("answered"), col("moment"))
    as_of = with_preceding_aggregate(
        timestamps, "resource", "moment", "max", response_ts, "original_moment"
    )
    as_of = materialize(
        as_of.filter("revisited").select("resource", "moment", "original_moment")
    )
    originals = materialize(
        joinable.filter("payload_key IS NOT NULL")
        .groupBy("resource", col("moment").alias("original_moment"))
        .agg(
            F.max(struct("record_id", "payload_key", "date", "headers")).alias(
                "original"
            )
        )
    )
    revisits = lookup_join(
        filter_rows(metadata, "payload_key IS NULL"),
        as_of,
        ["resource", "moment"],
        "left",
    )
    return lookup_join(revisits, originals, ["resource", "original_moment"], "left")


def _classify_revisits(revisits: DataFrame) -> DataFrame:
    stored_headers = col("original.headers")
    revisit_headers = col("headers")
    outcome = expr(
        """CASE WHEN original IS NULL THEN 'no_earlier_response' WHEN agree THEN 'resolved'
                WHEN NOT agree THEN 'validator_mismatch' ELSE 'unverifiable' END"""
    )
    is_resolved = outcome == "resolved"
    return revisits.withColumn(
        "agree", validators_match(stored_headers, revisit_headers)
    ).select(
        "record_id",
        "url",
        "date",
        outcome.alias("outcome"),
        col("original.record_id").alias("original_id"),
        col("original.date").alias("original_date"),
        when(is_resolved, merge_headers(stored_headers, revisit_headers)).alias(
            "headers"
        ),
        when(is_resolved, col("original.payload_key")).alias("payload_key"),
    )
