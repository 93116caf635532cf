"""Reconstruct full responses from a web archive's "304 Not Modified" revisit records.

A revisit resolves to the latest earlier full response for the same page if their validators match. It inherits that
response's payload and headers, with the headers updated by HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    expr,
    last,
    lit,
    lower,
    monotonically_increasing_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from faremart.llm.warc import canonical_url, header
from faremart.sources.scratch import materialize

# A 304 response must not update these headers because they describe the stored payload or are hop-by-hop.
_NON_UPDATABLE_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_IS_FULL_RESPONSE = "record_type = 'response' AND status = 200 AND truncated IS NOT TRUE AND payload IS NOT NULL"
_IS_NOT_MODIFIED = "record_type = 'revisit' AND coalesce(profile LIKE '%/server-not-modified', status = 304)"


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``captures``, the output of ``warc.parse_records``.

    Each row has the revisit's ``record_id``, ``url``, ``canonical_url`` and ``captured_at``; the ``original_id`` and
    ``original_at`` of the latest strictly earlier full response; and an ``outcome``:

    - ``resolved``: the only outcome with merged ``headers`` and a ``payload``.
    - ``validator_mismatch``: the response is a different version. There is no fallback to older responses.
    - ``unvalidated``: at least one record has a validator, but they have no validator type in common.
    - ``no_earlier_response``, or ``unplaced`` if the revisit has no valid URL or timestamp.

    Responses with the same timestamp are tie-broken by highest id. Duplicate responses count once, while duplicate
    revisits each produce a row. Extra columns are ignored.
    """
    columns = (
        "record_id",
        "url",
        "captured_at",
        "payload_digest",
        "headers",
        "payload",
    )
    captures = materialize(
        captures.withColumn("row", monotonically_increasing_id())
        .filter(f"({_IS_FULL_RESPONSE}) OR ({_IS_NOT_MODIFIED})")
        .select(
            *columns,
            "row",
            canonical_url("url").alias("page"),
            expr("record_type = 'response' AS is_full"),
        )
        .withColumn("tiebreak", xxhash64("headers", "payload", "payload_digest"))
    )
    originals = captures.filter("is_full").select(
        col("row").alias("original_row"), struct(*columns).alias("old")
    )
    revisits = captures.filter("NOT is_full").join(
        _find_originals_as_of(captures), ["page", "captured_at"], "left"
    )
    # Unmatched revisits use their own row id as the join key to avoid skew on null keys.
    revisits = revisits.withColumn("original_row", coalesce("original_row", "row"))
    classified = revisits.join(originals, "original_row", "left").withColumn(
        "outcome", _classify_outcome()
    )
    is_resolved = col("outcome") == "resolved"
    return classified.select(
        "record_id",
        "url",
        col("page").alias("canonical_url"),
        "captured_at",
        "outcome",
        col("old.record_id").alias("original_id"),
        col("old.captured_at").alias("original_at"),
        when(is_resolved, _merge_headers()).alias("headers"),
        when(is_resolved, col("old.payload")).alias("payload"),
    )


def _find_originals_as_of(captures: DataFrame) -> DataFrame:
    """Return the ``original_row`` of the latest earlier full response for each page and capture timestamp.

    Captures can be heavily skewed by page, so they are aggregated to one row per timestamp and windowed by page and
    hour. A second window, over one row per hour, forward-fills responses from earlier hours.
    """
    by_timestamp = (
        captures.filter("page IS NOT NULL AND captured_at IS NOT NULL")
        .groupBy("page", "captured_at")
        .agg(
            expr(
                "max(if(is_full, struct(captured_at, record_id, tiebreak, row), NULL)) AS response"
            )
        )
        .withColumn("hour", expr("floor(unix_seconds(captured_at) / 3600)"))
    )

    def get_previous_response_row(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("response.row", ignorenulls=True).over(window)

    by_hour = by_timestamp.groupBy("page", "hour").agg(
        F.max("response").alias("response")
    )
    forward_filled = by_hour.select(
        "page", "hour", get_previous_response_row("hour", "page").alias("carried")
    )
    candidates = by_timestamp.withColumn(
        "near", get_previous_response_row("captured_at", "page", "hour")
    ).join(forward_filled, ["page", "hour"])
    return candidates.selectExpr(
        "page", "captured_at", "coalesce(near, carried) AS original_row"
    )


def _classify_outcome() -> Column:
    etag = header("headers", "etag")
    original_etag = header("old.headers", "etag")
    last_modified = header("headers", "last-modified")
    original_last_modified = header("old.headers", "last-modified")
    # A weak ETag on the revisit also matches a strong original ETag with the same value, but not vice versa.
    etags_match = (etag == original_etag) | (etag == concat(lit("W/"), original_etag))
    digests_match = lower("payload_digest") == lower("old.payload_digest")
    validators_match = coalesce(
        etags_match, last_modified == original_last_modified, digests_match
    )
    return (
        when(expr("page IS NULL OR captured_at IS NULL"), "unplaced")
        .when(col("old").isNull(), "no_earlier_response")
        .when(~validators_match, "validator_mismatch")
        .when(
            validators_match
            | coalesce(
                etag, original_etag, last_modified, original_last_modified
            ).isNull(),
            "resolved",
        )
        .otherwise("unvalidated")
    )


def _merge_headers() -> Column:
    """Return the original headers that are not overridden, followed by the revisit's updatable headers."""
    hop_by_hop_names = split(
        lower(coalesce(header("headers", "connection"), lit(""))), r"\s*,\s*"
    )
    updatable_headers = F.filter(
        coalesce("headers", array()),
        lambda field: ~field["name"].isin(*_NON_UPDATABLE_HEADERS)
        & ~array_contains(hop_by_hop_names, field["name"]),
    )

    def apply_updates(updates: Column) -> Column:
        original_headers = coalesce("old.headers", array())
        return concat(
            F.filter(
                original_headers,
                lambda field: ~array_contains(updates["name"], field["name"]),
            ),
            updates,
        )

    return transform(array(updatable_headers), apply_updates)[0]
