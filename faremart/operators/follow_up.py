"""Reconcile rows that never reached the fact table: find missing rows and redelivered rejects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from faremart.functions.digests import content_digest
from faremart.functions.text import normalize_airport_code
from faremart.operators.joins import join_summary
from faremart.operators.running import running_max, with_running_aggregates
from faremart.schemas import ROUTE_KEY, ROW_KEY
from faremart.sources.scratch import materialize

_RAW_OFFER_KEY = ("airline", *ROUTE_KEY, "departure_datetime", "travel_class")


def find_row_number_gaps(stored: DataFrame, rejects: DataFrame) -> DataFrame:
    """For each batch with stored rows, find the maximal ranges of row numbers (from 1) missing from both tables.

    Row numbers are packed into 64-bit bitmaps before the shuffle, and only run boundaries are sorted.
    """
    batches = stored.select("batch_id").distinct()
    keys = stored.select(*ROW_KEY).union(
        join_summary(rejects.select(*ROW_KEY), batches, ["batch_id"], "left_semi")
    )
    bitmaps = keys.filter("raw_row_num > 0").groupBy(
        "batch_id", expr("raw_row_num div 64 AS word")
    )
    bitmaps = bitmaps.agg(expr("bit_or(shiftleft(1L, int(raw_row_num % 64))) AS bits"))

    # A run of set bits begins where the bit below is clear, and ends where the bit above is clear.
    boundaries = (
        bitmaps.selectExpr(
            "batch_id",
            "word",
            "stack(2, false, bits & ~shiftleft(bits, 1), true, bits & ~shiftrightunsigned(bits, 1)) AS (is_end, marks)",
        )
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .filter("bit_get(marks, place) = 1")
        .selectExpr(
            "batch_id",
            "floor(sqrt(word)) AS block",
            "word * 64 + place AS number",
            "is_end",
        )
    )
    last_end = running_max(expr("if(is_end, number, 0L)"))
    ordered = with_running_aggregates(
        boundaries,
        group=["batch_id"],
        block=["block"],
        order=["number", "is_end"],
        last_end=last_end,
    )
    return ordered.filter("NOT is_end AND number - 1 > last_end").selectExpr(
        "batch_id",
        "last_end + 1 AS first_row_num",
        "number - 1 AS last_row_num",
        "number - 1 - last_end AS missing_rows",
    )


def match_rejects_to_clean_rows(raw: DataFrame, rejects: DataFrame) -> DataFrame:
    """Match each rejected row to the first clean row for the same flight offer in the same or a later batch.

    The ``outcome`` is unidentified if an offer key field is blank, and otherwise covered (same batch), redelivered
    (later batch) or outstanding (no match). Offers are aggregated to one row per batch before sorting.
    """
    offers = raw.withColumns(
        {
            name: normalize_airport_code(name) if name in ROUTE_KEY else trim(name)
            for name in _RAW_OFFER_KEY
        }
    )
    is_identified = expr(
        " AND ".join(f"coalesce({name}, '') != ''" for name in _RAW_OFFER_KEY)
    )
    offers = offers.select(
        *ROW_KEY,
        content_digest(_RAW_OFFER_KEY).alias("offer"),
        is_identified.alias("is_identified"),
    )
    rejected_keys = rejects.select(*ROW_KEY, lit(True).alias("is_rejected")).distinct()
    flagged_offers = materialize(join_summary(offers, rejected_keys, ROW_KEY, "left"))

    lookahead_window = Window.partitionBy("offer").orderBy(desc("batch_id"))
    matches = (
        flagged_offers.filter("is_identified")
        .groupBy("offer", "batch_id")
        .agg(
            F.min(when(isnull("is_rejected"), struct(*ROW_KEY))).alias("match"),
            bool_or("is_rejected").alias("is_sought"),
        )
        .withColumn("match", F.min("match").over(lookahead_window))
        .filter("is_sought")
    )
    outcome = (
        when(~col("is_identified"), "unidentified")
        .when(col("match.batch_id") == col("batch_id"), "covered")
        .when(isnotnull("match"), "redelivered")
        .otherwise("outstanding")
    )
    return join_summary(
        flagged_offers.filter("is_rejected"), matches, ["offer", "batch_id"], "left"
    ).select(
        *ROW_KEY,
        outcome.alias("outcome"),
        col("match.batch_id").alias("match_batch_id"),
        col("match.raw_row_num").alias("match_row_num"),
    )
