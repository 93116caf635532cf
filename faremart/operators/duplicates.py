"""Rows that repeat others: exact copies, rows sent again in a later batch, and near copies.

A stuck feed can repeat one row billions of times, so no operator here brings a set of copies to one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    row_number,
    signum,
    sqrt,
    struct,
    when,
    xxhash64,
)

from faremart.functions.digests import content_digest
from faremart.operators.joins import join_summary
from faremart.operators.running import running_min, with_running_aggregates, total
from faremart.schemas import FIELDS, ROW_KEY

DUPLICATE_ROW = "DUPLICATE_ROW"


def deduplicate_within_batch(
    rows: DataFrame, keep: Sequence[str] = FIELDS
) -> DataFrame:
    """Each batch's rows without their later copies, which collapse before the shuffle.

    Only the key and the fields to ``keep`` are shuffled and returned.
    """
    return (
        rows.groupBy(content_digest(FIELDS), "batch_id", *keep)
        .agg(F.min("raw_row_num").alias("raw_row_num"))
        .select(*ROW_KEY, *keep)
    )


def _block(row_num: Column) -> Column:
    """The square root of a row's number.

    Of a batch of n rows, neither one block nor the list of all blocks is longer than about twice the root of n.
    """
    return coalesce(
        floor(signum(row_num) * sqrt(F.abs(row_num.cast("double")))), lit(0)
    ).alias("block")


def _compute_row_digests(raw: DataFrame, **about_content: Column) -> DataFrame:
    """Each row's key, content digest and block, partitioned so that a set of copies is spread by block."""
    # With keys that cannot be null, a join of these rows to their summary adds no filter, and shares one shuffle.
    row_num = coalesce("raw_row_num", lit(0))
    return raw.select(
        content_digest(FIELDS).alias("content"),
        coalesce("batch_id", lit("")).alias("batch_id"),
        _block(row_num),
        row_num.alias("raw_row_num"),
        *[value.alias(name) for name, value in about_content.items()],
    ).repartition("content", "batch_id", *about_content, "block")


def _has_duplicates() -> Column:
    # A count would not read the row numbers, and the two sides of the join could not then share their shuffle.
    return F.min("raw_row_num") < F.max("raw_row_num")


def number_occurrences(raw: DataFrame) -> DataFrame:
    """For each row, its ``occurrence`` among its batch's identical rows, and their ``first_row_num``."""
    return with_running_aggregates(
        _compute_row_digests(raw),
        group=["content", "batch_id"],
        block=["block"],
        order=["raw_row_num"],
        occurrence=total(lit(1)),
        first_row_num=running_min(col("raw_row_num")),
    ).drop("content", "block")


def _find_duplicate_blocks(digests: DataFrame, group: Sequence[str]) -> DataFrame:
    """Each block of each set of two or more copies, with the set's ``first_row_num`` and its rows ``before`` it."""
    blocks = digests.groupBy(*group, "block").agg(
        count("*").alias("copies"), F.min("raw_row_num").alias("start")
    )
    blocks = blocks.drop("block").repartition(*group)
    sets = blocks.groupBy(*group).agg(
        F.min("start").alias("first_row_num"), F.sum("copies").alias("all_copies")
    )
    earlier = (
        Window.partitionBy(*group)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = coalesce(F.sum("copies").over(earlier), lit(0)).alias("before")
    repeated = blocks.join(
        sets.filter("all_copies > 1").hint("shuffle_hash"), list(group)
    )
    return repeated.select(*group, _block(col("start")), "first_row_num", before)


def build_duplicate_rejects(raw: DataFrame, **about_content: Column) -> DataFrame:
    """A reject record for every copy of a row but the first in its batch, with the columns of ``occurrences``.

    Repeated digests are found by hash aggregates and hash joins, so a row that has no copy is never sorted.
    ``about_content`` names further columns to add. They must depend on the 17 fields alone, and never be null.
    """
    digests = _compute_row_digests(raw, **about_content)
    group = ["content", "batch_id", *about_content]
    in_block = row_number().over(
        Window.partitionBy(*group, "block").orderBy("raw_row_num")
    )
    copies = (
        digests.join(
            _find_duplicate_blocks(digests, group).hint("shuffle_hash"),
            [*group, "block"],
        )
        .select(
            *ROW_KEY,
            *about_content,
            (col("before") + in_block).alias("occurrence"),
            "first_row_num",
        )
        .filter("raw_row_num > first_row_num")
    )
    detail = concat(
        lit("occurrence #"),
        col("occurrence").cast("string"),
        lit(" of an identical row"),
    )
    return copies.withColumns(
        {"reason_code": lit(DUPLICATE_ROW), "reason_detail": detail}
    )


def resent(raw: DataFrame) -> DataFrame:
    """Rows whose content an earlier batch already had, each pointing to the first row that had it."""
    origins = with_running_aggregates(
        _compute_row_digests(raw),
        group=["content"],
        block=["batch_id", "block"],
        order=["raw_row_num"],
        worth_keeping=_has_duplicates(),
        first=running_min(struct(*ROW_KEY)),
    )
    return origins.filter(col("first.batch_id") < col("batch_id")).select(
        *ROW_KEY,
        col("first.batch_id").alias("first_batch_id"),
        col("first.raw_row_num").alias("first_row_num"),
    )


def find_near_duplicates(raw: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Groups of a batch's rows that are equal in all fields but one.

    Two such rows agree on the whole of one half of the fields. So only rows that share a half with another
    row are grouped, and only with a field of the other half left out. Halves take alternate fields, which
    gives each a time and an amount and so makes it nearly unique.
    """
    even, odd = list(fields[0::2]), list(fields[1::2])
    keys = array(
        *[
            xxhash64(lit(side), "batch_id", *half)
            for side, half in enumerate((even, odd))
        ]
    )
    shared = (
        raw.select(explode(keys).alias("key"))
        .groupBy("key")
        .count()
        .filter("count > 1")
        .select("key")
    )

    def by_side(if_even_agrees: Column, if_odd_agrees: Column) -> Column:
        return when(col("side") == 0, if_even_agrees).otherwise(if_odd_agrees)

    halves = raw.select("*", posexplode(keys).alias("side", "key")).select(
        *ROW_KEY,
        "side",
        "key",
        by_side(content_digest(even), content_digest(odd)).alias("half"),
        by_side(array(*odd), array(*even)).alias("rest"),
    )
    # Exact copies are merged first, so each of the rows that are left is a variant of its own.
    variants = (
        join_summary(halves, shared, ["key"], "left_semi")
        .groupBy("half", "side", "batch_id", "rest")
        .agg(F.min("raw_row_num").alias("first_row_num"), count("*").alias("row_count"))
    )

    others = {
        f"other_{place}": expr(f"if(place = {place}, NULL, get(rest, {place}))")
        for place in range(len(even))
    }
    return (
        variants.select(
            "*",
            posexplode(by_side(lit(odd), lit(even))).alias("place", "differing_field"),
        )
        .withColumns(others)
        .groupBy(
            "half",
            content_digest(list(others)).alias("others"),
            "batch_id",
            "differing_field",
        )
        .agg(
            F.min("first_row_num").alias("first_row_num"),
            F.sum("row_count").alias("row_count"),
            count("*").alias("variants"),
        )
        .filter("variants > 1")
        .drop("half", "others")
    )
