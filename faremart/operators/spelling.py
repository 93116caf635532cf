"""Fuzzy matching of strings within an edit distance of one, without an all-pairs comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    left,
    length,
    lit,
    lower,
    min_by,
    replace,
    sequence,
    struct,
    substr,
)

from faremart.operators.graphs import connected_components
from faremart.operators.joins import join_summary
from faremart.sources.scratch import materialize


def _explode_wildcard_patterns(words: DataFrame, word_column: str) -> DataFrame:
    """Explode each word into one row per pattern formed by inserting a wildcard or replacing a code point with one.

    Two different words are one insertion, deletion or substitution apart if and only if they share a pattern.
    Each pattern is represented by the text ``before`` and ``after`` the wildcard.
    """
    positions = words.withColumn(
        "slot", explode(sequence(lit(0), 2 * length(word_column)))
    )
    prefix_length = (col("slot") / 2).cast("int")
    pattern_columns = {
        "before": left(word_column, prefix_length),
        "after": substr(word_column, prefix_length + col("slot") % 2 + 1),
    }
    return positions.withColumns(pattern_columns).drop("slot")


def suggest_spellings(
    unknown_words: DataFrame,
    known_words: DataFrame,
    word_column: str,
    suggestion_column: str,
) -> DataFrame:
    """For each distinct unknown word, add the lexicographically smallest known word one edit away, or null."""
    known_patterns = (
        _explode_wildcard_patterns(known_words, word_column)
        .groupBy("before", "after")
        .agg(F.min(word_column).alias(suggestion_column))
    )
    return (
        _explode_wildcard_patterns(unknown_words, word_column)
        .join(known_patterns, ["before", "after"], "left")
        .groupBy(*unknown_words.columns)
        .agg(F.min(suggestion_column).alias(suggestion_column))
    )


def cluster_airline_spellings(fares: DataFrame) -> DataFrame:
    """Cluster airline name variants and propose the most booked spelling as each cluster's canonical name.

    Spellings are connected if they are at most one edit apart after lowercasing and removing spaces. Words that
    share a pattern form a clique, so one edge from each to the lexicographically smallest preserves connectivity.
    """
    normalized_name = replace(lower("airline"), lit(" "), lit(""))
    spellings = materialize(
        fares.groupBy("airline").agg(
            count("*").alias("bookings"), normalized_name.alias("node")
        )
    )
    min_node = F.min("node").over(Window.partitionBy("before", "after"))
    edges = (
        _explode_wildcard_patterns(spellings.select("node").distinct(), "node")
        .select("node", min_node)
        .distinct()
    )

    members = spellings.join(connected_components(edges.toDF("src", "dst")), "node")
    clusters = members.groupBy("component").agg(
        min_by("airline", struct(-col("bookings"), "airline")).alias(
            "canonical_airline"
        ),
        count("*").alias("group_spellings"),
        F.sum("bookings").alias("group_bookings"),
    )
    return join_summary(members, clusters, ["component"]).drop("component", "node")
