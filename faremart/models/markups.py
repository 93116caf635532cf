"""Mine interpretable rules describing which sales are marked up and by how much, for the data owner to confirm.

For each markup percentage, a decision tree is grown on pre-aggregated sales counts until no split's gain exceeds
its complexity penalty. A leaf where that markup is much more frequent than overall becomes a rule.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    expr,
    inline,
    lit,
    log,
    lower,
    nullif,
    row_number,
    struct,
    when,
)

from faremart.operators.pricing import markup_pct
from faremart.operators.staging import has_discrepancy
from faremart.sources.scratch import materialize_measured
from faremart.sources.tables import read_table

_CATEGORICAL_FEATURES = (
    "booking_source",
    "airline",
    "travel_class",
    "seasonality",
    "stopovers",
)
_LEAD_TIME_COLUMN = "days_before_departure"

_MIN_LIFT = 2

# Maximum number of segments evaluated for their next split in one Spark job.
_SEGMENTS_PER_JOB = 128


@dataclass(frozen=True)
class _Segment:
    """A decision tree node matching ``rows`` sales, of which ``hits`` have the target ``markup``."""

    markup: Decimal
    rows: int
    hits: int
    wording: tuple[str, ...] = ()

    def condition(self) -> str:
        """Return the SQL predicate that selects the segment's sales."""
        return " AND ".join(self.wording) or "true"

    def precedence(self) -> tuple:
        """Return a sort key that orders segments by descending hit count."""
        return -self.hits, self.markup, self.wording

    def split(self, best_split: Row) -> list["_Segment"]:
        """Return two child segments: the sales that match the split condition, and those that do not."""
        if best_split.attribute == _LEAD_TIME_COLUMN:
            predicates = (
                f"{_LEAD_TIME_COLUMN} <= {best_split.value}",
                f"{_LEAD_TIME_COLUMN} > {best_split.value}",
            )
        else:
            escaped_values = (
                value.replace("\\", "\\\\").replace("'", "''")
                for value in sorted(best_split.values)
            )
            in_list = ", ".join(f"'{value}'" for value in escaped_values)
            predicates = (
                f"lower({best_split.attribute}) IN ({in_list})",
                f"lower({best_split.attribute}) NOT IN ({in_list})",
            )
        return [
            _Segment(
                self.markup,
                best_split.rows,
                best_split.hits,
                (*self.wording, predicates[0]),
            ),
            _Segment(
                self.markup,
                self.rows - best_split.rows,
                self.hits - best_split.hits,
                (*self.wording, predicates[1]),
            ),
        ]


def mine_markup_rules(fares: DataFrame, most_rules: int = 50) -> DataFrame:
    """Return the top ``most_rules`` rules by rows explained. Each ``condition`` is a runnable SQL predicate.

    ``confidence`` is the fraction of matching rows that have the markup, ``coverage`` is the fraction of rows with the
    markup that match, and ``lift`` is the ratio of the markup's rate under the condition to its overall rate. Any
    marked-up rows the rules do not explain are counted in a final row with a null condition.
    """
    markup = when(has_discrepancy(), nullif(markup_pct(), lit(0))).alias("markup")
    sales, metrics = materialize_measured(
        fares.groupBy(
            *[lower(name).alias(name) for name in _CATEGORICAL_FEATURES],
            _LEAD_TIME_COLUMN,
            markup,
        ).count(),
        rows=F.sum("count"),
        marked_up=F.sum(when(col("markup").isNotNull(), col("count"))),
    )
    markup_counts = (
        sales.dropna(subset="markup")
        .groupBy("markup")
        .agg(F.sum("count").alias("hits"))
    )
    hits_by_markup = dict(markup_counts.collect())

    def lift(leaf: _Segment) -> float:
        return leaf.hits / hits_by_markup[leaf.markup] * metrics["rows"] / leaf.rows

    leaves, pending = [], [
        _Segment(pct, metrics["rows"], hits) for pct, hits in hits_by_markup.items()
    ]
    while pending:
        pending.sort(key=_Segment.precedence)
        current, pending = pending[:_SEGMENTS_PER_JOB], pending[_SEGMENTS_PER_JOB:]
        splits = _find_best_splits(sales, current)
        pending += [
            child
            for index, split in splits.items()
            for child in current[index].split(split)
            if child.hits
        ]
        new_leaves = [
            segment for index, segment in enumerate(current) if index not in splits
        ]
        leaves += [
            leaf
            for leaf in new_leaves
            if lift(leaf) >= _MIN_LIFT or 2 * leaf.hits > leaf.rows
        ]
        leaves = sorted(leaves, key=_Segment.precedence)[:most_rules]
        if len(leaves) == most_rules:
            # A child never has more hits than its parent, so prune segments that cannot reach the top rules.
            pending = [
                segment
                for segment in pending
                if leaves and segment.hits >= leaves[-1].hits
            ]

    rules = []
    for rule_no, leaf in enumerate(leaves, 1):
        rule_metrics = (
            leaf.hits / leaf.rows,
            leaf.hits / hits_by_markup[leaf.markup],
            lift(leaf),
        )
        rules.append(
            (
                rule_no,
                leaf.condition(),
                leaf.markup,
                leaf.rows,
                leaf.hits,
                *rule_metrics,
            )
        )
    if unexplained := (metrics["marked_up"] or 0) - sum(leaf.hits for leaf in leaves):
        rules.append(
            (
                len(rules) + 1,
                None,
                None,
                None,
                unexplained,
                None,
                unexplained / metrics["marked_up"],
                None,
            )
        )
    return fares.sparkSession.createDataFrame(
        rules,
        "rule_no int, condition string, markup_pct decimal(18,1), matching_rows bigint, marked_up_rows bigint, "
        "confidence double, coverage double, lift double",
    )


def _log_likelihood(hits: Column, rows: Column) -> Column:
    return sum(
        when(count > 0, count * log(count / rows)).otherwise(0.0)
        for count in (hits, rows - hits)
    )


def _find_best_splits(sales: DataFrame, segments: list[_Segment]) -> dict[int, Row]:
    """Return the best split by segment index, omitting segments where no gain exceeds the complexity penalty.

    Candidate splits are lead time thresholds and the top-k categories by hit rate, for any k.
    """
    memberships = [
        expr(
            f"if({segment.condition()}, struct({index} AS segment, {segment.markup}BD AS wanted), NULL)"
        )
        for index, segment in enumerate(segments)
    ]
    hits = when(col("markup") == col("wanted"), col("count")).otherwise(0)
    value_counts = (
        sales.select("*", inline(array_compact(array(*memberships))))
        .withColumns(
            {"hits": hits, _LEAD_TIME_COLUMN: col(_LEAD_TIME_COLUMN).cast("string")}
        )
        .unpivot(
            ["segment", "count", "hits"],
            [*_CATEGORICAL_FEATURES, _LEAD_TIME_COLUMN],
            "attribute",
            "value",
        )
        .groupBy("segment", "attribute", "value")
        .agg(F.sum("count").alias("rows"), F.sum("hits").alias("hits"))
    )

    by_feature = Window.partitionBy("segment", "attribute")
    totals = value_counts.withColumns(
        {
            "all_rows": F.sum("rows").over(by_feature),
            "all_hits": F.sum("hits").over(by_feature),
        }
    )
    rows, hits, all_rows, all_hits = map(col, ("rows", "hits", "all_rows", "all_hits"))
    is_lead_time = col("attribute") == _LEAD_TIME_COLUMN
    # Smooth the hit rates so that a rare category with a single chance hit does not rank first.
    sort_key = when(is_lead_time, col("value").try_cast("double")).otherwise(
        -hits / (rows + all_rows / all_hits)
    )
    ranked = totals.withColumn(
        "rank", row_number().over(by_feature.orderBy(sort_key, "value"))
    )
    running_window = by_feature.orderBy("rank")
    candidates = ranked.withColumns(
        {
            "rows": F.sum(rows).over(running_window),
            "hits": F.sum(hits).over(running_window),
        }
    )

    split_score = _log_likelihood(hits, rows) + _log_likelihood(
        all_hits - hits, all_rows - rows
    )
    threshold = _log_likelihood(all_hits, all_rows) + log(all_rows) * when(
        is_lead_time, 1
    ).otherwise(col("rank") / 2 + 1)
    best = F.max(
        struct(
            (split_score - threshold).alias("worth"),
            "attribute",
            "rank",
            "value",
            "rows",
            "hits",
        )
    )
    selected = candidates.withColumn("best", best.over(Window.partitionBy("segment")))
    selected = selected.filter(
        "best.worth > 0 AND attribute = best.attribute AND rank <= best.rank"
    )
    best_splits = selected.groupBy("segment", "best").agg(
        collect_list("value").alias("values")
    )
    return {
        split.segment: split
        for split in best_splits.select("segment", "best.*", "values").collect()
    }


def markup_rule_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a short list of rules that explain the markups in ``fare_history``."""
    return mine_markup_rules(read_table(spark, data_dir, "fare_history"))
