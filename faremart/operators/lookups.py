"""Clean the airport and allowed-value lookup tables, and match fare rows against them.

Both tables are maintained manually, so joins tolerate blank and duplicate entries and never fan out rows.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    concat,
    isnotnull,
    lit,
    lower,
    upper,
)

from faremart.functions.numbers import parse_smallint
from faremart.functions.text import (
    normalize_airport_code,
    normalize_label,
    trim_to_null,
)
from faremart.operators.joins import materialize_join_side
from faremart.schemas import CATEGORY_FIELDS, ROUTE_KEY

# The field name used for airport entries when both lookups are combined into one table.
AIRPORT_FIELD = "airport"


@dataclass(frozen=True)
class Lookups:
    """The airport and allowed-value lookup tables, cleaned and typed."""

    airports: DataFrame
    allowed_values: DataFrame

    @classmethod
    def from_text(cls, airports: DataFrame, allowed_values: DataFrame) -> "Lookups":
        """Clean the raw string lookups and cast them to their target types."""
        return cls(
            airports.select(_airport_columns()),
            allowed_values.select(_allowed_value_columns()),
        )

    def as_tables(self) -> dict[str, DataFrame]:
        """Return both lookups, keyed by published table name."""
        return {"airports": self.airports, "allowed_values": self.allowed_values}

    def has_same_entries(self, other: "Lookups") -> bool:
        """Return whether ``other`` has the same entries, ignoring order and duplicates."""
        pairs = zip(self.as_tables().values(), other.as_tables().values())
        return all(
            left.subtract(right).union(right.subtract(left)).isEmpty()
            for left, right in pairs
        )

    def match(self, df: DataFrame, fields: Iterable[str]) -> DataFrame:
        """Add a ``<field>_listed`` flag for each given airport code or category field, true if it is in the lookup."""
        match_flags = {}
        for field in fields:
            join_key = (
                _entry_key(AIRPORT_FIELD, normalize_airport_code(field))
                if field in ROUTE_KEY
                else _entry_key(field, normalize_label(field))
            )
            flag_col = f"{field}_listed"
            df = df.join(
                self._entries.selectExpr(f"entry AS {flag_col}"),
                join_key == col(flag_col),
                "left",
            )
            match_flags[flag_col] = isnotnull(flag_col)
        return df.withColumns(match_flags)

    def with_stopover_count(
        self, df: DataFrame, label: Column | None = None
    ) -> DataFrame:
        """Add ``stopover_count`` by looking up the stopover label. Unmatched rows are kept with a null count."""
        join_key = _entry_key(
            "stopovers", normalize_label("stopovers") if label is None else label
        )
        return df.join(
            self._entries.toDF("entry", "stopover_count"),
            join_key == col("entry"),
            "left",
        ).drop("entry")

    @cached_property
    def _entries(self) -> DataFrame:
        """Distinct entries and numeric values of both lookups, combined so they are read, sized and broadcast once."""
        codes = self.airports.select(
            _entry_key(AIRPORT_FIELD, col("airport_code")), lit(None)
        )
        labels = _normalize_labels(self.allowed_values).select(
            _entry_key(col("field_name"), col("label")), "number"
        )
        entries = labels.union(codes).toDF("entry", "number")
        return materialize_join_side(
            entries.groupBy("entry").agg(F.min("number").alias("number"))
        )


def _entry_key(field_name: Column | str, value: Column) -> Column:
    return concat(lit(field_name), lit("="), value)


def _airport_columns() -> list[Column]:
    return [
        upper(trim_to_null("airport_code")).alias("airport_code"),
        trim_to_null("airport_name").alias("airport_name"),
        *[
            (parse_smallint(trim_to_null(flag)) != 0).alias(flag)
            for flag in ("is_origin", "is_destination")
        ],
    ]


def _allowed_value_columns() -> list[Column]:
    return [
        trim_to_null("field_name").alias("field_name"),
        trim_to_null("allowed_value").alias("allowed_value"),
        parse_smallint(trim_to_null("numeric_equivalent")).alias("numeric_equivalent"),
    ]


def get_airport_codes(airports: DataFrame) -> DataFrame:
    """Return the distinct non-null airport codes."""
    return airports.select("airport_code").dropna().distinct()


def _normalize_labels(allowed_values: DataFrame) -> DataFrame:
    lowercased = allowed_values.selectExpr(
        "lower(field_name) AS field_name",
        "lower(allowed_value) AS label",
        "numeric_equivalent AS number",
    )
    return lowercased.filter(col("field_name").isin(*CATEGORY_FIELDS))


def get_allowed_labels(allowed_values: DataFrame) -> DataFrame:
    """Return the distinct pairs of category ``field_name`` and ``label``, both lower-cased."""
    return _normalize_labels(allowed_values).drop("number").dropna().distinct()


def validate_entries(airports: DataFrame, allowed_values: DataFrame) -> DataFrame:
    """Clean and combine the raw string lookups. ``is_valid`` marks complete entries that have a unique key."""
    airport_entries = airports.select(_airport_columns()).select(
        lit("airports").alias("lookup"),
        lit(None).cast("string").alias("field_name"),
        col("airport_code").alias("lookup_value"),
        "airport_name",
        "is_origin",
        "is_destination",
        _all_not_null(
            "airport_code", "airport_name", "is_origin", "is_destination"
        ).alias("is_complete"),
    )
    has_no_number = trim_to_null("numeric_equivalent").isNull().alias("has_no_number")
    is_number_valid = col("has_no_number") | _all_not_null("numeric_equivalent")
    value_entries = allowed_values.select(
        has_no_number, *_allowed_value_columns()
    ).select(
        lit("allowed_values").alias("lookup"),
        "field_name",
        col("allowed_value").alias("lookup_value"),
        "numeric_equivalent",
        (_all_not_null("field_name", "allowed_value") & is_number_valid).alias(
            "is_complete"
        ),
    )
    entries = airport_entries.unionByName(
        value_entries, allowMissingColumns=True
    ).withColumn("key", array("lookup", lower("field_name"), lower("lookup_value")))
    return (
        entries.join(entries.groupBy("key").count(), "key")
        .withColumn("is_valid", col("is_complete") & (col("count") == 1))
        .drop("key", "count", "is_complete")
    )


def _all_not_null(*names: str) -> Column:
    return array_min(array(*[col(name).isNotNull() for name in names]))
