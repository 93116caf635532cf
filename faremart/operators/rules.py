"""Row-level validation rules for raw data. Duplicate detection is handled in ``duplicates``.

Rules are independent, so a row may violate several. None raises an error on malformed input. Details and payloads
include the raw, untrimmed values, so that a reject can be diagnosed without the source file.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property, reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    map_from_arrays,
    trim,
    when,
)

from faremart.functions.text import normalize_airport_code, is_blank, matches_fully
from faremart.functions.times import parse_timestamp
from faremart.schemas import FIELDS
from faremart.settings import DEFAULT_SETTINGS, Settings

# Mappings from the keys used in reject records to raw column names.
_ROUTE_FIELDS = {"source": "source_code", "destination": "destination_code"}
_FARE_FIELDS = {
    "base": "base_fare_bdt",
    "tax": "tax_surcharge_bdt",
    "total": "total_fare_bdt",
}
_TIMESTAMP_FIELDS = {"departure": "departure_datetime", "arrival": "arrival_datetime"}
_LABEL_FIELDS = {
    "class": "travel_class",
    "stopovers": "stopovers",
    "seasonality": "seasonality",
}
_DURATION_FIELDS = {"duration_hrs": "duration_hrs"}
_LEAD_TIME_FIELDS = {"days_before_departure": "days_before_departure"}

# Numbers are compared to ten decimal places. Values that overflow this type cast to null.
_COMPARISON_TYPE = "decimal(38,10)"


@dataclass(frozen=True)
class Rule:
    """A validation rule with a failure condition (``broken``), a detail message and the fields for its payload.

    For each field in ``looks_up``, the rule's expressions may reference the column ``<field>_listed``.
    """

    code: str
    broken: Column
    detail: Column
    evidence: Mapping[str, str]
    looks_up: Sequence[str] = ()

    @cached_property
    def payload(self) -> Column:
        """The ``evidence`` fields as a map of raw values, including nulls."""
        keys = lit(list(self.evidence)).cast("array<string>")
        return map_from_arrays(keys, array(*self.evidence.values()))


@cache
def rule_families(settings: Settings = DEFAULT_SETTINGS) -> tuple[list[Rule], ...]:
    """Return the rules grouped by the fields they validate."""
    return (
        completeness_rules(),
        fare_rules(settings),
        time_rules(settings),
        route_rules(),
        category_rules(),
        measure_rules(settings),
    )


def row_rules(settings: Settings = DEFAULT_SETTINGS) -> list[Rule]:
    """Return all eleven row-level rules."""
    return [rule for family in rule_families(settings) for rule in family]


def completeness_rules() -> list[Rule]:
    """Require every field to be non-null and non-blank."""
    # array_contains returns null if there is no match and the array has a null, so only a complete row gives false.
    is_complete = array_contains(array(*map(trim, FIELDS)), "").eqNullSafe(False)
    detail = concat_ws(
        ",", *[expr(f"if(trim({field}) > '', NULL, '{field}')") for field in FIELDS]
    )
    return [
        Rule(
            "MISSING_REQUIRED",
            ~is_complete,
            detail,
            {"airline": "airline", **_ROUTE_FIELDS, **_FARE_FIELDS},
        )
    ]


def fare_rules(settings: Settings = DEFAULT_SETTINGS) -> list[Rule]:
    """Require base, tax and total to be numeric and non-negative. The total need not equal base plus tax."""
    checks = [
        (~matches_fully(field, settings.number_pattern), lit(field))
        for field in _FARE_FIELDS.values()
    ]
    non_numeric_rule = _build_field_rule("NON_NUMERIC_FARE", checks, _FARE_FIELDS)
    has_negative_fare = (
        _any_of(_is_negative(field) for field in _FARE_FIELDS.values())
        & ~non_numeric_rule.broken
    )
    return [
        non_numeric_rule,
        Rule(
            "NEGATIVE_FARE",
            has_negative_fare,
            _format_fields(_FARE_FIELDS),
            _FARE_FIELDS,
        ),
    ]


def time_rules(settings: Settings = DEFAULT_SETTINGS) -> list[Rule]:
    """Require both timestamps to be parseable and the arrival to be after the departure."""
    departure, arrival = (
        parse_timestamp(col(field), settings.time_pattern, settings.time_format)
        for field in _TIMESTAMP_FIELDS.values()
    )
    return [
        Rule(
            "UNPARSEABLE_DATE",
            departure.isNull() | arrival.isNull(),
            _format_fields(_TIMESTAMP_FIELDS),
            _TIMESTAMP_FIELDS,
        ),
        Rule(
            "ARRIVAL_BEFORE_DEPARTURE",
            arrival <= departure,
            concat_ws(" -> ", *_TIMESTAMP_FIELDS.values()),
            _TIMESTAMP_FIELDS,
        ),
    ]


def route_rules() -> list[Rule]:
    """Require the two airports to differ and exist in the lookup. The completeness rule handles blank codes."""
    has_both_codes = ~is_blank("source_code") & ~is_blank("destination_code")
    is_same_airport = normalize_airport_code("source_code") == normalize_airport_code(
        "destination_code"
    )
    unknown_airport_rule = _build_lookup_rule("UNKNOWN_AIRPORT", _ROUTE_FIELDS)
    return [
        Rule(
            "SELF_ROUTE",
            is_same_airport & has_both_codes,
            concat_ws(" -> ", *_ROUTE_FIELDS.values()),
            _ROUTE_FIELDS,
        ),
        replace(
            unknown_airport_rule, broken=unknown_airport_rule.broken & has_both_codes
        ),
    ]


def category_rules() -> list[Rule]:
    """Require class, stopover label and season to be among their allowed values."""
    return [_build_lookup_rule("UNKNOWN_CATEGORY", _LABEL_FIELDS)]


def measure_rules(settings: Settings = DEFAULT_SETTINGS) -> list[Rule]:
    """Require duration and lead time to be numeric and within a plausible range."""
    measures = {**_DURATION_FIELDS, **_LEAD_TIME_FIELDS}
    is_numeric = {
        field: matches_fully(field, settings.number_pattern) for field in measures
    }
    checks = [
        (~is_numeric[field], _format_key_value(field, field)) for field in measures
    ]

    has_negative_lead_time = (
        _is_negative("days_before_departure") & is_numeric["days_before_departure"]
    )
    hours = col("duration_hrs").try_cast(_COMPARISON_TYPE)
    in_range = ((hours > 0) & (hours <= lit(settings.max_duration_hrs))).eqNullSafe(
        True
    )
    range_message = lit(f" (expected > 0 and <= {float(settings.max_duration_hrs)})")
    return [
        _build_field_rule("NON_NUMERIC_MEASURE", checks, measures),
        Rule(
            "NEGATIVE_LEAD_TIME",
            has_negative_lead_time,
            _format_fields(_LEAD_TIME_FIELDS),
            _LEAD_TIME_FIELDS,
        ),
        Rule(
            "IMPLAUSIBLE_DURATION",
            ~in_range & is_numeric["duration_hrs"],
            concat(_format_fields(_DURATION_FIELDS), range_message),
            _DURATION_FIELDS,
        ),
    ]


def _build_field_rule(
    code: str, checks: list[tuple[Column, Column]], evidence: Mapping[str, str]
) -> Rule:
    """Build a rule that fails if any (condition, message) pair matches. Its detail lists the matching messages."""
    detail = concat_ws(
        ",", *[when(condition, message) for condition, message in checks]
    )
    return Rule(code, _any_of(condition for condition, _ in checks), detail, evidence)


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def _build_lookup_rule(code: str, fields: Mapping[str, str]) -> Rule:
    checks = [
        (~col(f"{field}_listed"), _format_key_value(key, field))
        for key, field in fields.items()
    ]
    return replace(
        _build_field_rule(code, checks, fields), looks_up=tuple(fields.values())
    )


def _is_negative(field: str) -> Column:
    """Check whether a numeric string is negative. The sign is tested first, so most rows skip the cast."""
    text = col(field)
    return text.startswith("-") & ~text.try_cast(_COMPARISON_TYPE).eqNullSafe(0)


def _format_key_value(key: str, value: Column | str) -> Column:
    return concat(lit(f"{key}="), value)


def _format_fields(fields: Mapping[str, str]) -> Column:
    formatted_pairs = [
        _format_key_value(key, coalesce(field, lit("<null>")))
        for key, field in fields.items()
    ]
    return concat_ws(" ", *formatted_pairs)
