"""Settings that control which rows a refresh rejects, flags and accepts."""

from dataclasses import dataclass
from decimal import Decimal, InvalidOperation

from faremart.errors import BadParameter

# Number and timestamp formats in the fare feed. Patterns must match the entire untrimmed value.
NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
TIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Rule settings control which rows are rejected; typing settings control how valid rows are cast and flagged.
RULE_SETTINGS = ("max_duration_hrs", "number_pattern", "time_pattern", "time_format")
TYPING_SETTINGS = ("fare_tolerance", "regular_season", "time_pattern", "time_format")


@dataclass(frozen=True)
class Settings:
    """Validated run parameters. Thresholds may be given as str, float or Decimal."""

    reject_rate_threshold: Decimal = Decimal("0.05")
    fare_tolerance: Decimal = Decimal("0.01")
    max_duration_hrs: Decimal = Decimal("48.0")
    regular_season: str = "Regular"
    number_pattern: str = NUMBER_PATTERN
    time_pattern: str = TIME_PATTERN
    time_format: str = TIME_FORMAT

    def __post_init__(self) -> None:
        for name in ("reject_rate_threshold", "fare_tolerance", "max_duration_hrs"):
            object.__setattr__(self, name, _as_decimal(name, getattr(self, name)))
        if not 0 <= self.reject_rate_threshold <= 1:
            raise BadParameter(
                f"reject_rate_threshold is {self.reject_rate_threshold}, outside 0 to 1"
            )
        if self.fare_tolerance < 0:
            raise BadParameter(f"fare_tolerance is {self.fare_tolerance}, below 0")
        if self.max_duration_hrs <= 0:
            raise BadParameter(
                f"max_duration_hrs is {self.max_duration_hrs}, not above 0"
            )

    def describe(self, *names: str) -> dict[str, str]:
        """Return the named settings as strings, for the metadata of a table built with them."""
        return {name: str(getattr(self, name)) for name in names}


def _as_decimal(name: str, value: object) -> Decimal:
    try:
        number = Decimal(str(value))
    except InvalidOperation:
        number = Decimal("NaN")
    if not number.is_finite():
        raise BadParameter(f"{name} is {value!r}, not a number")
    return number


DEFAULT_SETTINGS = Settings()

# For a delivery with known data quality issues, when the data owner has asked to load the valid rows anyway.
RELAXED_SETTINGS = Settings(reject_rate_threshold=Decimal("0.6"))
