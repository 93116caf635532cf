"""Exceptions that abort a job. ``status`` is the error code used in run reports."""


class RefreshError(Exception):
    """Base class for deliberate job aborts. Anything the job had not yet published is left unchanged."""

    status = "failed"


class BadParameter(RefreshError, ValueError):
    """A setting is out of range."""

    status = "bad_parameter"


class MissingFileError(RefreshError, FileNotFoundError):
    """An input file or directory does not exist."""

    status = "no_file"


class MissingTable(RefreshError, LookupError):
    """A required table has not been published yet."""

    status = "no_table"


class InvalidHeaderError(RefreshError):
    """No input file has a header that can be mapped to the expected columns."""

    status = "bad_header"


class MalformedFileError(RefreshError):
    """A file contains an unterminated quoted field."""

    status = "malformed_file"


class InvalidLookupError(RefreshError):
    """A lookup table is empty, or has an incomplete or duplicate entry."""

    status = "invalid_lookups"


class EmptyBatchError(RefreshError):
    """No rows were ingested, so none were validated."""

    status = "empty"


class RejectRateExceededError(RefreshError):
    """The fraction of rejected rows exceeds the threshold."""

    status = "blocked"


class DataQualityError(RefreshError):
    """Typed rows violate a storage constraint or a column assertion."""

    status = "failed_checks"


class SchemaDriftError(RefreshError):
    """A live table no longer matches its declared schema."""

    status = "schema_drift"


class ConstraintViolationError(RefreshError):
    """A database rejected rows that violate its key or NOT NULL constraints."""

    status = "refused_load"


class ReconciliationError(RefreshError):
    """A reconciliation check found mismatched counts."""

    status = "not_reconciled"


class ConcurrentWriteError(RefreshError):
    """Another job published to the same warehouse concurrently."""

    status = "concurrent_write"
