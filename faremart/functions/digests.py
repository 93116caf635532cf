"""Hashes of row content."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, md5, sha2, substring, unhex

_DIGEST_BYTES = 16


def _concat_columns(
    columns: Sequence[str], separator: bytes, null_marker: bytes
) -> Column:
    column_exprs = ", ".join(
        f"coalesce(`{name}`, string(X'{null_marker.hex()}'))" for name in columns
    )
    return expr(f"concat_ws(string(X'{separator.hex()}'), {column_exprs})")


def content_digest(columns: Sequence[str]) -> Column:
    """Hash string columns into a compact, non-null digest that can be shuffled and compared in their place.

    The separator and null marker are bytes that never occur in UTF-8, so they cannot collide with text. With
    128 bits of SHA-256, the probability of any hash collision among a trillion rows is about 1 in 10^15.
    """
    hex_digest = substring(
        sha2(_concat_columns(columns, b"\xff", b"\xfe"), 256), 1, 2 * _DIGEST_BYTES
    )
    return coalesce(unhex(hex_digest), lit(b""))


def fingerprint(columns: Sequence[str]) -> Column:
    """Return the MD5 for duplicate reports, using the unit separator as delimiter and the record separator for null.

    Text containing those characters can cause collisions, so this hash is never used to test equality.
    """
    return md5(_concat_columns(columns, b"\x1f", b"\x1e"))
