"""Read WARC web archives (ISO 28500) into a DataFrame of captures."""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    col,
    concat,
    expr,
    left,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    rtrim,
    sort_array,
    split,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from faremart.llm.arrays import MAX_BATCH_BYTES

_HEADER_TERMINATOR = "\r\n\r\n"
_RECORDS_SCHEMA = pa.schema(
    {"path": pa.string(), "record": pa.binary(), "problem": pa.string()}
)

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|gclid|fbclid)(=|$)"
# Hex codes of the unreserved characters, which are equivalent to their percent-encoded form: letters, digits and -._~
_UNRESERVED_HEX_PATTERN = "^([46][1-9A-F]|[57][0-9A]|3[0-9]|2D|2E|5F|7E)$"


def read_records(
    spark: SparkSession, path: str, report_damage: bool = False
) -> DataFrame:
    """Read plain or gzipped WARC files into one row per ``record``, with the source file's ``path``.

    A task holds one raw file in memory (at most 1 GB by convention) and decompresses it as a stream. A corrupt or
    truncated file fails the read with an error naming the file. With ``report_damage``, it instead yields the
    records read before the error, plus one row with a ``problem`` and a null record.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        lambda batches: _split_files(batches, report_damage),
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def _split_files(
    batches: Iterable[pa.RecordBatch], report_damage: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            try:
                for record in _iter_records(content.as_buffer()):
                    rows.append({"path": path, "record": record})
                    buffered_bytes += len(record)
                    if buffered_bytes >= MAX_BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                        rows, buffered_bytes = [], 0
            except (EOFError, OSError, zlib.error) as error:
                error_message = f"{path} is not a whole web archive: {error}"
                if not report_damage:
                    raise ValueError(error_message) from error
                rows.append({"path": path, "problem": error_message})
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _iter_records(content: pa.Buffer) -> Iterator[bytes]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    for line in stream:
        if not line.strip():
            continue
        header_lines = [line]
        while header_lines[-1].strip():
            header_lines.append(stream.readline())
        length_match = re.search(
            rb"(?im)^content-length:\s*(\d{1,18})\s*$", b"".join(header_lines)
        )
        if not line.startswith(b"WARC/") or not length_match:
            raise OSError("a record has no version or no length")
        yield b"".join([*header_lines, *_block(stream, int(length_match[1]))])


def _block(stream: io.BufferedIOBase, size: int) -> Iterator[bytes]:
    """Yield the next ``size`` bytes in bounded chunks, so that a corrupt length cannot exhaust memory."""
    while size:
        chunk = stream.read(min(size, MAX_BATCH_BYTES))
        if not chunk:
            raise EOFError("the last record is cut short")
        size -= len(chunk)
        yield chunk


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into a capture. Missing or malformed fields are null, and no rows are dropped.

    Each capture has ``record_id``, ``record_type``, ``url``, ``captured_at``, ``profile``, ``payload_digest`` and
    a ``truncated`` flag. HTTP responses also have ``status``, ``headers`` (an array of ``name`` and ``value``
    structs, with lowercase names) and ``payload``. Other columns are ignored.
    """

    def extract_header_text(message_col: str) -> Column:
        return substring_index(col(message_col).cast("string"), _HEADER_TERMINATOR, 1)

    def get_field(name: str) -> Column:
        return header("fields", name)

    def get_unbracketed_field(name: str) -> Column:
        return btrim(get_field(name), lit("<>"))

    body_start = octet_length("head") + len(_HEADER_TERMINATOR) + 1
    records = records.select(
        "record", extract_header_text("record").alias("head")
    ).withColumn("fields", _parse_headers("head"))
    records = records.withColumn("size", get_field("content-length").try_cast("int"))
    blocks = records.select(
        "fields", "size", substring("record", body_start, col("size")).alias("block")
    )
    blocks = blocks.withColumn(
        "head",
        when(expr("startswith(block, binary('HTTP/'))"), extract_header_text("block")),
    )
    return blocks.select(
        get_unbracketed_field("warc-record-id").alias("record_id"),
        lower(get_field("warc-type")).alias("record_type"),
        get_unbracketed_field("warc-target-uri").alias("url"),
        get_field("warc-date").try_cast("timestamp").alias("captured_at"),
        get_unbracketed_field("warc-profile").alias("profile"),
        get_field("warc-payload-digest").alias("payload_digest"),
        (get_field("warc-truncated").isNotNull() | expr("length(block) < size")).alias(
            "truncated"
        ),
        regexp_extract("head", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        _parse_headers("head").alias("headers"),
        substring("block", body_start, col("size")).alias("payload"),
    )


def _parse_headers(header_text_col: str) -> Column:
    """Parse the header fields after a message's start line, unfolding multi-line values."""
    lines = rf"regexp_extract_all(regexp_replace({header_text_col}, '\r?\n[ \t]+', ' '), '\n([^:\r\n]+:[^\r\n]*)')"
    name = "substring_index(line, ':', 1)"
    value = r"btrim(substring(line, instr(line, ':') + 1), ' \t')"
    return expr(
        f"transform({lines}, line -> struct(lower({name}) AS name, {value} AS value))"
    )


def header(headers_col: str, name: str) -> Column:
    """Return the value of the first header with the given lowercase name, or null if there is none."""
    return expr(
        f"get({headers_col}, int(array_position({headers_col}.name, '{name}')) - 1).value"
    )


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it is not an HTTP(S) URL.

    Lowercases the host, sorts the query parameters, and normalizes percent-encoding and dot segments (RFC 3986,
    section 6.2.2). Strips the scheme, user info, ``www.``, default port, tracking parameters and fragment.
    """
    url_pattern = (
        r"(?i)^\s*https?://(?:[^/?#@]*@)?(?:www\.)?([^/?#\s]+)([^?#]*)\??([^#]*)"
    )
    trimmed = rtrim(url, lit(" \t\r\n"))
    host, path, query = (
        regexp_extract(trimmed, url_pattern, group) for group in (1, 2, 3)
    )
    host = regexp_replace(lower(host), r"\.?(:(80|443)?)?$", "")
    parameters = F.filter(
        split(_normalize_percent_encoding(query), "&"),
        lambda parameter: ~parameter.rlike(f"^$|{_TRACKING_PARAM_PATTERN}"),
    )
    path = _remove_dot_segments(_normalize_percent_encoding(path))
    query = array_join(sort_array(parameters), "&")
    return when(
        regexp_like(url, lit(url_pattern)),
        rtrim(concat(host, path, lit("?"), query), lit("?")),
    )


def _normalize_percent_encoding(text: Column) -> Column:
    """Percent-encode spaces, decode unreserved characters, and uppercase the remaining escapes."""

    def normalize_escape(segment: Column, index: Column) -> Column:
        hex_code = upper(left(segment, lit(2)))
        tail = substr(segment, lit(3))
        return (
            when(index == 0, segment)
            .when(
                hex_code.rlike(_UNRESERVED_HEX_PATTERN),
                concat(unhex(hex_code).cast("string"), tail),
            )
            .when(hex_code.rlike("^[0-9A-F]{2}$"), concat(lit("%"), hex_code, tail))
            .otherwise(concat(lit("%"), segment))
        )

    return array_join(
        transform(split(replace(text, lit(" "), lit("%20")), "%"), normalize_escape), ""
    )


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", regexp_replace(acc, "/[^/]*$", ""))
            .otherwise(concat(acc, lit("/"), segment))
        )

    # A path that ends in a dot segment refers to a directory, so add a trailing slash.
    segments = split(substr(regexp_replace(path, r"(/\.\.?)$", "$1/"), lit(2)), "/")
    return aggregate(segments, lit(""), resolve_segment)
