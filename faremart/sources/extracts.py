"""Read fare extracts (CSV files with their own headers) as unmodified strings, numbered in source order.

Spark's CSV source applies one header to all files and cannot split a file in multiline mode. Instead, files
are read as text in normal input splits, and the ``splits`` module annotates the lines without a shuffle.
One summary row per split then determines whether it starts inside a quoted field and how many records precede it.
Records are parsed with Spark's CSV parser. Only the few that span lines or that it cannot parse are shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    first,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from faremart.errors import MissingFileError
from faremart.functions.csv import (
    parse_all_fields,
    split_raw_fields,
    is_parsable,
    parse_leading_fields,
)
from faremart.operators.headers import check_headers, header_problems
from faremart.operators.joins import broadcast_if_small, estimate_size_bytes
from faremart.schemas import FIELDS
from faremart.sources.files import Folder, literal_glob
from faremart.sources.scratch import materialize, materialize_measured
from faremart.sources.splits import ANNOTATED_LINES_SCHEMA, mark_lines

ExtractIdFn = Callable[[Column], Column]
"""Maps a file path to its extract ID. Files with the same ID are parts of one extract, ordered by name."""

# Success markers and checksum files that Hadoop writes alongside data files.
_MARKER_SUFFIXES = ("/_SUCCESS", ".crc")

_RECORD_COLUMNS = ("extract", "raw_row_num", "positions")


def each_file(path: Column) -> Column:
    """Treat each file as a separate extract, using its path as the extract ID."""
    return path


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read lines from a file or directory tree, along with their file path and split start offset."""
    try:
        text_df = reader.option("recursiveFileLookup", True).text(
            literal_glob(path), lineSep="\n"
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingFileError(f"no fare extract at {path}") from None
        raise
    return text_df.selectExpr(
        "binary(value) AS line",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
    )


class Delivery:
    """A set of extracts, read once and materialized in ``scratch_dir`` so all later steps see the same bytes.

    An entire extract is rejected if its header is invalid or it has an unclosed quote. The others are still loaded.
    ``skipped_paths`` lists hidden files that the reader ignored, which are also reported as problems.
    """

    def __init__(
        self,
        lines: DataFrame,
        extract_id_fn: ExtractIdFn = each_file,
        scratch_dir: str | None = None,
        skipped_paths: Sequence[str] = (),
    ):
        indexed_df = lines.withColumn("position", monotonically_increasing_id())
        annotated_df = indexed_df.mapInArrow(
            mark_lines, from_arrow_schema(ANNOTATED_LINES_SCHEMA)
        )
        # Partition by is_plain so the few non-plain lines can be read without a full scan.
        is_plain = (
            ~col("fragment_0") & is_parsable(col("line").cast("string"))
        ).eqNullSafe(True)
        self._lines = materialize(
            annotated_df.withColumn("is_plain", is_plain),
            scratch_dir,
            divided_by=["is_plain"],
        )
        splits_df = _resolve_split_offsets(
            self._lines.where("NOT is_plain"), extract_id_fn
        )
        self._splits, metrics = materialize_measured(
            splits_df,
            scratch_dir,
            size=estimate_size_bytes(splits_df.drop("start", "header_line")),
            files=expr("count_if(start = 0)"),
            rows=F.sum("rows"),
            accepted=expr("count_if(accepted)"),
            refused=expr("count_if(NOT accepted)"),
            begun_inside=expr(
                "collect_list(if(accepted AND begins_inside, split, NULL))"
            ),
        )
        self._splits_size = metrics["size"]
        self._begun_inside = metrics["begun_inside"]
        self._passed_over = skipped_paths
        self.headers = self._splits.where("split_no = 1").select(
            "extract", "header_line", "accepted", "is_unclosed"
        )
        self.rows = metrics["rows"] or 0
        self.splits = metrics["accepted"]
        self.any_accepted = metrics["accepted"] > 0
        self.any_refused = metrics["refused"] + len(skipped_paths) > 0
        if len(paths := lines.inputFiles()) > metrics["files"]:
            self._refuse_files_without_lines(paths, extract_id_fn)

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        extract_id_fn: ExtractIdFn = each_file,
        scratch_dir: str | None = None,
    ) -> "Delivery":
        """Read a CSV file, or all files under a directory recursively."""
        lines = read_lines(spark.read, path)
        skipped_paths = [
            entry
            for entry in Folder(spark, path).hidden_paths()
            if not entry.endswith(_MARKER_SUFFIXES)
        ]
        return cls(lines, extract_id_fn, scratch_dir, skipped_paths)

    def problems(self) -> DataFrame:
        """Return the rejection reasons: ``extract`` as a string, ``problem`` and, if applicable, ``header_name``."""
        header_problems_df = header_problems(
            self.headers.withColumn("extract", col("extract").cast("string")), "extract"
        )
        unclosed_df = self.headers.where("is_unclosed").selectExpr(
            "string(extract)", "'unclosed_quote'", "NULL"
        )
        problems_df = header_problems_df.union(unclosed_df)
        if hidden_file_problems := [
            (path, "hidden_name", None) for path in self._passed_over
        ]:
            return problems_df.union(
                problems_df.sparkSession.createDataFrame(
                    hidden_file_problems, problems_df.schema
                )
            )
        return problems_df

    def row_ranges(self) -> DataFrame:
        """Return each extract's row number range in the combined batch, for tracing a row to its source file."""
        by_extract = self._splits.where("rows > 0").groupBy("extract")
        return by_extract.agg(
            expr("min(rows_before_in_batch) + 1 AS first_row_num"),
            expr("max(rows_before_in_batch + rows) AS last_row_num"),
        )

    def records(self, as_one_batch: bool = False) -> DataFrame:
        """Return the records of the accepted extracts: ``extract``, ``raw_row_num`` and the 17 fields.

        Rows are numbered from 1 within each extract, or consecutively across extracts if ``as_one_batch`` is set.
        Empty fields are empty strings; fields missing from the header or from a short record are null.
        """
        row_offset = col(
            "rows_before_in_batch" if as_one_batch else "rows_before"
        ).alias("rows_before")
        splits_df = self._splits.where("accepted").select(
            "split", "extract", "split_no", "begins_inside", "positions", row_offset
        )
        splits_df = broadcast_if_small(splits_df, self._splits_size)

        def add_row_numbers(lines: DataFrame) -> DataFrame:
            return _number_records(lines.join(splits_df, "split"))

        plain_df = self._lines.where("is_plain")
        complex_df = self._lines.where("NOT is_plain")
        if self._begun_inside:
            complex_df = complex_df.union(
                plain_df.where(
                    col("split").isin(self._begun_inside) & col("fragment_1")
                )
            )
        records_df = _parse_single_lines(
            add_row_numbers(plain_df).where("NOT fragment")
        ).union(_parse_multiline_records(add_row_numbers(complex_df)))
        field_exprs = [
            f"get(fields, get(positions, {i})) AS {name}"
            for i, name in enumerate(FIELDS)
        ]
        return records_df.selectExpr("extract", "raw_row_num", *field_exprs)

    def _refuse_files_without_lines(
        self, paths: list[str], extract_id_fn: ExtractIdFn
    ) -> None:
        """Reject zero-byte extracts, which only appear in the file listing.

        Listed paths include an empty URI authority (``:///``), so they are normalized to match the line paths.
        """
        path_rows = [(path.replace(":///", ":/", 1),) for path in paths]
        files_df = self._lines.sparkSession.createDataFrame(path_rows, "path string")
        extracts_df = files_df.select(
            extract_id_fn(col("path")).alias("extract")
        ).distinct()
        self.headers = extracts_df.join(self.headers, "extract", "left").fillna(
            {"accepted": False}
        )
        self.any_refused |= not self.headers.where("NOT accepted").isEmpty()


def _select_by_start_state(prefix: str) -> Column:
    """Select the ``_1`` variant of a column if the split starts inside quotes, otherwise the ``_0`` variant."""
    return expr(f"if(begins_inside, {prefix}_1, {prefix}_0)")


def _with_start_quote_state(splits_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``begins_inside``, which is true if a split starts inside a quoted field.

    Like a line, each split preserves, toggles or resets the quote state.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_parity = (
        expr("count_if(open_0 AND NOT open_1)").over(preceding_window) % 2 == 1
    )
    last_reset = last(
        expr("if(open_0 = open_1, open_0 != flipped, NULL)"), ignorenulls=True
    ).over(preceding_window)
    begins_inside = coalesce(last_reset, lit(False)) != col("flipped")
    return splits_df.withColumn("flipped", toggle_parity).withColumn(
        "begins_inside", begins_inside
    )


def _resolve_split_offsets(lines: DataFrame, extract_id_fn: ExtractIdFn) -> DataFrame:
    """Return one row per split with its extract's header, its starting quote state and its row offsets."""
    splits_df = lines.where("summary.start IS NOT NULL").select(
        "split", "summary.*", extract_id_fn(col("summary.path")).alias("extract")
    )
    extract_window = Window.partitionBy("extract").orderBy(
        length("path"), "path", "start"
    )
    header_line = first(_strip_carriage_return(col("first_line").cast("string"))).over(
        extract_window
    )
    resolved_df = _with_start_quote_state(splits_df, extract_window).withColumns(
        {
            "split_no": row_number().over(extract_window),
            "header_line": header_line,
            "records": _select_by_start_state("records"),
        }
    )
    unbounded_window = extract_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ends_inside = last(_select_by_start_state("open")).over(unbounded_window)
    validated_df = check_headers(
        resolved_df.withColumn("ends_inside", ends_inside)
    ).selectExpr(
        "*",
        "size(problems) = 0 AND NOT ends_inside AS accepted",
        "size(problems) = 0 AND ends_inside AS is_unclosed",
    )
    row_count = expr("if(accepted, records - int(split_no = 1), 0)")

    def count_preceding_rows(window: WindowSpec) -> Column:
        return (
            F.sum(row_count).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - row_count
        )

    return validated_df.select(
        "split",
        "extract",
        "start",
        "split_no",
        "header_line",
        "positions",
        "begins_inside",
        "accepted",
        "is_unclosed",
        row_count.alias("rows"),
        count_preceding_rows(extract_window).alias("rows_before"),
        count_preceding_rows(Window.orderBy("extract", "split_no")).alias(
            "rows_before_in_batch"
        ),
    )


def _number_records(lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines between records, and assign each remaining line its record's ``raw_row_num``."""
    columns = {
        "line": col("line").cast("string"),
        "record": _select_by_start_state("record"),
        "fragment": _select_by_start_state("fragment"),
    }
    return (
        lines.withColumns(columns)
        .where("record IS NOT NULL AND (split_no > 1 OR record > 1)")
        .withColumn("raw_row_num", expr("rows_before + record - int(split_no = 1)"))
    )


def _parse_single_lines(lines: DataFrame) -> DataFrame:
    """Parse single-line records into ``fields`` with Spark's CSV parser."""
    parsed_df = (
        lines.withColumn("line", _strip_carriage_return(col("line")))
        .withColumn("parsed", parse_leading_fields(col("line"), len(FIELDS)))
        .withColumn("texts", array("parsed.*"))
    )
    # If the last expected field is non-null, the record is complete and its fields need not be counted.
    is_complete = expr("get(texts, array_max(positions)) IS NOT NULL")
    field_count = when(is_complete, len(FIELDS)).otherwise(
        size(split_raw_fields(col("line")))
    )
    fields_sql = ", ".join(
        f"coalesce(parsed.field_{i}, '')" for i in range(len(FIELDS))
    )
    return parsed_df.select(
        *_RECORD_COLUMNS,
        F.slice(expr(f"array({fields_sql})"), 1, field_count).alias("fields"),
    )


def _parse_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble records that span any number of lines and splits, and parse them into ``fields``."""
    record = expr(
        r"array_join(sort_array(collect_list(struct(split_no, position, line))).line, '\n')"
    )
    return lines.groupBy(*_RECORD_COLUMNS).agg(
        parse_all_fields(_strip_carriage_return(record)).alias("fields")
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
