"""Strict parsing of CSV files delivered by upstream systems.

Spark's CSV reader silently repairs or skips some malformed lines. These files are therefore read
as text and parsed against a declared layout, so that every line is either loaded or rejected with
its location and a reason. Columns are resolved by name from each file's header.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_overlap,
    col,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    floor,
    from_csv,
    greatest,
    inline,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tillhouse.operators.joins import join_lookup
from tillhouse.sources.folders import materialize

# Accepted format for each data type. Some systems write integers as 5120.0.
_TYPE_PATTERNS = {
    "int": r"-?\d++(?:\.0)?",
    "bigint": r"-?\d++(?:\.0)?",
    "double": r"-?\d++(?:\.\d++)?",
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
}
# One RFC 4180 field. Possessive quantifiers prevent backtracking on long malformed lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_EMPTY_FIELD_PATTERN = r'(?:"")?(?:,|\z)'
_LINES_PER_FILE = 100_000
_MAX_FILES_IN_ERROR_MESSAGE = 20


@dataclass(frozen=True)
class Field:
    """A CSV column: its header name, the source column it maps to, and its type and constraints."""

    header: str
    column: str
    kind: str
    required: bool = False
    max_length: int | None = None

    def pattern(self) -> str:
        """Return a regular expression matching the field's valid formats, quoted or unquoted."""
        if self.kind not in _TYPE_PATTERNS:
            return (
                f"(?!{_EMPTY_FIELD_PATTERN}){_FIELD_PATTERN}"
                if self.required
                else _FIELD_PATTERN
            )
        type_pattern = _TYPE_PATTERNS[self.kind]
        return (
            f'(?:{type_pattern}|"{type_pattern}")'
            if self.required
            else f'(?:{type_pattern}|"{type_pattern}"|""|)'
        )

    def value(self, text: Column) -> Column:
        """Cast well-formed text to the field's type, or null if empty, too long, out of range or an invalid date."""
        if self.kind not in _TYPE_PATTERNS:
            return (
                text
                if self.max_length is None
                else when(length(text) <= self.max_length, text)
            )
        return (
            text if self.kind == "double" else substring_index(text, ".", 1)
        ).try_cast(self.kind)


# The fields of a file type. At least one must be required.
Layout = tuple[Field, ...]

# Layouts of the two upstream file types, in their default column order.
SALES_LAYOUT: Layout = (
    Field("Store", "store_id", "bigint", required=True),
    Field("DayOfWeek", "day_of_week", "int"),
    Field("Date", "sale_date", "date", required=True),
    Field("Sales", "sales", "int"),
    Field("Customers", "customers", "int"),
    Field("Open", "open_flag", "int"),
    Field("Promo", "promo", "int"),
    Field("StateHoliday", "state_holiday", "string", max_length=2),
    Field("SchoolHoliday", "school_holiday", "int"),
)
STORE_LAYOUT: Layout = (
    Field("Store", "store_id", "bigint", required=True),
    Field("StoreType", "store_type", "string", max_length=1),
    Field("Assortment", "assortment", "string", max_length=1),
    Field("CompetitionDistance", "competition_distance", "double"),
)


def parse_lines(
    lines_df: DataFrame, layout: Layout, text_col: str = "line_text"
) -> DataFrame:
    """Add the typed source columns and a rejection ``reason`` to lines whose fields are in layout order.

    The reason is null for a valid line, otherwise the first that applies of 'shape' (wrong field
    count or malformed quoting), 'missing_key' (a required field is empty) and 'bad_value'.
    """
    text = col(text_col)
    matches_layout = text.rlike(rf"\A{','.join(field.pattern() for field in layout)}\z")
    is_missing_key = text.rlike(
        "|".join(
            rf"\A(?:{_FIELD_PATTERN},){{{i}}}{_EMPTY_FIELD_PATTERN}"
            for i, f in enumerate(layout)
            if f.required
        )
    )

    schema = ", ".join(f"{field.header} STRING" for field in layout)
    fields = when(
        matches_layout,
        from_csv(text, schema, {"escape": '"', "charToEscapeQuoteEscaping": '"'}),
    )
    raw_values = {field: col(f"fields.{field.header}") for field in layout}
    typed_values = struct(
        *[field.value(raw_values[field]).alias(field.column) for field in layout]
    )
    # Generators block predicate pushdown, which would otherwise reparse the line for every field.
    typed_df = lines_df.select("*", explode(array(fields)).alias("fields")).select(
        "*", inline(array(typed_values))
    )

    has_invalid_value = reduce(
        or_,
        [
            raw_values[field].isNotNull() & col(field.column).isNull()
            for field in layout
        ],
    )
    reason = (
        when(col("fields").isNotNull(), when(has_invalid_value, "bad_value"))
        .when(~_is_well_formed(text, layout), "shape")
        .when(is_missing_key, "missing_key")
        .otherwise("bad_value")
    )
    return typed_df.withColumn("reason", reason).drop("fields")


def split_fields(text: Column, layout: Layout) -> Column:
    """Split a line into raw fields, preserving quotes. Return null if the field count or quoting is invalid."""
    fields = regexp_extract_all(concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(_is_well_formed(text, layout), fields)


def _is_well_formed(text: Column, layout: Layout) -> Column:
    return text.rlike(rf"\A{','.join([_FIELD_PATTERN] * len(layout))}\z")


def _parse_header_names(header: Column) -> Column:
    return transform(
        split(header, ","), lambda name: regexp_replace(name, r'\A"(.*)"\z', "$1")
    )


def find_header_mismatches(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the files from ``read_lines`` whose header differs from the layout, with the layout fields' ``positions``.

    The positions are null, and the file is rejected, unless the header has exactly the layout's column names.
    """
    expected_names = [field.header for field in layout]
    headers_df = (
        lines_df.filter(col("block") == 0)
        .groupBy("file_name")
        .agg(min_by("line_text", "serial").alias("header"))
    )
    header_names = _parse_header_names(col("header"))
    positions = array(
        *[array_position(header_names, name).cast("int") for name in expected_names]
    )
    has_expected_columns = sort_array(header_names) == lit(sorted(expected_names))
    return materialize(
        headers_df.filter(header_names != lit(expected_names)).withColumn(
            "positions", when(has_expected_columns, positions)
        )
    )


def refused_files(mismatches_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``header`` of the files from ``find_header_mismatches`` that cannot be parsed."""
    return mismatches_df.filter(col("positions").isNull()).select("file_name", "header")


def parse_by_header(
    lines_df: DataFrame, layout: Layout, mismatches_df: DataFrame | None = None
) -> DataFrame:
    """Apply ``parse_lines`` to the full output of ``read_lines``, taking column order from each file's header.

    A rejected file raises an error, unless the caller opts to handle it by passing the result of
    ``find_header_mismatches``. Its lines then get the reason 'bad_header'.
    """
    if mismatches_df is None:
        mismatches_df = find_header_mismatches(lines_df, layout)
        if rejected_files := refused_files(mismatches_df).take(
            _MAX_FILES_IN_ERROR_MESSAGE
        ):
            expected_header = ",".join(field.header for field in layout)
            raise ValueError(
                f"The columns {expected_header} are not those of {', '.join(row.file_name for row in rejected_files)}"
            )
    if mismatches_df.isEmpty():
        return parse_lines(lines_df, layout)
    joined_df = join_lookup(lines_df, mismatches_df, ["file_name"], "left")
    joined_df = joined_df.withColumn(
        "given",
        when(col("positions").isNotNull(), split_fields(col("line_text"), layout)),
    )
    reordered_line = array_join(
        transform("positions", lambda position: element_at("given", position)), ","
    )
    normalized_line = when(col("given").isNull(), col("line_text")).otherwise(
        reordered_line
    )
    reason = when(
        col("header").isNotNull() & col("positions").isNull(), "bad_header"
    ).otherwise(col("reason"))
    parsed_df = parse_lines(
        joined_df.withColumn("in_order", normalized_line), layout, "in_order"
    )
    return parsed_df.withColumn("reason", reason).drop(
        "header", "positions", "given", "in_order"
    )


def get_valid_rows(parsed_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the source columns of the valid lines, including duplicates."""
    return parsed_df.filter(col("reason").isNull()).select(
        *[field.column for field in layout]
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their line numbers, excluding empty lines and headers."""
    is_rejected = (
        col("reason").isNotNull() & (col("line_text") != "") & (col("line_no") != 1)
    )
    return parsed_df.filter(is_rejected).select(
        "file_name", "line_no", "reason", "line_text"
    )


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read all files under ``path`` as lines, raising if there are none. Accepts any standard line ending by default."""
    try:
        text_df = spark.read.text(path, lineSep=line_sep, recursiveFileLookup=True)
    except AnalysisException as error:
        raise FileNotFoundError(f"No CSV files at {path}") from error
    if not text_df.inputFiles():
        raise FileNotFoundError(f"No CSV files at {path}")
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )


def read_valid_csv_rows(
    spark: SparkSession, path: str, layout: Layout, line_sep: str | None = None
) -> DataFrame:
    """Read the valid rows of the files under ``path``. Headers are filtered out because they have no valid store ID."""
    return get_valid_rows(
        parse_by_header(read_lines(spark, path, line_sep), layout), layout
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to the full output of ``read_lines``, parsed or not, without shuffling a file to a single task.

    ``serial`` is consecutive within a block, so each block needs only the count of preceding lines.
    The lines are materialized first, because a second scan might split the files differently.
    """
    lines_df = materialize(lines_df)
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = lines_df.groupBy("file_name", "block").agg(
        (cumulative_count - F.max("serial")).alias("shift")
    )
    joined_df = lines_df.join(offsets_df, ["file_name", "block"], "left")
    return joined_df.withColumn("line_no", col("serial") + col("shift")).drop(
        "block", "serial", "shift"
    )


@dataclass(frozen=True)
class RestoredFiles:
    """Files restored from a line-level archive to ``folder``, split into chunks that are written in parallel."""

    archive: DataFrame
    folder: str
    lines_per_piece: int = _LINES_PER_FILE

    def write(self, default_layout: Layout | None = None) -> "RestoredFiles":
        """Write each chunk with the first line of its original file as the header.

        If that line is missing or has none of the column names of ``default_layout``, that layout's header is used.
        """
        header = F.max(when(col("line_no") == 1, col("line_text")))
        if default_layout:
            expected_names = [field.header for field in default_layout]
            is_header = arrays_overlap(_parse_header_names(header), lit(expected_names))
            header = when(is_header, header).otherwise(",".join(expected_names))
        chunk_index = floor(greatest(col("line_no") - 2, lit(0)) / self.lines_per_piece)
        lines_df = self.archive.withColumn("piece", chunk_index)
        files_df = lines_df.groupBy("file_name").agg(
            header.alias("line_text"), collect_set("piece").alias("pieces")
        )
        headers_df = files_df.select(
            "file_name",
            explode("pieces").alias("piece"),
            lit(1).alias("line_no"),
            "line_text",
        )
        (
            headers_df.unionByName(lines_df.filter(col("line_no") != 1))
            .select(sha1("file_name").alias("file"), "piece", "line_no", "line_text")
            .repartition("file", "piece")
            .sortWithinPartitions("file", "piece", "line_no")
            .drop("line_no")
            .write.partitionBy("file", "piece")
            .text(self.folder, lineSep="\n")
        )
        return self

    def trace(self, numbered_df: DataFrame) -> DataFrame:
        """Map lines read from the chunks back to their original ``file_name`` and ``line_no``."""
        file_hash, chunk_index = (
            regexp_extract("file_name", r"/file=(\w+)/piece=(\d+)/[^/]+\z", group)
            for group in (1, 2)
        )
        line_offset = when(
            col("line_no") > 1, chunk_index.cast("long") * self.lines_per_piece
        ).otherwise(0)
        renumbered_df = numbered_df.withColumns(
            {"file": file_hash, "line_no": col("line_no") + line_offset}
        ).drop("file_name")
        file_names_df = (
            self.archive.select("file_name")
            .distinct()
            .withColumn("file", sha1("file_name"))
        )
        return join_lookup(renumbered_df, file_names_df, ["file"]).select(
            *numbered_df.columns
        )
