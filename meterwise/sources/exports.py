"""Read delimited export files from an uploads table or a directory into a DataFrame of lines.

Both readers return one header row per file (even if the file has no header) and one row for each
non-empty line after it:

- ``file_id``, ``meter_id``, ``landed_at``: file metadata.
- ``delimiter``, ``names``, ``status``: parsed from the header, with column names lower-cased.
- ``line_no``: the 1-based line number within the file, counting empty lines.
- ``fields``: the field values of a data line; null for the header row.

Exports have no quoting, and the column order and delimiter can vary by file, so a single CSV
reader cannot load them all.
"""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.functions.parsing import with_pushdown_barrier
from meterwise.sources.storage import Location, checkpoint, list_input_files

# Supported delimiters, in priority order for breaking ties during detection.
DELIMITERS = (";", ",", "\t", "|")

# The meter ID is the first sequence of digits in the file name that is not part of a date, as in
# export_4100_2023-01-31.csv or export_2023-01-31_4100.csv.
METER_ID_PATTERN = r"^(?:\d{4}-\d\d-\d\d|\D)*+(\d+)"

# Uploads above this size are split into chunks of _CHUNK_LINES lines and repartitioned.
LARGE_FILE_BYTES = 256 * 1024
_CHUNK_LINES = 1_000

# Matches file names that Spark skips as hidden, excluding marker files such as _SUCCESS.
_HIDDEN_FILE_PATTERN = "_*.?*"
_BYTE_ORDER_MARK = r"^\uFEFF"
_FILE_COLUMNS = ("file_id", "meter_id", "landed_at", "delimiter", "names", "status")


def extract_upload_lines(
    uploads: DataFrame,
    delimiter: str | None = None,
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Explode ``file_text``, which holds one whole file per row, into lines.

    The delimiter is detected per file unless one is given.
    """
    text = F.coalesce("file_text", F.lit(""))
    is_large = F.octet_length(text) > large_file_bytes
    small_files = _split_lines(uploads.filter(~is_large), text, delimiter).withColumn(
        "offset", F.lit(0)
    )
    large_file_chunks = (
        _split_lines(uploads.filter(is_large), text, delimiter)
        .select(*_FILE_COLUMNS, "header_no", F.inline(_chunk_lines(F.col("lines"))))
        .repartition("file_id", "offset")
    )
    lines = small_files.unionByName(large_file_chunks).select(
        "*", F.posexplode("lines").alias("index", "line")
    )
    return _split_fields(
        lines.withColumn("line_no", F.col("offset") + F.col("index") + 1)
    )


def read_folder_lines(
    spark: SparkSession,
    folder: str,
    delimiter: str | None = None,
    meter_pattern: str = METER_ID_PATTERN,
) -> DataFrame:
    """Read the lines of all files in a directory, using parallel input splits for large files.

    ``file_id`` is a hash of the file path, and ``meter_id`` is the first capture group of
    ``meter_pattern`` in the file name. Names without a match default to meter 0, which suits
    single-household exports. Warns about these files and those Spark skips for their '_' prefix.
    """
    if skipped := Location(spark, folder).names_like(_HIDDEN_FILE_PATTERN):
        warnings.warn(
            f"{len(skipped)} file(s) such as {skipped[0]} are not read; rename them"
        )
    text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    # A task reads each input split in order, so the generated IDs are consecutive within a split.
    lines = checkpoint(
        text_df.select(
            _file_id(F.col("_metadata.file_path")).alias("file_id"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("_metadata.file_block_start").alias("piece"),
            F.monotonically_increasing_id().alias("position"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    non_empty_position = F.when(F.col("line") != "", F.col("position"))
    file_splits = lines.groupBy("file_id", "piece").agg(
        F.count("*").alias("n_lines"),
        F.max("modified_at").alias("piece_time"),
        F.max("position").alias("last_position"),
        F.min(non_empty_position).alias("first_filled"),
        F.min_by("line", non_empty_position).alias("first_line"),
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_id").orderBy("piece")
    )
    file_splits = checkpoint(
        file_splits.withColumn("shift", cumulative_lines - F.col("last_position"))
    )

    first_non_empty_line_no = F.col("first_filled") + F.col("shift")
    headers = file_splits.groupBy("file_id").agg(
        F.max("piece_time").alias("landed_at"),
        F.min(first_non_empty_line_no).alias("header_no"),
        F.min_by("first_line", first_non_empty_line_no).alias("header"),
    )
    # Zero-byte files produce no rows, so they only appear in the file listing.
    listing = list_input_files(text_df)
    file_name = F.url_decode(F.substring_index("path", "/", -1))
    meter_id = F.regexp_extract(file_name, meter_pattern, 1).try_cast("long")
    n_unmatched, example = (
        listing.filter(meter_id.isNull()).agg(F.count("*"), F.min(file_name)).first()
    )
    if n_unmatched:
        warnings.warn(
            f"{n_unmatched} file(s) such as {example} name no meter and count as meter 0"
        )
    files = listing.select(
        _file_id(F.col("path")).alias("file_id"),
        F.coalesce(meter_id, F.lit(0)).alias("meter_id"),
    ).join(headers, "file_id", "left")
    files = checkpoint(
        _parse_header(files.fillna({"header": "", "header_no": 1}), delimiter)
    )

    data_rows = (
        lines.join(file_splits.join(files, "file_id"), ["file_id", "piece"])
        .withColumn("line_no", F.col("position") + F.col("shift"))
        .filter(F.col("line_no") > F.col("header_no"))
    )
    header_rows = files.withColumn("line_no", F.col("header_no"))
    return _split_fields(data_rows.unionByName(header_rows, allowMissingColumns=True))


def _file_id(path: Column) -> Column:
    return F.xxhash64(F.regexp_replace(path, r"^(\w+):/+", "$1:/"))


def _split_lines(uploads: DataFrame, text: Column, delimiter: str | None) -> DataFrame:
    """Return one row per upload with its parsed header and an array of all its lines."""
    normalized_text = F.replace(
        F.regexp_replace(text, _BYTE_ORDER_MARK, ""), F.lit("\r\n"), F.lit("\n")
    )
    files = with_pushdown_barrier(uploads, text=normalized_text)
    files = with_pushdown_barrier(
        files, header=F.regexp_extract("text", r"^\n*([^\n]*)", 1)
    )
    return _parse_header(files, delimiter).select(
        *_FILE_COLUMNS,
        (F.length(F.regexp_extract("text", r"^\n*", 0)) + 1).alias("header_no"),
        F.split("text", "\n").alias("lines"),
    )


def _chunk_lines(lines: Column) -> Column:
    def build_chunk(offset: Column) -> Column:
        chunk = F.slice(lines, offset + 1, _CHUNK_LINES)
        return F.struct(offset.alias("offset"), chunk.alias("lines"))

    return F.transform(
        F.sequence(F.lit(0), F.size(lines) - 1, F.lit(_CHUNK_LINES)), build_chunk
    )


def _parse_header(files: DataFrame, delimiter: str | None) -> DataFrame:
    """Add ``delimiter``, ``names`` and ``status`` parsed from ``header`` ('' if it is missing)."""
    header, names = F.col("header"), F.col("names")
    resolved_delimiter = (
        F.lit(delimiter) if delimiter else _most_frequent_delimiter(header)
    )
    status = (
        F.when(header == "", "empty")
        .when(
            ~F.array_contains(names, "date") | ~F.array_contains(names, "time"),
            "no_date_time",
        )
        .when(F.size(F.array_distinct(names)) < F.size(names), "duplicate_columns")
        .otherwise("ok")
    )
    files = files.withColumn("delimiter", F.when(header != "", resolved_delimiter))
    return with_pushdown_barrier(files, names=_split(F.lower(header))).withColumn(
        "status", status
    )


def _most_frequent_delimiter(header: Column) -> Column:
    candidates = (
        F.struct(
            F.length(F.replace(header, F.lit(delimiter))).alias("other_characters"),
            F.lit(priority).alias("preference"),
            F.lit(delimiter).alias("delimiter"),
        )
        for priority, delimiter in enumerate(DELIMITERS)
    )
    return F.least(*candidates)["delimiter"]


def _split(line: Column) -> Column:
    return F.split(line, F.concat(F.lit("\\"), F.col("delimiter")))


def _split_fields(lines: DataFrame) -> DataFrame:
    is_header = F.col("line_no") == F.col("header_no")
    filtered_lines = lines.filter(is_header | (F.col("line") != ""))
    parsed_lines = with_pushdown_barrier(
        filtered_lines, fields=F.when(~is_header, _split(F.col("line")))
    )
    return parsed_lines.select(*_FILE_COLUMNS, F.col("line_no").cast("int"), "fields")
