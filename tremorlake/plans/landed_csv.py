"""Parse landed CSV files using each file's own header.

Spark's CSV source binds columns by position and expects one header for all files, but the feed has schema drift.
Each file, or chunk of a large file, is therefore passed in as the column ``body``, split into records, and has its
fields selected by name. A byte-order mark and blank lines are skipped. CRLF line endings are detected from the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    array_repeat,
    bit_and,
    col,
    concat,
    count,
    from_csv,
    get,
    greatest,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    size,
    transform,
    when,
    zip_with,
)

from tremorlake.functions.text import is_integer, non_empty, parse_number, parse_time
from tremorlake.schemas import FEED_COLUMNS, FEED_HEADER

# A record ends at the first newline outside quotes. Possessive quantifiers prevent a stack overflow on long input.
_RECORD_PATTERN = r'\G(?:\A\x{FEFF})?+(?!\z)((?:[^"\n]++|"[^"]*+"?+)*+)\n?+'
# Matches a field and its trailing comma, capturing the field without its outer quotes.
_FIELD_PATTERN = r'\G"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?+,'

# from_csv needs a fixed number of fields, so records are padded to this width.
_TYPICAL_WIDTH = 32
# Without the second option, a NUL character next to a quote is treated as an escape.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def parse_records(files: DataFrame) -> DataFrame:
    """Return one row per record: the file's metadata columns, a 1-based ``record_no`` and the feed fields as strings.

    Empty or missing fields are null. CSV columns outside the feed schema are ignored.
    """
    return (
        parse_headers_and_records(files).filter("record_no > 0").drop("absent_columns")
    )


def parse_headers_and_records(files: DataFrame) -> DataFrame:
    """Like :func:`parse_records`, but include each header as record 0, with missing columns in ``absent_columns``."""
    expected = lit(list(FEED_HEADER))
    passthrough_cols = [name for name in files.columns if name != "body"]
    headers = array_repeat("_header", len(FEED_HEADER))
    positions = zip_with(
        headers, expected, lambda header, name: array_position(header, name) - 1
    )
    missing = when(col("record_no") == 0, array_except(expected, "_header"))
    fields = [
        f"get(_fields, _places[{index}]) AS {name}"
        for index, name in enumerate(FEED_COLUMNS)
    ]
    lines = _split(
        files.withColumn("_header", _parse_header()).withColumn(
            "_places", positions.cast("array<int>")
        )
    )
    numbered = lines.withColumns(
        {"absent_columns": missing, "record_no": col("record_no").cast("long")}
    )
    return numbered.selectExpr(
        *passthrough_cols, "record_no", "absent_columns", *fields
    )


def build_header_report(files: DataFrame) -> DataFrame:
    """Compare each file's header with the expected feed header and report missing, extra and reordered columns."""
    header = col("_header")
    expected = lit(list(FEED_HEADER))
    missing = array_except(expected, header)
    return files.withColumn("_header", _parse_header()).select(
        "object_key",
        size(header).alias("column_count"),
        (header[0] == "").alias("has_index"),
        array_join(missing, ",").alias("missing_columns"),
        array_join(array_remove(array_except(header, expected), ""), ",").alias(
            "extra_columns"
        ),
        (array_intersect(header, expected) != array_intersect(expected, header)).alias(
            "reordered"
        ),
        (size(missing) == 0).alias("loadable"),
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values for each day and named column."""
    text = col("text")
    # Treat the header as a record of empty fields so that columns with no records are still listed.
    fields = (
        _split(files.withColumn("_header", _parse_header()))
        .select(
            "request_day",
            "record_no",
            "_fields",
            posexplode("_header").alias("place", "column_name"),
        )
        .withColumn("text", when(col("record_no") > 0, get("_fields", "place")))
        .filter(col("column_name") != "")
    )
    # Bitmask of the types a value parses as. An integer with hundreds of digits may overflow a double.
    integer_bit, double_bit, timestamp_bit = 1, 2, 4
    double_mask = when(parse_number(text).isNotNull(), double_bit).otherwise(0)
    type_mask = bit_and(
        when(text.isNull(), None)
        .when(
            is_integer(text),
            integer_bit
            + when(octet_length(text) < 300, double_bit).otherwise(double_mask),
        )
        .when(
            text.contains(":"),
            when(parse_time(text).isNotNull(), timestamp_bit).otherwise(0),
        )
        .otherwise(double_mask)
    )
    return fields.groupBy("request_day", "column_name").agg(
        count(text).alias("filled_count"),
        when(type_mask.isNull(), "empty")
        .when(type_mask.bitwiseAND(integer_bit) > 0, "integer")
        .when(type_mask == double_bit, "double")
        .when(type_mask == timestamp_bit, "timestamp")
        .otherwise("string")
        .alias("inferred_type"),
    )


def compute_daily_size(files: DataFrame) -> DataFrame:
    """Count the files, records, characters (in units of 1024) and bytes landed for each day."""
    return files.groupBy("request_day").agg(
        count("*").alias("files"),
        F.sum(greatest(size(_extract_lines()) - 1, lit(0))).alias("records"),
        (F.sum(length("body")) / 1024).alias("size_kb"),
        F.sum(octet_length("body")).alias("size_bytes"),
        F.max("landed_at").alias("last_landed_at"),
    )


def _split(files: DataFrame) -> DataFrame:
    """Return one row per line with a ``_fields`` array. Empty fields are null, and the header is ``record_no`` 0."""
    line = col("_line")
    padding = _TYPICAL_WIDTH - size("_header")
    # from_csv is several times faster than the regex, but treats U+FFFF as a line terminator.
    use_fast_path = (padding >= 0) & ~line.contains("\uffff")
    schema = ", ".join(f"field_{index} string" for index in range(_TYPICAL_WIDTH))
    parsed = from_csv(concat(line, repeat(lit(","), padding)), schema, _QUOTE_OPTIONS)
    fields = when(
        col("_parsed").isNull(), transform(_split_fields(line), non_empty)
    ).otherwise(array("_parsed.*"))
    return (
        _explode_numbered_lines(files)
        .withColumn("_parsed", when(use_fast_path, parsed))
        .withColumn("_fields", fields)
    )


def _explode_numbered_lines(files: DataFrame) -> DataFrame:
    with_crlf_flag = files.withColumn("_crlf", _extract_first_line().endswith("\r"))
    lines = with_crlf_flag.select(
        "*", posexplode(_extract_lines()).alias("record_no", "_line")
    ).drop("body")
    line = when(col("_crlf"), _strip_carriage_return(col("_line"))).otherwise(
        col("_line")
    )
    # In a single-column file, a blank line is a record with an empty field.
    is_blank = (col("_line") == when(col("_crlf"), "\r").otherwise("")) & (
        size("_header") > 1
    )
    return lines.filter(~is_blank).withColumn("_line", line)


def _extract_lines() -> Column:
    return regexp_extract_all("body", lit(_RECORD_PATTERN), 1)


def _extract_first_line() -> Column:
    return regexp_extract("body", _RECORD_PATTERN, 1)


def _parse_header() -> Column:
    return _split_fields(_strip_carriage_return(_extract_first_line()))


def _strip_carriage_return(line: Column) -> Column:
    return regexp_replace(line, r"\r\z", "")


def _split_fields(line: Column) -> Column:
    escaped = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return transform(escaped, lambda field: replace(field, lit('""'), lit('"')))
