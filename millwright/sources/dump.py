"""Tab-separated text dumps with ``\\N`` as the null marker, backslash escapes and no quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from millwright.operators.projection import with_columns_no_pushdown
from millwright.sources.schemas import TIMESTAMP_NTZ, TEXT, Table

NULL_MARKER = "\\N"
ESCAPES = {"\\t": "\t", "\\n": "\n", "\\r": "\r"}
TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

LOADED = "loaded"


def read_dump_files(spark: SparkSession, folder: str, first_id: int = 0) -> DataFrame:
    """Read the text files in ``folder``, adding each line's file name and a unique id of at least ``first_id``."""
    return spark.read.text(folder).select(
        (F.monotonically_increasing_id() + first_id).alias("dump_line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("raw_line"),
    )


def parse_dump(lines: DataFrame, layout: Table) -> DataFrame:
    """Parse and validate each ``raw_line`` against ``layout``, a schema of text and timestamp columns.

    Adds the line's ``outcome`` and the schema's columns, which are null unless the outcome is ``loaded``.
    """
    split_df = lines.withColumn(
        "_fields", F.transform(F.split("raw_line", "\t"), _decode_field)
    )
    fields = {
        column: F.get("_fields", index) for index, column in enumerate(layout.columns)
    }
    timestamps = {
        column: _parse_timestamp(fields[column])
        for column, dtype in layout.types.items()
        if dtype == TIMESTAMP_NTZ
    }
    has_bad_timestamp = F.lit(False)
    for column, timestamp in timestamps.items():
        has_bad_timestamp |= fields[column].isNotNull() & timestamp.isNull()
    outcome = (
        F.when(F.col("raw_line").isNull() | (F.col("raw_line") == ""), "empty")
        .when(F.size("_fields") != len(layout.columns), "field_count")
        .when(F.col("raw_line") == "\t".join(layout.columns), "header")
        .when(has_bad_timestamp, "bad_timestamp")
        .otherwise(LOADED)
    )
    values = {
        column: F.when(F.col("outcome") == LOADED, value)
        for column, value in {**fields, **timestamps}.items()
    }
    return (
        with_columns_no_pushdown(split_df, outcome=outcome)
        .withColumns(values)
        .drop("_fields")
    )


def encode_lines(df: DataFrame, layout: Table) -> DataFrame:
    """Serialize each row to a ``raw_line`` without quoting or truncation. Nonzero fractional seconds get six digits."""
    fields = [
        F.coalesce(_encode_field(F.col(column), dtype), F.lit(NULL_MARKER))
        for column, dtype in layout.types.items()
    ]
    return layout.conform(df).select(F.concat_ws("\t", *fields).alias("raw_line"))


def decode_lines(lines: DataFrame, layout: Table) -> DataFrame:
    """Deserialize the output of :func:`encode_lines`. Use :func:`parse_dump` for lines that may be malformed."""
    split_df = lines.select(
        F.transform(F.split("raw_line", "\t"), _decode_field).alias("fields")
    )
    return layout.conform(
        split_df.select(
            *[
                split_df.fields[index].alias(name)
                for index, name in enumerate(layout.columns)
            ]
        )
    )


def _encode_field(value: Column, dtype: DataType) -> Column:
    # Casting preserves a local timestamp, whereas formatting would convert it through the session time zone.
    text = value.cast("string")
    if dtype == TIMESTAMP_NTZ:
        fraction = F.rpad(F.substring_index(text, ".", -1), 6, "0")
        return F.when(
            text.contains("."),
            F.concat_ws(".", F.substring_index(text, ".", 1), fraction),
        ).otherwise(text)
    if dtype == TEXT:
        for escape, character in {"\\\\": "\\", **ESCAPES}.items():
            text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def _decode_field(field: Column) -> Column:
    # Split on escaped backslashes first, so that the "t" in "\\t" is not decoded as a tab.
    def unescape(part: Column) -> Column:
        for escape, character in ESCAPES.items():
            part = F.replace(part, F.lit(escape), F.lit(character))
        return part

    decoded = F.array_join(F.transform(F.split(field, r"\\\\"), unescape), "\\")
    return F.when(~field.contains("\\"), field).when(field != NULL_MARKER, decoded)


def _parse_timestamp(text: Column) -> Column:
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP_NTZ))
