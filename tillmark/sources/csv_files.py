"""Read and write CSV with headers in the spreadsheet/pandas dialect: quotes are doubled, whitespace is preserved."""

import json
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    from_json,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    monotonically_increasing_id,
    replace,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from tillmark.sources import filesystem
from tillmark.sources.inputs import STRICT_READ_OPTIONS

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's default timestamp formats truncate to milliseconds.
_WRITE_OPTIONS = {
    **_DIALECT,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# If charToEscapeQuoteEscaping is unset, the parser defaults it to NUL and drops NUL characters from quoted values.
_READ_OPTIONS = {
    **_DIALECT,
    **STRICT_READ_OPTIONS,
    "mode": "FAILFAST",
    "charToEscapeQuoteEscaping": '"',
}
# Spark reads "" as null unless nullValue is overridden. This sentinel uses two reserved Unicode noncharacters.
_SENTINEL_TEXT = chr(0xFDD0) + chr(0xFFFF)


def write_csv(df: DataFrame, folder: str, compression: str | None = None) -> None:
    """Write one CSV file per task to a new directory. Nulls become empty fields and empty strings become ``""``."""
    df.write.options(**_WRITE_OPTIONS).csv(folder, compression=compression)


def _format_csv_line(values: Column) -> Column:
    def quote_if_needed(value: Column) -> Column:
        quoted_value = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike(r'[",\r\n]|\A\z'), quoted_value).otherwise(value)

    return array_join(transform(values, quote_if_needed), ",", null_replacement="")


def write_maps_as_csv(df: DataFrame, names: Sequence[str], folder: str) -> None:
    """Write a column of string maps in the same format as ``write_csv``, with one CSV column per name.

    ``names`` must include every map key. Lines are built directly from the maps to keep the plan small at any width.
    """
    names_array = from_json(lit(json.dumps(list(names))), "array<string>")
    # map_zip_with preserves the key order of the first map.
    ordered_map = map_zip_with(
        map_from_arrays(names_array, names_array), df[0], lambda name, _, value: value
    )
    header = _format_csv_line(names_array)
    line = _format_csv_line(map_values(ordered_map))
    # The lower 33 bits of this ID are the row index within the partition.
    is_first_row = monotonically_increasing_id() % 2**33 == 0
    if df.isEmpty():
        lines = df.sparkSession.range(1, numPartitions=1).select(header)
    else:
        lines = df.select(concat_ws("\n", when(is_first_row, header), line))
    lines.toDF("line").write.option("maxRecordsPerFile", 0).text(folder)
    filesystem.change_extensions(df.sparkSession, folder, ".txt", ".csv")


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    *,
    keep_empty_text: bool = False,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV, validating the header against ``schema`` or inferring types if no schema is given.

    Malformed rows raise an error. Empty strings are read as null unless ``keep_empty_text`` is set. Pass
    ``line_breaks=False`` when there are no multiline values so that Spark can split large files across tasks.
    """
    reader = spark.read.options(
        **_READ_OPTIONS, multiLine=line_breaks, enforceSchema=False
    )
    if keep_empty_text:
        reader = reader.option("nullValue", _SENTINEL_TEXT)
    return (
        reader.schema(schema) if schema else reader.option("inferSchema", True)
    ).csv(path)


def read_exported_csv(
    spark: SparkSession, folders: list[str], schema: StructType
) -> DataFrame:
    """Read ``write_csv`` output losslessly, even when column names differ only by case."""
    names = schema.names
    if len({name.lower() for name in names}) < len(names):
        schema = StructType(
            [
                StructField(f"_{index}", field.dataType)
                for index, field in enumerate(schema)
            ]
        )
    reader = spark.read.options(
        **_READ_OPTIONS,
        multiLine=True,
        nullValue=_SENTINEL_TEXT,
        maxColumns=len(names) + 1,
    )
    df = reader.schema(schema).csv(folders)
    return df if schema.names == names else df.toDF(*names)


def sanitize_column_names(names: Sequence[str]) -> list[str]:
    """Replace each sequence of non-alphanumeric characters with a single underscore.

    Raises ``ValueError`` if the sanitized names collide, ignoring case.
    """
    sanitized_names = [re.sub(r"[\W_]+", "_", name) for name in names]
    name_counts = Counter(name.lower() for name in sanitized_names)
    if collisions := [
        name
        for name, sanitized in zip(names, sanitized_names)
        if name_counts[sanitized.lower()] > 1
    ]:
        raise ValueError(f"column names collide after cleaning: {collisions}")
    return sanitized_names


def read_external_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    line_breaks: bool = True,
) -> DataFrame:
    """Read external CSV files and sanitize their column names.

    If given, ``schema`` must list every column, in any order, by its original or sanitized name.
    """
    raw_df = spark.read.options(
        **{**_READ_OPTIONS, "header": False}, multiLine=line_breaks
    ).csv(path)
    headers = [
        header or f"_c{index}" for index, header in enumerate(raw_df.first() or ())
    ]
    names = sanitize_column_names(headers)
    if schema is not None:
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        types = dict(
            zip(
                sanitize_column_names(declared_schema.names),
                (field.dataType for field in declared_schema),
            )
        )
        if set(types) != set(names):
            raise ValueError(
                f"{path} has the columns {names}, but the schema has {list(types)}"
            )
        schema = StructType(
            [StructField(header, types[name]) for header, name in zip(headers, names)]
        )
    return read_csv(spark, path, schema, line_breaks=line_breaks).toDF(*names)
