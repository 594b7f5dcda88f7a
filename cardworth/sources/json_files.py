"""Readers for JSON Lines files and files containing a single JSON array.

Syntax validation is separate from type conversion. Values that cannot be cast to their field's type
become null.
"""

import uuid
from dataclasses import dataclass
from enum import Enum, auto
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    btrim,
    col,
    concat,
    count,
    from_json,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    right,
    rtrim,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from cardworth.operators.joins import Lookup
from cardworth.runtime import checkpoint

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "__corrupt",
}
_JSON_WHITESPACE = " \t\r\n"
_SENTINEL = uuid.uuid4().hex


@dataclass(frozen=True)
class StrictJsonParser:
    """Parser for strings that must contain exactly one JSON value of ``data_type``.

    ``from_json`` ignores trailing content, so the input is wrapped between two sentinel values of the same type.
    ``seal`` is their template; its ``?`` is replaced with a random token that the input cannot forge to escape.
    """

    data_type: str
    seal: str

    def parse(self, text: Column) -> Column:
        """Parse ``text`` into an envelope struct. Use ``value_in`` to extract the value."""
        sentinel = self.seal.replace("?", _SENTINEL)
        wrapped = concat(
            lit(f'{{"__values":[{sentinel},'), text, lit(f",{sentinel}]}}")
        )
        return from_json(
            wrapped,
            f"__values array<{self.data_type}>, __corrupt string",
            _STRICT_JSON_OPTIONS,
        )

    @staticmethod
    def is_intact(parsed: Column) -> Column:
        """Return whether the input was exactly one well-formed value of the expected type."""
        has_start, has_end = (
            get(parsed["__values"], index).cast("string").contains(_SENTINEL)
            for index in (0, 2)
        )
        return parsed["__corrupt"].isNull() & has_start & has_end

    @classmethod
    def value_in(cls, parsed: Column) -> Column:
        """Extract the parsed value, or null if the envelope is invalid."""
        return when(cls.is_intact(parsed), get(parsed["__values"], 1))


def to_string_schema(schema: str) -> str:
    """Return the schema with every field typed as string, so that any JSON value is read as raw text."""
    return ", ".join(f"`{name}` string" for name in StructType.fromDDL(schema).names)


def cast_fields(record: Column, schema: str) -> list[Column]:
    """Cast the fields of a record read with ``to_string_schema`` to their declared types, or null on failure."""
    return [
        _cast_text(record[field.name], field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]


def _cast_text(text: Column, data_type: DataType) -> Column:
    is_nested = isinstance(data_type, StructType | ArrayType | MapType)
    return from_json(text, data_type) if is_nested else text.try_cast(data_type)


def file_id() -> Column:
    """Return a hash of each row's source file path."""
    return xxhash64("_metadata.file_path")


def parse_array_lines(lines_df: DataFrame, schema: str) -> tuple[DataFrame, DataFrame]:
    """Parse a text scan of JSON arrays with one record per line, so that a large file can be split across tasks.

    Returns two DataFrames: the ``file_id``, ``record_no`` and fields of each record in files with this layout; and
    one row per non-blank file, with ``is_split`` (has this layout) and ``is_cut`` (is truncated). Each line is
    parsed once, and files are validated by aggregating over the first and last characters of their lines.
    """
    line = col("line")
    parser = StrictJsonParser(
        f"struct<{to_string_schema(schema)}, __seal: string>", '{"__seal":"?"}'
    )
    non_blank_df = lines_df.select(
        file_id().alias("file_id"),
        col("_metadata.file_block_start").alias("block"),
        btrim("value", lit(_JSON_WHITESPACE)).alias("line"),
    ).where(line != "")
    record_json = when(line.endswith(","), left(line, length(line) - 1)).otherwise(line)
    parsed_df = non_blank_df.withColumns(
        {"seat": monotonically_increasing_id(), "parsed": parser.parse(record_json)}
    )
    ends = when(octet_length(line) == 1, line).otherwise(
        concat(left(line, lit(1)), right(line, lit(1)))
    )
    record = parser.value_in(col("parsed")).alias("record")
    parsed_df = checkpoint(
        parsed_df.select("file_id", "block", "seat", ends.alias("ends"), record)
    )

    blocks_df = parsed_df.groupBy("file_id", "block").agg(
        F.min("seat").alias("first_seat"), count("*").alias("size")
    )
    file_window = Window.partitionBy("file_id")
    offset = (
        F.sum("size").over(file_window.orderBy("block"))
        - col("size")
        - col("first_seat")
    )
    blocks_df = blocks_df.select(
        "file_id",
        "block",
        offset.alias("offset"),
        F.sum("size").over(file_window).alias("n_lines"),
    )
    numbered_df = Lookup(blocks_df, ["file_id", "block"]).onto(parsed_df, "seat")

    line_no = col("seat") + col("offset")
    last_no = col("n_lines") - 1
    delimiters = col("ends")
    is_record = col("record").isNotNull() & (
        delimiters == when(line_no == last_no - 1, "{}").otherwise("{,")
    )
    is_valid = (
        when(line_no == last_no, (delimiters == "]") & (line_no > 0))
        .when(line_no == 0, delimiters == "[")
        .otherwise(is_record)
    )
    is_truncated = bool_or((line_no == 0) & delimiters.startswith("[")) & ~bool_or(
        (line_no == last_no) & delimiters.endswith("]")
    )
    file_status = numbered_df.groupBy("file_id").agg(
        bool_and(is_valid).alias("is_split"), is_truncated.alias("is_cut")
    )
    file_status = Lookup(file_status, ["file_id"])
    records_df = file_status.onto(
        numbered_df.where("record is not null"), "seat"
    ).where("is_split")
    record_no = (line_no - 1).cast("int").alias("record_no")
    return (
        records_df.select("file_id", record_no, *cast_fields(col("record"), schema)),
        file_status.table,
    )


class Layout(Enum):
    """The layout of records in a JSON file. Only ``FREE_ARRAY`` is not splittable and needs one task per file."""

    LINES = auto()
    ARRAY_OF_LINES = auto()
    FREE_ARRAY = auto()


@dataclass(frozen=True)
class JsonFiles:
    """A JSON file, or a directory of JSON files with the same layout. Reads fail on malformed JSON."""

    spark: SparkSession
    path: str
    layout: Layout

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self:
        """Create a source, inferring the layout from the first two non-blank lines. ``read`` validates the layout."""
        line = btrim("value", lit(_JSON_WHITESPACE))
        layout_checks = (
            line.startswith("["),
            line == "[",
            line.startswith("{") & rtrim(line, lit(",")).endswith("}"),
        )
        head = spark.read.text(path).where(line != "").select(*layout_checks).head(2)
        if not head or not head[0][0]:
            return cls(spark, path, Layout.LINES)
        return cls(
            spark,
            path,
            Layout.ARRAY_OF_LINES if head[0][1] and head[-1][2] else Layout.FREE_ARRAY,
        )

    def read(self, schema: str) -> DataFrame:
        """Read the records with the given schema. Parsing is checkpointed, so later actions do not repeat it."""
        if self.layout is Layout.ARRAY_OF_LINES:
            records_df, file_status_df = parse_array_lines(
                self.spark.read.text(self.path), schema
            )
            if file_status_df.where("not is_split").isEmpty():
                return records_df.toDF(
                    "__file", "__place", *records_df.columns[2:]
                ).drop("__file", "__place")
        reader = self.spark.read.options(
            multiLine=self.layout is not Layout.LINES, mode="FAILFAST"
        )
        return checkpoint(
            reader.json(self.path, to_string_schema(schema)).select(
                *cast_fields(struct("*"), schema)
            )
        )

    def inferred_types(self) -> dict[str, str]:
        """Infer the type of every field that appears in any record."""
        if self.layout is Layout.FREE_ARRAY:
            return dict(
                self.spark.read.json(self.path, multiLine=True, mode="FAILFAST").dtypes
            )
        return dict(self.spark.read.json(self.path, mode="DROPMALFORMED").dtypes)
