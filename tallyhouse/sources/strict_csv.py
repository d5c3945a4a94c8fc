"""Strict CSV I/O that distinguishes an unquoted ``null``, a quoted ``"null"`` and an empty field.

Spark's CSV source reads all three as null and tolerates unclosed quotes, so records are read as
text and parsed with column expressions. Files are UTF-8, start with a header and stay splittable.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
)

from tallyhouse.functions.dates import parse_iso_day
from tallyhouse.operators.numbering import index_in_partition, add_running_total

NULL_TOKEN = "null"

_FIELD_PATTERN = r'\G((?:"[^"]*+"|[^,"]++)*+),'
# An escaped quote ("") closes one quoted segment and opens the next, leaving one literal quote.
_QUOTED_SEGMENT_PATTERN = r'"([^"]*+)"(?=("?))'
_NEEDS_QUOTES_PATTERN = rf'[",\r\n]|\A(?:{NULL_TOKEN})?\z|\A\s|\s\z'
_INTEGER_PATTERN = r"\A-?\d+\z"
_DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"


@dataclass(frozen=True)
class RecordLayout:
    """The schema and validation rules for a CSV record.

    Attributes:
        schema: The fields in order, as DDL; strings, integers, decimals and dates are supported.
        required: Non-nullable fields.
        max_text_length: The maximum length of a string field, in characters.
        header: The expected first line of each file; defaults to the field names. Any other header
            is treated as a malformed record, which guards against misordered columns.
    """

    schema: str
    required: tuple[str, ...] = ()
    max_text_length: int | None = None
    header: str | None = None


def parse_records(df: DataFrame, column: str, layout: RecordLayout) -> DataFrame:
    """Parse the CSV record in ``column`` into typed columns and add a rejection ``reason``.

    ``reason`` is null for a valid record. Otherwise it describes the first error, and all parsed
    fields are null.
    """
    fields = StructType.fromDDL(layout.schema).fields
    record = F.col(column)
    tokens = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN))
    # The explode blocks predicate pushdown, which would repeat the split in downstream filters.
    tokenised = df.select("*", F.explode(F.array(tokens)).alias("_pieces"))
    string_cols = {
        f"_{f.name}": _unquote(F.get("_pieces", i)) for i, f in enumerate(fields)
    }
    typed_cols = {
        f.name: _cast_field(F.col(f"_{f.name}"), f.dataType, layout) for f in fields
    }

    reason = (
        F.when(record.isNull(), "no record")
        .when(_has_unclosed_quote(record), "open quote")
        .when(F.size("_pieces") != len(fields), "wrong number of fields")
    )
    for name in typed_cols:
        expects_value = F.col(f"_{name}").isNotNull() | F.lit(name in layout.required)
        reason = reason.when(expects_value & F.col(name).isNull(), f"bad {name}")

    validated = (
        tokenised.withColumns(string_cols)
        .withColumns(typed_cols)
        .withColumn("reason", reason)
    )
    output_cols = (
        F.when(F.col("reason").isNull(), F.col(name)).alias(name) for name in typed_cols
    )
    return validated.select(*df.columns, *output_cols, "reason")


def read_csv(spark: SparkSession, path: str, layout: RecordLayout) -> DataFrame:
    """Read a directory of CSV files. Evaluating the result fails if any record is invalid."""
    names = StructType.fromDDL(layout.schema).names
    stripped = F.regexp_replace("record", r"\A\x{FEFF}|\r\z", "")
    records = _read_records(spark, path).select(stripped.alias("record"))
    data_records = records.filter(F.col("record") != (layout.header or ",".join(names)))
    error_message = F.concat(
        F.lit("CSV record rejected, "), "reason", F.lit(": "), "record"
    )
    is_valid = F.when(F.col("reason").isNull(), True).otherwise(
        F.raise_error(error_message)
    )
    parsed = parse_records(data_records, "record", layout)
    return parsed.select(*(F.when(is_valid, F.col(name)).alias(name) for name in names))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files that round-trip losslessly through ``read_csv``."""
    record = F.concat_ws(
        ",", *(_format_field(F.col(f.name), f.dataType) for f in df.schema)
    )
    header = F.when(index_in_partition() == 0, ",".join(df.columns))
    lines = df.select(F.concat_ws("\n", header, record))
    lines.write.option("maxRecordsPerFile", 0).text(path)


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per CSV ``record``, reassembling multiline records with quoted newlines."""
    lines = spark.read.text(path, lineSep="\n")
    is_unbalanced = _has_unclosed_quote(F.col("value"))
    file_counts = (
        lines.filter(is_unbalanced)
        .groupBy(F.col("_metadata.file_path").alias("file"))
        .count()
    )
    suspect_file = file_counts.orderBy((F.col("count") % 2).desc()).first()
    if suspect_file is None:
        return lines.toDF("record")
    if suspect_file["count"] % 2:
        raise ValueError(f"CSV record rejected, open quote in {suspect_file.file}")

    order_by = ["offset", "line"]
    with_position = lines.select(
        "value",
        is_unbalanced.cast("int").alias("odd"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("line"),
    )
    with_counts = add_running_total(
        with_position, "odd_so_far", F.col("odd"), ["file"], order_by
    )
    starts_record = (F.col("odd_so_far") - F.col("odd") + 1) % 2
    with_record_no = add_running_total(
        with_counts, "record_no", starts_record, ["file"], order_by
    )
    by_record = with_record_no.groupBy("file", "record_no")
    sorted_lines = F.sort_array(F.collect_list(F.struct(*order_by, "value")))
    return by_record.agg(F.array_join(sorted_lines["value"], "\n").alias("record"))


def _has_unclosed_quote(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))) % 2 == 1


def _unquote(token: Column) -> Column:
    unquoted = F.regexp_replace(token, _QUOTED_SEGMENT_PATTERN, "$1$2")
    return F.when(token.contains('"'), unquoted).when(token != NULL_TOKEN, token)


def _cast_field(text: Column, data_type: DataType, layout: RecordLayout) -> Column:
    """Cast a field to its declared type, returning null if it is invalid."""
    if isinstance(data_type, StringType):
        max_length = layout.max_text_length
        return (
            text if max_length is None else F.when(F.length(text) <= max_length, text)
        )
    if isinstance(data_type, DateType):
        return parse_iso_day(text)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))
    raise TypeError(f"CSV columns of type {data_type.simpleString()} are not supported")


def _format_field(value: Column, data_type: DataType) -> Column:
    text = value.cast("string")
    if isinstance(data_type, StringType):
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        text = F.when(text.rlike(_NEEDS_QUOTES_PATTERN), quoted).otherwise(text)
    return F.coalesce(text, F.lit(NULL_TOKEN))
