"""Decode snapshots stored as JSON arrays with one object per quote. Decoding runs entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_keys,
    regexp_replace,
    schema_of_variant,
    try_element_at,
    try_validate_utf8,
    when,
    xxhash64,
    year,
)

from tapeloom.functions.columns import evaluate_once
from tapeloom.sources.archive import explode_quotes, prepare_for_decoding

# Parsing volume as a variant preserves its JSON type, so the string "12" isn't mistaken for the number 12.
_QUOTE_SCHEMA = (
    "struct<index: string, symbol: string, name: string, last: string, volume: variant>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The parser normalizes numbers and rejects files containing a number of 1,000 or more characters, so those
# numbers and all prices are quoted before parsing. The two groups capture the field name and its numeric value.
_PRESERVED_NUMBER_PATTERN = (
    r'([{,]\s*+"(?:last"|\w*+"(?=\s*+:\s*+[-+.\deE]{1000}))\s*+:\s*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*+[,}])"
)


def decode_json(described: DataFrame) -> DataFrame:
    """Decode files whose ``content`` is a string or UTF-8 bytes. Each file is parsed in full or rejected."""
    parsed_df = _parse_json_objects(
        prepare_for_decoding(described), _QUOTE_SCHEMA
    ).withColumnRenamed("objects", "quotes")
    volume = col("volume")
    return (
        explode_quotes(parsed_df)
        .withColumnsRenamed({"index": "index_symbol", "last": "last_raw"})
        .withColumn(
            "volume",
            when(schema_of_variant(volume) == "BIGINT", volume.try_cast("bigint")),
        )
    )


def summarize_field_usage(described: DataFrame) -> DataFrame:
    """Return file, row and null counts for each JSON field, per feed and year."""
    fields_df = (
        _parse_json_objects(prepare_for_decoding(described), "map<string, string>")
        .select(
            "path",
            "feed",
            year("ts").alias("year"),
            explode("objects").alias("members"),
        )
        # Add a null field name to every object; its group counts the files that have at least one object.
        .withColumn("names", array_append(array_distinct(map_keys("members")), None))
        .withColumn("column_name", explode("names"))
    )
    is_null = try_element_at("members", col("column_name")).isNull()
    total_files = F.max("n_files").over(Window.partitionBy("feed", "year"))
    return (
        fields_df.groupBy("feed", "year", "column_name")
        .agg(
            count_distinct("path").alias("n_files"),
            count("*").alias("n_rows"),
            count_if(is_null).alias("n_null"),
        )
        .withColumn("n_files_without", total_files - col("n_files"))
        .filter(col("column_name").isNotNull())
        .select(
            "feed",
            "year",
            "column_name",
            "n_files",
            "n_files_without",
            "n_rows",
            "n_null",
        )
    )


def _parse_json_objects(files_df: DataFrame, element_type: str) -> DataFrame:
    """Replace ``content`` with ``objects``, which is null unless the entire content is a JSON array of objects.

    By default, ``from_json`` accepts a single object as an array and ignores trailing text. The
    content is therefore wrapped in an outer array and followed by a sentinel (``seal``), which the
    parser reaches only if the content is exactly one JSON value.
    """
    json_text = regexp_replace(
        try_validate_utf8(col("content").cast("string")),
        _PRESERVED_NUMBER_PATTERN,
        '$1"$2"',
    )
    wrapped_json = concat(lit("["), json_text, lit(',[{"index":"'), "seal", lit('"}]]'))
    parsed = from_json(
        wrapped_json, f"array<array<{element_type}>>", _STRICT_JSON_OPTIONS
    )
    objects = get("parsed", 0)
    is_fully_parsed = get(get("parsed", 1), 0)["index"] == col("seal")
    return (
        files_df.withColumn("seal", xxhash64("content").cast("string"))
        .withColumn("parsed", evaluate_once(parsed))
        .withColumn(
            "objects", when(is_fully_parsed & forall(objects, isnotnull), objects)
        )
        .drop("content", "seal", "parsed")
    )
