"""Write any query result to Parquet and read it back with its original column names, types and row order."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    CalendarIntervalType,
    DataType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)


def write_result(df: DataFrame, folder: str) -> int:
    """Write ``df`` to Parquet, preserving its row order and schema, and return the row count."""
    renamed_df = df.toDF(*_positional_field_names(df.schema))
    columns = [
        col(field.name).cast(field.dataType) for field in _to_storage_type(df.schema)
    ]
    order_column = monotonically_increasing_id().alias(
        "order", metadata={"schema": df.schema.json()}
    )
    stored_df = renamed_df.select(*columns, order_column)
    stored_df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(stored_df.schema).parquet(folder).count()


def read_result(spark: SparkSession, folder: str) -> DataFrame:
    """Read a result written by ``write_result``, restoring its schema and row order."""
    stored_df = spark.read.parquet(folder)
    schema = StructType.fromJson(
        json.loads(stored_df.schema["order"].metadata["schema"])
    ).toNullable()
    return stored_df.orderBy("order").select(
        *_restore_fields(struct(*_positional_field_names(schema)), schema)
    )


def _positional_field_names(schema: StructType) -> list[str]:
    return [f"c{index}" for index in range(len(schema))]


def _to_storage_type(data_type: DataType) -> DataType:
    """Return a Parquet-compatible version of the type.

    Struct fields get positional names, since the originals may be duplicated. Unsupported types become strings.
    """
    match data_type:
        case NullType() | CalendarIntervalType() | StructType(fields=[]):
            return StringType()
        case StructType():
            return StructType(
                [
                    StructField(n, _to_storage_type(f.dataType))
                    for n, f in zip(_positional_field_names(data_type), data_type)
                ]
            )
        case ArrayType():
            return ArrayType(_to_storage_type(data_type.elementType))
        case MapType():
            return MapType(
                _to_storage_type(data_type.keyType),
                _to_storage_type(data_type.valueType),
            )
    return data_type


def _restore_column(value: Column, data_type: DataType) -> Column:
    match data_type:
        case NullType():
            return lit(None)
        case CalendarIntervalType():
            return value.cast(data_type)
        case StructType():
            return when(value.isNotNull(), struct(*_restore_fields(value, data_type)))
        case ArrayType():
            return transform(
                value, lambda element: _restore_column(element, data_type.elementType)
            )
        case MapType():
            with_restored_keys = transform_keys(
                value, lambda k, _: _restore_column(k, data_type.keyType)
            )
            return transform_values(
                with_restored_keys, lambda _, v: _restore_column(v, data_type.valueType)
            )
    return value


def _restore_fields(value: Column, schema: StructType) -> list[Column]:
    return [
        _restore_column(value[name], field.dataType).alias(field.name)
        for name, field in zip(_positional_field_names(schema), schema)
    ]
