"""Column expressions that recurse through nested structs, arrays and maps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tablemend.functions.predicates import any_of

# Spark's JSON defaults would truncate timestamps to milliseconds and write them in the session time zone.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def _entries(map_type: MapType) -> ArrayType:
    return ArrayType(
        StructType().add("key", map_type.keyType).add("value", map_type.valueType)
    )


def json_type(dtype: DataType) -> DataType:
    """Return a JSON-compatible type, replacing maps that have non-string keys with arrays of entries."""
    if isinstance(dtype, StructType):
        return StructType(
            [
                StructField(f.name, json_type(f.dataType), f.nullable, f.metadata)
                for f in dtype
            ]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(json_type(dtype.elementType), dtype.containsNull)
    if isinstance(dtype, MapType) and dtype.keyType == StringType():
        return MapType(
            dtype.keyType, json_type(dtype.valueType), dtype.valueContainsNull
        )
    return json_type(_entries(dtype)) if isinstance(dtype, MapType) else dtype


def converted(value: Column, from_type: DataType, to_type: DataType) -> Column:
    """Convert a value to or from its ``json_type`` representation."""
    if from_type == to_type:
        return value
    if isinstance(from_type, MapType):
        return converted(F.map_entries(value), _entries(from_type), to_type)
    if isinstance(to_type, MapType):
        return F.map_from_entries(converted(value, from_type, _entries(to_type)))
    if isinstance(to_type, ArrayType):
        return F.transform(
            value,
            lambda element: converted(
                element, from_type.elementType, to_type.elementType
            ),
        )
    fields = (
        converted(value[old.name], old.dataType, new.dataType).alias(new.name)
        for old, new in zip(from_type, to_type)
    )
    return F.when(value.isNotNull(), F.struct(*fields))


def has_invalid_text(value: Column, dtype: DataType) -> Column:
    """Return true if any string within a value is invalid UTF-8; otherwise false or null."""
    if isinstance(dtype, StructType):
        return any_of(
            has_invalid_text(value[field.name], field.dataType) for field in dtype
        )
    if isinstance(dtype, MapType):
        return has_invalid_text(F.map_entries(value), _entries(dtype))
    if isinstance(dtype, ArrayType):
        return F.exists(
            value, lambda element: has_invalid_text(element, dtype.elementType)
        )
    return ~F.is_valid_utf8(value) if isinstance(dtype, StringType) else F.lit(False)


def normalize_collections(value: Column, dtype: DataType) -> Column:
    """Normalize a value for comparison by recursively sorting and deduplicating arrays and dropping null elements.

    A null array is treated as empty, and a map as an array of its entries.
    """
    if isinstance(dtype, MapType):
        return normalize_collections(F.map_entries(value), _entries(dtype))
    if isinstance(dtype, ArrayType):
        elements = F.transform(
            F.array_compact(value),
            lambda element: normalize_collections(element, dtype.elementType),
        )
        return F.coalesce(F.sort_array(F.array_distinct(elements)), F.array())
    if isinstance(dtype, StructType):
        fields = (
            normalize_collections(value[field.name], field.dataType).alias(field.name)
            for field in dtype
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    return value
