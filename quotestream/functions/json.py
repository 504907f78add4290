"""JSON text helpers for topic values and API response bodies.

Topic values are parsed with ``from_json`` under a fixed, narrow schema (the
fast path, pruned to the fields a job needs). Response bodies and wire
elements, whose fields must be told apart by JSON type (missing, null, quoted
number, wrong type), are read as ``VARIANT`` values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotestream.schemas import CONSUMER_SCHEMA


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8(c) -> Column:
    """Decode a binary column as UTF-8 text; null stays null."""
    return _col(c).cast("string")


def consumer_schema(fields=None) -> T.StructType:
    """The consumer tick schema, optionally pruned to some fields."""
    if fields is None:
        return CONSUMER_SCHEMA
    return T.StructType([f for f in CONSUMER_SCHEMA.fields if f.name in fields])


def parse_objects(text, schema: T.StructType) -> Column:
    """Parse JSON text into an array that holds its object, to be read with
    ``object_field``.

    Inside an array the parser must reach the end of the text, so trailing
    text makes the whole array null; on its own an object would pass. Text
    fields are kept as ``VARIANT`` values, which remember their JSON type.
    """
    typed = T.StructType([T.StructField(f.name, T.VariantType() if f.dataType == T.StringType() else f.dataType)
                          for f in schema.fields])
    text = _col(text)
    return F.when(text.rlike(r"\}\s*\z"), F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(typed),
                                                      {"allowNonNumericNumbers": "false"}))


def object_field(objects, schema: T.StructType, name: str) -> Column:
    """A field of the only object in ``objects``. A value of the wrong JSON
    type (such as a quoted price or a numeric id) is null on its own; anything
    but one object nulls every field."""
    objects = _col(objects)
    value = F.when(F.size(objects) == 1, F.get(objects, F.lit(0))[name])
    if schema[name].dataType != T.StringType():
        return value
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.try_variant_get(value, "$", "string"))


def parse_field(text, schema: T.StructType) -> Column:
    """The value of a one-field schema in JSON text."""
    return object_field(parse_objects(text, schema), schema, schema.fieldNames()[0])


def is_json(text) -> Column:
    """True when the text is a complete, valid JSON document. Repeated field
    names are valid."""
    # a stray closing bracket would end one of the two wrappers early, but not the other
    values = F.from_json(F.concat(F.lit("["), _col(text), F.lit("]")), T.ArrayType(T.StringType()))
    field = F.from_json(F.concat(F.lit('[{"a":'), _col(text), F.lit("}]")), "array<struct<a: string>>")
    return F.coalesce((F.size(values) == 1) & field.isNotNull(), F.lit(False))


def json_array(text) -> Column:
    """The elements of a JSON array text as ``array<variant>``; null otherwise."""
    return F.try_variant_get(F.try_parse_json(_col(text)), "$", "array<variant>")


def variant_type(v, path: str) -> Column:
    """JSON type name of a variant field: STRING, BIGINT, DOUBLE, DECIMAL(..),
    OBJECT.., ARRAY.., VOID for JSON null, or null when the field is missing."""
    return F.schema_of_variant(F.try_variant_get(_col(v), path, "variant"))


def is_number_type(type_name: Column) -> Column:
    """True for the numeric variant type names."""
    return type_name.rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")


def variant_string(v, path: str) -> Column:
    """A field that must be a JSON string; null for any other type."""
    return F.when(variant_type(v, path) == F.lit("STRING"),
                  F.try_variant_get(_col(v), path, "string"))


NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _number_text(v, path: str) -> Column:
    """The text of a number or quoted number; a cast alone would also read
    texts such as ``12d`` or ``NaN``, and ``true`` as 1."""
    text = F.try_variant_get(_col(v), path, "string")
    return F.when(text.rlike(NUMBER), F.trim(text))


def variant_number(v, path: str) -> Column:
    """A numeric field as double; quoted numbers are read as numbers and
    anything else is null."""
    return _number_text(v, path).try_cast("double")


def variant_int(v, path: str, sql_type: str = "bigint") -> Column:
    """An integer field, truncating fractions toward zero.

    Goes through ``decimal(38,18)`` so that large integers stay exact and
    quoted numbers are read as numbers; a value out of the target type's
    range is unreadable, hence null.
    """
    return _number_text(v, path).try_cast("decimal(38,18)").try_cast(sql_type)
