"""Reading JSON text whose values cannot be trusted to have the expected type.

Text is parsed once into a ``VARIANT``. Each field is then taken by its name and
type, so a missing or mistyped one is null and leaves all others as they are.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_complete_object(text: Column) -> Column:
    """Whether a text is exactly one complete JSON object, white space aside."""
    # Only a single complete value is valid both as the one element of a list and as the value of a key
    in_list = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.json_object_keys(F.concat(F.lit('{"line":'), text, F.lit("}")))
    found = F.regexp_like(text, F.lit(r"^\s*\{")) & (in_list == 1) & (F.size(in_object) == 1)
    return F.coalesce(found, F.lit(False))


def typed_value(value: Column, kind: T.DataType) -> Column:
    """A variant as a value of one type; null if it has another JSON type. Whole numbers are also doubles."""
    if isinstance(kind, T.ArrayType):
        elements = F.try_variant_get(value, "$", "array<variant>")
        return F.transform(elements, lambda element: typed_value(element, kind.elementType))
    if isinstance(kind, T.StructType):
        return F.struct(*(typed_field(value, field).alias(field.name) for field in kind.fields))
    found = F.schema_of_variant(value)
    if isinstance(kind, T.StringType):
        fits = found == "STRING"
    elif isinstance(kind, T.BooleanType):
        fits = found == "BOOLEAN"
    elif isinstance(kind, T.IntegralType):
        fits = found == "BIGINT"
    elif isinstance(kind, T.DoubleType):
        fits = found.isin("BIGINT", "DOUBLE") | found.startswith("DECIMAL")
    else:
        raise TypeError(f"no JSON value is a {kind.simpleString()}")
    return F.when(fits, F.try_variant_get(value, "$", kind.simpleString()))


def typed_field(value: Column, field: T.StructField) -> Column:
    """The field of an object variant with its name and type, or null."""
    return typed_value(F.try_variant_get(value, f"$.{field.name}", "variant"), field.dataType)
