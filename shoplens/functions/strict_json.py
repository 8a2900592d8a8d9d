"""Reading JSON objects strictly: nothing may follow the object, and values keep their types.

``from_json`` stops at the end of the first value and turns numbers into text and back.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import with_evaluated


def json_object(text: Column) -> Column:
    """The text as a variant if it is exactly one JSON object, else null."""
    values = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.try_variant_get(values, "$[1]", "variant").isNull()
    first = F.try_variant_get(values, "$[0]", "variant")
    return F.when(alone & F.schema_of_variant(first).startswith("OBJECT"), first)


def with_json_object(df: DataFrame, name: str, text: str) -> DataFrame:
    """Add column ``name`` as ``json_object`` gives it, parsing each text once.

    A valid text that begins with a brace is an object, so its fields need no look.
    """
    listed = with_evaluated(df, _items=F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]"))))
    alone = F.try_variant_get("_items", "$[1]", "variant").isNull()
    braced = F.ltrim(F.col(text), F.lit(" \t\r\n")).startswith("{")
    return with_evaluated(listed, **{name: F.when(braced & alone, F.try_variant_get("_items", "$[0]", "variant"))}).drop("_items")


def has_type(item: Column, field: str, kind: str) -> Column:
    """Whether a field of an object is there with the type ``kind``, e.g. STRING or BIGINT."""
    return F.coalesce(F.schema_of_variant(F.try_variant_get(item, f"$.{field}", "variant")) == kind, F.lit(False))


def text_field(item: Column, field: str) -> Column:
    return F.try_variant_get(item, f"$.{field}", "string")


def integer_field(item: Column, field: str) -> Column:
    return F.try_variant_get(item, f"$.{field}", "bigint")
