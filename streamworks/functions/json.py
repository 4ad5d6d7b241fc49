"""Strictly typed access to JSON payloads.

Feeds carry one JSON object per record. A field counts only when its JSON
type matches the declared one: a quoted number is not an integer, a number is
not a string, and a payload that is not an object (``{bad``, empty text,
``null``, an array) yields no fields at all. Spark's ``from_json`` coerces
numbers into string fields, so these helpers read the payload once as a
``VARIANT`` and check each field's type before extracting it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMERIC_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def json_object(text: Column | str) -> Column:
    """Parse ``text`` as a VARIANT, keeping it only when it is a JSON object."""
    parsed = F.try_parse_json(text if isinstance(text, Column) else F.col(text))
    return F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed)


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def json_type(obj: Column, name: str) -> Column:
    """The JSON type of field ``name`` (``STRING``, ``BIGINT``, ``DECIMAL(p,s)``...)."""
    return F.schema_of_variant(F.try_variant_get(obj, _path(name), "variant"))


def json_field(obj: Column, name: str, kind: str) -> Column:
    """Field ``name`` of a parsed object as ``kind``, or NULL on a type mismatch.

    ``kind`` is ``string``, ``int``, ``bigint``, ``double`` or ``variant``.
    Integers accept only JSON integers in range; doubles accept any JSON
    number; strings accept only JSON strings.
    """
    path = _path(name)
    if kind == "variant":
        return F.try_variant_get(obj, path, "variant")
    kind_type = json_type(obj, name)
    if kind == "string":
        ok = kind_type == "STRING"
    elif kind in ("int", "bigint"):
        ok = kind_type.isin(*_INTEGRAL)
    elif kind == "double":
        ok = kind_type.rlike(_NUMERIC_PATTERN)
    else:
        raise ValueError(f"unsupported JSON field kind: {kind}")
    return F.when(ok, F.try_variant_get(obj, path, kind))


def decode_fields(df: DataFrame, text: str, fields: dict[str, str],
                  keep: list[str] | tuple[str, ...] = (), prefix: str = "") -> DataFrame:
    """Decode the JSON object in column ``text`` into typed columns, parsing it once.

    Returns ``keep`` columns, then ``prefix + name`` for each field, plus
    ``_is_object`` telling whether the text was a JSON object. The parsed
    value is its own projection, so it is computed once per row rather than
    once per field. Anything but an object has no fields, so they are looked up
    without that test, which names the type of every field in the text.
    """
    keep = list(keep)
    parsed = df.select(*keep, F.try_parse_json(F.col(text)).alias("_parsed"))
    is_object = F.coalesce(F.schema_of_variant("_parsed").startswith("OBJECT"), F.lit(False))
    raw = parsed.select(*keep, is_object.alias("_is_object"),
                        *[F.try_variant_get("_parsed", _path(n), "variant").alias(f"_raw_{n}")
                          for n in fields])
    return raw.select(*keep, "_is_object",
                      *[_typed(F.col(f"_raw_{n}"), kind).alias(prefix + n)
                        for n, kind in fields.items()])


def _typed(value: Column, kind: str) -> Column:
    kind_type = F.schema_of_variant(value)
    if kind == "string":
        ok = kind_type == "STRING"
    elif kind in ("int", "bigint"):
        # Casting its digits is cheaper: a VARIANT builds a new cast for each value taken out of it.
        return F.when(kind_type.isin(*_INTEGRAL), F.to_json(value).try_cast(kind))
    elif kind == "double":
        ok = kind_type.rlike(_NUMERIC_PATTERN)
    else:
        raise ValueError(f"unsupported JSON field kind: {kind}")
    return F.when(ok, F.try_variant_get(value, "$", kind))
