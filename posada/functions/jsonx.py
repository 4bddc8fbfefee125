"""JSON text checks with Spark's variant type: parsing, JSON value types, typed extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(text: Column) -> Column:
    """Variant of JSON text; null unless the text is exactly one JSON value and no object repeats a key.

    The parser stops after the first value, so the text is parsed inside an array and inside an
    object: whatever follows the value breaks one of the two or shows as a second element.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = F.variant_get(listed, "$[0]", "variant").isNotNull() & F.variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone, F.variant_get(named, "$.v", "variant"))


def row_text(columns: list[str]) -> Column:
    """A whole row as JSON text, nulls and microseconds included, to tell different rows apart."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]),
                     {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})


def path(key: str) -> str:
    """Variant path of a top-level key."""
    escaped = key.replace("\\", "\\\\").replace('"', '\\"')
    return f'$["{escaped}"]'


def get(v: Column, key: str) -> Column:
    """The value of a top-level key as a variant (SQL null when absent, variant null for JSON null)."""
    return F.variant_get(v, path(key), "variant")


def type_of(v: Column) -> Column:
    """Spark's schema string of a variant value, e.g. BIGINT, DECIMAL(4,2), STRING, VOID, OBJECT<...>."""
    return F.schema_of_variant(v)


def json_type(v: Column) -> Column:
    """JSON type name of a variant value: boolean, number, string, null, object or array."""
    t = type_of(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t == "BOOLEAN", "boolean")
        .when(t == "STRING", "string")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def is_object(v: Column, t: Column | None = None) -> Column:
    t = type_of(v) if t is None else t
    return F.coalesce(t.startswith("OBJECT<"), F.lit(False))


def is_integer(v: Column, t: Column | None = None) -> Column:
    """A JSON number without a fractional part that fits a bigint."""
    t = type_of(v) if t is None else t
    integral = t.isin(*_INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$")
    return F.coalesce(integral & F.try_variant_get(v, "$", "bigint").isNotNull(), F.lit(False))


def is_finite_number(v: Column, t: Column | None = None) -> Column:
    t = type_of(v) if t is None else t
    d = F.try_variant_get(v, "$", "double")
    exact = t.isin(*_INTEGER_TYPES) | t.startswith("DECIMAL(")
    floating = t.isin("DOUBLE", "FLOAT") & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    return F.coalesce(exact | floating, F.lit(False))


def is_string(v: Column, t: Column | None = None) -> Column:
    t = type_of(v) if t is None else t
    return F.coalesce(t == "STRING", F.lit(False))


def is_string_array(v: Column, t: Column | None = None) -> Column:
    """A JSON array whose elements are all strings (an empty array qualifies)."""
    t = type_of(v) if t is None else t
    arr = F.try_variant_get(v, "$", "array<string>")
    shaped = t.isin("ARRAY<STRING>", "ARRAY<VOID>") & arr.isNotNull()
    no_nulls = ~F.exists(arr, lambda x: x.isNull())
    return F.coalesce(shaped & no_nulls, F.lit(False))


def as_bigint(v: Column, t: Column | None = None) -> Column:
    return F.when(is_integer(v, t), F.try_variant_get(v, "$", "bigint"))


def as_string(v: Column, t: Column | None = None) -> Column:
    return F.when(is_string(v, t), F.try_variant_get(v, "$", "string"))


def number_text(v: Column) -> Column:
    """Decimal text of a JSON number, as written in canonical form."""
    return F.to_json(v)


def as_money(v: Column, t: Column | None = None) -> Column:
    """A finite JSON number rounded half-up to decimal(10,2) from its decimal text; null if it does not fit."""
    return F.when(is_finite_number(v, t), number_text(v).try_cast("decimal(10,2)"))
