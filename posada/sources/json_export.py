"""JSON lines in the API response shape: Spanish keys, prices as numbers, amenities as an object."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.functions import jsonx

#: Response keys of a listing, in order, with the stored column each one carries.
LISTING_RESPONSE = [
    ("propietario_id", "owner_id"), ("nombre", "name"), ("descripcion", "description"), ("tipo", "kind"),
    ("ciudad", "city"), ("direccion", "address"), ("ubicacion", "location"), ("precio", "price"),
    ("amenidades", "amenities"), ("tags", "tags"), ("id", "id"), ("estado", "status"), ("rating", "rating"),
    ("creado_en", "created_at"),
]

#: Response keys of a user; the password hash is never exported.
USER_RESPONSE = [("nombre", "name"), ("email", "email"), ("rol", "role"), ("id", "id"), ("creado_en", "created_at")]

#: Response keys of a booking.
BOOKING_RESPONSE = [
    ("propiedad_id", "property_id"), ("huesped_id", "guest_id"), ("fecha_checkin", "check_in"),
    ("fecha_checkout", "check_out"), ("precio_total", "total_price"), ("id", "id"), ("estado", "status"),
    ("creado_en", "created_at"),
]

#: Types of a booking's response values.
BOOKING_RESPONSE_SCHEMA = """id bigint, propiedad_id bigint, huesped_id bigint, fecha_checkin date, fecha_checkout date,
    precio_total decimal(10,2), estado string, creado_en timestamp"""

_ISO = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def _value(response_key: str, column: str):
    c = F.col(column)
    if column == "amenities":
        v = jsonx.parse(c)
        return F.when(jsonx.is_object(v), v).alias(response_key)
    if column == "created_at":
        return F.date_format(c, _ISO).alias(response_key)
    return c.alias(response_key)


def response_rows(df: DataFrame, shape: list[tuple[str, str]]) -> DataFrame:
    """One JSON text per row (nulls written as null), with the row's id."""
    doc = F.to_json(F.struct(*[_value(k, c) for k, c in shape]), {"ignoreNullFields": "false"})
    return df.select(F.col("id"), doc.alias("json"))


def json_export(df: DataFrame, shape: list[tuple[str, str]], folder: str) -> None:
    """Writes the response documents as JSON lines (one object per line)."""
    response_rows(df, shape).select("json").write.mode("errorifexists").text(folder)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """The written lines read back as (id, json)."""
    lines = spark.read.text(folder)
    return lines.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"), F.col("value").alias("json"))


def read_bookings_export(spark: SparkSession, folder: str) -> DataFrame:
    """The written bookings read back, one column per key."""
    return spark.read.schema(BOOKING_RESPONSE_SCHEMA).option("timestampFormat", _ISO).json(folder)
