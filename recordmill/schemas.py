"""Fixed schemas of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

_TYPES = {"BIGINT": LongType(), "STRING": StringType(), "DOUBLE": DoubleType(), "BOOLEAN": BooleanType()}


def _schema(ddl: str) -> StructType:
    """A StructType from ``name TYPE, ...`` with the four scalar types used here."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


BUILDINGS = _schema(
    "id BIGINT, name STRING, street STRING, city STRING, zipcode BIGINT, floors BIGINT, "
    "year BIGINT, parking BOOLEAN, prob_price BIGINT, views BIGINT"
)
REVIEWS = _schema(
    "id BIGINT, name STRING, comment STRING, convenience BIGINT, functionality BIGINT, "
    "rating DOUBLE, security BIGINT"
)
TRACKS = _schema(
    "id BIGINT, artist STRING, song STRING, duration_ms BIGINT, year BIGINT, tempo DOUBLE, "
    "genre STRING, explicit BOOLEAN, loudness DOUBLE, popularity BIGINT, danceability DOUBLE"
)
PRODUCTS = _schema(
    "id BIGINT, name STRING, price DOUBLE, quantity BIGINT, category STRING, fromCity STRING, "
    "isAvailable BOOLEAN, views BIGINT, update_count BIGINT"
)
CHANGES = _schema("seq BIGINT, name STRING, method STRING, param STRING")
FILMS = _schema("film_id BIGINT, title STRING, genre STRING, duration BIGINT, rating DOUBLE")
SESSIONS = _schema("session_id BIGINT, film_id BIGINT, date STRING, time STRING, hall BIGINT")
TICKETS = _schema("ticket_id BIGINT, session_id BIGINT, seat STRING, price DOUBLE")

BUILDING_COLUMNS = BUILDINGS.fieldNames()
REVIEW_COLUMNS = REVIEWS.fieldNames()
TRACK_COLUMNS = TRACKS.fieldNames()
PRODUCT_COLUMNS = PRODUCTS.fieldNames()
