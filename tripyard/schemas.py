"""Table layouts: landing CSV, cleansed trips and the yellow-cab eras.

Layouts are data, not branches. Each yellow-cab era is a period range plus its
ordered source fields and the sentinel values it fills in for canonical
columns it lacks; one generic projection turns any era into the canonical
24-column table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Columns of a landing-zone CSV file, in header order.
LANDING_CSV_COLUMNS: tuple[str, ...] = (
    "vendor",
    "pickup_zone",
    "dropoff_zone",
    "trip_time_by_sec",
    "pickup_time",
    "dropoff_time",
    "fare",
    "tips",
    "total",
    "verbose",
)

# Spark types of the type names used in the layouts below.
_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def spark_type(name: str) -> T.DataType:
    """The Spark type of a layout type name ('string', 'int', 'double', 'timestamp_ntz')."""
    return _TYPES[name]


# Landing rows as kept in a table: where the line came from, then the CSV fields.
LANDING_COLUMNS: tuple[str, ...] = ("file_name", "landed_at") + LANDING_CSV_COLUMNS

# The nine CSV columns that identify a trip once the bulky chatter is dropped.
TRIP_IDENTITY_COLUMNS: tuple[str, ...] = tuple(c for c in LANDING_CSV_COLUMNS if c != "verbose")

# Every landing CSV column read as text, in header order.
LANDING_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LANDING_CSV_COLUMNS])

# Declared types of the landing columns (vendor and verbose stay text).
LANDING_DECLARED_TYPES: dict[str, str] = {
    "vendor": "string",
    "pickup_zone": "int",
    "dropoff_zone": "int",
    "trip_time_by_sec": "int",
    "pickup_time": "timestamp_ntz",
    "dropoff_time": "timestamp_ntz",
    "fare": "double",
    "tips": "double",
    "total": "double",
    "verbose": "string",
}

# The cleansed trip table, in column order.
CLEANSED_COLUMNS: tuple[str, ...] = (
    "year",
    "month",
    "day",
    "city",
    "vendor",
    "pickup_time",
    "pickup_zone",
    "dropoff_time",
    "dropoff_zone",
    "trip_time_by_sec",
    "fare",
    "tips",
    "total",
    "tips_rate",
)

# Folder levels of the cleansed trip table.
CLEANSED_PARTITION_COLUMNS: tuple[str, ...] = ("city", "year", "month", "day", "vendor")

CLEANSED_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c == "tips_rate" else T.StringType(), True)
        for c in CLEANSED_COLUMNS
    ]
)

DEFAULT_CITY = "shanghai"

# Canonical yellow-cab table: name and type, in column order.
CANONICAL_YELLOW_FIELDS: tuple[tuple[str, str], ...] = (
    ("taxi_type", "string"),
    ("vendor_id", "string"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "string"),
    ("rate_code_id", "int"),
    ("pickup_location_id", "int"),
    ("dropoff_location_id", "int"),
    ("pickup_longitude", "string"),
    ("pickup_latitude", "string"),
    ("dropoff_longitude", "string"),
    ("dropoff_latitude", "string"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("payment_type", "string"),
    ("trip_year", "string"),
    ("trip_month", "string"),
)
CANONICAL_YELLOW_COLUMNS: tuple[str, ...] = tuple(n for n, _ in CANONICAL_YELLOW_FIELDS)
YELLOW_PARTITION_COLUMNS: tuple[str, ...] = ("trip_year", "trip_month")

# Source types of every field any era carries.
_YELLOW_SOURCE_TYPES: dict[str, str] = {
    "vendor_id": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "rate_code_id": "int",
    "store_and_fwd_flag": "string",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "payment_type": "string",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "pickup_location_id": "int",
    "dropoff_location_id": "int",
    "junk1": "string",
    "junk2": "string",
}

def yellow_source_type(name: str) -> str:
    """Type name of a yellow-cab source field."""
    return _YELLOW_SOURCE_TYPES[name]


# Canonical coordinate columns; eras with raw coordinates carry them as doubles.
COORDINATE_COLUMNS: tuple[str, ...] = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)


@dataclass(frozen=True)
class YellowEra:
    """One historical file layout of the monthly yellow-cab files."""

    letter: str
    first_period: str
    last_period: str | None
    fields: tuple[str, ...]
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def width(self) -> int:
        return len(self.fields)

    def covers(self, period: str) -> bool:
        return period >= self.first_period and (self.last_period is None or period <= self.last_period)

    def source_schema(self) -> T.StructType:
        """The file's fields as text, as they are read before parsing."""
        return T.StructType([T.StructField(f, T.StringType()) for f in self.fields])


_ERA_A_FIELDS = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "rate_code_id",
    "store_and_fwd_flag",
    "dropoff_longitude",
    "dropoff_latitude",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)
_ERA_D_FIELDS = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "store_and_fwd_flag",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)

# The four layouts, oldest first. Sentinels (not NULL) fill columns an era lacks.
YELLOW_ERAS: tuple[YellowEra, ...] = (
    YellowEra(
        "A",
        "2009-01",
        "2014-12",
        _ERA_A_FIELDS,
        {"pickup_location_id": 0, "dropoff_location_id": 0, "improvement_surcharge": 0.0},
    ),
    YellowEra(
        "B",
        "2015-01",
        "2016-06",
        _ERA_A_FIELDS[:-1] + ("improvement_surcharge", "total_amount"),
        {"pickup_location_id": 0, "dropoff_location_id": 0},
    ),
    YellowEra(
        "C",
        "2016-07",
        "2016-12",
        _ERA_D_FIELDS + ("junk1", "junk2"),
        {c: "" for c in COORDINATE_COLUMNS},
    ),
    YellowEra("D", "2017-01", None, _ERA_D_FIELDS, {c: "" for c in COORDINATE_COLUMNS}),
)

YELLOW_FILE_PREFIX = "yellow_tripdata_"


def era_for_period(period: str) -> YellowEra:
    """The layout of the monthly file for ``period`` ('YYYY-MM'); ValueError when none exists."""
    if not _is_period(period):
        raise ValueError(f"not a YYYY-MM period: {period!r}")
    for era in YELLOW_ERAS:
        if era.covers(period):
            return era
    raise ValueError(f"no yellow-cab file layout for period {period}")


def era_by_letter(letter: str) -> YellowEra:
    for era in YELLOW_ERAS:
        if era.letter == letter:
            return era
    raise ValueError(f"unknown era {letter!r}")


def yellow_file_name(period: str) -> str:
    return f"{YELLOW_FILE_PREFIX}{period}.csv"


def _is_period(period: str) -> bool:
    return (
        isinstance(period, str)
        and len(period) == 7
        and period[4] == "-"
        and period[:4].isdigit()
        and period[5:].isdigit()
        and 1 <= int(period[5:]) <= 12
    )
