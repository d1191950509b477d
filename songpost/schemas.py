"""Declared schemas of the input tables, and the column groups they share."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

SPECIES_NAME_COLUMNS = ("common_name", "scientific_name")
SPECIES_DETAIL_COLUMNS = (
    "image_url",
    "thumbnail_url",
    "color",
    "ebird_url",
    "wikipedia_summary",
)
SCORE_COLUMNS = ("confidence", "probability", "score")
MEASURE_COLUMNS = (
    "temperature",
    "humidity",
    "barometric_pressure",
    "sound_pressure_level",
    "aqi",
    "eco2",
    "voc",
)

# The API's certainty grades, from most to least certain.
CERTAINTY_GRADES = ("almost_certain", "very_likely", "uncertain", "unlikely")

DETECTION_KEY = ("station_id", "detection_id")
READING_KEY = ("station_id", "read_at")

# Primary keys and event-time columns of the two time series tables.
TABLE_KEYS = {"detections": DETECTION_KEY, "sensor_readings": READING_KEY}
TIME_COLUMNS = {"detections": "detected_at", "sensor_readings": "read_at"}

# Spark can read a Parquet column as any wider type in the same chain.
_TYPE_WIDENING_CHAINS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


def build_schema(*bases: Iterable[StructField], **fields: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `fields` as nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def merge_schemas(stored_schema: StructType, *other_schemas: StructType) -> StructType:
    """Merge schemas by case-insensitive column name, with stored columns first and all columns nullable.

    Numeric type widening is allowed because existing files remain readable. Any other type change raises ValueError.
    """
    fields = {}
    for field in (
        field
        for schema in (stored_schema, *other_schemas)
        for field in schema.toNullable()
    ):
        merged_field = fields.setdefault(
            field.name.lower(), StructField(field.name, field.dataType)
        )
        old_type, new_type = (
            merged_field.dataType.simpleString(),
            field.dataType.simpleString(),
        )
        if old_type != new_type:
            chain = next(
                (
                    chain
                    for chain in _TYPE_WIDENING_CHAINS
                    if old_type in chain and new_type in chain
                ),
                None,
            )
            if chain is None:
                raise ValueError(
                    f"the column {field.name} is stored as {old_type} and cannot take {new_type}"
                )
            merged_field.dataType = max(
                merged_field,
                field,
                key=lambda f: chain.index(f.dataType.simpleString()),
            ).dataType
    return StructType(list(fields.values()))


def with_undeclared_columns(
    declared_schema: StructType, inferred_schema: StructType, default_schema: StructType
) -> StructType:
    """Append extra columns from `inferred_schema` to `declared_schema`, using their `default_schema` types if defined."""
    known_fields = {
        field.name.lower(): field for field in (*default_schema, *declared_schema)
    }
    return merge_schemas(
        declared_schema,
        build_schema(
            known_fields.get(field.name.lower(), field) for field in inferred_schema
        ),
    )


DETECTIONS = build_schema(
    detection_id=STRING,
    station_id=LONG,
    detected_at=TIMESTAMP,
    species_id=STRING,
    common_name=STRING,
    scientific_name=STRING,
    ebird_url=STRING,
    image_url=STRING,
    thumbnail_url=STRING,
    color=STRING,
    wikipedia_summary=STRING,
    confidence=DOUBLE,
    probability=DOUBLE,
    score=DOUBLE,
    certainty=STRING,
    ingested_at=TIMESTAMP,
)

LEGACY_DETECTIONS = StructType(
    [
        field
        for field in DETECTIONS
        if field.name not in (*SPECIES_DETAIL_COLUMNS, "ingested_at")
    ]
)

SENSOR_READINGS = build_schema(
    station_id=LONG,
    read_at=TIMESTAMP,
    **dict.fromkeys(MEASURE_COLUMNS, DOUBLE),
    ingested_at=TIMESTAMP,
)

SPECIES_META = build_schema(
    **dict.fromkeys(
        ("species_id", *SPECIES_NAME_COLUMNS, *SPECIES_DETAIL_COLUMNS), STRING
    )
)

SPECIES_PROBABILITIES = build_schema(
    station_id=LONG,
    species_id=STRING,
    common_name=STRING,
    week_no=LONG,
    probability=DOUBLE,
    fetched_at=TIMESTAMP,
)

STATION_OVERVIEWS = build_schema(
    station_id=LONG,
    station_name=STRING,
    location_name=STRING,
    time_zone=STRING,
    station_type=STRING,
    coords=build_schema(lat=DOUBLE, lon=DOUBLE),
    counts=build_schema(detections=LONG, species=LONG),
    earliest_detection_at=STRING,
    latest_detection_at=STRING,
    weather=build_schema(
        temp_k=DOUBLE,
        feels_like_k=DOUBLE,
        humidity=DOUBLE,
        pressure=DOUBLE,
        description=STRING,
        wind_speed=DOUBLE,
        cloudiness=DOUBLE,
        sunrise=STRING,
        sunset=STRING,
    ),
    sensor=build_schema(**dict.fromkeys(MEASURE_COLUMNS, DOUBLE), read_at=STRING),
)

RAW_PAGES = build_schema(
    fetch_id=LONG,
    page_no=INT,
    station_id=LONG,
    kind=STRING,
    fetched_at=TIMESTAMP,
    body=STRING,
)

OCCURRENCES = build_schema(
    occurrence_id=LONG,
    genus_name=STRING,
    species_name=STRING,
    family_name=STRING,
    event_date=STRING,
    decimal_longitude=DOUBLE,
    decimal_latitude=DOUBLE,
)

CATALOG_ENTRIES = build_schema(
    entry_id=LONG,
    listing=STRING,
    folder=STRING,
    title=STRING,
    author=STRING,
    description=STRING,
    published_on=DATE,
    aliases=ArrayType(STRING),
    categories=ArrayType(STRING),
    image_file=STRING,
)

COURSES = build_schema(
    course_id=LONG,
    listing=STRING,
    title=STRING,
    description=STRING,
    university=STRING,
    teaching_role=STRING,
    course_number=STRING,
    url=STRING,
    logo=STRING,
    semesters=ArrayType(build_schema(semester_name=STRING, url=STRING)),
)

TABLE_SCHEMAS = {
    "detections": DETECTIONS,
    "legacy_detections": LEGACY_DETECTIONS,
    "sensor_readings": SENSOR_READINGS,
    "species_meta": SPECIES_META,
    "species_probabilities": SPECIES_PROBABILITIES,
    "station_overviews": STATION_OVERVIEWS,
    "raw_pages": RAW_PAGES,
    "occurrences": OCCURRENCES,
    "catalog_entries": CATALOG_ENTRIES,
    "courses": COURSES,
}
