"""Import existing data and conform it to the input table schemas.

Both readers expect one `station_id=N` partition folder per station, and read all stations in one scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index
from pyspark.sql.types import TimestampNTZType

from songpost import schemas
from songpost.operators.relational import conform_to_schema, deduplicate_latest
from songpost.sources.responses import MEASURE_FIELDS, SPECIES_FIELDS

# Maps each table to its per-station cache file and the target name of that file's `timestamp` column.
_CACHE_FILES = {
    "detections": ("detections.parquet", "detected_at"),
    "sensor_readings": ("environment.parquet", "read_at"),
    "species_meta": ("species_meta.parquet", None),
    "species_probabilities": ("species_probabilities.parquet", None),
}
_CACHE_FIELDS = {
    "detection_id": "id",
    "species_id": "speciesId",
    "week_no": "week",
    **SPECIES_FIELDS,
    **MEASURE_FIELDS,
}


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses saved as `station_id=N/kind=K/fetch_id=N/<page number>.json` into the `raw_pages` schema.

    `fetched_at` is the file's modification time. Bodies are not parsed here, so malformed ones are ingested too.
    """
    raw_df = spark.read.option("pathGlobFilter", "*.json").text(folder, wholetext=True)
    columns = {
        "body": col("value"),
        "page_no": substring_index("_metadata.file_name", ".", 1),
        "fetched_at": col("_metadata.file_modification_time"),
    }
    return conform_to_schema(raw_df.withColumns(columns), schemas.RAW_PAGES)


def read_station_caches(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table from per-station Parquet caches that use the API's field names.

    `ingested_at` and `fetched_at` come from the file's modification time. Timezone-naive timestamps are treated as UTC.
    """
    file_name, time_column = _CACHE_FILES[table_name]
    raw_df = spark.read.options(pathGlobFilter=file_name, mergeSchema=True).parquet(
        folder
    )
    modified_at = col("_metadata.file_modification_time")
    df = raw_df.withColumns({"ingested_at": modified_at, "fetched_at": modified_at})
    if time_column:
        event_time = col("timestamp")
        if raw_df.schema["timestamp"].dataType == TimestampNTZType():
            event_time = concat(event_time.cast("string"), lit("Z"))
        df = df.withColumn(time_column, event_time)
    df = df.withColumnsRenamed({field: name for name, field in _CACHE_FIELDS.items()})
    if table_name == "species_meta":
        df = deduplicate_latest(
            df.filter("species_id IS NOT NULL"),
            ["species_id"],
            ["ingested_at", "station_id"],
        )
    return conform_to_schema(df, schemas.TABLE_SCHEMAS[table_name])
