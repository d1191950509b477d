"""Quarantine rejected pages and nodes, with their rejection reasons, for manual review."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct, to_json

from songpost.schemas import INT, RAW_PAGES, STRING, build_schema
from songpost.sources.files import Location
from songpost.sources.landed import create_empty_df
from songpost.sources.responses import validate_pages
from songpost.sources.versions import VersionedFolder, publish, get_published_path

# A rejected page keeps its raw `body` and has a null `node_no`; a rejected node stores its fields as JSON in `body`.
REJECTS_SCHEMA = build_schema(
    RAW_PAGES, node_no=INT, reason=STRING, error_message=STRING
)


def get_page_rejects(validated_pages: DataFrame) -> DataFrame:
    """Return reject records for pages that failed validation or lost a field to a type mismatch."""
    columns = {
        "node_no": expr("CAST(NULL AS int)"),
        "reason": expr("IF(mistyped, 'mistyped', page_status)"),
    }
    return (
        validated_pages.filter("page_status != 'ok' OR mistyped")
        .withColumns(columns)
        .select(REJECTS_SCHEMA.names)
    )


def find_invalid_pages(raw_pages: DataFrame) -> DataFrame:
    """Return the distinct invalid pages. Validation runs before deduplication, so valid pages are never shuffled."""
    return get_page_rejects(validate_pages(raw_pages)).distinct()


def get_node_rejects(nodes: DataFrame, kind: str, reason: Column) -> DataFrame:
    """Return reject records for the decoded nodes where `reason` is not null."""
    columns = {
        "kind": lit(kind),
        "body": to_json(struct("*"), {"timeZone": "UTC"}),
        "reason": reason,
        "error_message": expr("CAST(NULL AS string)"),
    }
    return (
        nodes.filter(reason.isNotNull())
        .withColumns(columns)
        .select(REJECTS_SCHEMA.names)
    )


class Quarantine:
    """Stores rejected records per load. Writing the same load again overwrites its previous rejects."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def file(self, load_id: str, rejects_df: DataFrame) -> None:
        with publish(self.spark, f"{self.path}/{load_id}") as release:
            release.write("rejects", rejects_df.hint("rebalance"))

    def has(self, load_id: str) -> bool:
        return VersionedFolder(self.spark, f"{self.path}/{load_id}").exists()

    def read(self) -> DataFrame:
        load_ids = filter(self.has, Location(self.spark, self.path).names())
        paths = [
            get_published_path(self.spark, f"{self.path}/{load_id}", "rejects")
            for load_id in load_ids
        ]
        return (
            self.spark.read.schema(REJECTS_SCHEMA).parquet(*paths)
            if paths
            else create_empty_df(self.spark, REJECTS_SCHEMA)
        )
