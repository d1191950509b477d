"""Validate raw response pages and separate usable pages from rejected ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from songpost.operators import paging
from songpost.session import cached, resolve_output_folder
from songpost.sources.inputs import InputTables
from songpost.sources.responses import (
    PAGE_KEY,
    validate_pages,
    deduplicate_pages,
    filter_by_kind,
    parse_paging,
)
from songpost.sources.versions import publish


def validate_responses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a status to every raw page so that failures are not mistaken for empty results.

    A single pass writes valid pages to the `verdict=usable` partition and invalid pages, with their body and
    failure reason, to `verdict=quarantined`.
    """
    validated_pages = validate_pages(
        deduplicate_pages(InputTables(spark, input_dir)["raw_pages"])
    ).drop("data", "mistyped")
    verdict = when(col("page_status") == "ok", "usable").otherwise("quarantined")
    with publish(
        spark, f"{resolve_output_folder(spark, output_dir)}/validated"
    ) as release:
        pages = release.write(
            "pages",
            validated_pages.withColumn("verdict", verdict),
            partition_by=["verdict"],
        )
    return pages.select(
        *PAGE_KEY, "station_id", "kind", "page_status", "error_message", "copies"
    )


def accept_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Determine the last page and end reason of each paginated fetch, and write the accepted pages."""
    raw_pages = filter_by_kind(
        InputTables(spark, input_dir)["raw_pages"], *paging.PAGE_LIMITS
    )
    # Project to pagination metadata first to avoid shuffling response bodies when finding each fetch's last page.
    page_metadata = paging.paging_facts(parse_paging(raw_pages)).distinct()
    with cached(page_metadata), publish(
        spark, f"{resolve_output_folder(spark, output_dir)}/accepted"
    ) as release:
        fetches = release.write("fetches", paging.fetch_summary(page_metadata))
        release.write("pages", deduplicate_pages(paging.accepted(raw_pages, fetches)))
    return fetches
