"""Site listing operators: pagination, category views, search, course rows and redirects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    asc,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    substr,
    substring_index,
    when,
)

from songpost.functions.text import contains_term, null_if_empty, coalesce_text
from songpost.operators.ranking import paginate, rank_large_groups

# These listings sort by title descending; all others sort by publication date, newest first.
TITLE_SORTED_LISTINGS = ("projects",)

SEARCH_COLUMNS = ("title", "author", "description")

# Sentinel facet value that represents all entries in a listing.
ALL_CATEGORIES = ""


def _rank_and_paginate(
    entries: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Rank and paginate entries within each group. There are few listings, so groups may be heavily skewed."""
    is_title_sorted = col("listing").isin(*TITLE_SORTED_LISTINGS)
    order_by = [
        when(is_title_sorted, col("title")).desc_nulls_last(),
        when(~is_title_sorted, col("published_on")).desc_nulls_last(),
        asc("entry_id"),
    ]
    return paginate(
        rank_large_groups(
            entries.select(*keys, "entry_id", "title", "published_on", *extra_cols),
            keys,
            order_by,
        )
    )


def _distinct_categories() -> Column:
    """Return an entry's distinct categories, excluding nulls and empty strings."""
    return array_distinct(
        array_remove(array_compact(coalesce("categories", array())), ALL_CATEGORIES)
    )


def listing(entries: DataFrame) -> DataFrame:
    """Rank and paginate entries within each listing."""
    paginated = _rank_and_paginate(entries, ["listing"], "author")
    return paginated.select(
        "entry_id", "listing", "rank_no", "page_no", "title", "author", "published_on"
    )


def build_category_views(entries: DataFrame) -> DataFrame:
    """Rank and paginate entries within each listing and category."""
    paginated = _rank_and_paginate(
        entries.withColumn("category", explode(_distinct_categories())),
        ["listing", "category"],
    )
    return paginated.select(
        "listing", "category", "entry_id", "rank_no", "page_no", "title", "published_on"
    )


def search_entries(entries: DataFrame, term: str) -> DataFrame:
    """Return the entries that contain `term`, ranked and paginated within each listing."""
    paginated = _rank_and_paginate(
        entries.filter(contains_term(SEARCH_COLUMNS, term)), ["listing"]
    )
    return paginated.select(
        "entry_id", "listing", "rank_no", "page_no", "title", "published_on"
    )


def count_category_facets(entries: DataFrame) -> DataFrame:
    """Count entries per listing and category, including a total for each listing."""
    facets = entries.select(
        "listing",
        explode(array_append(_distinct_categories(), ALL_CATEGORIES)).alias("category"),
    )
    return facets.groupBy("listing", "category").agg(count("*").alias("entries"))


def _filter_posts(entries: DataFrame) -> DataFrame:
    return entries.filter("listing = 'posts'")


def _slug() -> Column:
    return substring_index("folder", "_", -1)


def _page_path() -> Column:
    return concat_ws("/", lit(""), "listing", "folder")


def build_short_redirects(entries: DataFrame) -> DataFrame:
    """Build a short URL redirect for each post from its slug, the part of its folder name after the last underscore."""
    redirect_line = concat(lit("/"), _slug(), lit(" "), _page_path())
    return _filter_posts(entries).select(
        "entry_id", _slug().alias("slug"), redirect_line.alias("redirect_line")
    )


def build_alias_redirects(entries: DataFrame) -> DataFrame:
    """Resolve each entry's aliases to absolute paths and map them to its current page.

    An alias without a leading slash is relative to the entry's folder; each leading `../` moves up one directory.
    """
    relative_prefix = regexp_extract("alias", r"\A(?:\.\.?/)*", 0)
    depth = greatest(2 - regexp_count(relative_prefix, lit(r"\.\./")), lit(0))
    parent_segments = F.slice(array(lit(""), "listing", "folder"), 1, depth + 1)
    resolved_path = concat_ws(
        "/", parent_segments, substr("alias", length(relative_prefix) + 1)
    )
    path = when(col("alias").startswith("/"), col("alias")).otherwise(resolved_path)
    aliases = entries.withColumn("alias", explode("aliases")).filter("alias != ''")
    return aliases.select(
        "entry_id", path.alias("from_path"), _page_path().alias("to_path")
    ).distinct()


def find_redirect_conflicts(entries: DataFrame) -> DataFrame:
    """Find short URLs and aliases that redirect to multiple pages. A host would serve only one of the targets."""
    short_redirects = _filter_posts(entries).select(
        concat(lit("/"), _slug()).alias("from_path"), _page_path().alias("to_path")
    )
    redirects = short_redirects.unionByName(
        build_alias_redirects(entries).drop("entry_id")
    ).distinct()
    targets = redirects.groupBy("from_path").agg(
        count("*").alias("pages"),
        F.min("to_path").alias("first_page"),
        F.max("to_path").alias("last_page"),
    )
    return targets.filter("pages > 1")


def explode_course_semesters(courses: DataFrame) -> DataFrame:
    """Return one row per course and semester, numbered from 1. A course with no semesters gets one row numbered 0."""
    details = concat_ws(
        " | ",
        coalesce_text("course_number"),
        coalesce_text("university"),
        null_if_empty("teaching_role"),
    )
    return courses.select(
        "*", posexplode_outer("semesters").alias("place", "semester")
    ).select(
        "course_id",
        coalesce(col("place") + 1, lit(0)).alias("semester_no"),
        "listing",
        "title",
        details.alias("details"),
        null_if_empty("url").alias("course_link"),
        "semester.semester_name",
        null_if_empty("semester.url").alias("semester_link"),
    )
