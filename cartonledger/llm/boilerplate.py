"""Remove boilerplate lines that repeat across many pages of a site, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    col,
    collect_set,
    count_distinct,
    expr,
    lit,
    posexplode,
    split,
    struct,
    xxhash64,
    zeroifnull,
)

from cartonledger.llm.tasks import store
from cartonledger.scaling.joins import broadcast_if_small, splittable_join


def drop_boilerplate_lines(
    docs: DataFrame,
    host: Column | str = "source",
    page: Column | str = "doc_id",
    max_ratio: float = 0.01,
    min_pages: int = 5,
) -> DataFrame:
    """Drop every line that appears on more than ``max_ratio`` of its host's pages, from all pages of that host.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage returns. A line counts
    once per page. Blank lines and lines exactly at the threshold are kept. Counting shuffles only hashes, partially
    aggregated within each task and partitioned by line, so a large host does not cause skew.

    All rows are returned, including duplicates, and empty input gives empty output. Null text stays null, and text that
    is all boilerplate becomes empty; null and empty texts count as pages. Rows with a null host form a single site.

    Args:
        host: Column that identifies a row's site, such as ``url_host("url")``.
        page: Page key. Rows of a host with the same value, including null, count as one page. Use ``"text"`` to
            prevent duplicates of a page from causing its content to be classified as boilerplate.
        min_pages: Lines that appear on fewer pages are kept. This protects the content of small sites.

    Returns:
        ``docs`` with cleaned ``text`` and an ``n_lines_dropped`` column, which overwrites any column of that name.
    """
    site_hash = xxhash64(host)
    # A pair of hashes of host and text serves as the join key, so rows do not need a unique ID.
    content_key = array(xxhash64(host, "text"), xxhash64("text", site_hash))
    pages = docs.select(
        site_hash.alias("site"),
        xxhash64(page).alias("page"),
        content_key.alias("content"),
        "text",
    )
    lines = (
        pages.select(
            "site",
            "page",
            "content",
            posexplode(split("text", "\n")).alias("place", "line"),
        )
        .withColumn("line", btrim("line", lit(" \t\r")))
        .filter("line <> ''")
        .withColumn("line", xxhash64("line"))
    )

    site_page_counts = pages.groupBy("site").agg(
        count_distinct("page").alias("site_pages")
    )
    line_page_counts = lines.groupBy("site", "line").agg(
        count_distinct("page").alias("pages")
    )
    boilerplate = store(
        splittable_join(
            line_page_counts.filter(col("pages") >= min_pages),
            site_page_counts,
            ["site"],
        )
        .filter(col("pages") / col("site_pages") > max_ratio)
        .select("site", "line")
    )
    positions_to_drop = store(
        lines.join(broadcast_if_small(boilerplate), ["site", "line"], "left_semi")
        .groupBy("content")
        .agg(collect_set("place").alias("places"))
    )

    keyed_docs = docs.select(struct("*").alias("row"), content_key.alias("content"))
    # The outer transform binds the split result to a variable, so it is not re-evaluated for every retained line.
    cleaned_text = expr(
        r"""IF(places IS NULL, row.text, transform(array(split(row.text, '\n')), lines ->
            array_join(transform(array_except(sequence(0, size(lines) - 1), places), at -> lines[at]), '\n'))[0])"""
    )
    cleaned_row = (
        col("row")
        .withField("text", cleaned_text)
        .withField("n_lines_dropped", zeroifnull(array_size("places")))
    )
    return (
        keyed_docs.join(broadcast_if_small(positions_to_drop), "content", "left")
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )
