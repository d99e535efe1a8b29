"""Extract the main text of web pages by comparing pages from the same host."""

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from termhouse.llm.documents import sanitize_text
from termhouse.llm.page_tree import parse_page
from termhouse.llm.tasks import MEGABYTE, Batches, map_arrow_partitions, int64_fields
from termhouse.llm.wrappers import extract_articles
from termhouse.operators.joins import lookup
from termhouse.sources.scratch import materialise

_HOST_PATTERN = (
    r"\A\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]+)"
)
_MAX_COHORT_CHARS = 16 * MEGABYTE
_ARTICLES_SCHEMA = pa.schema(
    [*int64_fields("page_id"), ("url", pa.string()), ("text", pa.string())]
)


def extract_main_text(
    pages: DataFrame, cohort_pages: int = 128, task_pages: int = 2048
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the article ``text`` extracted from its ``html``.

    The text excludes menus, headers, footers, sidebars, notices, ads, forms, scripts, markup and
    reader comments. HTML entities are decoded, and blocks and words are joined by single spaces.

    Each host's pages are hash-bucketed into cohorts of about ``cohort_pages``, and wrapper
    induction runs on all pages of each cohort. This spreads a large host across many tasks. A page
    without a host is processed alone, using its markup and text lengths. Null or textless HTML
    yields an empty string. Duplicate rows each get an output row but count once during induction.

    One partition is used per ``task_pages`` pages to avoid sort spills as the crawl grows. Cohorts
    never span partitions, so the partition count does not affect the result.
    """
    num_tasks = max(
        pages.sparkSession.sparkContext.defaultParallelism, pages.count() // task_pages
    )
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit(""))
    pages_with_host = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        sanitize_text("html"),
        host.alias("host"),
    )
    cohort_counts = pages_with_host.groupBy("host").agg(
        ceil(count("*") / cohort_pages).alias("cohorts")
    )
    large_hosts = materialise(cohort_counts.filter("cohorts > 1"))

    page_hash = xxhash64("page_id", "url")
    bucket = pmod(page_hash, coalesce("cohorts", lit(1)))
    cohort = when(isnull("host"), xxhash64(page_hash, "html")).otherwise(bucket)
    partitioned_pages = (
        lookup(pages_with_host, large_hosts, ["host"], "left")
        .select(*pages_with_host.columns, cohort.alias("cohort"))
        .repartition(num_tasks, "host", "cohort")
        .sortWithinPartitions("host", "cohort", "page_id", xxhash64("url", "html"))
    )
    return map_arrow_partitions(
        partitioned_pages, _extract_article_batches, _ARTICLES_SCHEMA
    )


def _extract_article_batches(batches: Batches) -> Iterator[list]:
    for cohort in _iter_cohorts(batches):
        articles = extract_articles([parse_page(page["html"]) for page in cohort])
        yield [
            [page["page_id"] for page in cohort],
            [page["url"] for page in cohort],
            articles,
        ]


def _iter_cohorts(batches: Batches) -> Iterator[list[dict]]:
    """Yield the pages of each cohort, splitting cohorts that are too large to hold in memory."""
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    for _, group in groupby(pages, itemgetter("host", "cohort")):
        cohort, num_chars = [], 0
        for page in group:
            if num_chars > _MAX_COHORT_CHARS:
                yield cohort
                cohort, num_chars = [], 0
            cohort.append(page)
            num_chars += max(len(page["html"]), 1000)
        yield cohort
