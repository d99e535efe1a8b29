"""Remove boilerplate lines that appear on many sites, such as notices, menus and licence text.

Lines are split on line feeds and trimmed before comparison. Blank lines are always kept.
Repetition within one site never makes a line boilerplate, and null sites are not counted.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    equal_null,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from termhouse.functions.columns import let
from termhouse.llm.documents import WORD_PATTERN, document_key, join_findings
from termhouse.operators.joins import lookup
from termhouse.sources.scratch import materialise, release

# A HyperLogLog sketch's relative standard error is this factor divided by sqrt(register count).
_HLL_ERROR_FACTOR = 1.04
_MARGIN_STD_ERRORS = 6


def strip_boilerplate(
    docs: DataFrame, min_sites: int = 5, site_col: str = "source"
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_lines_removed`` and ``text`` with boilerplate removed.

    Boilerplate is any line found on at least ``min_sites`` sites. That alone would erase every copy
    of a widely mirrored text. So if a document has the lowest id among those containing such lines,
    and they make up most of its text, it is treated as the original and keeps them.

    Null text stays null, and duplicate rows each get the same result.
    """
    return _remove_boilerplate_lines(docs, min_sites, site_col).select(
        "document.doc_id",
        coalesce(size("removed"), lit(0)).cast("long").alias("n_lines_removed"),
        "text",
    )


def drop_boilerplate(
    docs: DataFrame, min_sites: int = 5, site_col: str = "source"
) -> DataFrame:
    """Clean the text as in ``strip_boilerplate`` and drop rows that contained only boilerplate.

    All columns are preserved. ``n_chars``, if present, is recomputed when the text changes.
    """
    updated = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", length("text").cast(dict(docs.dtypes)["n_chars"])
        )
    is_unchanged = isnull("removed")
    return (
        _remove_boilerplate_lines(docs, min_sites, site_col)
        .filter(is_unchanged | col("text").rlike(WORD_PATTERN))
        .select(
            when(is_unchanged, col("document")).otherwise(updated).alias("document")
        )
        .select("document.*")
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, precision: int = 12
) -> DataFrame:
    """Return each line found on at least ``min_sites`` sites, with its ``first_doc``.

    Expects (``line``, ``site``, ``doc_id``) rows. HyperLogLog sketches of 2 ** ``precision``
    registers are merged within and across tasks, so a line in every document costs one sketch per
    task. An exact distinct count runs only when the estimate is within six standard errors of
    ``min_sites``, so it covers roughly that many sites per line.
    """
    estimates = lines.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", precision)).alias("sites"),
        F.min("doc_id").alias("first_doc"),
    )
    margin = max(
        1, _MARGIN_STD_ERRORS * _HLL_ERROR_FACTOR / sqrt(2**precision) * min_sites
    )
    candidates = materialise(estimates.filter(col("sites") >= min_sites - margin))

    is_certain = col("sites") > min_sites + margin
    borderline = lookup(lines, candidates.filter(~is_certain), ["line"])
    exact_counts = borderline.groupBy("line", "first_doc").agg(
        count_distinct("site").alias("sites")
    )
    confirmed = exact_counts.filter(col("sites") >= min_sites)
    return candidates.filter(is_certain).unionByName(confirmed).drop("sites")


def _remove_boilerplate_lines(
    docs: DataFrame, min_sites: int, site_col: str
) -> DataFrame:
    """Return each ``document`` with its ``removed`` line numbers and remaining ``text``."""
    lines = materialise(_explode_and_hash_lines(docs, site_col))
    occurrences = lines.select("line", "site", "key.doc_id")
    hits = lookup(lines, find_boilerplate_lines(occurrences, min_sites), ["line"])
    removals = materialise(_collect_lines_to_remove(hits))
    release(lines)

    def rebuild_text(parts: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(parts) - 1), "removed")
        return array_join(transform(keep_indices, lambda i: parts[i]), "\n")

    text = col("document.text")
    stripped = when(isnull("removed"), text).otherwise(
        let(split(text, "\n"), rebuild_text)
    )
    return join_findings(docs, removals).withColumn("text", stripped)


def _explode_and_hash_lines(docs: DataFrame, site_col: str) -> DataFrame:
    split_docs = docs.select(
        document_key(),
        when(isnotnull(site_col), xxhash64(site_col)).alias("site"),
        octet_length("text").alias("doc_size"),
        split("text", "\n").alias("parts"),
    )
    trimmed = btrim("content", lit(" \t\v\f\r"))
    return (
        split_docs.select("*", posexplode_outer("parts").alias("number", "content"))
        .withColumns({"line": xxhash64(trimmed), "size": octet_length(trimmed)})
        .filter("size > 0")
        .drop("parts", "content")
    )


def _collect_lines_to_remove(hits: DataFrame) -> DataFrame:
    is_first = equal_null("key.doc_id", "first_doc").alias("is_first")
    hit = struct("number", "size", is_first)
    hits_by_doc = hits.groupBy("key", "doc_size").agg(collect_set(hit).alias("hits"))

    first_hits = F.filter("hits", lambda x: x.is_first)
    first_hits_size = aggregate(
        first_hits["size"], lit(0).cast("long"), lambda acc, x: acc + x
    )
    is_original = 2 * first_hits_size > col("doc_size")
    removed = when(is_original, array_except("hits.number", first_hits["number"]))
    removals = hits_by_doc.select(
        "key", coalesce(removed, "hits.number").alias("removed")
    )
    return removals.filter(size("removed") > 0)
