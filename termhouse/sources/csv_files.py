"""Parallel reader for RFC 4180 CSV files with multiline values.

Spark reads a multiline CSV file in a single task because an input split cannot tell whether it
starts inside a quoted field. This reader speculatively parses every line as a record, retaining
enough to reconstruct the original line. A line with an odd number of quotes opens or closes a
quoted field, so a running count of those lines identifies the multiline records. Only their lines
are shuffled and reparsed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    equal_null,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from termhouse.functions.columns import integer_divide
from termhouse.functions.csv_text import is_fully_parsed, split_record, unquote
from termhouse.operators.joins import lookup
from termhouse.sources.scratch import (
    COMPACT_WRITE_OPTIONS,
    materialise,
    persist_and_aggregate,
)

_LINES_PER_CHUNK = 1024
_CHUNK_KEY = ("path", "block", "chunk")


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV records as string columns mapped by position, skipping each file's header.

    Unquoted empty fields become null, and empty lines between records are skipped. A wrong field
    count or malformed quoting raises an error when the result is evaluated. Files are read once.
    """
    lines = materialise(
        _read_and_split_lines(spark, path, columns), **COMPACT_WRITE_OPTIONS
    )
    special_lines, fragment_count = persist_and_aggregate(
        materialise, _find_header_and_multiline_rows(lines, columns), count("span")
    )

    # Blank out headers and multiline fragments instead of filtering them, because Spark would push
    # the validation below the filter.
    is_regular = isnull("is_first")
    records = lines.join(
        special_lines.select("place", "is_first"), "place", "left"
    ).select(
        *[when(is_regular, col(name)).alias(name) for name in columns],
        when(is_regular, col("misfit")).otherwise("").alias("misfit"),
    )
    if fragment_count:
        records = records.union(
            _with_fields(_merge_multiline_records(special_lines), columns).select(
                *records.columns
            )
        )

    error_message = concat(
        lit(f"not a record of {len(columns)} fields in {path}: "), "misfit"
    )
    is_record = when(isnull("misfit"), True).when(col("misfit") == "", False)
    validated = records.filter(is_record.otherwise(raise_error(error_message)))
    return validated.select(*[unquote(col(name)).alias(name) for name in columns])


def _merge_multiline_records(special_lines: DataFrame) -> DataFrame:
    """Reassemble each multiline record into a single ``line`` value, excluding headers."""
    fragments = sort_array(collect_list(struct("block", "place", "line"))).line
    return (
        special_lines.filter(isnotnull("span"))
        .groupBy("path", "span")
        .agg(
            array_join(fragments, "\n").alias("line"),
            bool_or("is_first").alias("is_header"),
        )
        .filter("NOT is_header")
    )


def _read_and_split_lines(
    spark: SparkSession, path: str, columns: list[str]
) -> DataFrame:
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    return _with_fields(lines, columns)


def _with_fields(df: DataFrame, columns: list[str]) -> DataFrame:
    """Parse ``line`` into fields without unquoting; keep malformed lines whole in ``misfit``."""
    line = col("line")
    record = col("record")
    fields = col("fields")
    ends_with_cr = line.endswith("\r")
    stripped = when(ends_with_cr, left(line, length(line) - 1)).otherwise(line)
    is_well_formed = (size(fields) == len(columns)) & is_fully_parsed(fields, record)
    return (
        df.withColumns(
            {"record": stripped, "ending": when(ends_with_cr, "\r").otherwise("")}
        )
        .withColumn("fields", split_record(record))
        .withColumns({name: get(fields, index) for index, name in enumerate(columns)})
        .withColumn("misfit", when(~is_well_formed, record))
        .drop("line", "record", "fields")
    )


def _find_header_and_multiline_rows(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Return each file's first line and all multiline fragments, with ``span`` as the record ID."""
    has_odd_quotes = zeroifnull(regexp_count("misfit", lit('"'))) % 2 == 1
    lines = lines.withColumns(
        {"chunk": integer_divide("place", _LINES_PER_CHUNK), "toggles": has_odd_quotes}
    )
    file_window = Window.partitionBy("path").orderBy("block", "chunk")
    chunks = (
        lines.groupBy(*_CHUNK_KEY)
        .agg(
            F.min("place").alias("start"),
            collect_list(when(col("toggles"), col("place"))).alias("toggled_at"),
        )
        .withColumn(
            "file_start", when(row_number().over(file_window) == 1, col("start"))
        )
        .withColumn(
            "before", F.sum(size("toggled_at")).over(file_window) - size("toggled_at")
        )
        .filter("file_start IS NOT NULL OR before % 2 = 1 OR size(toggled_at) > 0")
    )

    def precedes_current_line(position: Column) -> Column:
        return position < col("place")

    prior_toggles = col("before") + size(F.filter("toggled_at", precedes_current_line))
    return (
        lookup(lines, materialise(chunks), _CHUNK_KEY)
        .select(
            "path",
            "block",
            "place",
            concat(coalesce("misfit", concat_ws(",", *columns)), "ending").alias(
                "line"
            ),
            equal_null("place", "file_start").alias("is_first"),
            when(
                col("toggles") | (prior_toggles % 2 == 1),
                integer_divide(prior_toggles, 2),
            ).alias("span"),
        )
        .filter("is_first OR span IS NOT NULL")
    )
