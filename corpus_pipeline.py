"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, regardless of column names. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from termhouse.llm.boilerplate import drop_boilerplate
from termhouse.llm.decontamination import drop_contaminated
from termhouse.llm.near_duplicates import drop_near_duplicates
from termhouse.llm.quality_rules import drop_low_quality
from termhouse.llm.queries import pack_and_list, read_table
from termhouse.sources.scratch import materialise_result, release


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality threshold, including those with null or empty text."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources, and drop documents left empty."""
    return drop_boilerplate(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate at 0.8 similarity on five-word shingles, keeping the smallest id per cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk with its position and ids."""
    return pack_and_list(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared directory."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = materialise_result(stage, spark, docs, data_dir)
        release(stage_input)
    return docs
