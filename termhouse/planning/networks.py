"""Graph analysis of study groups, which are connected if they attend the same lesson in a room."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, zeroifnull

from termhouse.model.feeds import LESSON_KEY
from termhouse.operational.records import Records
from termhouse.operators.components import find_connected_components
from termhouse.operators.joins import lookup
from termhouse.operators.keys import number_rows
from termhouse.operators.pagerank import compute_pagerank
from termhouse.operators.sets import count_partners, build_shared_sets
from termhouse.operators.similarity import find_similar_sets


def _meetings(attendance: DataFrame, member_column: str) -> DataFrame:
    """Map each lesson in a room (``set_id``) to its groups, identified by ``member_column``."""
    in_rooms = attendance.filter("building IS NOT NULL")
    return in_rooms.select(
        struct(*LESSON_KEY).alias("set_id"), col(member_column).alias("member")
    )


def find_group_components(records: Records) -> DataFrame:
    """Return each group's connected component (block), labelled with its minimum group name.

    Components share no lesson in a room, so each can be timetabled independently.
    """
    roots = find_connected_components(_meetings(records.attendance_rows, "group_name"))
    components = records.groups.toDF("member").join(roots, "member", "left")
    components = components.selectExpr(
        "member AS group_name", "coalesce(root, member) AS block_name"
    )
    non_root_counts = roots.groupBy(col("root").alias("block_name")).count()
    return lookup(components, non_root_counts, ["block_name"], "left").select(
        *components.columns, (1 + zeroifnull("count")).alias("block_size")
    )


def compute_group_centrality(records: Records) -> DataFrame:
    """Compute each group's degree (``partners``) and PageRank ``score``.

    PageRank edges are weighted by the number of shared lessons.
    """
    groups = number_rows(records.groups.toDF("group_name"), ["group_name"], "member")
    attendance = lookup(records.attendance, groups, ["group_name"])
    sets = build_shared_sets(_meetings(attendance, "member"))
    ranked = groups.join(compute_pagerank(sets), "member", "left").fillna(1.0, ["rank"])
    total = ranked.select(F.sum("rank")).scalar()
    return ranked.join(count_partners(sets), "member", "left").select(
        "group_name",
        zeroifnull("partners").alias("partners"),
        (col("rank") / total).alias("score"),
    )


def find_similar_curricula(
    records: Records, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Return group pairs whose subject sets have a Jaccard similarity of at least ``threshold``."""
    curricula = records.attendance_rows.select("group_name", "subject_name").distinct()
    pairs = find_similar_sets(curricula.toDF("set_id", "member"), threshold)
    return pairs.toDF("group_a", "group_b", "shared_subjects", "similarity")
