"""Flatten reply trees into conversations using only joins and aggregations.

Ancestors are resolved by pointer jumping: each self-join doubles the distance covered, so a thread
of n replies takes log n joins, and only the selected paths are expanded. These steps use ids only.
Text is attached last, in one shuffle that matches it to its paths and co-locates each path's rows.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from termhouse.operators.grouping import deduplicate_by_key, union_all
from termhouse.operators.joins import lookup, null_safe_anti_join
from termhouse.sources.scratch import (
    materialise,
    persist_and_aggregate,
    release,
    short_lived_shuffles,
)

# Windows and aggregations on these keys need no shuffle after ``select_best_branches``.
BRANCH_KEY = ["tree_id", "lane", "branch"]

_MESSAGE_KEY = ["tree_id", "message_id"]
_LAST_TURN = 2**63 - 1


class Messages(NamedTuple):
    """Reply trees, with the tree structure held separately from the text.

    Attributes:
        links: One row per message: ``tree_id``, ``message_id``, ``parent_id`` and ``score``.
        turns: One or more rows per message: ``tree_id``, ``message_id``, ``role`` and ``text``.
    """

    links: DataFrame
    turns: DataFrame


def replies_as_messages(replies: DataFrame) -> Messages:
    """Convert reply rows to ``Messages``.

    Expects ``tree_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``. Rows are
    deduplicated by tree and message id, keeping the highest score; text is shuffled only for
    duplicate keys. Rows with a null message id are dropped.
    """
    replies = replies.select(*_MESSAGE_KEY, "parent_id", "score", "role", "text")
    replies = replies.filter(isnotnull("message_id"))
    dedup_order = [-col("score"), "parent_id"]
    duplicate_keys = materialise(
        replies.groupBy(*_MESSAGE_KEY).count().filter("count > 1").drop("count")
    )
    duplicates = lookup(replies, duplicate_keys, _MESSAGE_KEY, "semi", nulls_match=True)
    deduplicated = null_safe_anti_join(replies, duplicate_keys, _MESSAGE_KEY).union(
        deduplicate_by_key(duplicates, _MESSAGE_KEY, dedup_order)
    )
    links = deduplicate_by_key(replies.drop("role", "text"), _MESSAGE_KEY, dedup_order)
    return Messages(links, deduplicated.drop("parent_id", "score"))


def turns_as_messages(turns: DataFrame) -> Messages:
    """Convert linear conversations to ``Messages``, with each turn replying to the previous one.

    Expects ``conv_id``, ``turn``, ``role`` and ``text``. No rows are dropped: rows with the same
    turn number form one message, and null turn numbers sort last.
    """
    message_id = coalesce(col("turn").cast("long"), lit(_LAST_TURN)).alias("message_id")
    turns = turns.select(col("conv_id").alias("tree_id"), message_id, "role", "text")
    previous_id = lag("message_id").over(
        Window.partitionBy("tree_id").orderBy("message_id")
    )
    link_columns = {"parent_id": previous_id, "score": lit(None).cast("double")}
    return Messages(
        turns.select(*_MESSAGE_KEY).distinct().withColumns(link_columns), turns
    )


def select_best_branches(
    messages: Messages, branches: int | None = 1, large_tree: int = 1000
) -> DataFrame:
    """Select the turns on each tree's top ``branches`` root-to-leaf paths, or on all paths if None.

    Returns ``tree_id``, ``branch`` (1-based rank), ``branch_score``, the message's 0-based
    ``position``, ``role`` and ``text``. A branch's score is the mean of its non-null message
    scores. Unscored branches rank last; ties are broken by longest path, then smallest leaf id.

    A message whose parent is null or missing is a root, and null tree ids form one tree. Messages
    in a cycle, and their descendants, are excluded.

    The output is partitioned by ``tree_id`` and the salt column ``lane``. A tree of up to
    ``large_tree`` messages has a single salt value. Larger trees are salted by branch, and each
    salt value receives only the turns of its branch.
    """
    with short_lived_shuffles(messages.links.sparkSession):
        ancestor_tables = _build_ancestor_tables(messages.links)
        links = ancestor_tables[0]
        jump_tables = ancestor_tables[:-1]
        path_totals = ancestor_tables[-1]
        path_nodes = materialise(
            _expand_paths(_rank_leaves(path_totals, links, branches), jump_tables)
        )
        tree_sizes = links.groupBy("tree_id").count()
        large_tree_ids = materialise(
            tree_sizes.filter(col("count") > large_tree).drop("count")
        )
    release(*ancestor_tables)

    branch_position = when(
        isnotnull("branch"), struct("branch", "branch_score", "position")
    )
    branch_positions = collect_list(branch_position).over(
        Window.partitionBy("tree_id", "lane", "message_id")
    )
    return (
        _salt_large_trees(path_nodes, messages.turns, large_tree_ids)
        .repartition("tree_id", "lane")
        .withColumn("places", branch_positions)
        .filter(isnull("branch"))
        .select("tree_id", "lane", inline("places"), "role", "text")
    )


def _build_ancestor_tables(links: DataFrame) -> list[DataFrame]:
    """Build the ancestor tables by pointer jumping.

    Table n aggregates up to 2 ** n messages from each message towards its root, and stores the id
    of the next ancestor in ``above``.
    """
    base_table = links.select(
        *_MESSAGE_KEY,
        col("parent_id").alias("above"),
        lit(1).cast("long").alias("length"),
        zeroifnull(col("score").cast("double")).alias("total"),
        isnotnull("score").cast("long").alias("scored"),
    )
    ancestors, unresolved_count = persist_and_aggregate(
        materialise, base_table, count("above")
    )
    ancestor_tables = [ancestors]
    previous_count = None
    # Each iteration resolves at least one message to its root, unless only cycles remain.
    while unresolved_count not in (0, previous_count):
        previous_count = unresolved_count
        ancestors, unresolved_count = persist_and_aggregate(
            materialise, _double_ancestor_jumps(ancestors), count("above")
        )
        ancestor_tables.append(ancestors)
    return ancestor_tables


def _double_ancestor_jumps(ancestors: DataFrame) -> DataFrame:
    sum_columns = ("length", "total", "scored")
    next_hops = ancestors.select(
        "tree_id",
        col("message_id").alias("above"),
        struct("above", *sum_columns).alias("upper"),
    )
    unresolved = ancestors.filter(isnotnull("above"))
    extended = lookup(
        unresolved, next_hops, ["tree_id", "above"], "left", nulls_match=True
    ).select(
        *_MESSAGE_KEY,
        "upper.above",
        *[
            (col(name) + zeroifnull(f"upper.{name}")).alias(name)
            for name in sum_columns
        ],
    )
    return ancestors.filter(isnull("above")).unionByName(extended).hint("rebalance")


def _rank_leaves(
    path_totals: DataFrame, links: DataFrame, branches: int | None
) -> DataFrame:
    parents = links.select("tree_id", col("above").alias("message_id")).distinct()
    leaves = null_safe_anti_join(
        path_totals.filter(isnull("above")), parents, _MESSAGE_KEY
    )
    order = [desc_nulls_last("branch_score"), desc("length"), "message_id"]
    ranked = leaves.withColumn("branch_score", try_divide("total", "scored")).select(
        *_MESSAGE_KEY,
        row_number()
        .over(Window.partitionBy("tree_id").orderBy(*order))
        .alias("branch"),
        "branch_score",
        (col("length") - 1).alias("position"),
    )
    return ranked if branches is None else ranked.filter(col("branch") <= branches)


def _expand_paths(path_nodes: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand leaves into full paths. Each join halves the jump distance and doubles the rows."""
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        targets = jump_table.filter(isnotnull("above")).select(*_MESSAGE_KEY, "above")
        ancestor = struct(
            col("above").alias("message_id"),
            (col("position") - 2**level).alias("position"),
        )
        node_and_ancestor = array(struct("message_id", "position"), ancestor)
        path_nodes = (
            lookup(path_nodes, targets, _MESSAGE_KEY, "left", nulls_match=True)
            .select("tree_id", "branch", "branch_score", inline(node_and_ancestor))
            .filter("position >= 0")
        )
    return path_nodes


def _salt_large_trees(
    path_nodes: DataFrame, turns: DataFrame, large_tree_ids: DataFrame
) -> DataFrame:
    """Union path nodes with turns (whose ``branch`` is null) and add the salt column ``lane``."""

    def filter_to_large_trees(df: DataFrame) -> DataFrame:
        return lookup(df, large_tree_ids, ["tree_id"], "semi", nulls_match=True)

    unsalted = null_safe_anti_join(
        union_all([path_nodes, turns]), large_tree_ids, ["tree_id"]
    ).withColumn("lane", lit(0))
    salted_nodes = filter_to_large_trees(path_nodes).withColumn("lane", col("branch"))
    salted_keys = salted_nodes.select(*_MESSAGE_KEY, "lane")
    salted_turns = lookup(
        salted_keys, filter_to_large_trees(turns), _MESSAGE_KEY, nulls_match=True
    )
    return union_all([unsalted, salted_nodes, salted_turns])
