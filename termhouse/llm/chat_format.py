"""A chat template with loss masks, written and read with built-in functions alone.

A turn is ``<turn>role<say>text</turn>`` and a line feed. A marker inside a role or a text gets a
backslash after its ``<``, and one that has backslashes there already gets one more. So no text can
pose as a turn, any text can be restored, and all else stays as it was written.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    encode,
    length,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from termhouse.functions.columns import ColumnOrName, let
from termhouse.llm.documents import sanitize_text
from termhouse.llm.reply_trees import BRANCH_KEY, Messages, select_best_branches

_OPEN = "<turn>"
_SAY = "<say>"
_CLOSE = "</turn>\n"
_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|say)>)"


def format_reply_trees(
    messages: Messages,
    branches: int | None = 1,
    learned_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """One conversation for each branch that ``best_branches`` chooses.

    Returns ``tree_id``, ``branch``, ``branch_score``, the ``formatted`` text and ``loss_spans``.
    These cover the texts of the ``learned_roles`` without any marker. They count from 0, in code
    points (``start``, ``length``) and in UTF-8 (``byte_start``, ``byte_length``). A null role or
    text is written as empty. Turns of one message go by role and then by text, nulls last.
    A conversation is one value, and so must fit in a task's memory.
    """
    turns = select_best_branches(messages, branches).withColumns(
        {
            "head": concat(lit(_OPEN), escape(sanitize_text("role")), lit(_SAY)),
            "body": escape(sanitize_text()),
        }
    )
    turn = concat("head", "body", lit(_CLOSE))
    order = [asc_nulls_last(name) for name in ("position", "role", "text")]
    so_far = (
        Window.partitionBy(*BRANCH_KEY)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    measures = []
    for unit, size in (("", length), ("byte_", octet_length)):
        start = F.sum(size(turn)).over(so_far) - size("body") - len(_CLOSE)
        measures += [start.alias(f"{unit}start"), size("body").alias(f"{unit}length")]
    placed = turns.select(
        *BRANCH_KEY,
        "branch_score",
        struct(row_number().over(so_far).alias("number"), turn.alias("written")).alias(
            "turn"
        ),
        when(col("role").isin(list(learned_roles)), struct(*measures)).alias("span"),
    )
    conversations = placed.groupBy(*BRANCH_KEY, "branch_score").agg(
        array_join(sort_array(collect_list("turn")).written, "").alias("formatted"),
        sort_array(collect_list("span")).alias("loss_spans"),
    )
    return conversations.drop("lane")


def parse_turns(formatted: ColumnOrName) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted conversation."""

    def parsed(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(_OPEN) + 1)), _SAY, 2)
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(formatted, _CLOSE), ""), parsed)


def extract_loss_span_texts(formatted: ColumnOrName, spans: ColumnOrName) -> Column:
    """The text under each loss span, unescaped."""

    def cut(content: Column) -> Column:
        def under(span: Column) -> Column:
            covered = substring(content, span.byte_start + 1, span.byte_length)
            return unescape(covered.cast("string"))

        return transform(spans, under)

    return let(encode(formatted, "UTF-8"), cut)


def escape(text: Column) -> Column:
    """The text with no marker left in it."""
    return regexp_replace(text, "<" + _MARKER_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    """The text as it was before ``escape``."""
    return regexp_replace(text, r"<\\" + _MARKER_LOOKAHEAD, "<")
