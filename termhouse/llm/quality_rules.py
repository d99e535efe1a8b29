"""Filter low-quality documents with threshold rules, compiled into one projection without UDFs.

Null text is treated as empty, so it fails the length check. Rows are evaluated independently, so
duplicate rows get the same result. Bounds are inclusive.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, size, when

from termhouse.functions.columns import let
from termhouse.llm.documents import sanitize_text
from termhouse.llm.statistics import COUNTS, RATIOS, STOP_WORDS, compute_text_statistics


@dataclass(frozen=True)
class Threshold:
    """The allowed range (inclusive) for a text statistic."""

    statistic: str
    least: float = -inf
    most: float = inf

    def __post_init__(self) -> None:
        if self.statistic not in (*COUNTS, *RATIOS):
            raise ValueError(f"there is no text statistic {self.statistic!r}")


BASE_THRESHOLDS = (
    Threshold("n_words", least=50),
    Threshold("repeat_word_ratio", most=0.5),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", least=3, most=10),
    Threshold("symbols_per_word", most=0.1),
    Threshold("stop_word_ratio", least=0.02),
    Threshold("upper_case_ratio", most=0.3),
    Threshold("digit_ratio", most=0.3),
    Threshold("words_per_line", least=3),
    Threshold("dup_line_ratio", most=0.5),
    Threshold("bullet_line_ratio", most=0.9),
    Threshold("ellipsis_line_ratio", most=0.3),
)


def check_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, statistics, ``failed`` statistic names and ``kept`` flag."""
    result = _evaluate_thresholds(thresholds, stop_words).alias("verdict")
    return docs.select("doc_id", result).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that meet every threshold, preserving all columns."""
    return docs.filter(_evaluate_thresholds(thresholds, stop_words).kept)


def _evaluate_thresholds(
    thresholds: Sequence[Threshold], stop_words: Iterable[str]
) -> Column:
    def apply_rules(statistics: Column) -> Column:
        violations = [
            when(
                ~statistics[rule.statistic].between(rule.least, rule.most),
                rule.statistic,
            )
            for rule in thresholds
        ]
        failed = array_compact(array(*violations).cast("array<string>"))
        return statistics.withField("failed", failed).withField(
            "kept", size(failed) == 0
        )

    return let(compute_text_statistics(sanitize_text(), stop_words), apply_rules)
