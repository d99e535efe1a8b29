"""Counts and ratios that tell prose from junk, as one expression of built-in functions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from termhouse.functions.columns import let
from termhouse.llm.documents import WORD_PATTERN

# Common function words of English, French, German and Spanish, one language to a line.
STOP_WORDS = """
a and are as at be by for from have in is it not of on that the this to was with
au avec dans de des du en est et la le les par pas pour que qui sur un une
als auf das dem den der die ein eine für im ist mit nicht sich und von zu
al con del el es las lo los no para por se su una y
""".split()

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each ratio's dividend and divisor.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "upper_case_ratio": ("n_upper_case", "word_chars"),
    "digit_ratio": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    "unfinished_line_ratio": ("n_unfinished_lines", "n_lines"),
}
_WINDOW = 3


def compute_text_statistics(
    text: Column, stop_words: Iterable[str] = STOP_WORDS
) -> Column:
    """A struct of the ``RATIOS``, each 0 where its divisor is, and of the ``COUNTS``:

    - ``n_words``, runs of anything but ASCII white space, and their code points, ``word_chars``
    - ``n_symbols``: the characters ``# * $ % & | < >``
    - ``n_dup_lines``: lines with a word that equal an earlier line
    - ``n_repeat_words``: words in any occurrence of three words that occur twice or more
    """
    parts = struct(
        text.alias("text"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = let(
        parts,
        lambda part: _compute_counts(part.text, part.words, part.lines, stop_words),
    )
    return let(counts, _with_ratios)


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Iterable[str]
) -> Column:
    spellings = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def characters(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def lines_like(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": characters("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
        "n_upper_case": characters(r"\p{Lu}"),
        "n_digits": characters("[0-9]"),
        "n_lines": size(lines),
        "n_bullet_lines": lines_like(r"\A\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": lines_like(r"(?s)\A(?>.*\S)(?<=\.\.\.|…)"),
        "n_unfinished_lines": lines_like(r"""(?s)\A(?>.*\S)(?<![.!?"'”»)。])"""),
    }
    return struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _count_repeated_words(words: Column) -> Column:
    """Sorting the windows by hash makes equal ones neighbours, so long texts take n log n steps."""

    def window_at(start: Column) -> Column:
        content = xxhash64(*[get(words, start + step) for step in range(_WINDOW)])
        return struct(content.alias("content"), start.alias("start"))

    def covered(windows: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            before = get(windows, place - 1)
            after = get(windows, place + 1)
            return (window.content == before.content) | (
                window.content == after.content
            )

        repeated = F.filter(windows, has_twin)
        spans = transform(
            repeated.start, lambda start: sequence(start, start + _WINDOW - 1)
        )
        return size(array_distinct(flatten(spans)))

    starts = sequence(lit(0), size(words) - _WINDOW)
    ordered = sort_array(transform(starts, window_at))
    return when(size(words) > _WINDOW, let(ordered, covered)).otherwise(0)


def _with_ratios(counts: Column) -> Column:
    ratios = [
        (counts[dividend] / greatest(counts[divisor], lit(1))).alias(name)
        for name, (dividend, divisor) in RATIOS.items()
    ]
    return struct(*[counts[name].alias(name) for name in COUNTS], *ratios)
