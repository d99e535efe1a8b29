"""Language identification by cross-parsing entropy.

Based on Ziv and Merhav, "A Measure of Relative Entropy between Individual Sequences" (1993). A text
is parsed into the longest phrases that occur in a language's sample text. Encoding a phrase costs
log2(sample length) bits, and the language that needs the fewest bits is predicted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    explode_outer,
    isnotnull,
    lit,
    regexp_extract_all,
    row_number,
    sort_array,
    xxhash64,
)

from termhouse.llm.arrays import lengths_to_offsets, normalize_texts, concat_ranges
from termhouse.llm.automaton import NO_CODE, SuffixAutomaton
from termhouse.llm.documents import select_texts, sanitize_text
from termhouse.llm.tasks import (
    MEGABYTE,
    Batches,
    map_arrow_partitions,
    int64_fields,
    slice_batches,
)

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PASSAGE_CHARS = 256
_STRETCH_CHARS = 256
# Shorter samples are scored at this length; otherwise a near-empty one would have the lowest cost.
_MIN_EFFECTIVE_SAMPLE_CHARS = 4096
_AUTOMATA_SCHEMA = pa.schema(
    [
        ("lang", pa.string()),
        *int64_fields("length"),
        ("labels", pa.binary()),
        ("targets", pa.binary()),
    ]
)
_PREDICTIONS_SCHEMA = pa.schema(
    [
        *int64_fields("doc_id"),
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("bits_per_char", pa.float64()),
    ]
)


def fit_language_models(
    docs: DataFrame, specimen_chars: int = 128_000, most_languages: int = 100
) -> dict[str, SuffixAutomaton]:
    """Build a suffix automaton for each ``lang`` with at least one text containing a letter.

    Each language uses a sample of at most ``specimen_chars`` characters. Distinct passages are
    sampled by hash from all its texts, so duplicates and row order have no effect. An automaton
    takes about 30 bytes per character. Raises ``ValueError`` above ``most_languages`` languages.
    """
    chunks = regexp_extract_all(sanitize_text(), lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    passages = (
        docs.filter(isnotnull("lang"))
        .select("lang", explode_outer(chunks).alias("passage"))
        .filter(col("passage").rlike(_LETTER))
        .withColumn("lot", xxhash64("passage") / 2.0**64 + 0.5)
    )
    passage_counts = passages.groupBy("lang").agg(
        approx_count_distinct("lot").alias("available")
    )
    counts_table = passage_counts.limit(most_languages + 1).toArrow()
    if len(counts_table) > most_languages:
        raise ValueError(
            f"the documents are labelled with over {most_languages} languages"
        )

    sample_size = max(specimen_chars // _PASSAGE_CHARS, 1)
    # Prefilter to an oversampled candidate set so that only those rows are shuffled and sorted.
    candidates = (
        passages.join(
            broadcast(docs.sparkSession.createDataFrame(counts_table)), "lang"
        )
        .filter(col("lot") * col("available") <= 2 * sample_size + 32)
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
    )
    sample_text = array_join(sort_array(collect_list("passage")), " ").alias("text")
    samples = (
        candidates.filter(col("place") <= sample_size).groupBy("lang").agg(sample_text)
    )
    automata = map_arrow_partitions(
        samples.repartition(max(len(counts_table), 1)),
        _build_automata,
        _AUTOMATA_SCHEMA,
    )
    return {
        lang: SuffixAutomaton(
            length, *[np.frombuffer(array, np.int32) for array in arrays]
        )
        for lang, length, *arrays in sorted(automata.collect())
    }


def identify_languages(
    docs: DataFrame, automata: dict[str, SuffixAutomaton]
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, ``bits_per_char`` and a ``score`` from 0 to 1.

    The score is the fraction of bits saved relative to the runner-up, or 1 if there is none. Ties
    are broken by language name. The full text is parsed in vectorised chunks of 256 characters.
    The result is ``und`` with score 0 if the text is null or has no letters, or if there are no
    trained models. Each row is classified independently.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automata)
    return map_arrow_partitions(
        select_texts(docs), _predict, _PREDICTIONS_SCHEMA, shared
    )


def _build_automata(batches: Batches) -> Iterator[list]:
    for batch in batches:
        codes, offsets, _ = normalize_texts(batch["text"], digits=False)
        for lang, sample in zip(
            batch["lang"].to_pylist(), np.split(codes, offsets[1:-1])
        ):
            model = SuffixAutomaton.of(sample)
            yield [
                [lang],
                [model.length],
                [model.labels.tobytes()],
                [model.targets.tobytes()],
            ]


def _predict(batches: Batches, shared: Broadcast) -> Iterator[list]:
    languages = sorted(shared.value)
    automata = [shared.value[lang] for lang in languages]
    for batch in slice_batches(batches, 2 * MEGABYTE):
        sentinels = np.full((2, len(batch)), np.inf)
        entropies = np.vstack(
            [*_compute_cross_entropies(batch["text"], automata), sentinels]
        )
        best, runner_up = np.sort(entropies, axis=0)[:2]
        has_letter = np.asarray(pc.match_substring_regex(batch["text"], _LETTER))
        is_known = has_letter & (0 < best) & (best < np.inf)
        yield [
            batch["doc_id"],
            pa.array([*languages, UNDETERMINED]).take(
                np.where(is_known, entropies.argmin(axis=0), len(languages))
            ),
            1 - np.divide(best, runner_up, np.ones(len(best)), where=is_known),
            pa.array(best, mask=~is_known),
        ]


def _compute_cross_entropies(
    texts: pa.Array, automata: list[SuffixAutomaton]
) -> Iterator[np.ndarray]:
    codes, offsets, _ = normalize_texts(texts, digits=False)
    lengths = np.diff(offsets)
    chunk_offsets = lengths_to_offsets(-(-lengths // _STRETCH_CHARS))
    padded = np.full(chunk_offsets[-1] * _STRETCH_CHARS, NO_CODE, np.int32)
    padded[concat_ranges(chunk_offsets[:-1] * _STRETCH_CHARS, lengths)] = codes
    code_matrix = np.ascontiguousarray(padded.reshape(-1, _STRETCH_CHARS).T)
    padding = np.diff(chunk_offsets) * _STRETCH_CHARS - lengths
    for automaton in automata:
        phrase_counts = (
            np.diff(
                lengths_to_offsets(automaton.count_phrases(code_matrix))[chunk_offsets]
            )
            - padding
        )
        yield phrase_counts * np.log2(
            max(automaton.length, _MIN_EFFECTIVE_SAMPLE_CHARS)
        ) / np.maximum(lengths, 1)
