"""Token IDs match the tokenizer and round-trip through seekable files. Corruption is simulated."""

import io
import json
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from termhouse.llm.queries import PACKING_TOKENIZER, SHARD_TOKENIZER
from termhouse.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from termhouse.llm.token_shards import read_token_shards, write_token_shards
from termhouse.llm.tokens import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_reference_token_ids,
    prose,
    get_tokenizer_path,
)
from tests.support import FORCE_SHUFFLE_CONF, to_multiset, frame, session_settings

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'a1É\xa0\x85 　́\x1c中",
    "  ",
    "\n\n",
    "'s",
    "Σ",
    "<|endoftext|>",
]


def generate_edge_case_texts(count):
    rng = Random(1)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, get_tokenizer_path(SHARD_TOKENIZER), end_id=2)


@pytest.mark.parametrize("name", [SHARD_TOKENIZER, PACKING_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(spark, name, monkeypatch):
    monkeypatch.setattr("termhouse.llm.tokens._REMEMBERED_WORDS", 100)
    vocabulary = Vocabulary.load(spark, get_tokenizer_path(name), end_id=2)
    for texts in (generate_edge_case_texts(5000), [""], generate_edge_case_texts(500)):
        actual = vocabulary.encode(pa.array(["skipped", *texts])[1:])
        assert [ids.tolist() for ids in actual] == get_reference_token_ids(name, texts)


def test_cross_word_normalizer_falls_back_to_full_text_encoding(spark, tmp_path):
    config = json.loads(get_tokenizer_path(SHARD_TOKENIZER).read_text())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    (tmp_path / "own.json").write_text(json.dumps(config))
    [ids] = Vocabulary.load(spark, tmp_path / "own.json", 70_000).encode(
        pa.array(["a b."])
    )
    assert ids.tolist() == [
        *Tokenizer.from_str(json.dumps(config)).encode("c.").ids,
        70_000,
    ]


def test_seekable_file_is_valid_zstd_and_corruption_is_detected_per_frame():
    payloads = [b"first", b"", b"third" * 100]
    stream = io.BytesIO()
    writer = FrameWriter(stream)
    for payload in payloads:
        writer.add(payload)
    writer.finish({"about": "three"})
    file_bytes = stream.getvalue()
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        file_bytes, read_across_frames=True
    )
    assert zstd_reader.read() == b"".join(payloads)

    reader = FrameReader(pa.BufferReader(file_bytes.replace(b"first", b"worst")))
    assert (reader.note, reader.read(2), reader.read(1)) == (
        {"about": "three"},
        payloads[2],
        b"",
    )
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.read(0)
    for truncated in (file_bytes[:-1], b""):
        with pytest.raises(CorruptFileError, match="seek table"):
            FrameReader(pa.BufferReader(truncated))


def test_all_rows_round_trip_in_order_when_write_tasks_are_retried(spark, tmp_path):
    class FlakyVocabulary(Vocabulary):
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            return super().encode(texts)

    rows = [
        *EDGE_CASE_ROWS,
        (-5, prose(0, 50_000)),
        *[(n, prose(n)) for n in range(40)],
    ]
    vocabulary = FlakyVocabulary.load(
        spark, get_tokenizer_path(SHARD_TOKENIZER), end_id=2
    )
    output_dir = str(tmp_path / "with space")
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        write_token_shards(documents(spark, rows), output_dir, vocabulary)
    actual = read_token_shards(spark, output_dir).orderBy("start").collect()

    expected = get_reference_token_ids(SHARD_TOKENIZER, [text for _, text in rows])
    assert to_multiset(
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in actual
    ) == to_multiset(
        (doc_id, *token_ids) for (doc_id, _), token_ids in zip(rows, expected)
    )
    doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [*doc_ids, None, None]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]


def test_only_requested_documents_are_decompressed(spark, vocabulary, tmp_path):
    write_token_shards(
        documents(spark, [(1, "one"), (2, "two")]), str(tmp_path), vocabulary
    )
    [shard] = (tmp_path / "shards").iterdir()
    shard.write_bytes(b"junk" + shard.read_bytes()[4:])
    requested_ids = frame(spark, "doc_id bigint", zip([2, 2, 3, None]))
    [row] = read_token_shards(spark, str(tmp_path), requested_ids).collect()
    assert (row.doc_id, row.start, row.n_tokens) == (2, 2, 2)
    with pytest.raises(PythonException, match="frame 0"):
        read_token_shards(spark, str(tmp_path)).collect()


def test_empty_input_produces_readable_output(spark, vocabulary, tmp_path):
    write_token_shards(documents(spark, []), str(tmp_path), vocabulary)
    assert read_token_shards(spark, str(tmp_path)).isEmpty()
