"""Byte-pair encoding against the tokenizer library, on texts made up here."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from staylens.llm import byte_pairs

COLUMNS = "doc_id long, text string, ids string, decoded int"
ODD = [
    None, "", " ", "\n", "  two  spaces  ", "a \n b\t c d  e　", "it's we'll I'D don't", "x" * 3000, "ab" * 900 + "!",
    "=" * 70 + "\n" * 80, "\U0001f600‍́ é σί 12٣ ก", "<|endoftext|>", " \x1c \x85 z", "é ê " * 4000,
    "".join(random.Random(5).choices("abcdefgh", k=4000)),
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE)


@pytest.fixture(scope="module")
def library(path):
    ranks = byte_pairs.vocabulary(path).ranks
    return tiktoken.Encoding("own", pat_str=byte_pairs.PIECES.pattern, mergeable_ranks=ranks, special_tokens={})


def _texts(n: int) -> list[str]:
    chosen = random.Random(11)
    letters = "aaeinrst'  \n\t.,-0123ABCÉßñ中д\U0001f600 "
    return ["".join(chosen.choices(letters, k=chosen.randint(1, 200))) for _ in range(n)]


def test_ids_equal_the_librarys_and_decode_to_the_texts(spark, path, library):
    texts = ODD + _texts(400)
    rows = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], COLUMNS).repartition(3)
    encoded = byte_pairs.encode_texts(rows, path, decode=True).collect()
    assert len(encoded) == len(texts)
    for row in encoded:
        text = texts[row["doc_id"]] or ""
        ids = b"".join(i.to_bytes(4, "little") for i in library.encode_ordinary(text))
        assert (bytes(row["ids"]), bytes(row["decoded"])) == (ids, text.encode()), text[:50]
    again = byte_pairs.decode_ids(byte_pairs.encode_texts(rows, path), path).collect()
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in again} == {i: t or "" for i, t in enumerate(texts)}


def test_forgotten_segments_are_learned_again(path, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "KNOWN_SEGMENTS", 50)
    encoder = byte_pairs.Encoder(path)
    for text in _texts(60):
        (chunk,) = byte_pairs.chunks(byte_pairs.pa.array([text]))
        ids, ends = encoder.encode(chunk)
        assert ids.tolist() == library.encode_ordinary(text) and ends.tolist() == [0, len(ids)]


def test_no_documents(spark, path):
    assert byte_pairs.encode_texts(spark.createDataFrame([], COLUMNS), path, decode=True).isEmpty()
