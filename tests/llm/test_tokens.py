"""Encoders, packing and token files against the tokenizers library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from trialspark.llm import bpe, packing, token_files
from trialspark.llm.tokens import byte_tokenizer, chunk_tokenizer, tokenizer_path

BYTE, WORD = "byte_bpe_50k.json", "word_bpe_49k.json"
PIECES = ["a", "th", "ing", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "é", "Σ", "İ", "中", "😀", "!", "...", "'s", "'ll", "1", "²",
          "<|endoftext|>", "<|ENDOFTEXT|>", "<|endof", "​", "　", "A", "\x00", "\x01", "\x02", "\u1c89", "ς"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 50))) for _ in range(1500)] + ["", "a" * 50_000, " " * 50_000 + "x", "xyzzy" * 5_000]


def expected(name, texts):
    done = Tokenizer.from_file(tokenizer_path(name)).encode_batch_fast(texts, add_special_tokens=False)
    return [d.ids for d in done]


def rows(ids, counts):
    return [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]


def test_speculative_encoder_and_decoder(texts):
    vocabulary = bpe.vocabulary(bpe.byte_vocabulary_path())
    ids, counts = vocabulary.encode(texts)
    assert rows(ids, counts) == expected(BYTE, texts)
    assert vocabulary.decode(ids, counts) == texts


def test_fast_encoders(texts):
    assert [byte_tokenizer(tokenizer_path(BYTE)).encode(t).tolist() for t in texts] == expected(BYTE, texts)
    assert rows(*chunk_tokenizer(tokenizer_path(WORD)).encode_all(pa.array(texts))) == expected(WORD, texts)


def test_chunk_encoder_on_every_character():
    texts = [f"a{chr(c)}b {chr(c)}" for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    assert rows(*chunk_tokenizer(tokenizer_path(WORD)).encode_all(pa.array(texts))) == expected(WORD, texts)


def test_encode_and_decode_as_dataframes(spark):
    docs = spark.createDataFrame([(1, "Hello  world", "x"), (2, None, "y"), (None, "", "z")], "doc_id long, text string, token_ids string")
    out = bpe.decode(bpe.encode(docs, bpe.byte_vocabulary_path()), bpe.byte_vocabulary_path()).collect()
    assert {r["doc_id"]: r["decoded"] for r in out} == {1: "Hello  world", 2: "", None: ""}


def test_best_fit_against_trying_every_window():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 65, 400)
    window, place, used = packing.best_fit(lengths, 64)
    room = []
    for need in sorted(lengths.tolist(), reverse=True):
        fitting = [r for r in room if r >= need]
        if fitting:
            room.remove(min(fitting))
        room.append((min(fitting) if fitting else 64) - need)
    assert used == len(room)
    filled = np.zeros((used, 64), int)
    for w, p, n in zip(window, place, lengths, strict=True):
        filled[w, p: p + n] += 1
    assert filled.max() == 1


def test_packed_pieces_make_up_their_documents(spark):
    texts = {1: "word " * 3000, 2: "", 3: None, 4: "short text", None: "no id"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {}
    for r in sorted(packing.pack(docs, tokenizer_path(BYTE)).collect(), key=lambda r: r["start"]):
        found.setdefault(r["doc_id"], []).extend(np.frombuffer(r["token_ids"], "<u4").tolist())
    assert found == {i: [*ids, 0] for i, ids in zip(texts, expected(BYTE, [t or "" for t in texts.values()]), strict=True)}
    assert not packing.pack(docs.limit(0), tokenizer_path(BYTE)).collect()


def test_planes_round_trip():
    ids = np.random.default_rng(2).integers(0, 1 << 32, 150_000).astype(np.uint32)
    for size in (0, 1, 65_536, 150_000):
        assert (token_files.from_planes(*token_files.to_planes(ids[:size])) == ids[:size]).all()


def test_token_files_keep_order_and_ids(spark, scratch):
    texts = {5: "Fifth one", None: "no id", 1: None, 3: "third " * 50}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    token_files.write_token_files(docs, os.path.join(scratch, "ids"), tokenizer_path(WORD), end_id=2)
    out = sorted(token_files.read_token_files(spark, os.path.join(scratch, "ids")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in out] == [None, 1, 3, 5]
    ids = [[*i, 2] for i in expected(WORD, [texts[r["doc_id"]] or "" for r in out])]
    assert [np.frombuffer(r["token_ids"], "<u4").tolist() for r in out] == ids
    assert [r["start"] for r in out] == np.cumsum([0, *map(len, ids[:-1])]).tolist()
