"""Fast encoders for public tokenizer files, for operators that need only the ids."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from trialspark.llm.bpe import byte_letters
from trialspark.llm.corpus import take_rows

# How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# How vocabularies with word ends split a text, as Arrow's regular expressions write it.
CHUNK_WORDS = r"('s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+)"
# Control characters that close a word and a chunk while chunks are encoded together.
WORD_END, CHUNK_END = "\x01", "\x02"
# Letters and digits new in Unicode 16: Arrow knows them as such, the tokenizers library does not.
NEW_LETTERS = (
    r"\u1c89\u1c8a\ua7cc\ua7cd\ua7da\ua7db\U000105c0-\U000105f3\U00010d4a-\U00010d65\U00010d6f-\U00010d85\U00010ec2-\U00010ec4"
    r"\U00011380-\U000113d3\U00011bc0-\U00011be0\U00013460-\U000143fa\U00016100-\U0001611d\U00016d40-\U00016d6c\U00018cff\U0001e5d0-\U0001e5f0")
# Distinct chunks whose ids a worker remembers.
REMEMBERED = 1_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder`` (by default the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ByteTokenizer:
    """A byte-level tokenizer file (JSON), run by tiktoken, which takes merges as ranked byte strings."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, ids = byte_letters(), spec["model"]["vocab"]
        merged = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
        single = sorted((t for t in ids if len(t) == 1), key=ids.get)
        ranked = dict.fromkeys([*single, *(m.replace(" ", "") for m in merged)])
        special = {t["content"]: len(ranked) + i for i, t in enumerate(spec["added_tokens"])}
        self.ids = np.array([ids[t] for t in ranked] + [t["id"] for t in spec["added_tokens"]], np.uint32)
        self.encoding = tiktoken.Encoding(
            os.path.basename(path), pat_str=SPLIT, special_tokens=special,
            mergeable_ranks={bytes(letters[c] for c in t): rank for rank, t in enumerate(ranked)})

    def encode(self, text: str) -> np.ndarray:
        """Ids of one text; special tokens written out in it become their ids."""
        return self.ids[self.encoding.encode_to_numpy(text, allowed_special="all")]


class ChunkTokenizer:
    """A tokenizer file (JSON) with word ends that drops white space.

    No token spans white space, so each distinct chunk between blanks is encoded once. The
    tokenizers library normalises new chunks; a mark then closes each word, and tiktoken
    merges, with a byte and the mark behind it as the first merges of all. Chunks with a
    special token, a mark or a letter of ``NEW_LETTERS`` are left to the library.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, ids, end = byte_letters(), spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in spec["model"]["merges"]]
        ranked = list(dict.fromkeys([*letters, *(letter + end for letter in letters), *merged]))
        self.ids = np.array([ids[t] for t in ranked], np.uint32)
        self.ends_word = np.array([t.endswith(end) for t in ranked])
        self.encoding = tiktoken.Encoding(
            os.path.basename(path), pat_str=f"[^{WORD_END} ]+{WORD_END}", special_tokens={},
            mergeable_ranks={bytes(letters[c] for c in t.removesuffix(end)) + WORD_END.encode() * t.endswith(end): rank for rank, t in enumerate(ranked)})
        self.apart = regex.compile("|".join([f"[{WORD_END}{CHUNK_END}{NEW_LETTERS}]", *(regex.escape(t["content"]) for t in spec["added_tokens"])]))
        self.known: dict[str, bytes] = {}

    def _learn(self, chunks: list[str]) -> None:
        if self.apart.search(" ".join(chunks)):
            for chunk in filter(self.apart.search, chunks):
                self.known[chunk] = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, np.uint32).tobytes()
            chunks = [c for c in chunks if c not in self.known]
        if not chunks:
            return
        plain = pa.array(self.tokenizer.normalizer.normalize_str(CHUNK_END.join(chunks)).split(CHUNK_END), pa.large_string())
        words = pc.replace_substring_regex(plain, CHUNK_WORDS, rf"\1{WORD_END}")
        ranks = self.encoding.encode_to_numpy("".join(words.to_pylist()), disallowed_special=())
        word_stops = np.concatenate([[0], np.flatnonzero(self.ends_word[ranks]) + 1])
        stops = (4 * word_stops[np.concatenate([[0], np.cumsum(pc.count_substring(words, WORD_END))])]).tolist()
        data = self.ids[ranks].tobytes()
        self.known.update((chunk, data[a:b]) for chunk, a, b in zip(chunks, stops[:-1], stops[1:], strict=True))

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and their number in each text."""
        # A mark that ends a word is a token of its own; set apart, fewer chunks differ.
        parts = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, r"([A-Za-z])([.,!]+)(\s|$)", r"\1 \2\3"))
        stops = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        coded = parts.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn([c for c in distinct if c not in self.known])
        rows = [self.known[c] for c in distinct]
        sizes = np.fromiter(map(len, rows), np.int64, len(rows)) // 4
        at = coded.indices.to_numpy()
        ids = take_rows(np.frombuffer(b"".join(rows), np.uint32), (np.cumsum(sizes) - sizes)[at], sizes[at])
        return ids, np.diff(np.concatenate([[0], np.cumsum(sizes[at])])[stops])


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The byte-level tokenizer at ``path``, loaded once per process."""
    return ByteTokenizer(path)


@lru_cache(maxsize=2)
def chunk_tokenizer(path: str) -> ChunkTokenizer:
    """The white-space dropping tokenizer at ``path``, loaded once per process."""
    return ChunkTokenizer(path)
