"""Tokenization with pretrained vocabularies, caching each distinct word's ids per worker."""

import base64
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

from tabsmith.llm.words import (
    NumberedWords,
    Texts,
    counts_to_offsets,
    positions_in_group,
)

# A worker clears its word cache once it exceeds this size. Each entry takes about 30 bytes.
MAX_CACHED_WORDS = 2_000_000
# Covers every kind of ASCII whitespace next to letters, digits, punctuation and a combining mark.
_PROBE_TEXT = " It's  42,\ta\nb\r\n\x0b(c) \x0će 7 !"
# Pre-tokenization regex, applied before the BPE merges of a .tiktoken rank file.
_TIKTOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The regex overflows its stack on very long words, so words over this length are encoded in chunks.
_TIKTOKEN_MAX_WORD_CHARS = 1000

EncodeFn = Callable[[str], list[int]]


class Tokens(NamedTuple):
    """Token ids for a batch of texts. Text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, id_lists: Sequence[Sequence[int]]) -> "Tokens":
        """Flatten lists of token ids into one array with offsets."""
        ids = np.array([token for tokens in id_lists for token in tokens], "<u4")
        return cls(ids, counts_to_offsets([len(tokens) for tokens in id_lists]))

    def ended_with(self, end_id: int) -> list[np.ndarray]:
        """Return each text's token ids with the end-of-document id appended."""
        ids = np.insert(self.ids, self.bounds[1:], end_id)
        return np.split(ids, self.bounds[1:-1] + np.arange(1, len(self.bounds) - 1))


@dataclass(frozen=True)
class Vocabulary:
    """The content of a ``tokenizers`` .json, a SentencePiece .model or a .tiktoken file.

    The content is serialized with the tasks, so the file only needs to exist on the driver.
    """

    content: bytes = field(repr=False)
    suffix: str

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Read a vocabulary file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _LOADERS:
            raise ValueError(
                f"expected a file name that ends in one of {', '.join(_LOADERS)}"
            )
        return cls(path.read_bytes(), path.suffix)

    @property
    def encoder(self) -> "Encoder":
        """The encoder, cached per process and reused across tasks."""
        return _load_encoder(self)


class Encoder:
    """A loaded vocabulary of ``size`` token ids; ``is_byte`` flags the byte-fallback tokens.

    Pass ``encode_word`` if the vocabulary needs a leading space to mark the start of a word.
    """

    def __init__(
        self, encode: EncodeFn, is_byte: np.ndarray, encode_word: EncodeFn | None = None
    ):
        self.size, self.is_byte = len(is_byte), is_byte
        self._encode = encode
        self._encode_word = encode_word or encode
        per_word_ids = [
            token for word in _PROBE_TEXT.split() for token in self._encode_word(word)
        ]
        self._by_word = encode(_PROBE_TEXT) == per_word_ids
        self._memory = _WordCache()

    def encode(self, texts: pa.Array) -> Tokens:
        """Encode whole texts without adding special tokens.

        Cached per-word encoding is used only if the vocabulary ignores whitespace.
        """
        if not self._by_word:
            return _encode_each(
                self._encode, texts.cast(pa.large_binary()).fill_null(b"")
            )
        view = Texts.of(texts)
        return self.encode_words(view.numbered(view.in_word()))

    def encode_words(self, words: NumberedWords) -> Tokens:
        """Return each text's token ids, encoding every word independently."""
        if len(self._memory) > MAX_CACHED_WORDS:
            self._memory = _WordCache()
        distinct = Texts.of(words.distinct)
        keys = distinct.hashes(distinct.offsets[:-1], distinct.offsets[1:])
        entries = self._memory.find(keys)
        misses = np.flatnonzero(entries < 0)
        encoded = _encode_each(self._encode_word, words.distinct.take(misses))
        entries[misses] = self._memory.add(keys[misses], encoded)

        word_tokens = _gather(self._memory.tokens, entries)
        ids, bounds = _gather(word_tokens, words.codes)
        return Tokens(ids, bounds[words.spans.bounds])


class _WordCache:
    """An open-addressing hash table from 64-bit word hash to token ids, with vectorized probing."""

    def __init__(self) -> None:
        self._table = np.full(1 << 16, -1, np.int32)
        self._keys = np.zeros(1, np.uint64)
        self._count = 0
        self.tokens = Tokens.of([])

    def __len__(self) -> int:
        return self._count

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's entry index in ``tokens``, or -1 on a cache miss."""
        entries = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        slots = keys.view(np.int64)
        while len(pending):
            entries[pending] = candidates = self._table[slots & len(self._table) - 1]
            collided = (candidates >= 0) & (self._keys[candidates] != keys[pending])
            pending = pending[collided]
            slots = slots[collided] + 1
        return entries

    def add(self, keys: np.ndarray, tokens: Tokens) -> np.ndarray:
        """Insert new words and return their entry indices."""
        count, (ids, bounds) = self._count, self.tokens
        self._keys = _write_to_buffer(self._keys, count, keys)
        ids = _write_to_buffer(ids, bounds[count], tokens.ids)
        self.tokens = Tokens(
            ids, _write_to_buffer(bounds, count, tokens.bounds + bounds[count])
        )
        self._count += len(keys)

        entries = pending = np.arange(count, self._count)
        if 2 * self._count > len(self._table):
            self._table = np.full(1 << (3 * self._count).bit_length(), -1, np.int32)
            pending = np.arange(self._count)
        slots = self._keys[pending].view(np.int64)
        while len(pending):
            slots = slots & len(self._table) - 1
            is_free = self._table[slots] < 0
            self._table[slots[is_free]] = pending[is_free]
            collided = self._table[slots] != pending
            pending = pending[collided]
            slots = slots[collided] + 1
        return entries


def _encode_each(encode: EncodeFn, texts: pa.Array) -> Tokens:
    decoded = (
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    )
    return Tokens.of([encode(text) for text in decoded])


def _write_to_buffer(buffer: np.ndarray, offset: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at ``offset``, growing the buffer if needed, and return the buffer."""
    if offset + len(values) > len(buffer):
        buffer = np.pad(buffer, (0, offset // 2 + len(values)))
    buffer[offset : offset + len(values)] = values
    return buffer


def _gather(tokens: Tokens, indices: np.ndarray) -> Tokens:
    starts = tokens.bounds[indices]
    counts = tokens.bounds[indices + 1] - starts
    return Tokens(
        tokens.ids[positions_in_group(counts, starts)], counts_to_offsets(counts)
    )


def _load_huggingface(content: bytes) -> Encoder:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    is_byte = np.zeros(tokenizer.get_vocab_size(), bool)
    fallback_ids = (tokenizer.token_to_id(f"<0x{byte:02X}>") for byte in range(256))
    is_byte[[token for token in fallback_ids if token is not None]] = True

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    marks_word_starts = encode("a b") == encode("a") + encode("b")
    return Encoder(
        encode, is_byte, None if marks_word_starts else lambda word: encode(f" {word}")
    )


def _load_sentencepiece(content: bytes) -> Encoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return Encoder(
        model.encode, np.array(model.is_byte(list(range(model.vocab_size()))))
    )


def _load_tiktoken(content: bytes) -> Encoder:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    is_byte = np.zeros(max(ranks.values()) + 1, bool)
    is_byte[list(ranks.values())] = [
        t.decode(errors="ignore").encode() != t for t in ranks
    ]
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_TIKTOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode_word(word: str) -> list[int]:
        ids = encoding.encode_ordinary(f" {word[:_TIKTOKEN_MAX_WORD_CHARS]}")
        for start in range(
            _TIKTOKEN_MAX_WORD_CHARS, len(word), _TIKTOKEN_MAX_WORD_CHARS
        ):
            ids += encoding.encode_ordinary(
                word[start : start + _TIKTOKEN_MAX_WORD_CHARS]
            )
        return ids

    return Encoder(encoding.encode_ordinary, is_byte, encode_word)


_LOADERS = {
    ".json": _load_huggingface,
    ".model": _load_sentencepiece,
    ".tiktoken": _load_tiktoken,
}


@lru_cache(maxsize=3)
def _load_encoder(vocabulary: Vocabulary) -> Encoder:
    return _LOADERS[vocabulary.suffix](vocabulary.content)
