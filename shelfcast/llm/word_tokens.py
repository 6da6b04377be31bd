"""Token ids from a ``tokenizers`` definition, with each distinct word tokenised once per executor process."""

from __future__ import annotations

import json
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfcast.llm.arrays import get_utf8_buffers
from shelfcast.llm.words import encode_by_fragment
from shelfcast.llm.workers import slices

# The pre-tokenizer of word-level BPE vocabularies. It matches contractions, letters, single digits or other symbols.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# Normalisers that give the same result whether or not the text is first split at word boundaries.
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# With _WORD_SPLIT, no token spans whitespace, or a letter and the punctuation after it.
_SPLIT_BOUNDARIES = np.zeros((256, 256), bool)
_SPLIT_BOUNDARIES[:, list(b" \n")] = _SPLIT_BOUNDARIES[ord("\n"), :] = True
_SPLIT_BOUNDARIES[
    np.ix_(list(string.ascii_letters.encode()), list(b'!"#$%&()*,.:;?'))
] = True

_MAX_CACHE_BYTES = 1 << 26
_TOKENISED_BYTES = 1 << 14


class WordTokenizer:
    """A caching tokenizer wrapper that produces the same ids, without added special tokens, truncation or padding.

    If the tokenizer is known to encode words independently, it only receives words not yet cached in this process.
    Otherwise it receives the full texts.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.is_wordwise = _is_safe_to_split(json.loads(definition))
        self.known_words = pa.array([], pa.large_binary())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, built lazily in the process that uses it."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts produce no tokens."""
        if self.is_wordwise:
            return encode_by_fragment(
                *get_utf8_buffers(texts), _SPLIT_BOUNDARIES, self._encode_words
            )
        ids = self._tokenise(texts.fill_null(""))
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def _tokenise(self, texts: pa.Array) -> pa.ListArray:
        chunks = []
        for rows in slices(texts, _TOKENISED_BYTES):
            batch = texts[rows].to_numpy(zero_copy_only=False).tolist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], self.known_ids.type)
            )
        return pa.chunked_array(chunks, self.known_ids.type).combine_chunks()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        input_indices = (
            pc.index_in(self.known_words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.known_words) + np.arange(
            len(cache_misses)
        )
        new_words = words.take(cache_misses)
        ids = pa.concat_arrays(
            [self.known_ids, self._tokenise(new_words.cast(pa.large_string()))]
        )
        if self.known_words.nbytes + ids.nbytes < _MAX_CACHE_BYTES:
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)


def _is_safe_to_split(definition: dict) -> bool:
    """Return whether splitting a text at ``_SPLIT_BOUNDARIES`` is guaranteed to preserve its token ids."""
    normaliser = definition["normalizer"] or {"normalizers": []}
    pre_tokenizer = definition["pre_tokenizer"] or {}
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    added_token_bytes = [
        np.frombuffer(token["content"].encode(), np.uint8)
        for token in definition["added_tokens"]
    ]
    return (
        all(
            step in _LOCAL_NORMALISERS
            for step in normaliser.get("normalizers", [normaliser])
        )
        and first_step == _WORD_SPLIT
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not definition["model"].get("dropout")
        and not any(
            token["normalized"] or token["single_word"]
            for token in definition["added_tokens"]
        )
        and not any(
            _SPLIT_BOUNDARIES[content[:-1], content[1:]].any()
            for content in added_token_bytes
        )
    )
