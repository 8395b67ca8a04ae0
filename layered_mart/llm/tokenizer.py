"""Executor-side encoding with open-source tokenizers, backed by a pre-token cache reused across tasks."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from layered_mart.llm.pretokens import (
    MAX_KEYED_BYTES,
    PretokenTable,
    find_pretoken_offsets,
    pack_keys,
)
from layered_mart.llm.words import StringBuffer, sizes_to_offsets

# Token ids are serialized to binary as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# A worker's cache is reset when it reaches either limit, at about 80 MB.
CACHED_PRETOKENS = 1 << 20
CACHED_ID_BYTES = 32 << 20

# Normalizers and pre-tokenizers for which ``find_pretoken_offsets`` is exact: byte-level BPE and lowercased-word BPE.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_LOWERCASE_NORMALIZERS = [{"type": "NFC"}, _COLLAPSE_WHITESPACE, {"type": "Lowercase"}]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_KNOWN_PRETOKENIZERS = [
    (None, {**_BYTE_LEVEL, "use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _LOWERCASE_NORMALIZERS},
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
        },
    ),
]


@dataclass(frozen=True)
class Vocabulary:
    """A Hugging Face tokenizers ``.json`` or SentencePiece ``.model`` file, shipped to executors with the tasks."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a vocabulary file, resolving relative paths against the ``TOKENIZER_DIR`` environment variable if set."""
        file_path = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if file_path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model file")
        return cls(file_path.name, file_path.read_bytes())


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return the per-process encoder. Only the most recently used vocabulary's encoder is cached."""
    return Encoder(vocabulary)


class Encoder:
    """Produces the same ids as the tokenizer library, without added special tokens, truncation or padding.

    If the pre-tokenizer is not recognized, each text is encoded as a single pre-token, which is correct but slow.
    """

    def __init__(
        self, vocabulary: Vocabulary, cached_pretokens: int = CACHED_PRETOKENS
    ):
        self._library, self.id_count, self._special_strings = _load_tokenizer(
            vocabulary
        )
        self._cache = PretokenTable(cached_pretokens)
        self._cached_ids = np.empty(CACHED_ID_BYTES, np.uint8)
        self._cached_offsets = np.zeros(cached_pretokens + 1, np.int64)

    def encode(self, texts: pa.Array, eos_id: int) -> pa.Array:
        """Encode each text as a binary value holding its token ids followed by ``eos_id``."""
        pretokens, text_offsets = self.split(texts)
        data, offsets = StringBuffer.of(
            self.ids_of(pretokens.dictionary).take(pretokens.indices)
        )
        offsets = offsets[text_offsets] // ID_TYPE.itemsize
        ids = np.insert(np.frombuffer(data, ID_TYPE), offsets[1:], eos_id)
        offsets = (offsets + np.arange(len(offsets))) * ID_TYPE.itemsize
        return StringBuffer(ids.tobytes(), offsets).to_arrow().cast(pa.binary())

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pre-tokens of all texts as a flat array, and each text's offset into that array."""
        buffer = StringBuffer.of(texts)
        skip_split = self._special_strings is None
        boundaries = (
            np.unique(buffer.offsets)
            if skip_split
            else find_pretoken_offsets(buffer, self._special_strings)
        )
        return StringBuffer(
            buffer.data, boundaries
        ).to_arrow().dictionary_encode(), np.searchsorted(boundaries, buffer.offsets)

    def ids_of(self, pretokens: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``pretokens`` as binary. Cache misses are encoded by the library and cached."""
        buffer = StringBuffer.of(pretokens)
        cacheable = np.flatnonzero(np.diff(buffer.offsets) <= MAX_KEYED_BYTES)
        keys = pack_keys(buffer, cacheable)
        entries = np.full(len(pretokens), -1)
        entries[cacheable] = self._cache.find(keys)
        hits = np.flatnonzero(entries >= 0)
        misses = np.flatnonzero(entries < 0)
        cached = (
            StringBuffer(self._cached_ids, self._cached_offsets[: self._cache.size + 1])
            .to_arrow()
            .take(entries[hits])
        )
        inverse_order = np.empty(len(pretokens), np.int64)
        inverse_order[np.append(hits, misses)] = np.arange(len(inverse_order))
        ids = pa.concat_arrays([cached, self._by_library(pretokens.take(misses))]).take(
            inverse_order
        )
        is_new = entries[cacheable] < 0
        self._remember(keys[is_new], StringBuffer.of(ids.take(cacheable[is_new])))
        return ids

    def _by_library(self, pretokens: pa.Array) -> pa.Array:
        ids, counts = array("I"), []
        for token_ids in map(
            self._library,
            pretokens.view(pa.large_string()).to_numpy(zero_copy_only=False),
        ):
            ids.extend(token_ids)
            counts.append(len(token_ids))
        offsets = sizes_to_offsets(np.array(counts, np.int64)) * ID_TYPE.itemsize
        return StringBuffer(np.asarray(ids, ID_TYPE).tobytes(), offsets).to_arrow()

    def _remember(self, keys: np.ndarray, ids: StringBuffer) -> None:
        def has_capacity(cache_size: int) -> bool:
            free_bytes = len(self._cached_ids) - self._cached_offsets[cache_size]
            return (
                cache_size + len(keys) <= self._cache.capacity
                and len(ids.data) <= free_bytes
            )

        if not has_capacity(0):
            return
        if not has_capacity(self._cache.size):
            self._cache = PretokenTable(self._cache.capacity)
        cache_size = self._cache.size
        used_bytes = self._cached_offsets[cache_size]
        self._cached_ids[used_bytes : used_bytes + len(ids.data)] = np.frombuffer(
            ids.data, np.uint8
        )
        self._cached_offsets[cache_size : cache_size + len(ids.offsets)] = (
            used_bytes + ids.offsets
        )
        self._cache.add(keys)


def _load_tokenizer(
    vocabulary: Vocabulary,
) -> tuple[Callable[[str], list[int]], int, list[bytes] | None]:
    """Return the library's encode function, the id count, and the special tokens (None if pre-splitting is unsafe)."""
    if vocabulary.name.endswith(".model"):
        model = SentencePieceProcessor(model_proto=vocabulary.content)
        return model.encode, model.vocab_size(), None
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    config = json.loads(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    all_literal = not any(
        token.lstrip or token.rstrip or token.single_word or token.normalized
        for token in added_tokens
    )
    can_pretokenize = (
        all_literal
        and (config["normalizer"], config["pre_tokenizer"]) in _KNOWN_PRETOKENIZERS
    )
    return (
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        max(tokenizer.get_vocab().values()) + 1,
        [token.content.encode() for token in added_tokens] if can_pretokenize else None,
    )
