"""Run public tokenizers on executors.

Natural text repeats words often. If a tokenizer never merges across word boundaries, a text's token IDs are the
concatenation of its words' token IDs, so each worker caches them by word and only calls the tokenizer on cache misses.
"""

import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from hashlib import sha256
from importlib.metadata import version
from itertools import chain, pairwise
from pathlib import Path
from typing import Self

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from casecurve.llm.words import read_uint64_at, combine_hashes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 * 2**20

# Each worker caches 2 ** MEMORY_BITS words, at most 65 bytes per entry. Words that are too long for a key or have too
# many token IDs are not cached.
MEMORY_BITS = 21
_KEY_BYTES, _MOST_IDS = 24, 10

# Look up words in chunks of about this size, because the intermediate arrays are many times larger than the input.
STRETCH_BYTES = 2**20

# Word boundaries fall before whitespace that follows a visible character, and before punctuation that follows a letter.
_BLANKS, _STOPS = b" \n", b".,"

# Pre-tokenizer regexes, as written in tokenizer files, whose matches never cross these boundaries.
_WORD_PATTERNS = (r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",)
_COLLAPSE_WHITE_SPACE = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    _COLLAPSE_WHITE_SPACE,
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with the job so that all executors use the same version."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Load a ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file.

        A relative ``name`` is resolved against ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.
        """
        path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
        library_by_suffix = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in library_by_suffix:
            raise ValueError(f"{path} is neither a .json nor a .model file")
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} is larger than the {MAX_FILE_BYTES} bytes that may be sent to every executor"
            )
        return cls(library_by_suffix[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """A fingerprint of the tokenizer file and the library version."""
        return sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    @cached_property
    def works_word_by_word(self) -> bool:
        """Whether the config guarantees that each word, with its leading whitespace, is tokenized independently."""
        if self.library != "tokenizers":
            return False
        config = json.loads(self.content)
        pre_tokenizers = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
        return (
            all(
                step in _WORD_LEVEL_NORMALIZERS
                for step in _get_stage_steps(config["normalizer"], "normalizers")
            )
            and bool(pre_tokenizers)
            and _splits_at_word_boundaries(pre_tokenizers[0])
            and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
            and not any(_spans_words(token) for token in config["added_tokens"])
            and not config["model"].get("dropout")
        )

    @property
    def collapses_white_space(self) -> bool:
        """Whether the tokenizer is known to normalize any run of whitespace to a single space."""
        return self.works_word_by_word and _COLLAPSE_WHITE_SPACE in _get_stage_steps(
            json.loads(self.content)["normalizer"], "normalizers"
        )

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each UTF-8 text's token IDs, without truncating or adding special tokens.

        Invalid bytes are decoded as U+FFFD.
        """
        return [np.asarray(ids, np.int32) for ids in _get_encoder(self)(texts)]


Encoder = Callable[[Sequence[bytes]], Sequence[Sequence[int]]]


class _WordCache:
    """A fixed-size, direct-mapped cache of token IDs by word. Each slot stores the word's bytes to detect collisions."""

    def __init__(self, encode_uncached: Encoder, max_token_id: int):
        self._encode_afresh = encode_uncached
        self._spare_bits = np.uint64(64 - MEMORY_BITS)
        self._keys = np.zeros((2**MEMORY_BITS, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros(
            (2**MEMORY_BITS, _MOST_IDS), np.min_scalar_type(max_token_id)
        )
        self._counts = np.zeros(2**MEMORY_BITS, np.int8)

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's token IDs, falling back to the tokenizer for uncached words."""
        data = b"".join([*texts, bytes(_KEY_BYTES)])
        text_offsets = np.cumsum([0, *map(len, texts)])
        boundaries = _find_word_boundaries(data, text_offsets)
        splits = np.searchsorted(
            boundaries, np.arange(STRETCH_BYTES, text_offsets[-1], STRETCH_BYTES)
        )
        chunks = [
            self._look_up(data, boundaries[start : end + 1])
            for start, end in pairwise([0, *splits, len(boundaries)])
        ]
        ids, counts = map(np.concatenate, zip(*chunks, strict=True))
        return np.split(
            ids,
            np.append(0, np.cumsum(counts))[
                np.searchsorted(boundaries, text_offsets[1:])
            ],
        )[:-1]

    def _look_up(
        self, data: bytes, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-word token counts between ``boundaries``, caching any misses."""
        keys = _build_word_keys(data, boundaries)
        slots = (combine_hashes(*keys.T) >> self._spare_bits).view(np.int64)
        is_miss = (self._keys.take(slots, axis=0) != keys).any(axis=1)
        miss_ids = self._ask(
            [
                data[start:end]
                for start, end in np.stack([boundaries[:-1], boundaries[1:]], axis=1)[
                    is_miss
                ].tolist()
            ]
        )

        counts = self._counts[slots].astype(np.int64)
        counts[is_miss] = list(map(len, miss_ids))
        offsets = np.append(0, np.cumsum(counts))
        # Gather token IDs from every word's slot, then overwrite the invalid values read for cache misses.
        ids = self._ids.take(
            np.repeat(slots * _MOST_IDS - offsets[:-1], counts)
            + np.arange(offsets[-1]),
            mode="clip",
        )
        ids[np.repeat(is_miss, counts)] = np.fromiter(
            chain.from_iterable(miss_ids), np.int32
        )

        cacheable = np.flatnonzero(
            is_miss & (np.diff(boundaries) < _KEY_BYTES) & (counts <= _MOST_IDS)
        )
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_indices]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[to_cache],
            counts[to_cache],
        )
        self._ids[target_slots] = np.pad(ids, (0, _MOST_IDS))[
            offsets[to_cache, None] + np.arange(_MOST_IDS)
        ]
        return ids, counts

    def _ask(self, words: Sequence[bytes]) -> list[Sequence[int]]:
        unique_words = list(set(words))
        ids_by_word = dict(
            zip(unique_words, self._encode_afresh(unique_words), strict=True)
        )
        return [ids_by_word[word] for word in words]


def _build_word_keys(data: bytes, boundaries: np.ndarray) -> np.ndarray:
    """Pack each word into a uint64 row, with its length in the last byte. Oversized words never match a cached key."""
    starts = boundaries[:-1]
    lengths = np.minimum(np.diff(boundaries), _KEY_BYTES)
    keys = np.stack(
        [
            read_uint64_at(data, starts + offset, lengths - offset)
            for offset in range(0, _KEY_BYTES, 8)
        ],
        axis=1,
    )
    keys[:, -1] |= lengths.astype(np.uint64) << np.uint64(56)
    return keys


def _find_word_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the word boundaries in ``data``, including ``text_offsets``. A missed boundary only affects performance."""
    byte_values = np.frombuffer(data, np.uint8)
    previous = np.roll(byte_values, 1)
    after_letter = (previous | 0x20 >= ord("a")) & (previous | 0x20 <= ord("z"))
    is_whitespace, is_punctuation = (
        np.any([byte_values == char for char in chars], axis=0)
        for chars in (_BLANKS, _STOPS)
    )
    is_boundary = is_punctuation & after_letter
    whitespace_positions = np.flatnonzero(is_whitespace)
    is_boundary[whitespace_positions] = _ends_with_visible_character(
        *(byte_values[whitespace_positions - offset] for offset in (3, 2, 1))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _ends_with_visible_character(
    first: np.ndarray, second: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Check whether three bytes end in visible ASCII, U+00C0 to U+07FF or U+3001 to U+FFFF. These exclude whitespace."""
    is_one_byte_char = (last > 0x20) & (last < 0x7F)
    is_two_byte_char = (second >= 0xC3) & (second < 0xE0) & (last >= 0x80)
    is_three_byte_char = (
        (first >= 0xE3)
        & (first < 0xF0)
        & (second >= 0x80)
        & (second < 0xC0)
        & (last >= 0x80)
    )
    is_ideographic_space = (first == 0xE3) & (second == 0x80) & (last == 0x80)
    return (
        is_one_byte_char | is_two_byte_char | is_three_byte_char & ~is_ideographic_space
    )


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return an encoder that is reused, with its word cache, across a worker's tasks. Parallelism is left to Spark."""
    if vocabulary.library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=vocabulary.content)
        return lambda texts: [
            processor.encode(text.decode(errors="replace")) for text in texts
        ]
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: Sequence[bytes]) -> list[list[int]]:
        decoded = [text.decode(errors="replace") for text in texts]
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]

    if not vocabulary.works_word_by_word:
        return encode
    return _WordCache(encode, max(tokenizer.get_vocab().values())).encode


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _splits_at_word_boundaries(pre_tokenizer: dict) -> bool:
    if pre_tokenizer["type"] == "ByteLevel":
        return (
            pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
    keeps_only_matches = (
        pre_tokenizer["type"] == "Split"
        and pre_tokenizer["behavior"] == "Removed"
        and pre_tokenizer["invert"]
    )
    return (
        keeps_only_matches and pre_tokenizer["pattern"].get("Regex") in _WORD_PATTERNS
    )


def _spans_words(token: dict) -> bool:
    contains_delimiter = any(
        delimiter in token["content"].encode() for delimiter in _BLANKS + _STOPS
    )
    return (
        contains_delimiter or token["lstrip"] or token["rstrip"] or token["single_word"]
    )
