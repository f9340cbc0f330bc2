"""Split texts into pre-tokens and encode each distinct pre-token only once.

Tokenizers split on whitespace and punctuation before applying merges, so splitting at those
boundaries leaves the token ids unchanged. This allows most of a corpus to be served from a cache,
and an edited region to be re-encoded independently of the rest of its text.
"""

import os
import re
from array import array
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tagatlas.llm.arrays import build_binary_array, flatten_binary_array

# Characters of lookbehind and lookahead that determine whether a position is a split point.
CONTEXT_BEFORE, CONTEXT_AFTER = 1, 2

# About 25 MB. No eviction, since the first pre-tokens a worker sees are mostly the frequent ones.
_PRE_TOKEN_CACHE_SIZE = 170_000
_MAX_CACHED_LENGTH = 32
_LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]
_PROBE_TEXT = (
    "It's  12.5%,\n\n  or miXed. Ünḯcöde  x\tfor all,\r\nof them... ' s 世界 (ok).\n"
)

_SPACE, _LETTER, _STOP, _UNSURE = 1, 2, 3, 4
_BYTE_CLASSES = np.zeros(256, dtype=np.uint8)
_BYTE_CLASSES[list(b" \t\n\x0b\x0c\r")] = _SPACE
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _BYTE_CLASSES[ord("a") : ord("z") + 1] = (
    _LETTER
)
_BYTE_CLASSES[list(b".,")] = _STOP
# Leading bytes of special tokens and of other characters that may count as whitespace.
_BYTE_CLASSES[list(b"<[\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3")] = _UNSURE


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoded(NamedTuple):
    """A batch of texts encoded by pre-token. Offsets span the whole batch and include its end."""

    data: np.ndarray
    ids: np.ndarray
    # Start offset of each pre-token in ``data`` and in ``ids``.
    byte_offsets: np.ndarray
    id_offsets: np.ndarray
    # Index of each text's first pre-token.
    text_offsets: np.ndarray


def _find_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find splits before a whitespace run's last character, and between a letter and "." or ","."""
    byte_classes = _BYTE_CLASSES[data]
    current = byte_classes[:-1]
    following = byte_classes[1:]
    is_split = np.zeros(len(data) + 1, dtype=bool)
    is_split[:-2] = (current == _SPACE) & (following != _SPACE) & (following != _UNSURE)
    # Ignore the lookahead from a text's last byte, as it reads into the next text.
    is_split[offsets - 1] = False
    is_split[1:-1] |= (current == _LETTER) & (following == _STOP)
    is_split[offsets] = True
    return np.flatnonzero(is_split)


class _Vocabulary:
    """Tokenizer wrapper with a fast path for single words.

    Normalization and pre-tokenization cost several times as much as the merges, yet for Latin
    letters they reduce to a per-character mapping. That mapping is precomputed as a translation
    table, and words made of those letters are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._merge = self.tokenizer.model.tokenize

        prefix, self._respelled = self._shown(" a"), {}
        if prefix.endswith("a"):
            mapped = {
                ord(letter): self._shown(f" a{letter}") for letter in _LATIN_LETTERS
            }
            self._respelled = {
                code: word[len(prefix) :] for code, word in mapped.items() if word
            }
        letters = "".join(map(chr, self._respelled))
        self._is_word = re.compile(f" [{letters}]+" if letters else "(?!)").fullmatch
        self._respelled[ord(" ")] = prefix[:-1]

    def _shown(self, text: str) -> str:
        """Normalize and pre-tokenize the text; return "" unless it yields exactly one piece."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        pieces = pre_tokenizer.pre_tokenize_str(text) if pre_tokenizer else []
        return pieces[0][0] if len(pieces) == 1 else ""

    def ids(self, text: str) -> list[int]:
        """Return the token ids of one pre-token."""
        if self._is_word(text):
            return [token.id for token in self._merge(text.translate(self._respelled))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class Encoder:
    """Caching ``tokenizers`` encoder. When broadcast, its cache is reused across tasks."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._cache: dict[bytes, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> "Encoder":
        """Load a local tokenizer file, rejecting it if a probe shows merges across split points."""
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        probe_encoder = cls(tokenizer_json)
        tokenizer = probe_encoder._vocabulary.tokenizer
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = _PROBE_TEXT + "".join(
            f" {token} a{token}\n\n{token}" for token in added_tokens
        )
        expected_ids = tokenizer.encode(probe, add_special_tokens=False).ids
        if probe_encoder.encode(pa.array([probe])).ids.tolist() != expected_ids:
            raise ValueError(
                f"{path} does not encode words independently of their neighbours"
            )
        return cls(tokenizer_json)

    @cached_property
    def _vocabulary(self) -> _Vocabulary:
        return _Vocabulary(self._definition)

    def _encode_anew(self, pre_token: bytes) -> bytes:
        packed = array(
            "I", self._vocabulary.ids(pre_token.decode(errors="replace"))
        ).tobytes()
        if (
            len(pre_token) <= _MAX_CACHED_LENGTH
            and len(self._cache) < _PRE_TOKEN_CACHE_SIZE
        ):
            self._cache[pre_token] = packed
        return packed

    def _packed_ids(self, pre_tokens: list[bytes]) -> list[bytes]:
        return [
            self._cache.get(token) or self._encode_anew(token) for token in pre_tokens
        ]

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode non-null texts without adding special tokens."""
        data, offsets = flatten_binary_array(texts)
        split_offsets = _find_split_offsets(data, offsets)
        pre_tokens = build_binary_array(data, split_offsets).dictionary_encode()
        distinct = pre_tokens.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = pa.array(self._packed_ids(distinct), pa.large_binary())
        ids, id_byte_offsets = flatten_binary_array(packed.take(pre_tokens.indices))
        text_offsets = np.searchsorted(split_offsets, offsets)
        return Encoded(
            data, ids.view(np.uint32), split_offsets, id_byte_offsets // 4, text_offsets
        )
