"""Public tokenizers, loaded from files and cached once per worker."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path

import sentencepiece
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tierhouse.errors import ConfigurationError

ID_BYTES = 4

# Pre-tokenization patterns for byte-level BPE and for BPE with end-of-word markers.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Equivalent whitespace patterns. The first saves a backtracking point per character and
# overflows the regex engine's stack at a million characters.
_BLANKS = r"\s+(?!\S)"
_BLANKS_IN_STRIDES = r"\s(?:\s{2048})*\s{0,2047}(?!\S)"

_WORDWISE_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_TRAILING_PUNCTUATION = b'.,;:!?")*#$%&'
_WORD_CACHE_SIZE = 300_000

Encode = Callable[[str], bytes]


@dataclass(frozen=True)
class Tokenizer:
    """A serializable tokenizer for use on executors. ``version`` is its file's name and digest."""

    version: str
    suffix: str
    content: Broadcast = field(compare=False)

    @classmethod
    def load(
        cls, spark: SparkSession, file_name: str, directory: str | None = None
    ) -> Tokenizer:
        """Load a ``.json``, ``.tiktoken`` or ``.model`` file, by default from $TOKENIZER_DIR."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), file_name)
        if path.suffix not in _LOADERS or not path.is_file():
            raise ConfigurationError(f"{path} is not a tokenizer file")
        content = path.read_bytes()
        version = f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        return cls(version, path.suffix, spark.sparkContext.broadcast(content))

    def encode(self, text: str) -> bytes:
        """Encode the full text as little-endian uint32 token IDs, without adding special tokens."""
        return _get_encoder(self)(text)


def serialize_ids(ids: Sequence[int]) -> bytes:
    """Serialize token IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordCache(dict):
    """A per-word cache of token IDs, for tokenizers whose tokens never span whitespace.

    Normalisation and pre-tokenization dominate the runtime of these tokenizers. Plain alphabetic
    words need neither, so they go directly to the model; all other words use the full pipeline.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        normalise = tokenizer.normalizer.normalize_str
        pre_tokenizer = tokenizer.pre_tokenizer
        letters = filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))
        self._spelling = {
            ord(c): pre_tokenizer.pre_tokenize_str(normalise(c))[0][0] for c in letters
        }

    def encode(self, text: str) -> bytes:
        if len(self) > _WORD_CACHE_SIZE:
            self.clear()
        return b"".join(map(self.__getitem__, text.encode().split()))

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_TRAILING_PUNCTUATION).lower()
        stem_text = stem.decode()
        if not (stem.isalpha() or _PLAIN_WORD.fullmatch(stem_text)):
            ids = serialize_ids(
                self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
            )
        elif stem != word:
            ids = self[stem] + self[word[len(stem) :]]
        else:
            model_input = (
                stem_text
                if stem_text.isascii()
                else stem_text.translate(self._spelling)
            )
            ids = serialize_ids([token.id for token in self._merge(model_input)])
        self[word] = ids
        return ids


def _splits_into_words(config: dict) -> bool:
    normalisers = (config["normalizer"] or {}).get("normalizers")
    match (config["pre_tokenizer"] or {}).get("pretokenizers"):
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == WORD_END_PATTERN and normalisers == _WORDWISE_NORMALISERS
        ):
            added_tokens = (token["content"] for token in config["added_tokens"])
            return all(re.fullmatch(r"<\S+>", content) for content in added_tokens)
    return False


def _load_huggingface_encoder(content: bytes) -> Encode:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    if _splits_into_words(json.loads(content)):
        return _WordCache(tokenizer).encode
    return lambda text: serialize_ids(
        tokenizer.encode(text, add_special_tokens=False).ids
    )


def _load_tiktoken_encoder(content: bytes) -> Encode:
    pairs = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    pattern = BYTE_LEVEL_PATTERN.replace(_BLANKS, _BLANKS_IN_STRIDES)
    encoding = tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: serialize_ids(encoding.encode_ordinary(text))


def _load_sentencepiece_encoder(content: bytes) -> Encode:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: serialize_ids(processor.encode(text))


_LOADERS = {
    ".json": _load_huggingface_encoder,
    ".tiktoken": _load_tiktoken_encoder,
    ".model": _load_sentencepiece_encoder,
}


@cache
def _get_encoder(tokenizer: Tokenizer) -> Encode:
    return _LOADERS[tokenizer.suffix](tokenizer.content.value)
