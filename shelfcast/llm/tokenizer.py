"""Token ids from a file of the ``tokenizers`` library, for batches of texts inside tasks."""

import hashlib
import json
import os
import re
import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfcast.llm.frames import Batches, map_batches, select_text
from shelfcast.llm.words import Words, offsets, ranges, slice_batches, window_hashes

DEFAULT_TOKENIZER = "word_bpe_49k.json"
CACHE_MAX_WORDS = 2**21
CACHE_MAX_IDS = 2**23

# The steps of a tokenizer that lower-cases, drops white space and merges only inside words.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# The letters of Latin-1, which normalisation only lower-cases, and the marks that cannot begin
# a contraction or a special token.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation.replace("'", "").replace("<", "")


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's definition. It travels with the tasks, so executors need not have the file."""

    name: str
    definition: str

    @classmethod
    def read(cls, path: str | None = None) -> "TokenizerFile":
        """Read a local file; by default ``DEFAULT_TOKENIZER`` in the folder ``$TOKENIZER_DIR``."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return cls(file.stem, file.read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """The name and a digest of the content, so that an edited file counts as a new version."""
        return f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:8]}"

    def encode(self, batch_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, without added special tokens, and where each text's ids start."""
        return _get_encoder(self.definition).encode(batch_texts)


def count_tokens(
    documents: DataFrame, tokenizer: TokenizerFile, *keep: str
) -> DataFrame:
    """Row-wise: ``doc_id``, the columns ``keep`` and ``n_tokens``, which is 0 for an empty text."""
    rows = select_text(documents, *keep)

    def count(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            counts = np.diff(tokenizer.encode(batch["text"])[1])
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))

    return map_batches(
        rows, count, f"{rows.drop('text').schema.toDDL()}, n_tokens long"
    )


class _TextEncoder:
    """Hands whole texts to the library."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()

    def encode(self, batch_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, bounds = array("I"), array("q", [0])
        for text in batch_texts.to_numpy(zero_copy_only=False):
            ids.fromlist(self._ids(text))
            bounds.append(len(ids))
        return np.frombuffer(ids, np.uint32), np.frombuffer(bounds, np.int64)

    def _ids(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids


class _WordEncoder(_TextEncoder):
    """Gives the same ids many times faster, by asking the library only about new words."""

    def __init__(self, definition: str):
        super().__init__(definition)
        split = self.library.pre_tokenizer.pre_tokenize_str
        self.spelling = {ord(letter): split(letter)[0][0] for letter in _LETTERS}
        self.merge = self.library.model.tokenize
        self.memo = _WordCache()

    def encode(self, batch_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.split(batch_texts)
        pieces = Words.split(_split_trailing_punctuation(words.vocabulary))
        ids, starts = pieces.substitute(
            *self.memo.ids(pieces.vocabulary, super().encode)
        )
        ids, starts = words.substitute(ids, starts[pieces.bounds])
        return ids, starts[words.bounds]

    def _ids(self, text: str) -> list[int]:
        if text.lstrip(_LETTERS):
            return super()._ids(text)
        spelled = text if text.isascii() else text.translate(self.spelling)
        return [token.id for token in self.merge(spelled)]


class _WordCache:
    """The ids of recent short words, in arrays of fixed size that a whole batch is looked up in.

    A word has one slot, which holds its bytes and length as three integers, and a fourth that tells
    where its ids lie in the pool.
    """

    def __init__(self):
        self.slots = np.zeros((CACHE_MAX_WORDS, 4), np.int64)
        self.pool = np.empty(CACHE_MAX_IDS, np.uint32)
        self.used = 0

    def ids(self, words: pa.Array, encode: Callable) -> tuple[np.ndarray, np.ndarray]:
        """What ``encode`` gives for these words; it is called only for those not remembered."""
        keys, too_long = _cache_keys(words)
        slot = (
            window_hashes(keys.view(np.uint64).ravel(), 3)[::3] % CACHE_MAX_WORDS
        ).view(np.int64)
        held = self.slots.take(slot, axis=0)
        new = np.flatnonzero((held[:, :3] != keys).any(axis=1) | too_long)
        fresh, bounds = encode(words.take(new))
        starts, sizes = np.divmod(held[:, 3], 256)
        starts[new], sizes[new] = self.used + bounds[:-1], np.diff(bounds)
        if self.used + len(fresh) > len(self.pool):
            pool, self.used = np.concatenate([self.pool[: self.used], fresh]), 0
            self.slots[:] = 0
            return pool[ranges(starts, sizes)], offsets(sizes)
        self.pool[self.used : self.used + len(fresh)] = fresh
        self.used += len(fresh)
        new = new[~too_long[new]]
        self.slots[slot[new]] = np.column_stack(
            [keys[new], 256 * starts[new] + sizes[new]]
        )
        return self.pool[ranges(starts, sizes)], offsets(sizes)


def _cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's first 23 bytes and its length as three integers, and whether it is longer."""
    _, bounds, data = words.cast(pa.large_string()).buffers()
    bounds = np.frombuffer(bounds, np.int64, len(words) + 1)
    lengths = np.minimum(np.diff(bounds), 24).astype(np.uint8)
    keys = sliding_window_view(np.pad(np.frombuffer(data, np.uint8), (0, 24)), 24)[
        bounds[:-1]
    ]
    keys *= np.arange(24, dtype=np.uint8) < lengths[:, None]
    keys[:, -1] = lengths
    return keys.view(np.int64), lengths == 24


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Turn ``Word.`` into ``word .``; a word that is not letters and then marks stays as it is."""
    stems = pc.utf8_rtrim(words, _PUNCTUATION)
    marks = pc.utf8_ltrim(words, _LETTERS)
    size = pc.add(pc.binary_length(stems), pc.binary_length(marks))
    apart = pc.binary_join_element_wise(
        pc.utf8_lower(stems), marks, pa.scalar(" ", words.type)
    )
    return pc.if_else(pc.equal(size, pc.binary_length(words)), apart, words)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _TextEncoder:
    settings = json.loads(definition)
    added = settings.get("added_tokens", [])
    wordwise = (
        (settings["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (settings["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_SPLITTERS
        and not settings["model"].get("dropout")
        and all(re.fullmatch(r"<\S+>", token["content"]) for token in added)
    )
    return _WordEncoder(definition) if wordwise else _TextEncoder(definition)
