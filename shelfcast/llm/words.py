"""Vectorised tokenisation of text batches into flat arrays, avoiding per-word Python loops."""

from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfcast.llm.frames import Batches

SLICE_BYTES = 4 * 2**20

# The multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def slice_batches(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches into slices that exceed ``max_bytes`` of text by at most one document."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, end in pairwise(run_bounds(offsets(sizes)[:-1] // max_bytes)):
            yield batch.slice(start, end - start)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``, starting at 0 and ending with the total."""
    result = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=result[1:])
    return result


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    bounds = offsets(sizes)
    result = np.repeat(starts - bounds[:-1], sizes)
    result += np.arange(bounds[-1])
    return result


def hash_strings(strings: pa.Array, seed: int) -> np.ndarray:
    """Return the XXH64 hash of each string's UTF-8 bytes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(seed)), np.uint64, len(values)
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenise on ASCII whitespace, without normalisation."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        bounds = token_lists.offsets.to_numpy()
        empty_indices = np.flatnonzero(pc.binary_length(tokens).to_numpy() == 0)
        encoded = tokens.dictionary_encode()
        codes = np.delete(encoded.indices.to_numpy(), empty_indices).astype(np.intp)
        return cls(
            encoded.dictionary, codes, bounds - np.searchsorted(empty_indices, bounds)
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Tokenise into lowercase alphanumeric words."""
        return cls.split(texts).fold()[0]

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def fold(self) -> tuple["Words", np.ndarray]:
        """Lowercase and split on punctuation, also returning each original word's new offset."""
        lowered = pc.utf8_lower(self.vocabulary)
        parts = Words.split(pc.replace_substring_regex(lowered, r"[^\pL\pN\pM]+", " "))
        codes, starts = self.substitute(parts.codes, parts.bounds)
        return Words(parts.vocabulary, codes, starts[self.bounds]), starts

    def substitute(
        self, values: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each code ``c`` to ``values[bounds[c]:bounds[c + 1]]``; also return the offsets."""
        sizes = np.diff(bounds)[self.codes]
        return values[ranges(bounds[self.codes], sizes)], offsets(sizes)

    def joined(self, positions: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Join the words at ``positions`` with spaces, one string per segment in ``bounds``."""
        words = self.vocabulary.take(self.codes[positions])
        return pc.binary_join(
            pa.LargeListArray.from_arrays(bounds, words), pa.scalar(" ", words.type)
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each ``width``-word n-gram within a text, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return ranges(self.bounds[:-1], counts), counts

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash for each word."""
        return hash_strings(self.vocabulary, seed)[self.codes]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` hashes, in about log2(width) steps."""
    if len(hashes) < width:
        return hashes[:0]
    if width == 1:
        return hashes
    if width % 2:
        left = window_hashes(hashes, width - 1)[:-1]
        right = hashes[width - 1 :]
    else:
        halves = window_hashes(hashes, width // 2)
        left = halves[: -(width // 2)]
        right = halves[width // 2 :]
    return mix_bits(left * _GOLDEN + right)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function to distribute the bits evenly."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 31)) * _SCRAMBLE
    mixed ^= mixed >> 29
    return mixed
