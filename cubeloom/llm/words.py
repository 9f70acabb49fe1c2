"""Vectorized tokenization and 64-bit hashing of words and n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cubeloom.llm.batches import lengths_to_offsets, pack_binary, unpack_binary

_HASH_MULTIPLIER = 0x2545F4914F6CDD1D

# Matches characters of scripts written without spaces (group 1) and non-ASCII separators.
_UNICODE_SEPARATOR_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\p{L}\p{N}\p{M}\x00-\x7f]"
)
_ASCII_SEPARATOR_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


class Runs(NamedTuple):
    """A ragged array with one row per text; row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the number of values in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def of(self, text_index: int) -> np.ndarray:
        """Return a view of one text's values."""
        return self.values[self.offsets[text_index] : self.offsets[text_index + 1]]

    def where(self, mask: np.ndarray) -> "Runs":
        """Filter the values by a boolean mask."""
        return Runs(self.values[mask], lengths_to_offsets(mask)[self.offsets])


def normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-alphanumeric characters with spaces.

    Each Chinese or Japanese character becomes a separate token.
    """
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_SEPARATOR_PATTERN, r" \1 "
    )
    data, offsets = unpack_binary(spaced, np.uint8)
    normalized = np.frombuffer(
        data.tobytes().translate(_ASCII_SEPARATOR_TABLE), np.uint8
    )
    return pack_binary(normalized, offsets).view(pa.string())


def dictionary_encode_words(texts: pa.Array) -> tuple[Runs, pa.Array]:
    """Split on ASCII whitespace and return the token indices and their vocabulary."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    words = Runs(
        encoded.indices.to_numpy(),
        lengths_to_offsets(pc.list_value_length(tokens).to_numpy()),
    )
    empty_id = pc.index(encoded.dictionary, "").as_py()
    return (
        words if empty_id < 0 else words.where(words.values != empty_id)
    ), encoded.dictionary


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    raw = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw)).view(
        np.int64
    )


def hash_words(texts: pa.Array) -> Runs:
    """Split on ASCII whitespace and hash each token."""
    words, vocabulary = dictionary_encode_words(texts)
    return Runs(hash_strings(vocabulary)[words.values], words.offsets)


def hash_ngrams(words: Runs, width: int) -> Runs:
    """Hash every n-gram of ``width`` words, treating a shorter text as a single n-gram."""
    num_words = len(words.values)
    lengths = words.lengths()
    starts = words.offsets[:-1]
    ends = words.offsets[1:]
    hashes = words.values.copy()
    mask = np.ones(num_words, bool)
    for shift in range(1, min(width, num_words)):
        short_text_starts = starts[(lengths > 0) & (lengths <= shift)]
        short_text_hashes = hashes[short_text_starts]
        hashes[:-shift] *= _HASH_MULTIPLIER
        hashes[:-shift] += words.values[shift:]
        hashes[short_text_starts] = short_text_hashes
        mask[ends[lengths > shift] - shift] = False
    return Runs(hashes, words.offsets).where(mask)


def distinct(runs: Runs) -> Runs:
    """Deduplicate each text's values and return them in ascending order."""
    sorted_runs = Runs(runs.values.copy(), runs.offsets)
    for text_index in np.flatnonzero(runs.lengths() > 1):
        sorted_runs.of(text_index).sort()
    mask = np.ones(len(sorted_runs.values), bool)
    mask[1:] = sorted_runs.values[1:] != sorted_runs.values[:-1]
    mask[runs.offsets[:-1][runs.lengths() > 0]] = True
    return sorted_runs.where(mask)


def shingle_sets(texts: pa.Array, width: int) -> Runs:
    """Return each text's distinct word n-gram hashes, lowercasing ASCII letters only."""
    return distinct(hash_ngrams(hash_words(pc.ascii_lower(texts)), width))
