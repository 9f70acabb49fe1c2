"""Batched byte-level BPE tokenization using a published ``.tiktoken`` rank file."""

import base64

import numpy as np
import pyarrow as pa
import tiktoken

from cubeloom.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from cubeloom.llm.words import Runs

# Pre-tokenization pattern used by GPT-2 and the vocabularies derived from it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_WORD_START = np.array(
    [code > 32 and code not in _UNICODE_SPACE_LEAD_BYTES for code in range(256)]
)


class BytePairEncoder:
    """BPE encoder that matches tiktoken exactly but encodes each distinct word once per batch."""

    def __init__(self, rank_file: bytes):
        lines = map(bytes.split, rank_file.strip().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.end_id = max(ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")
        self._token_bytes = np.zeros(self.end_id, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> Runs:
        """Return the token ids for each text.

        The split pattern always breaks before a space or line feed that precedes a word, so texts
        can be split there and the pieces encoded independently. Trailing whitespace is not a
        boundary when the word that follows belongs to the next text.
        """
        data, offsets = unpack_binary(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = _is_word_boundary(data[:-1], data[1:])
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pack_binary(data, boundaries).dictionary_encode()
        token_ids, starts, lengths = self._encode_pieces(pieces.dictionary)
        piece_indices = pieces.indices.to_numpy()
        token_counts = lengths[piece_indices]
        token_offsets = lengths_to_offsets(token_counts)[
            np.searchsorted(boundaries, offsets)
        ]
        return Runs(
            token_ids[concat_ranges(starts[piece_indices], token_counts)], token_offsets
        )

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each piece's start offset and token count.

        Pieces that start at a word boundary tokenize the same when concatenated, so they share one
        tiktoken call. The remaining pieces, which each start a text, are encoded individually.
        """
        data, offsets = unpack_binary(pieces, np.uint8)
        second_byte_offsets = np.minimum(offsets[:-1] + 1, offsets[1:] - 1)
        can_concat = _is_word_boundary(data[offsets[:-1]], data[second_byte_offsets])
        order = np.argsort(~can_concat, kind="stable")
        data, offsets = unpack_binary(pieces.take(order), np.uint8)
        bounds = [0, *offsets[can_concat.sum() :].tolist()]
        raw_bytes = data.tobytes()
        chunks = (
            raw_bytes[start:end].decode() for start, end in zip(bounds, bounds[1:])
        )
        encoded = map(self.encoding.encode_ordinary, chunks)
        token_ids = np.concatenate(
            [np.array(chunk_ids, self.dtype) for chunk_ids in encoded]
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), offsets
        )
        starts, lengths = np.empty((2, len(pieces)), np.int64)
        starts[order], lengths[order] = token_offsets[:-1], np.diff(token_offsets)
        return token_ids, starts, lengths


def _is_word_boundary(byte: np.ndarray, next_byte: np.ndarray) -> np.ndarray:
    return ((byte == ord(" ")) | (byte == ord("\n"))) & _IS_WORD_START[next_byte]
