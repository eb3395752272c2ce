"""Vectorized byte-level tokenization of text batches into words or search terms."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dockhop.llm import batches


def token_byte_mask(separators: bytes) -> np.ndarray:
    """Return a 256-entry mask of the byte values that can be part of a token."""
    return ~np.isin(np.arange(256), list(separators))


class Tokens(NamedTuple):
    """Token spans for a batch of texts; token ``i`` is ``data[starts[i]:ends[i]]``.

    ``offsets`` delimits each text's tokens, and ``text_offsets`` delimits its bytes.
    """

    data: np.ndarray
    inside: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_mask: np.ndarray) -> "Tokens":
        """Split each text into maximal runs of bytes in ``byte_mask``; nulls have no tokens."""
        data, text_offsets = batches.from_binary(texts)
        in_token = byte_mask[data]
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = in_token[1:] & in_token[:-1]
        is_continuation[text_offsets] = False
        starts = np.flatnonzero(in_token & ~is_continuation[:-1])
        ends = np.flatnonzero(in_token & ~is_continuation[1:]) + 1
        return cls(
            data,
            in_token,
            text_offsets,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the tokens, returning the binary vocabulary and each token's index."""
        offsets = batches.lengths_to_offsets(self.ends - self.starts)
        encoded = batches.to_binary(self.data[self.inside], offsets).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def compute_digests(
    vocabulary: pa.Array, hash_fn: Callable[[bytes], bytes]
) -> np.ndarray:
    """Hash each byte string and return the concatenated digests as a uint64 array."""
    return np.frombuffer(
        b"".join(map(hash_fn, vocabulary.to_numpy(zero_copy_only=False))), "<u8"
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function with full avalanche."""
    values = values ^ values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
