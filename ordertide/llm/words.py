"""Vectorized word tokenization, normalization and hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ordertide.llm.batches import sizes_to_offsets

_ASCII_PUNCTUATION_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words, where text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> TokenizedTexts:
        tokens = split(texts)
        encoded = tokens.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sizes_to_offsets(tokens.value_lengths().to_numpy()),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Map positions in ``codes`` to the indices of the texts that contain them."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of the word at each position in ``codes``."""
        encoded = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )[self.codes]

    def places_of(self, targets: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``codes`` that match a target word, and each match's index in ``targets``."""
        target_indices = pc.index_in(self.distinct, targets).fill_null(-1).to_numpy()
        positions = np.flatnonzero((target_indices >= 0)[self.codes])
        return positions, target_indices[self.codes[positions]]


def split(texts: pa.StringArray) -> pa.ListArray:
    """Split each text on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    tokens = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pa.ListArray.from_arrays(tokens.offsets, tokens.values)


def replace_ascii_punctuation(texts: pa.StringArray) -> pa.StringArray:
    """Replace each non-alphanumeric ASCII character with a space."""
    validity, offsets, data = texts.buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(_ASCII_PUNCTUATION_TO_SPACES))
    return pa.Array.from_buffers(
        texts.type, len(texts), [validity, offsets, translated], offset=texts.offset
    )


def folded(texts: pa.StringArray) -> pa.StringArray:
    """Lowercase the texts and replace everything except Unicode letters, digits and combining marks with spaces."""
    return replace_ascii_punctuation(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_PATTERN, " "
        )
    )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of ``n`` consecutive word hashes. The result is indexed by start position."""
    num_ngrams = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:num_ngrams].copy()
    for offset in range(1, n):
        ngrams *= _HASH_MULTIPLIER
        ngrams += hashes[offset : offset + num_ngrams]
    return ngrams
