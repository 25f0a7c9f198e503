"""Locality-sensitive hash keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Decoding a
word and its one-bit neighbours gives at most six distinct codewords. Their indices form a small
set of keys, and words that differ in one bit always share at least one key.

A fingerprint is split into three segments. If at most three bits differ, then either every segment
has exactly one error, or one segment has none and another has at most one. There is a family of
keys for each case, so no near-duplicate pair is missed, while the collision probability for two
random fingerprints is below 1 in 20 million.
"""

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3

_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_MAX_NEARBY_CODEWORDS = 6
_MISSING_CODEWORD = 1 << _INDEX_BITS
_FAMILY_SHIFT = 40


class GolayHasher:
    """Derives hash keys for fingerprints using syndrome decoding."""

    def __init__(self) -> None:
        error_positions = [
            bits
            for count in range(4)
            for bits in combinations(range(_WORD_BITS), count)
        ]
        error_patterns = np.array(
            [sum(1 << bit for bit in bits) for bits in error_positions]
        )
        self._error_by_syndrome = error_patterns[
            np.argsort(_compute_syndromes(error_patterns))
        ]

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Return the index of the nearest codeword for each word."""
        return (
            words ^ self._error_by_syndrome[_compute_syndromes(words)]
        ) >> _CHECK_BITS

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return about 36 keys per int64 fingerprint, as parallel arrays (fingerprint index, key).

        When two segments differ in one bit, exactly one has odd parity, so only that one probes its
        neighbours. With an error in every segment, all three parities flip, so their relative
        pattern is unchanged and can be part of the key. In that family, a fingerprint with three
        odd segments skips probing the first, which its all-even counterpart probes instead.
        """
        widths = [width for _, width in _SEGMENTS]
        segments = [
            (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
        ]
        parity = np.bitwise_count(segments).astype(np.int64) % 2
        codewords = list(map(self._nearby, segments, widths, parity))
        families = [
            _extend_keys(segments[i], [codewords[j]])
            for i, j in permutations(range(len(segments)), 2)
        ]
        parity_pattern = 2 * (parity[0] ^ parity[1]) + (parity[0] ^ parity[2])
        first_codewords = self._nearby(
            segments[0], widths[0], parity[0] ^ (parity_pattern == 0)
        )
        families.append(_extend_keys(parity_pattern, [first_codewords, *codewords[1:]]))
        tagged_keys = [
            keys | (family_id << _FAMILY_SHIFT)
            for family_id, (_, keys) in enumerate(families)
        ]
        return np.concatenate([indices for indices, _ in families]), np.concatenate(
            tagged_keys
        )

    def _nearby(
        self, words: np.ndarray, width: int, should_probe: np.ndarray
    ) -> np.ndarray:
        """Return codeword indices for each word and, if `should_probe`, its one-bit neighbours.

        Each row is deduplicated and padded with `_MISSING_CODEWORD`.
        """
        flip_masks = np.append(1 << np.arange(width), 0)
        indices = np.sort(
            self.decode(words[:, None] ^ (should_probe[:, None] * flip_masks))
        )
        indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = _MISSING_CODEWORD
        return np.sort(indices)[:, :_MAX_NEARBY_CODEWORDS]


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word divided by the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (
            (words >> bit & 1) * (_GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS))
        )
    return words


def _extend_keys(
    keys: np.ndarray, segment_codewords: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each key with every combination of its segments' nearby codewords."""
    indices = np.arange(len(keys))
    for codewords in segment_codewords:
        rows, columns = np.nonzero(codewords[indices] != _MISSING_CODEWORD)
        indices = indices[rows]
        keys = keys[rows] << _INDEX_BITS | codewords[indices, columns]
    return indices, keys
