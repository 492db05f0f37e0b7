"""Unigram model likelihoods and expected counts, summed over all segmentations into a fixed subword vocabulary."""

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from wardcast.llm.arrays import lengths_to_offsets
from wardcast.llm.texts import flat_bytes

# Sums are stored as doubles with a per-byte scale factor rather than in log space. For words of at most
# MAX_WORD_BYTES and piece probabilities of at least MIN_PROBABILITY, they stay between 1e-260 and 1e280.
MAX_WORD_BYTES = 64
MIN_PROBABILITY = 1e-8
_SCALE_PER_BYTE = 1e4

_MAX_CELLS_PER_BATCH = 1 << 17


class Vocabulary:
    """A trie of subword pieces. It must contain all 256 single bytes so that any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]):
        if not {bytes([byte]) for byte in range(256)} <= set(pieces):
            raise ValueError("the vocabulary must hold all 256 single bytes")
        self.pieces = [
            piece for piece in dict.fromkeys(pieces) if 0 < len(piece) <= MAX_WORD_BYTES
        ]
        prefixes = sorted(
            {piece[:size] for piece in self.pieces for size in range(len(piece) + 1)}
        )
        # Node 0 is the dead state and node 1 is the root. Each node's children occupy a slice of `_children`.
        node_ids = {prefix: node for node, prefix in enumerate(prefixes, 1)}
        self._parents = np.array(
            [0, 0, *(node_ids[prefix[:-1]] for prefix in prefixes[1:])]
        )
        last_bytes = np.array([prefix[-1] for prefix in prefixes[1:]])
        min_byte = np.full(len(self._parents), 255)
        max_byte = np.zeros(len(self._parents), np.int64)
        np.minimum.at(min_byte, self._parents[2:], last_bytes)
        np.maximum.at(max_byte, self._parents[2:], last_bytes)
        child_offsets = lengths_to_offsets(np.maximum(max_byte - min_byte + 1, 0))
        self._bases = child_offsets[:-1] - min_byte
        self._children = np.zeros(child_offsets[-1], np.int32)
        self._children[self._bases[self._parents[2:]] + last_bytes] = np.arange(
            2, len(self._parents)
        )
        self._piece_at = np.full(len(self._parents), len(self.pieces))
        self._piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        self._scales = _SCALE_PER_BYTE ** np.array(
            [[len(piece)] for piece in self.pieces]
        )

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file, in which each line starts with a base64-encoded piece."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )

    def weights(self, probabilities: np.ndarray) -> np.ndarray:
        """Convert a (piece, model) probability matrix to scaled weights, appending a zero row for "no match"."""
        scaled = np.maximum(probabilities, MIN_PROBABILITY) * self._scales
        return np.vstack([scaled, np.zeros(probabilities.shape[1])])

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Convert scaled weights back to probabilities (the inverse of ``weights``)."""
        return weights[:-1] / self._scales

    def log_likelihoods(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word under each model, marginalised over all segmentations."""
        result = np.zeros((len(words), weights.shape[1]))
        for indices, lattice in self._lattices(words, weights.shape[1]):
            result[indices] = np.log(_forward(lattice, weights)[-1]) - len(
                lattice[0]
            ) * np.log(_SCALE_PER_BYTE)
        return result

    def expected_counts(
        self, words: pa.Array, frequencies: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece under a single model with the forward-backward algorithm."""
        counts = np.zeros(len(weights))
        for indices, lattice in self._lattices(words, 1):
            alpha = _forward(lattice, weights)
            beta = _forward([layer[::-1] for layer in lattice], weights)[::-1]
            for size, layer in enumerate(lattice, 1):
                edge_counts = (
                    alpha[:-size]
                    * weights.take(layer)
                    * beta[size:]
                    / alpha[-1]
                    * frequencies[indices]
                )
                counts += np.bincount(layer.ravel(), edge_counts.ravel(), len(counts))
        return counts[:-1]

    def _lattices(
        self, words: pa.Array, n_models: int
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield ``(indices, lattice)`` per batch of equal-length words, space-prefixed to match the vocabulary."""
        data, offsets = flat_bytes(words)
        lengths = np.diff(offsets)
        for length in np.unique(lengths).tolist():
            same_length = np.flatnonzero(lengths == length)
            batch_size = max(1, _MAX_CELLS_PER_BATCH // ((length + 1) * n_models))
            for start in range(0, len(same_length), batch_size):
                indices = same_length[start : start + batch_size]
                word_bytes = np.full((length + 1, len(indices)), ord(" "))
                word_bytes[1:] = data[offsets[indices] + np.arange(length)[:, None]]
                yield indices, self._pieces_in(word_bytes)

    def _pieces_in(self, word_bytes: np.ndarray) -> list[np.ndarray]:
        """Build the lattice: one matrix of piece IDs per piece length from 1, indexed by (start position, word)."""
        nodes, lattice = np.ones_like(word_bytes), []
        while nodes.any():
            children = self._children.take(
                self._bases.take(nodes) + word_bytes[len(lattice) :], mode="clip"
            )
            nodes = np.where(
                self._parents.take(children) == nodes, children, np.int64(0)
            )
            lattice.append(self._piece_at.take(nodes))
            nodes = nodes[:-1]
        return lattice


def _forward(lattice: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Return the total weight of all segmentations of each prefix, indexed by prefix length (forward algorithm)."""
    length, n_words = lattice[0].shape
    alpha = np.zeros((length + 1, n_words, *weights.shape[1:]))
    alpha[0] = 1
    for end in range(1, length + 1):
        for size, layer in enumerate(lattice[:end], 1):
            alpha[end] += alpha[end - size] * weights.take(layer[end - size], axis=0)
    return alpha
