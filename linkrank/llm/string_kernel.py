"""Gap-weighted subsequence kernel on words (Lodhi et al., 2002).

Two words are similar if they share three-character subsequences, counting start and end markers as characters. Each
skipped character applies a decay factor, so a word with an inserted letter stays close to its original spelling.
The kernel is normalised to 1 for identical words and then squared to suppress chance similarity.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from linkrank.llm.batches import expand_runs

_DECAY = 0.7

# Offsets of a subsequence's second and third characters. At most two characters are skipped.
_SUBSEQUENCE_OFFSETS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))

# A sort key packs the subsequence into 48 bits, the word index into 14 and the skip count into 2.
_WORD_BATCH_SIZE = 1 << 9


class LandmarkKernel:
    """Computes the kernel between arbitrary words and a fixed list of landmark words."""

    def __init__(self, landmarks: Sequence[str]):
        if len(landmarks) > 1 << 14:
            raise ValueError(
                f"At most {1 << 14} landmarks are possible, got {len(landmarks)}."
            )
        self.n_landmarks = len(landmarks)
        self._subsequences, self._landmarks, self._weights = _extract_features(
            landmarks
        )

    def rows(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in batches of rows."""
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            subsequences, word_indices, weights = _extract_features(batch)
            match_starts = np.searchsorted(subsequences, self._subsequences)
            landmark_entries, offsets = expand_runs(
                np.searchsorted(subsequences, self._subsequences, "right")
                - match_starts
            )
            word_entries = match_starts[landmark_entries] + offsets
            flat_indices = (
                word_indices[word_entries] * self.n_landmarks
                + self._landmarks[landmark_entries]
            )
            products = np.bincount(
                flat_indices,
                weights[word_entries] * self._weights[landmark_entries],
                len(batch) * self.n_landmarks,
            )
            yield np.square(products).reshape(len(batch), self.n_landmarks)


def _extract_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised sparse vectors as ``(subsequence, word index, weight)`` arrays, sorted by subsequence."""
    units = np.frombuffer(
        "".join(f"^{word}$" for word in words).encode("utf-16-le"), "<u2"
    ).astype(np.uint64)
    unit_to_word = np.cumsum(units == ord("^"), dtype=np.uint64) - np.uint64(1)
    keys = []
    for second, third in _SUBSEQUENCE_OFFSETS:
        starts = np.flatnonzero(unit_to_word[:-third] == unit_to_word[third:])
        keys.append(
            units[starts] << 48
            | units[starts + second] << 32
            | units[starts + third] << 16
            | unit_to_word[starts] << 2
            | third - 2
        )
    sorted_keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(np.diff(sorted_keys >> 2, prepend=np.uint64(0)))
    weights = np.add.reduceat(
        (_DECAY ** np.arange(3))[(sorted_keys & 3).view(np.int64)], run_starts
    )
    word_indices = (sorted_keys[run_starts] >> 2 & 0x3FFF).view(np.int64)
    return (
        sorted_keys[run_starts] >> 16,
        word_indices,
        weights / np.sqrt(np.bincount(word_indices, weights**2))[word_indices],
    )
