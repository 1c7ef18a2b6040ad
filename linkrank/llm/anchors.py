"""Sample suffixes consistently across identical strings using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is a substring of the minimum length that counts as a duplicate. Its seeds are its k-grams, with k a third of
the window length, and its anchor (minimizer) is the leftmost seed with the smallest hash. Identical windows therefore
have their anchor at the same offset, and dozens of adjacent windows share one anchor.
"""

import numpy as np

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_WINDOW_BATCH_SIZE = 1 << 15


def seed_length(window_size: int) -> int:
    return max(1, window_size // 3)


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> dict[str, np.ndarray]:
    """Return the anchors of all windows that lie entirely within one of the texts delimited by ``offsets``.

    Each anchor has a ``text`` index, a ``seed`` hash, a ``position`` in the text, and the number of bytes ``before``
    and ``after`` that position covered by the windows that selected it.
    """
    anchor_batches = [np.empty(0, np.int64)]
    seed_batches = [np.empty(0, np.uint64)]
    first_window_batches = [np.empty(0, np.int64)]
    prev_anchor = -1
    for start in range(0, len(data) - window_size + 1, _WINDOW_BATCH_SIZE):
        hashes = _compute_seed_hashes(
            data[start : start + _WINDOW_BATCH_SIZE + window_size - 1],
            seed_length(window_size),
        )
        minimizers = _find_minimizer_positions(
            hashes, window_size - seed_length(window_size) + 1
        )
        change_indices = np.flatnonzero(
            minimizers != np.concatenate([[prev_anchor - start], minimizers[:-1]])
        )
        first_window_batches.append(start + change_indices)
        anchor_batches.append(start + minimizers[change_indices])
        seed_batches.append(hashes[minimizers[change_indices]])
        prev_anchor = start + minimizers[-1]
    anchors = np.concatenate(anchor_batches)
    seeds = np.concatenate(seed_batches)
    first_windows = np.concatenate(first_window_batches)

    text_indices = np.searchsorted(offsets, anchors, "right") - 1
    before = anchors - np.maximum(first_windows, offsets[text_indices])
    after = (
        np.minimum(
            np.append(first_windows[1:] + window_size - 1, len(data))[
                : len(first_windows)
            ],
            offsets[text_indices + 1],
        )
        - anchors
    )
    columns = {
        "text": text_indices,
        "seed": seeds.view(np.int64),
        "position": anchors - offsets[text_indices],
        "before": before,
    }
    return {
        name: column[before + after >= window_size]
        for name, column in (columns | {"after": after}).items()
    }


def _compute_seed_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by prefix doubling. Collisions only cause extra work."""
    hashes, span = data.astype(np.uint64), 1
    while span < length:
        step = min(span, length - span)
        combined = hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, span, 1 << 64))
        combined += hashes[step:]
        hashes, span = combined, span + step
    return hashes * np.uint64(_HASH_MULTIPLIER)


def _find_minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes, by their upper 32 bits."""
    keys = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while span < width:
        step = min(span, width - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span = span + step
    return (keys & np.uint64(0xFFFFFFFF)).view(np.int64)
