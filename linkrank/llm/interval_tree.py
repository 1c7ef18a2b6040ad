"""Find maximal repeats by stack-based traversal of an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from collections.abc import Iterator, Sequence
from itertools import pairwise


def common_prefix_intervals(
    strings: Sequence[bytes],
) -> Iterator[tuple[int, int, int, int]]:
    """Traverse the longest common prefix (LCP) interval tree of sorted strings bottom-up.

    Yields ``(start, stop, depth, parent_depth)``, where ``strings[start:stop]`` is a maximal range sharing a prefix
    longer than ``parent_depth``, and ``depth`` is its LCP length in bytes. Each string is also yielded as a singleton
    interval. The root's ``parent_depth`` is -1.
    """
    stack, prev_lcp = [(-1, 0)], -1
    for i, lcp in enumerate(
        [*(_common_prefix_length(*pair) for pair in pairwise(strings)), -1]
    ):
        yield i, i + 1, len(strings[i]), max(prev_lcp, lcp)
        start, prev_lcp = i, lcp
        while stack[-1][0] > lcp:
            depth, start = stack.pop()
            yield start, i + 1, depth, max(stack[-1][0], lcp)
        if stack[-1][0] < lcp:
            stack.append((lcp, start))


def maximal_repeats(
    suffixes: Sequence[bytes],
    left_contexts: Sequence[bytes],
    counts: Sequence[int],
    window: int,
) -> Iterator[tuple[list[int], int, int]]:
    """Yield ``(members, n_before, n_after)`` for each maximal repeat around the sorted ``suffixes``.

    ``counts`` holds each suffix's occurrence count, and ``left_contexts`` its preceding bytes in reverse order. LCP
    intervals of the suffixes are right-maximal. The same traversal over their left contexts extends the members
    leftward until they diverge.

    A repeat is the union of the ``window``-byte substrings that occur at exactly these members. It spans ``n_before``
    bytes before and ``n_after`` bytes after each suffix's start. Each repeated window belongs to exactly one repeat.
    """
    for start, stop, depth, parent_depth in common_prefix_intervals(suffixes):
        if depth == parent_depth or (stop - start == 1 and counts[start] == 1):
            continue
        members = sorted(
            (m for m in range(start, stop) if len(left_contexts[m]) + depth >= window),
            key=left_contexts.__getitem__,
        )
        for (
            low,
            high,
            extension,
            parent_extension,
        ) in members and common_prefix_intervals([left_contexts[m] for m in members]):
            n_before = min(extension, window - parent_depth - 1)
            n_after = min(depth, window - parent_extension - 1)
            if n_before + n_after >= window and (
                high - low > 1 or counts[members[low]] > 1
            ):
                yield members[low:high], n_before, n_after


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    return (
        length
        - (
            (
                int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
            ).bit_length()
            + 7
        )
        // 8
    )
