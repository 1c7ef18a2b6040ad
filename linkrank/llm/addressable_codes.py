"""A token file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Token ids are encoded as their index in the file's symbol table, which is sorted by descending frequency, and split into
one-byte chunks. Level 0 stores the least significant chunk of every token. Each level's bitmap flags the tokens that
continue in the next level, where a token's position is the number of preceding set bits. A rank directory makes that
count cheap, giving constant-time random access.

A file consists of ``MAGIC`` followed by sections. Each section has a 64-bit byte length, a payload, and zero padding to
a multiple of eight bytes. All values are little-endian.

=============  ======  ==========================================================================
``doc_ids``    int64   Document ids, in file order
``offsets``    int64   Position of each document's first token, followed by the total token count
``symbols``    uint32  Token id for each code
``chunks``     uint8   One level. Unless last, followed by a bitmap, directory and another level
``bitmap``     uint64  Bit ``i % 64`` of word ``i // 64`` is the continuation bit of chunk ``i``
``directory``  uint32  Number of set bits before each 512-bit block
=============  ======  ==========================================================================
"""

from collections.abc import Iterator

import numpy as np

MAGIC = b"TOKDAC01"
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


def encode_file(
    doc_ids: np.ndarray, offsets: np.ndarray, token_ids: np.ndarray
) -> Iterator[bytes]:
    """Serialize a token file, yielding its bytes one section at a time."""
    yield MAGIC
    for section in [
        doc_ids.astype("<i8"),
        offsets.astype("<i8"),
        *_encode_sections(token_ids),
    ]:
        yield section.nbytes.to_bytes(8, "little") + section.tobytes() + bytes(
            -section.nbytes % 8
        )


def _encode_sections(token_ids: np.ndarray) -> Iterator[np.ndarray]:
    counts = np.bincount(token_ids)
    ids_by_frequency = np.argsort(-counts, kind="stable")
    yield ids_by_frequency[: np.count_nonzero(counts)].astype("<u4")
    remaining_bits = np.argsort(ids_by_frequency).astype(np.uint32)[token_ids]
    while (has_next_chunk := remaining_bits > 0xFF).any():
        continuation_bits = np.pad(
            has_next_chunk, (0, -len(has_next_chunk) % _BLOCK_BITS)
        )
        bitmap = np.packbits(continuation_bits, bitorder="little").view("<u8")
        block_popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        yield from (
            remaining_bits.astype(np.uint8),
            bitmap,
            (np.cumsum(block_popcounts) - block_popcounts).astype("<u4"),
        )
        remaining_bits = remaining_bits[np.flatnonzero(has_next_chunk)] >> 8
    yield remaining_bits.astype(np.uint8)


class TokenFile:
    """A zero-copy view of a token file. When memory-mapped, reading a token touches only a few memory pages."""

    def __init__(self, data: memoryview):
        if bytes(data[: len(MAGIC)]) != MAGIC:
            raise ValueError("This is not a token file.")
        doc_ids, offsets, symbols, *levels = _iter_sections(data)
        self.doc_ids = np.frombuffer(doc_ids, "<i8")
        self.offsets = np.frombuffer(offsets, "<i8")
        self._symbols = np.frombuffer(symbols, "<u4")
        self._chunks = [np.frombuffer(section, np.uint8) for section in levels[0::3]]
        self._bitmaps = [np.frombuffer(section, "<u8") for section in levels[1::3]]
        self._directories = [np.frombuffer(section, "<u4") for section in levels[2::3]]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at ``positions`` without decoding the surrounding tokens."""
        codes = self._chunks[0][positions].astype(np.uint32)
        pending = np.arange(len(positions))
        for level, bitmap in enumerate(self._bitmaps):
            has_next_chunk = (
                bitmap[positions // 64] >> (positions % 64).astype(np.uint64)
            ) & 1 == 1
            pending = pending[has_next_chunk]
            positions = self._marks_before(level, positions[has_next_chunk])
            codes[pending] |= self._chunks[level + 1][positions].astype(
                np.uint32
            ) << 8 * (level + 1)
        return self._symbols[codes]

    def all_ids(self) -> np.ndarray:
        """Decode all token ids. Sequential decoding does not need the rank directories."""
        codes = self._chunks[-1].astype(np.uint32)
        for chunks, bitmap in zip(self._chunks[-2::-1], self._bitmaps[::-1]):
            high_bits, codes = codes, chunks.astype(np.uint32)
            codes[
                np.flatnonzero(
                    np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
                )
            ] |= (high_bits << 8)
        return self._symbols[codes]

    def _marks_before(self, level: int, positions: np.ndarray) -> np.ndarray:
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        n_bits = np.clip(
            bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        preceding_bits = self._bitmaps[level].reshape(-1, _BLOCK_WORDS)[block] << (
            64 - n_bits
        )
        return self._directories[level][block] + np.bitwise_count(preceding_bits).sum(
            axis=1, dtype=np.int64
        )


def _iter_sections(data: memoryview) -> Iterator[memoryview]:
    start = len(MAGIC)
    while start < len(data):
        size = int.from_bytes(data[start : start + 8], "little")
        if start + 8 + size > len(data):
            raise ValueError("The token file is cut off.")
        yield data[start + 8 : start + 8 + size]
        start += 8 + size + -size % 8
