"""64-bit SimHash fingerprints of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: ASCII letters to lower case, and all that separates words to a space.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz     ")
_HASHES_AT_ONCE = 1 << 15


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """The SimHash of a text's word shingles, repeats included.

    A bit is set if it is set in over half of the shingles' XXH64 hashes. A
    text with fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    plain, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts, stops = (ends - np.diff(ends, prepend=0)).tolist(), (ends - 1)[shingle - 1 :].tolist()
    hashes = np.array([digest(plain[a:b], seed) for a, b in zip(starts, stops)], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[at : at + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_rows(shingle: int):
    """Batches with a text in the last column to the same with its ``fingerprint`` instead."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle) for t in batch.column(-1)]
            values = np.array(prints, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(values)], [*batch.schema.names[:-1], "fingerprint"])

    return rows
