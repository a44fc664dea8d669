"""Suffix-array deduplication: drop every byte that an earlier document already holds in a long string.

The corpus is dealt to tasks by anchors, so that equal strings meet (see
``repeats``). Each task sorts the suffixes of its text by prefix doubling: rank
them by their first letters, then by pairs of ranks, each time about twice as
deep, until the length of the strings is reached. Then it compares the prefixes
of neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patchscope.llm.repeats import document_id, removed_tokens, with_repeats
from patchscope.llm.tokens import text_bytes

#: Bytes whose suffixes are sorted at a time, unless a single anchor has more; few enough for a processor's cache.
CHUNK_BYTES = 1 << 18


def _ranked(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of keys of so many bits, and their ranks from 1 on; equal keys have equal ranks."""
    width = len(keys).bit_length()
    if bits + width <= 64:  # sorting keys along with their positions is much faster than sorting positions by keys
        both = np.sort((keys << np.uint64(width)) | np.arange(len(keys), dtype=np.uint64))
        order, ordered = (both & np.uint64((1 << width) - 1)).astype(np.int64), both >> np.uint64(width)
    else:
        order = np.argsort(keys)
        ordered = keys[order]
    new = np.ones(len(keys), np.uint64)
    new[1:] = ordered[1:] != ordered[:-1]
    ranks = np.zeros(len(keys), np.uint64)
    ranks[order] = np.cumsum(new, dtype=np.uint64)
    return order, ranks


def suffix_array(codes: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes in order. Codes are positive; a shorter suffix precedes its extensions.

    With ``depth``, only so many letters of each suffix count; the order of suffixes that agree in them is open.
    """
    size, width = len(codes), len(codes).bit_length()
    depth = min(depth or size, size)
    letter = int(codes.max(initial=1)).bit_length()
    known = max(1, min(depth, (64 - width) // letter))  # letters that fit into the first keys
    text = np.concatenate([codes, np.zeros(known, codes.dtype)]).astype(np.uint64)
    keys = np.zeros(size, np.uint64)
    for at in range(known):
        keys = (keys << np.uint64(letter)) | text[at : at + size]
    order, ranks = _ranked(keys, known * letter)
    while known < depth and ranks.max() < size:
        step = min(known, depth - known)
        keys = ranks << np.uint64(width)
        keys[:-step] |= ranks[step:]
        order, ranks = _ranked(keys, 2 * width)
        known += step
    return order


def equal_windows(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """A class for each start: equal exactly if the windows of bytes there are equal."""
    wanted = np.zeros(len(data), bool)
    wanted[starts] = True
    order = suffix_array(data.astype(np.int64) + 1, window)
    order = order[wanted[order]]
    new = np.zeros(len(order), bool)
    for at in [*range(0, window - 7, 8), window - 8]:  # neighbours' prefixes, eight bytes at a time
        eights = np.ndarray((len(data) - at - 7,), "<u8", data.data, offset=at, strides=(1,))[order]
        new[1:] |= eights[1:] != eights[:-1]
    classes = np.zeros(len(data), np.int64)
    classes[order] = np.cumsum(new)
    return classes[starts]


def _kept_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, key, text, copied, spans in zip(*(c.to_pylist() for c in batch.columns)):
                data = text_bytes(text)
                gone = removed_tokens(len(data), window, key, copied, spans)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
                out.append((doc, len(data), int(gone.sum()), edges.reshape(-1, 2).tolist(), data[~gone].tobytes()))
            doc, count, removed, spans, kept = zip(*out) if out else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(count, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.list_(pa.list_(pa.int32()))), pa.array(kept, pa.binary())],
                ["doc", "n_bytes", "n_removed", "spans", "kept"])

    return rows


def drop_repeated_bytes(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove each byte covered by a ``window``-byte string that also starts in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal
    removed runs as [start, stop) byte offsets) and ``kept`` (the remaining
    bytes, which may break a character in two) for every row of ``docs``.
    Strings never cross documents and are judged on the input. A null text is
    empty; a null id counts as the smallest; rows that share an id don't affect
    each other; an empty table gives an empty result. Other columns of ``docs``
    are ignored. ``window`` is at least 16.
    """
    marked = with_repeats(docs, window, lambda data: data, equal_windows, "u1", chunk=CHUNK_BYTES)
    kept = marked.mapInArrow(_kept_rows(window), "doc long, n_bytes long, n_removed long, spans array<array<int>>, kept binary")
    return kept.select(document_id().alias("doc_id"), "n_bytes", "n_removed", "spans", "kept")
