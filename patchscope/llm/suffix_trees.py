"""Substring deduplication: drop every word that an earlier document already holds in a long passage.

The corpus is dealt to tasks by anchors, so that equal passages meet (see
``repeats``). Each task splits its suffixes by prefixes of growing length and
builds the subtree below each prefix only as deep as two suffixes share it. The
internal nodes at the depth of the window are the repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchscope.llm.repeats import document_id, removed_tokens, with_repeats
from patchscope.llm.tokens import text_bytes, word_bounds, word_codes


def deep_nodes(codes: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """A class for each start: equal exactly if the windows of words there are equal.

    Level by level, every tree node that still holds two suffixes or more
    branches by the next word; a suffix alone below its prefix is a leaf.
    """
    letters = np.unique(codes, return_inverse=True)[1]
    classes = np.arange(len(starts))
    alive = np.arange(len(starts))
    node = np.zeros(len(starts), np.int64)
    for depth in range(window):
        branch, node, size = np.unique((node << 32) | letters[starts[alive] + depth], return_inverse=True, return_counts=True)
        shared = size[node] > 1
        alive, node = alive[shared], node[shared]
    if len(alive):
        first = np.full(node.max() + 1, len(starts))
        np.minimum.at(first, node, alive)
        classes[alive] = first[node]
    return classes


def _kept_text(text: str | None, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, gone: np.ndarray) -> str:
    """The words that stay, with the white space between them; a space where words went."""
    if not gone.any():
        return text or ""
    edges = np.diff(np.concatenate([[1], gone.astype(np.int8), [1]]))
    first, last = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1) - 1
    raw = data.tobytes()
    return b" ".join(raw[a:b] for a, b in zip(starts[first], ends[last])).decode("utf-8", "surrogatepass")


def _kept_rows(window: int, count: int):
    """Batches of ``with_repeats`` to what is left, after the ``count`` columns that it carries along."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, text, copied, spans in zip(*(batch.column(n).to_pylist() for n in ("key", "text", "copied", "spans"))):
                data = text_bytes(text)
                starts, ends = word_bounds(data)
                gone = removed_tokens(len(starts), window, key, copied, spans)
                out.append((len(starts), int(gone.sum()), _kept_text(text, data, starts, ends, gone)))
            words, removed, kept = zip(*out) if out else ((),) * 3
            carried = [batch.column("doc"), *([batch.column("rest")] if count else [])]
            yield pa.RecordBatch.from_arrays(
                [*carried, pa.array(words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc", *(["rest"] if count else []), "n_words", "n_removed", "kept"])

    return rows


def _kept_words(docs: DataFrame, window: int, rest: list[str]) -> DataFrame:
    marked = with_repeats(docs, window, word_codes, deep_nodes, "u8", rest)
    carried = f"rest {marked.schema['rest'].dataType.simpleString()}, " if rest else ""
    return marked.mapInArrow(_kept_rows(window, len(rest)), f"doc long, {carried}n_words long, n_removed long, kept string")


def drop_repeated_words(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove each word covered by ``window`` words in a row that also start in a document with a smaller ``doc_id``.

    Words are runs without ASCII white space. Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept`` (the text that is left, with its own white
    space) for every row of ``docs``. Passages never cross documents and are
    judged on the input. A null text has no words; a null id counts as the
    smallest; rows that share an id don't affect each other; an empty table
    gives an empty result. Other columns of ``docs`` are ignored. ``window``
    is at least 4.
    """
    return _kept_words(docs, window, []).select(document_id().alias("doc_id"), "n_words", "n_removed", "kept")


def drop_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """The documents with the text that ``drop_repeated_words`` leaves them, and all their other columns.

    Documents that lose all their words go; those that had none stay.
    """
    rest = [name for name in docs.columns if name != "text"]
    kept = _kept_words(docs, window, rest).where("n_words = 0 or n_removed < n_words")
    return kept.select(*(F.col("kept").alias("text") if name == "text" else F.col("rest")[name].alias(name) for name in docs.columns))
