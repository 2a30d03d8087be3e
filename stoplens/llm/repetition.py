"""Quality rules on repetition: how much of a text lies in repeated n-grams and lines.

Every text is cut into words; rolling hashes of windows of several lengths, and
of whole lines, find what occurs again later in the same text. The share of the
text's characters inside such repeats decides, with a limit for each length, so
boilerplate, loops and pasted passages fail while a common phrase does not.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stoplens.llm.texts import TextBlock, bound_batches, mix, text_blocks, windows

# Largest share of characters inside repeats of so many words, and in repeated lines.
GRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20

BASE_WINDOW, BASE_WORDS, BASE_PERCENT = 8, 20, 30
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, repeated_line_share double, repeated_gram_share map<int, double>")


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs more than once, and whether it occurred before."""
    twice, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    order = np.argsort(keys)
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    if len(same):
        twice[order[same]] = twice[order[same + 1]] = again[order[same]] = again[order[same + 1]] = True
        found = np.flatnonzero(twice)
        _, first = np.unique(keys[found], return_index=True)
        again[found[first]] = False
    return twice, again


def _covered(marks: np.ndarray, n: int, size: int) -> np.ndarray:
    """Words inside any marked window of n words."""
    covered = np.zeros(size, bool)
    for k in range(n):
        covered[k : k + len(marks)] |= marks
    return covered


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text's range."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[first])


def measure(block: TextBlock, gram_sizes: tuple[int, ...]) -> dict:
    """Counts and repeated shares for each text of a block, as arrays."""
    first, data, bounds = block.first, block.data, block.bounds
    leads = np.concatenate([[0], np.cumsum(block.inside & ((data & 0xC0) != 0x80))])
    word_chars = leads[block.ends] - leads[block.starts]
    owner = block.owners()
    tag = mix(np.arange(1, len(block) + 1, dtype=np.uint64))
    words = block.word_hashes()
    out = {"n_words": np.diff(first), "word_chars": np.diff(leads[bounds]),
           "n_symbols": _per_text(_SYMBOL[data], bounds)}
    total = np.maximum(1, out["word_chars"])
    for n in sorted({BASE_WINDOW, *gram_sizes}):
        keys = windows(words, n)
        whole = owner[: len(keys)] == owner[len(words) - len(keys) :]  # the window ends in the text it begins in
        at = np.flatnonzero(whole)
        twice, again = _repeats(keys[at] ^ tag[owner[at]])
        if n == BASE_WINDOW:
            marks = np.zeros(len(keys), bool)
            marks[at[twice]] = True
            out["n_repeat_words"] = _per_text(_covered(marks, n, len(words)), first)
        if n in gram_sizes:
            marks = np.zeros(len(keys), bool)
            marks[at[again]] = True
            out[n] = _per_text(_covered(marks, n, len(words)) * word_chars, first) / total
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.minimum(np.concatenate([starts[1:], [len(data)]]), len(data)) if len(starts) else starts
    ends = ends - ((data[ends - 1] == 10) if len(ends) else 0)
    lined = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    starts, ends = starts[lined], ends[lined]
    of = np.searchsorted(bounds, starts, "right") - 1
    _, again = _repeats(block.hash_spans(starts, ends) ^ tag[of])
    out["n_dup_lines"] = np.bincount(of, again, len(block)).astype(np.int64)
    out["lines"] = np.bincount(of, again * (leads[ends] - leads[starts]), len(block)) / total
    return out


def repetition_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       gram_limits: Mapping[int, float] = GRAM_LIMITS, line_limit: float = LINE_LIMIT) -> DataFrame:
    """One row of counts, repeated shares and a verdict for each document.

    ``base_failed`` marks texts of under 20 words and those with over 30 % of
    their words in 8-word windows found twice; ``kept`` also asks that no
    repeated share exceeds its limit. A null or empty text has no words and
    fails. Rows with equal or null ids are judged each by itself; other columns
    are ignored. Texts are handled in blocks, so memory follows the longest
    text and not the partition.
    """
    bound_batches(docs.sparkSession)
    limits = dict(gram_limits)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, block in text_blocks(batch, "text"):
                found = measure(block, tuple(limits))
                base_failed = ((found["n_words"] < BASE_WORDS)
                               | (100 * found["n_repeat_words"] > BASE_PERCENT * found["n_words"]))
                fits = found["lines"] <= line_limit
                for n, most in limits.items():
                    fits &= found[n] <= most
                shares = pa.MapArray.from_arrays(
                    np.arange(len(block) + 1, dtype=np.int32) * len(limits),
                    pa.array(np.tile(np.array(list(limits), np.int32), len(block))),
                    pa.array(np.stack([found[n] for n in limits], 1).ravel() if limits else np.zeros(0)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[at:to], *(pa.array(found[c].astype(np.int64)) for c in _COUNTS),
                     pa.array(base_failed), pa.array(~base_failed & fits), pa.array(found["lines"]), shares],
                    ["doc_id", *_COUNTS, "base_failed", "kept", "repeated_line_share", "repeated_gram_share"])

    narrow = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    return narrow.mapInArrow(judge, SCHEMA)
