"""Token counts that follow edits without encoding a document anew.

A document's text is cut into segments at places where the tokenizer's pattern
surely splits. A binary tree over the segments holds the characters and tokens
of each subtree. An edit finds its segments by descending the tree, encodes
only them, from the last cut before the edit that it leaves intact to the first
one after it, and updates the sums above them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stoplens.llm.byte_bpe import ByteBpe, read_ranks, safe_pieces, vocabulary
from stoplens.llm.texts import bound_batches

SEGMENT_CHARS = 500
TREE = "struct<chars: array<int>, tokens: array<int>>"


@dataclass
class CountTree:
    """Sums of characters and tokens; node i has the children 2i and 2i + 1, and leaves fill the second half."""

    chars: np.ndarray
    tokens: np.ndarray

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> CountTree:
        size = 1 << max(0, len(chars) - 1).bit_length()
        sums = np.zeros((2, 2 * size), np.int32)
        sums[:, size : size + len(chars)] = chars, tokens
        while size > 1:
            half = size // 2
            sums[:, half:size] = sums[:, size : 2 * size : 2] + sums[:, size + 1 : 2 * size : 2]
            size = half
        return cls(*sums)

    @classmethod
    def of(cls, text: str, bpe: ByteBpe) -> CountTree:
        pieces = list(safe_pieces(text, SEGMENT_CHARS))
        return cls.over([len(p) for p in pieces], [len(bpe.encode(p)) for p in pieces])

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds the character ``at`` (or the last filled one), and where it begins."""
        node, start, half = 1, 0, len(self.chars) // 2
        while node < half:
            left = int(self.chars[2 * node])
            node *= 2
            if at - start >= left and self.chars[node + 1]:
                start, node = start + left, node + 1
        return node, start

    def set_leaf(self, node: int, chars: int, tokens: int) -> None:
        more = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more[0]
            self.tokens[node] += more[1]
            node //= 2

    def edit(self, text: str, start: int, length: int, new: str, bpe: ByteBpe) -> tuple[str, CountTree, int]:
        """Replace ``length`` characters from ``start``: the new text, its tree, and how many characters were encoded.

        Places outside the text are moved to its ends.
        """
        start = min(max(start, 0), len(text))
        end = min(start + max(length, 0), len(text))
        # A cut depends on the characters beside it, so those next to an edit may be none any more.
        first, begin = self.find(max(0, start - 2))
        last, stop = self.find(end + 1)
        stop = min(len(text), stop + int(self.chars[last]))
        changed = text[:start] + new + text[end:]
        region = changed[begin : stop + len(changed) - len(text)]
        pieces = list(safe_pieces(region, SEGMENT_CHARS))
        counts = [(len(p), len(bpe.encode(p))) for p in pieces]
        if len(counts) <= last - first + 1:
            for k in range(first, last + 1):
                self.set_leaf(k, *(counts[k - first] if k - first < len(counts) else (0, 0)))
            return changed, self, len(region)
        half = len(self.chars) // 2
        leaves = [*zip(self.chars[half:first], self.tokens[half:first], strict=True), *counts,
                  *zip(self.chars[last + 1 :], self.tokens[last + 1 :], strict=True)]
        leaves = [x for x in leaves if x[0]] or [(0, 0)]
        return changed, CountTree.over([c for c, _ in leaves], [t for _, t in leaves]), len(region)


def _stored(trees: list[CountTree]) -> pa.StructArray:
    lists = [pa.array([getattr(t, name) for t in trees], pa.list_(pa.int32())) for name in ("chars", "tokens")]
    return pa.StructArray.from_arrays(lists, ["chars", "tokens"])


def _run(docs: DataFrame, added: dict[str, T.DataType], work) -> DataFrame:
    """Replace or add columns by a function of a batch's columns, batch by batch."""
    bound_batches(docs.sparkSession)
    fields = [f for f in docs.schema.fields if f.name not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {f.name: batch.column(f.name) for f in fields} | work(batch)
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(run, T.StructType([*fields, *(T.StructField(k, v) for k, v in added.items())]))


def count_tokens(docs: DataFrame, rank_file: str | None = None, text_column: str = "text") -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` that later edits need. A null text has no tokens."""
    ranks = read_ranks(rank_file)

    def work(batch: pa.RecordBatch) -> dict:
        trees = [CountTree.of(x.as_py() or "", vocabulary(ranks)) for x in batch.column(text_column)]
        return {"n_tokens": pa.array([int(t.tokens[1]) for t in trees], pa.int64()), "token_tree": _stored(trees)}

    return _run(docs, {"n_tokens": T.LongType(), "token_tree": T.StructType.fromDDL(f"t {TREE}")["t"].dataType}, work)


def apply_edits(counted: DataFrame, edits_column: str = "edits", rank_file: str | None = None,
                text_column: str = "text") -> DataFrame:
    """Apply each row's edits to its text and bring ``n_tokens`` and ``token_tree`` up to date.

    ``edits_column`` lists (start, length, text) in the order of the edits, each
    in the characters of the text that the one before left; null means none.
    Adds ``encoded_chars``, the characters that had to be encoded.
    """
    ranks = read_ranks(rank_file)

    def work(batch: pa.RecordBatch) -> dict:
        bpe, texts, trees, work = vocabulary(ranks), [], [], []
        for text, tree, edits in zip(*(batch.column(c) for c in (text_column, "token_tree", edits_column)), strict=True):
            text, edits, done = text.as_py(), edits.as_py() or [], 0
            tree = CountTree(*(np.array(tree[name].values.to_numpy()) for name in ("chars", "tokens")))
            for e in edits:
                text, tree, n = tree.edit(text or "", e["start"] or 0, e["length"] or 0, e["text"] or "", bpe)
                done += n
            texts.append(text)
            trees.append(tree)
            work.append(done)
        return {text_column: pa.array(texts, pa.string()), "n_tokens": pa.array([int(t.tokens[1]) for t in trees], pa.int64()),
                "token_tree": _stored(trees), "encoded_chars": pa.array(work, pa.int64())}

    added = {text_column: T.StringType(), "n_tokens": T.LongType(), "token_tree": counted.schema["token_tree"].dataType,
             "encoded_chars": T.LongType()}
    return _run(counted, added, work)
