"""Byte-level BPE encoding and decoding with a public rank file.

Texts are split by the vocabulary's pattern and every match is merged by its
ranks. Long texts are first cut where a match surely ends, so that the pattern
engine never works on an unbounded string. Decoding joins the tokens' raw
bytes, which gives back any text exactly.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stoplens.llm.texts import bound_batches, released

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_CHARS = 20_000

# One space between two letters: a match ends before it.
_SAFE = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")
# A run of white space too long for the pattern engine, which backtracks over it.
_BLANKS = re.compile(r"[\t-\r \x85\xa0  -     　]{10000,}")


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text, at each space between letters that follows ``size`` characters.

    The pieces split and encode as they do within the whole text. A stretch
    without such a space stays whole.
    """
    at = 0
    while len(text) - at > size and (cut := _SAFE.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


class ByteBpe:
    """A vocabulary: text to token ids and back to the text's bytes."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._bytes = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str | None) -> list[int]:
        """Ids of the text, without special tokens; none for null."""
        text, at, ids = text or "", 0, []
        for run in _BLANKS.finditer(text) if len(text) > PIECE_CHARS // 2 else ():
            # The pattern takes such a run as one match, but for the last blank before other text.
            end = run.end() - (run.end() < len(text))
            ids += self._encode_pieces(text[at : run.start()])
            ids += self._encoding._encode_single_piece(text[run.start() : end])
            at = end
        return ids + self._encode_pieces(text[at:])

    def _encode_pieces(self, text: str) -> list[int]:
        if len(text) <= PIECE_CHARS:
            return self._encoding.encode_ordinary(text)
        return [i for piece in safe_pieces(text) for i in self._encoding.encode_ordinary(piece)]

    def decode(self, ids: list[int]) -> bytes:
        """The exact bytes that the ids stand for."""
        return b"".join(map(self._bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def vocabulary(rank_lines: bytes) -> ByteBpe:
    """The vocabulary of a rank file's content, built once in each process."""
    return ByteBpe(rank_lines)


def read_ranks(rank_file: str | None = None) -> bytes:
    """The content of a rank file, by default the English one in the folder TOKENIZER_DIR."""
    return Path(rank_file or Path(os.environ["TOKENIZER_DIR"], RANK_FILE)).read_bytes()


def encode(docs: DataFrame, rank_file: str | None = None, text_column: str = "text",
           ids_column: str = "token_ids") -> DataFrame:
    """Add each text's token ids, as a list of int (empty for a null or empty text).

    All other columns and repeated rows stay as they are; an existing column of
    the name ``ids_column`` is replaced. The rank file is read once, on the
    driver, and travels with the job.
    """
    bound_batches(docs.sparkSession)
    ranks, rest = read_ranks(rank_file), docs.drop(ids_column)
    schema = T.StructType([*rest.schema.fields, T.StructField(ids_column, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            for part in _slices(batch, text_column):
                ids = pa.array([vocabulary(ranks).encode(x) for x in part.column(text_column).to_pylist()],
                               pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, ids_column])

    return rest.mapInArrow(run, schema)


def decode(tokens: DataFrame, rank_file: str | None = None, ids_column: str = "token_ids",
           bytes_column: str = "decoded") -> DataFrame:
    """Add the bytes that each list of token ids stands for (empty for null)."""
    ranks, rest = read_ranks(rank_file), tokens.drop(bytes_column)
    schema = T.StructType([*rest.schema.fields, T.StructField(bytes_column, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([vocabulary(ranks).decode(x or []) for x in batch.column(ids_column).to_pylist()],
                             pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, bytes_column])

    return rest.mapInArrow(run, schema)


def round_trip_digests(docs: DataFrame, rank_file: str | None = None, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Number of tokens of each document, with hashes of its ids and of the decoded bytes.

    The bytes are decoded from the ids, so their hash equals the text's own
    exactly if nothing was lost. Only the hashes leave the task. A null text
    counts as empty.
    """
    bound_batches(docs.sparkSession)
    ranks = read_ranks(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(ranks)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                ids = bpe.encode(text.as_py())
                rows.append((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids)).hexdigest()))
            n, of_ids, of_bytes = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(of_ids, pa.string()),
                 pa.array(of_bytes, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    narrow = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    return narrow.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _slices(batch: pa.RecordBatch, column: str, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts have about ``most`` bytes, as their ids take more memory than they do."""
    step = max(1, int(batch.num_rows * most / max(most, batch.column(column).nbytes)))
    for at in range(0, batch.num_rows, step):
        yield batch.slice(at, step)
