"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent letter n-grams, most
frequent first. A text belongs to the language whose profile its own list
disagrees with least, adding up by how many places each n-gram is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stoplens.llm.texts import bound_batches, released

UNKNOWN = "und"
PROFILE_SIZE = 2000
TEXT_GRAMS = 500
MAX_LANGUAGES = 1000
LEAST_SCORE = 0.3
FLUSH_GRAMS = 1_000_000

# Marks for n-grams of one and two letters; no code point is as large.
_ONE, _TWO = 0x1FFFFF << 42, 0x1FFFFE << 42


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_grams(text: str) -> np.ndarray:
    """All n-grams of one to three letters, a word's edges counting as one blank."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    codes = np.concatenate([[0], np.where(_letters()[codes], codes, 0), [0]])
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    return np.concatenate([codes[codes != 0] | _ONE, (codes[:-1] << 21 | codes[1:]) | _TWO,
                           (a << 42 | b << 21 | c)[b != 0]]) if codes.any() else codes[:0]


@dataclass(frozen=True)
class Profiles:
    """Ranks of the n-grams (rows) in each language's profile (columns)."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language least out of place, and how well the text agrees with it (0 to 1)."""
        found = letter_grams(text or "")
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        grams, counts = np.unique(found, return_counts=True)
        order = np.argsort(-counts, kind="stable")[:TEXT_GRAMS]
        grams, counts = grams[order], counts[order]
        # N-grams found equally often share the middle of their places.
        _, start, alike = np.unique(-counts, return_index=True, return_counts=True)
        places = np.repeat(start + (alike - 1) / 2, alike)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == grams)[:, None], self.ranks[at], self.size)
        apart = np.where(ranks < self.size, np.minimum(np.abs(ranks - places[:, None]), self.size), self.size)
        share = apart.mean(0) / self.size
        best = int(np.argmin(share))
        return self.languages[best], float(1 - share[best])


def learn_profiles(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
                   size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of all languages named in ``lang_column``, from every labelled text.

    Tasks count n-grams before anything is shuffled. Rows without a text or
    a language teach nothing. The result has at most ``size`` n-grams for each
    language; more than ``MAX_LANGUAGES`` languages are refused.
    """
    bound_batches(labelled.sparkSession, "4m")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, (grams, n) in sums.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                                                  pa.array(n)], ["lang", "gram", "n"])
            sums.clear()

        def add(lang: str, parts: list[np.ndarray]) -> None:
            grams, n = np.unique(np.concatenate(parts), return_counts=True)
            if lang in sums:
                old, had = sums[lang]
                grams, back = np.unique(np.concatenate([old, grams]), return_inverse=True)
                n = np.bincount(back, np.concatenate([had, n])).astype(np.int64)
            sums[lang] = grams, n

        for batch in released(batches):
            waiting: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column("text"), batch.column("lang"), strict=True):
                parts = waiting.setdefault(lang.as_py(), [])
                parts.append(letter_grams(text.as_py()))
                if sum(map(len, parts[-64:])) > FLUSH_GRAMS or len(parts) == 64:
                    add(lang.as_py(), waiting.pop(lang.as_py()))
            for lang, parts in waiting.items():
                add(lang, parts)
            if sum(len(grams) for grams, _ in sums.values()) > FLUSH_GRAMS:
                yield from flush()
        yield from flush()

    narrow = labelled.select(labelled[text_column].alias("text"), labelled[lang_column].alias("lang")).dropna()
    counts = narrow.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size)
    rows = top.select("lang", "gram", "rank").limit(MAX_LANGUAGES * size + 1).toPandas()
    languages = sorted(rows["lang"].unique())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages are labelled")
    grams = np.unique(rows["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams), len(languages)), size, np.float32)
    ranks[np.searchsorted(grams, rows["gram"]), np.searchsorted(languages, rows["lang"])] = rows["rank"]
    return Profiles(tuple(languages), grams, ranks, size)


def identify(docs: DataFrame, profiles: Profiles, id_column: str = "doc_id", text_column: str = "text",
             *keep: Column) -> DataFrame:
    """The language of each whole text, with the columns in ``keep``.

    ``lang_pred`` is ``und`` and ``score`` 0 for a null text and for one
    without letters. Equal distances go to the first language by name.
    """
    bound_batches(docs.sparkSession, "4m")
    narrow = docs.select(docs[id_column].cast("long").alias("doc_id"), *keep, docs[text_column].alias("text"))
    kept = narrow.drop("text")
    fields = ", ".join(f"`{name}` {kind}" for name, kind in kept.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            found = [profiles.nearest(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], [*batch.schema.names[:-1], "lang_pred", "score"])

    return narrow.mapInArrow(run, f"{fields}, lang_pred string, score double")


def keep_identified(docs: DataFrame, profiles: Profiles, least_score: float = LEAST_SCORE,
                    text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, whose text is in one of the known languages.

    Texts without letters go, and those that agree with no profile by at least
    ``least_score``, such as texts in a language that nobody labelled.
    """
    bound_batches(docs.sparkSession, "4m")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            found = (profiles.nearest(text.as_py()) for text in batch.column(text_column))
            yield batch.filter(pa.array([lang != UNKNOWN and score >= least_score for lang, score in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
