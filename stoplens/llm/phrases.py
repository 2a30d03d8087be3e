"""Collocations: phrases whose words occur together far more often than apart.

Phrases are counted per language, within pieces of text that no punctuation
interrupts. The counts are then read as sorted streams, without hash tables: in
the order of their beginnings each phrase meets the count of its first words, in
the order of their endings that of its last words, and both meet the phrases
that are one word longer.

Most phrases are rare, and a phrase is never more frequent than its parts. So
pairs of words are counted first, then longer phrases of frequent pairs only.
Both rounds leave a filter of a fixed size behind; what passes it is counted
once more by full hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stoplens.llm.gram_filter import bucket_bits, by_bucket, common_grams, firsts, from_planes, passes
from stoplens.llm.texts import TextBlock, bound_batches, mix, text_blocks
from stoplens.session import checkpoint_root, release_shuffles

# Punctuation and line ends, which end a piece, and what else lies between words.
_ENDS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_BETWEEN = _ENDS | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))
BROADCAST_ROWS = 1_000_000
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def _phrases(block: TextBlock, langs: np.ndarray, longest: int, found: np.ndarray | None, tested: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: length, first words and hashes of the phrases of which the filter knows all parts.

    The filter ``found`` knows phrases of up to ``tested`` words.
    """
    owners = block.owners()
    words = mix(block.word_hashes() + langs[owners])
    piece = np.cumsum(_ENDS[block.data])[block.starts] + owners
    total, alive = np.zeros(len(words) + 1, np.uint64), np.ones(len(words) + 1, bool)
    for n in range(1, min(longest, len(words)) + 1):
        size = len(words) - n + 1
        total = total[:size] * _FACTOR + words[n - 1 :]
        alive = alive[:size] & alive[1 : size + 1] & (piece[n - 1 :] == piece[:size])
        at = np.flatnonzero(alive)
        hashes = mix(total[at])
        if n <= tested:
            passed = passes(found, hashes)
            alive[at[~passed]] = False
            at, hashes = at[passed], hashes[passed]
        yield n, at, hashes


def phrase_counts(texts: DataFrame, least: int, longest: int) -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs in ``texts`` (lang, text, never null).

    Returns lang, phrase, words and n for phrases found ``least`` times or more.
    """
    spark = texts.sparkSession
    bits = bucket_bits(texts)
    texts = texts.select("lang", "text", F.xxhash64("lang").alias("of"), F.xxhash64("text").bitwiseAND(F.lit(2**32 - 1)).alias("tag"))
    blocks = lambda batch: text_blocks(batch, "text", lower=True, between=_BETWEEN)
    of = lambda batch, at, to: batch.column("of")[at:to].to_numpy().view(np.uint64)

    known, tested = None, 0
    for upto in sorted({min(2, longest), longest}):
        shared = spark.sparkContext.broadcast(known)

        def grams(batch: pa.RecordBatch, upto: int = upto, tested: int = tested, shared=shared) -> tuple[np.ndarray, bool]:
            keys = [hashes for at, to, block in blocks(batch)
                    for n, _, hashes in _phrases(block, of(batch, at, to), upto, shared.value, tested) if n > tested]
            return np.concatenate([np.zeros(0, np.uint64), *keys]), True

        more = common_grams(texts, grams, least, bits)
        known, tested = more if known is None else known | more, upto
        release_shuffles(spark)
    shared = spark.sparkContext.broadcast(known)

    def add(keys: np.ndarray, n: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One entry for each key: the sum of n and the least tag."""
        order = np.argsort(keys)
        at = firsts(keys[order])
        return (keys[order[at]], np.add.reduceat(n[order], at), np.minimum.reduceat(tags[order], at)) if len(at) else (keys, n, tags)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tags = batch.column("tag").to_numpy().astype(np.uint32)
            found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), tags[:0])]
            for row, to, block in blocks(batch):
                owners = block.owners() + row
                for _, at, hashes in _phrases(block, of(batch, row, to), longest, shared.value, longest):
                    found.append(add(hashes, np.ones(len(at), np.int64), tags[owners[at]]))
            keys, n, tags = add(*(np.concatenate(x) for x in zip(*found, strict=True)))
            yield by_bucket(keys, bits, {"keys": keys, "n": n, "tags": tags})

    def choose(table: pa.Table) -> pa.Table:
        keys, n, tags = add(*(from_planes(table[c], kind) for c, kind in (("keys", np.uint64), ("n", np.int64), ("tags", np.uint32))))
        often = n >= least
        return pa.table({"key": keys[often].view(np.int64), "n": n[often], "tag": tags[often].astype(np.int64)})

    counted = texts.mapInArrow(count, "bucket long, keys binary, n binary, tags binary").groupBy("bucket").applyInArrow(
        choose, "key long, n long, tag long").checkpoint()
    release_shuffles(spark)

    # One text that has a phrase tells how it is written.
    telling = counted.groupBy("tag").agg(F.collect_list("key").alias("keys"))
    few = counted.count() <= BROADCAST_ROWS

    def say(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = np.unique(batch.column("keys").flatten().to_numpy().view(np.uint64))
            for row, to, block in blocks(batch):
                whole, owners = block.data.tobytes(), block.owners() + row
                for n, at, hashes in _phrases(block, of(batch, row, to), longest, shared.value, longest):
                    hashes, one = np.unique(hashes, return_index=True)
                    told = np.isin(hashes, asked, assume_unique=True)
                    hashes, at = hashes[told], at[one[told]]
                    # With one space between words, whatever the text has there.
                    said = [b" ".join(whole[a:b].split()) for a, b in zip(block.starts[at].tolist(), block.ends[at + n - 1].tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("lang").take(pa.array(owners[at])), pa.array(said, pa.binary()).cast(pa.string()),
                         pa.array(np.full(len(at), n, np.int32)), pa.array(hashes.view(np.int64))], ["lang", "phrase", "words", "key"])

    told = texts.join(F.broadcast(telling) if few else telling, "tag").select("lang", "text", "of", "keys")
    return told.mapInArrow(say, "lang string, phrase string, words int, key long").distinct().join(counted.drop("tag"), "key").drop("key")


def collocations(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                 least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    A phrase of 2 to ``longest`` words found a >= ``least`` times can be cut in
    two; with l and r the counts of both parts and n that of all words, the cut
    scores floor(1000 * a * n / (l * r)). The lowest cut counts, the first of
    equals. Phrases that only occur inside one longer phrase are left out.
    Returns lang, rank, phrase, a, l, r, n, score, by exact arithmetic.

    A to Z count as lower case. A null text is empty, a null language is ``und``;
    repeated rows count each time; other columns are ignored. An empty table, or
    one without frequent phrases, gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    bound_batches(spark)
    release_shuffles(spark)
    texts = docs.select(F.coalesce(docs[lang_column].cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(docs[text_column], F.lit("")).alias("text"))
    counts = phrase_counts(texts, least, longest).checkpoint()
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D.,;:!?]+"))
    totals = texts.groupBy("lang").agg(F.sum(words).cast("decimal(20, 0)").alias("total"))
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    parts = counts.where("words between 1 and " + str(longest - 1)).select("lang", "phrase", "n")

    # Each phrase in the order of its beginnings, then of its endings: merge joins sort both sides.
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.select("*", F.expr("substring_index(phrase, ' ', k)").alias("first"), F.expr("substring_index(phrase, ' ', k - words)").alias("rest"))
    begins = parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")).hint("merge")
    ends = parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")).hint("merge")
    exact = lambda c: F.col(c).cast("decimal(19, 0)")
    scored = cuts.join(begins, ["lang", "first"]).join(ends, ["lang", "rest"]).join(totals, "lang").withColumn("over", exact("l") * exact("r")).withColumn(
        "score", F.expr("(1000 * cast(a as decimal(19, 0)) * total) div over"))
    lowest = scored.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # One word more on either side, as often: the phrase never stands alone.
    shorter = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    longer = phrases.where("words > 2").select("lang", F.explode(shorter).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = lowest.join(longer.hint("merge"), ["lang", "phrase"], "left").where("longer is null or longer < a")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return alone.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").cast("long").alias("n"), "cut.score")
