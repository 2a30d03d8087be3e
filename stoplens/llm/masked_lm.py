"""Scoring texts by how well each word fits between its neighbours.

A small network reads the two words before and the two after a position and
predicts the word there. Its log-probabilities, summed over all words of a
text, are the text's pseudo-likelihood. The network is trained on the corpus
itself: every task trains on its own documents, with a share of the words
masked as targets, and the tasks' weights are averaged. Over all rounds, every
word of the corpus is a target once.

Words that are common enough to learn from have weights of their own; how many
these are grows with the corpus. The rest share buckets, and within its bucket
each word is as likely as its own count in the corpus says.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplens.llm.texts import TextBlock, bound_batches, mix, text_blocks
from stoplens.session import checkpoint_root

# Every word found this often is known by name, and in any case so many of the commonest.
KNOWN_FROM = 1000
LEAST_KNOWN = 3584
RARE_BUCKETS = 512
WIDTH = 24
OFFSETS = (-2, -1, 1, 2)
ROUNDS = 2
BATCH = 16384
FLUSH_WORDS = 1_000_000
# Steps of training start at rate / sqrt(EASE) and get shorter with every change.
RATE = 0.3
EASE = 10.0


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word (by its hash, A to Z in lower case) occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            words, at = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
            return words, np.bincount(at, np.concatenate([n for _, n in parts]), len(words))

        def told(words: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts.astype(np.int64))], ["word", "n"])

        for batch in batches:
            for _, _, block in text_blocks(batch, "text", lower=True):
                parts.append(np.unique(block.word_hashes(), return_counts=True))
                held += len(parts[-1][0])
                if held > 2 * FLUSH_WORDS:
                    parts = [merged()]
                    held = len(parts[0][0])
                    if held > FLUSH_WORDS:
                        yield told(*parts[0])
                        parts, held = [], 0
        if parts:
            yield told(*merged())

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def class_size(words: int) -> int:
    """Words in a class: about as many as there are classes, which keeps predictions cheap."""
    size = 64
    while size * size < words:
        size *= 2
    return size


class Steps:
    """How far to move each weight when learning: the less, the more it was moved before.

    This keeps large batches stable, which cost far less a word than small ones.
    Each word's context weights share one step size.
    """

    def __init__(self, network: WindowNetwork, rate: float):
        self.rate = rate
        self.context = np.full(network.context.shape[:2], EASE, np.float32)
        self.classes = np.full(network.classes.shape, EASE, np.float32)
        self.members = np.full(network.members.shape, EASE, np.float32)

    def move(self, weights: np.ndarray, moved: np.ndarray, slope: np.ndarray) -> None:
        moved += slope * slope
        weights -= self.rate * slope / np.sqrt(moved)

    def move_context(self, k: int, context: np.ndarray, beside: np.ndarray, back: np.ndarray) -> None:
        """Moves the weights of the words beside the targets at one offset, each word once.

        ``back`` has a row for each weight and a column for each target.
        """
        place = np.zeros(len(context), np.int32)
        place[beside] = 1
        seen = np.flatnonzero(place)
        place[seen] = np.arange(len(seen))
        at = place.take(beside)
        slope = np.stack([np.bincount(at, of, len(seen)) for of in back], 1).astype(np.float32)
        moved = self.context[k].take(seen) + np.einsum("ij,ij->i", slope, slope) / WIDTH
        self.context[k][seen] = moved
        slope *= (self.rate / np.sqrt(moved))[:, None]
        context[seen] = context.take(seen, 0) - slope


@dataclass
class WindowNetwork:
    """Weights of the network, with the hashes (sorted) and numbers of the words it knows by name.

    The numbers after those of the known words are the buckets of all others.
    """

    hashes: np.ndarray
    numbers: np.ndarray
    rare: np.ndarray      # how often the corpus has words of each bucket, plus one for words it doesn't have
    context: np.ndarray   # for each offset and word, what it adds to the hidden layer
    classes: np.ndarray   # hidden layer to word classes, last row: bias
    members: np.ndarray   # hidden layer to each word within its class, last column: bias

    @classmethod
    def start(cls, words: np.ndarray, counts: np.ndarray, rare: np.ndarray) -> WindowNetwork:
        """Begins by predicting each word and bucket as often as the corpus has it."""
        order = np.argsort(words)
        share = np.concatenate([counts, rare])
        size = len(share)
        share = (share / share.sum()).reshape(-1, class_size(size))
        random = np.random.default_rng(7)
        members = random.normal(0, 0.05, (size, WIDTH + 1)).astype(np.float32)
        members[:, -1] = np.log(share / share.sum(1, keepdims=True)).ravel()
        classes = random.normal(0, 0.05, (WIDTH + 1, len(share))).astype(np.float32)
        classes[-1] = np.log(share.sum(1))
        context = random.normal(0, 0.1, (len(OFFSETS), size + 1, WIDTH)).astype(np.float32)
        return cls(words[order], order, rare, context, classes, members)

    def weights(self) -> list[np.ndarray]:
        return [self.context, self.classes, self.members]

    def with_weights(self, weights: list[np.ndarray]) -> WindowNetwork:
        return WindowNetwork(self.hashes, self.numbers, self.rare, *weights)

    def read(self, found: np.ndarray) -> np.ndarray:
        """The number of each hashed word; words not known by name share buckets."""
        buckets = len(self.hashes) + found.view(np.int64) % len(self.rare)
        if not len(self.hashes):
            return buckets
        at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        return np.where(self.hashes[at] == found, self.numbers[at], buckets)

    def around(self, words: np.ndarray, owners: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The words beside each position; beyond the text's ends there is a blank."""
        beside = np.empty((len(OFFSETS), len(at)), np.int64)
        for k, off in enumerate(OFFSETS):
            there = np.clip(at + off, 0, len(words) - 1)
            inside = (there == at + off) & (owners[there] == owners[at])
            beside[k] = np.where(inside, words[there], len(self.members))
        return beside

    def predict(self, beside: np.ndarray, target: np.ndarray, steps: Steps | None = None) -> np.ndarray:
        """Log-probability of each target word between its neighbours; learns from them if given ``steps``."""
        n_classes = self.classes.shape[1]
        size = len(self.members) // n_classes
        order = np.argsort((target // size).astype(np.uint16), kind="stable")
        beside, target = beside.take(order, 1), target.take(order)
        n, of = len(target), target // size
        hidden = np.ones((n, WIDTH + 1), np.float32)
        hidden[:, :-1] = np.tanh(sum(self.context[k].take(beside[k], 0) for k in range(len(OFFSETS))))
        scores = np.exp(hidden @ self.classes)
        total = scores.sum(1)
        rows = np.arange(n)
        found = np.log(scores[rows, of] / total)
        if steps:
            scores /= total[:, None]
            scores[rows, of] -= 1
            back = scores @ self.classes.T
            steps.move(self.classes, steps.classes, hidden.T @ scores)
        bounds = np.searchsorted(of, np.arange(n_classes + 1))
        for c in np.flatnonzero(np.diff(bounds)):
            lo, hi = bounds[c], bounds[c + 1]
            members = slice(c * size, (c + 1) * size)
            own = self.members[members]
            within = np.exp(hidden[lo:hi] @ own.T)
            total = within.sum(1)
            hit = rows[: hi - lo], target[lo:hi] - c * size
            found[lo:hi] += np.log(within[hit] / total)
            if steps:
                within /= total[:, None]
                within[hit] -= 1
                back[lo:hi] += within @ own
                steps.move(own, steps.members[members], within.T @ hidden[lo:hi])
        if steps and n:
            back = np.ascontiguousarray((back[:, :-1] * (1 - hidden[:, :-1] ** 2)).T, np.float64)
            for k in range(len(OFFSETS)):
                steps.move_context(k, self.context[k], beside[k], back)
        out = np.empty(n, np.float32)
        out[order] = found
        return out


def targets(block: TextBlock, turn: int, rounds: int) -> np.ndarray:
    """The positions to learn from in one round: every ``rounds``-th word of each text, from another start each time."""
    return np.flatnonzero((np.arange(len(block.starts)) - block.first[block.owners()]) % rounds == turn)


def _trained(docs: DataFrame, network: WindowNetwork, turn: int, rounds: int, rate: float) -> WindowNetwork:
    """One round over all documents: each task's weights, averaged by the words it learned from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = network.with_weights([w.copy() for w in network.weights()])
        random, learned, steps = np.random.default_rng(turn), 0, Steps(own, rate)
        for batch in batches:
            for _, _, block in text_blocks(batch, "text", lower=True):
                words, owners = own.read(block.word_hashes()), block.owners()
                masked = targets(block, turn, rounds)
                random.shuffle(masked)
                size = min(BATCH, max(64, len(masked) // 8))
                for at in range(0, len(masked), size):
                    part = masked[at : at + size]
                    own.predict(own.around(words, owners, part), words[part], steps)
                learned += len(masked)
        flat = np.concatenate([w.ravel() for w in own.weights()]) * np.float32(learned)
        yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()]), pa.array([learned])], ["weights", "n"])

    parts = docs.select("text").mapInArrow(run, "weights binary, n long").where("n > 0").rdd.map(
        lambda r: (np.frombuffer(r.weights, np.float32).astype(np.float64), r.n))
    none = (np.zeros(sum(w.size for w in network.weights())), 0)
    total, n = parts.treeAggregate(none, lambda a, b: (a[0] + b[0], a[1] + b[1]), lambda a, b: (a[0] + b[0], a[1] + b[1]))
    if not n:
        return network
    cuts = np.cumsum([w.size for w in network.weights()])[:-1]
    fresh = [part.reshape(w.shape).astype(np.float32) for part, w in zip(np.split(total / n, cuts), network.weights(), strict=True)]
    return network.with_weights(fresh)


@dataclass
class MaskedModel:
    """A trained network, and how often the corpus has each word (by its hash)."""

    network: WindowNetwork
    counts: DataFrame
    unseen: float   # what a word that the corpus doesn't have counts as


def _start(counts: DataFrame) -> tuple[WindowNetwork, float]:
    """An untrained network for the counted words, and the count of an unseen word."""
    n, word = F.col("n"), F.col("word")
    known = counts.where(n >= KNOWN_FROM).toPandas()
    if len(known) < LEAST_KNOWN:
        known = counts.orderBy(n.desc(), word).limit(LEAST_KNOWN).toPandas()
    known = known.sort_values(["n", "word"], ascending=[False, True])
    words, often = known["word"].to_numpy(np.int64), known["n"].to_numpy(np.int64)
    buckets = RARE_BUCKETS + -(len(words) + RARE_BUCKETS) % class_size(len(words) + RARE_BUCKETS)
    rest = counts
    if len(words):
        rest = counts.where((n < int(often[-1])) | ((n == int(often[-1])) & (word > int(words[-1]))))
    sums = rest.groupBy(F.pmod(word, F.lit(buckets)).alias("bucket")).agg(F.sum(n).alias("n"), F.count("*").alias("words")).toPandas()
    rare = np.ones(buckets)
    rare[sums["bucket"].to_numpy(np.int64)] += sums["n"].to_numpy(np.int64)
    return WindowNetwork.start(words.view(np.uint64), often, rare), min(1.0, buckets / max(1, sums["words"].sum()))


def train(docs: DataFrame, text_column: str = "text", rounds: int = ROUNDS, rate: float = RATE) -> MaskedModel:
    """A model trained on all texts. Its network has weights for every word that is common enough."""
    bound_batches(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    texts = docs.select(docs[text_column].alias("text"))
    counts = word_counts(texts).checkpoint()
    network, unseen = _start(counts)
    for turn in range(rounds):
        network = _trained(texts, network, turn, rounds, rate / (1 + turn))
    return MaskedModel(network, counts, unseen)


def score(docs: DataFrame, model: MaskedModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Summed and mean log-probability of the words of each whole text.

    A null text or one without words has sum 0 and no mean. Repeated rows stay,
    other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    network = model.network

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with what the network says, and one for each rare word in it."""
        for batch in batches:
            for at, to, block in text_blocks(batch, "text", lower=True):
                hashes, owners = block.word_hashes(), block.owners()
                words = network.read(hashes)
                found = np.zeros(len(words))
                for k in range(0, len(words), 2 * BATCH):
                    part = np.arange(k, min(k + 2 * BATCH, len(words)))
                    found[part] = network.predict(network.around(words, owners, part), words[part])
                rare = np.flatnonzero(words >= len(network.hashes))
                found[rare] -= np.log(network.rare)[words[rare] - len(network.hashes)]
                rows = batch.column("row")[at:to].to_numpy()
                sums = np.bincount(owners, found, len(block)).astype(float)
                texts = batch.column("doc_id")[at:to], pa.array(np.diff(block.first).astype(np.int64)), pa.array(sums)
                # The texts' own rows look up a random word, so that they are dealt evenly.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([rows, rows[owners[rare]]])),
                     pa.array(np.concatenate([mix(rows.astype(np.uint64)), hashes[rare]]).view(np.int64)),
                     *(pa.concat_arrays([x, pa.nulls(len(rare), x.type)]) for x in texts)],
                    ["row", "word", "doc_id", "n_words", "log_prob"])

    narrow = docs.select(F.monotonically_increasing_id().alias("row"), docs[id_column].cast("long").alias("doc_id"),
                         docs[text_column].alias("text"))
    parts = narrow.mapInArrow(run, "row long, word long, doc_id long, n_words long, log_prob double")
    own = F.coalesce("log_prob", F.log("n"), F.lit(float(np.log(model.unseen))))
    return (parts.join(model.counts.hint("shuffle_hash"), "word", "left")
            .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.sum(own).alias("log_prob"))
            .select("doc_id", "n_words", "log_prob", F.when(F.col("n_words") > 0, F.col("log_prob") / F.col("n_words")).alias("mean_log_prob")))
