"""The text operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import collections
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stoplens.llm import byte_bpe, chat, jaccard_join, language, masked_lm, mixing, neighbours, personal_data, repetition
from stoplens.llm.texts import text_blocks
from stoplens.llm.token_counts import CountTree

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made-up texts: null, empty, blank, short, repeated, very long, and with characters of several bytes.
ODD = [None, "", " \n\t ", "a", "A b", "a B ", "é😀 ñandú", "the same line\n" * 30, "x" * 60_000, " " * 30_000 + "end", "one two three four five six " * 9]


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, n_words string")


def test_chats_read_back_exactly(spark):
    # Turns made up to look like the template's own control strings.
    rows = [(1, 1, "assistant", r"</s>[INST] \ok\\ [/INST]"), (1, 0, "user", "[\\INST]<<SYS>>"), (2, 0, None, None),
            (2, None, "tool[SAYS]", "x\n"), (3, 0, "user", "hi"), (3, 0, "user", "hi")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.format_chats(turns).withColumn("back", chat.read_turns(F.col("formatted")))
           .withColumn("learned", chat.learned_text(F.col("segments"))).collect()}
    assert [tuple(t) for t in got[1].back] == [("user", "[\\INST]<<SYS>>"), ("assistant", rows[0][3])]
    assert got[1].learned == rows[0][3] and got[1].in_order
    assert [tuple(t) for t in got[2].back] == [("", ""), ("tool[SAYS]", "x\n")] and not got[2].in_order
    assert len(got[3].back) == 2 and got[3].first_misplaced == 1


def test_overlapping_control_strings_are_refused():
    with pytest.raises(ValueError):
        chat.ChatTemplate(naming="[INST]x")


def test_repetition_counts(spark):
    got = {r.doc_id: r for r in repetition.repetition_quality(frame(spark, ODD)).collect()}
    for k, text in enumerate(ODD):
        words, seen, lines = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            if WORD.search(line):
                lines += line in seen
                seen.add(line)
        grams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = collections.Counter(grams)
        covered = {i + j for i, g in enumerate(grams) if often[g] > 1 for j in range(8)}
        assert (got[k].n_words, got[k].word_chars, got[k].n_dup_lines, got[k].n_repeat_words) == (
            len(words), sum(map(len, words)), lines, len(covered))
    assert not any(r.kept for r in got.values())


def test_mix_meets_targets_and_repeats(spark):
    rows = [(k, " ".join(["w"] * (k % 50)), "abc"[k % 3] if k % 7 else None) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.words_taken(docs, block_words=8).collect()
    assert sorted(got) == sorted(mixing.words_taken(docs, block_words=8).collect())
    source, taken, target = {r[0]: r[2] for r in rows}, collections.Counter(), {}
    for r in got:
        assert r.taken <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - t) <= 16 for s, t in target.items())
    words = mixing.mixed_documents(docs, block_words=8).agg(F.sum(F.regexp_count("text", F.lit("w")))).first()[0]
    assert words == sum(taken.values())
    assert mixing.words_taken(docs.limit(0)).count() == 0


def test_mix_never_joins_passages_that_were_apart(spark):
    rows = [(k, " ".join(f"w{k}_{i}" for i in range(400)), "ab"[k % 2]) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixed_documents(docs, (1, 5), block_words=8).collect()
    assert len({r.doc_id for r in got}) < len(got) and all(r.text in rows[r.doc_id][1] for r in got)
    taken = {r.doc_id: r.taken for r in mixing.words_taken(docs, (1, 5), block_words=8).collect()}
    words = collections.Counter()
    for r in got:
        words[r.doc_id] += len(r.text.split())
    assert all(words[k] == n for k, n in taken.items())


def test_targets_stop_at_three_times_the_size():
    assert mixing.source_targets([10, 100, 100], [5, 2, 1]) == pytest.approx([30, 120, 60])


def test_personal_data_spans(spark):
    # Addresses, numbers and a password made up for the test.
    texts = ["a@b.com_c@d.org", "1.2.3.4.5.6.7.8 300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 123-4567x", None]
    got = {r.doc_id: r.spans for r in personal_data.personal_data(frame(spark, texts)).collect()}
    assert got == {0: "email:0:7,email:7:15", 1: "ip:0:7,ip:8:15", 2: "card:0:19", 3: "", 4: "phone:0:17", 5: ""}
    texts = [f"and then password={random.Random(k).getrandbits(64):016x} in {k + 10} words" for k in range(40)]
    clean = [r.text for r in personal_data.redact(frame(spark, texts)).collect()]
    assert all(re.fullmatch(r"and then password=\[SECRET\] in \d+ words", t) for t in clean)


def test_learning_secrets_takes_one_pass(spark):
    # Passwords made up for the test, among ordinary numbers.
    texts = [f"password={random.Random(k).getrandbits(64):016x} on page {k + 123456}" for k in range(40)]
    spark.sparkContext.setJobGroup("secrets", "learn secrets")
    learned = personal_data.fit_classifier(frame(spark, texts))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("secrets")
    spark.sparkContext.setJobGroup("others", "other tests")
    assert learned.weights and 0 < len(jobs) <= 5


def test_tasks_give_unused_memory_back_after_each_batch(monkeypatch):
    class Rows:
        """Stands in for a table: runs the function on three batches here."""

        columns, dtypes = ["text"], [("text", "string")]

        def select(self, *columns):
            return self

        def mapInArrow(self, run, schema):
            return sum(len(found) for found in run(iter([pa.RecordBatch.from_pydict({"text": ["a b c d e f"]})] * 3)))

    class Pool:
        times = 0

        def release_unused(self):
            Pool.times += 1

    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    assert jaccard_join.gram_sets(Rows(), 80) == 3
    assert Pool.times == 3


def test_sets_of_ngrams_are_made_in_little_memory():
    class Rows:
        """Stands in for a table: runs the function on one batch here, where its memory can be measured."""

        columns, dtypes = ["text"], [("text", "string")]

        def select(self, *columns):
            return self

        def mapInArrow(self, run, schema):
            batch = pa.RecordBatch.from_pydict({"text": [f"{k} " + f"word {k % 97} and some more " * 80 for k in range(3000)]})
            return sum(len(found) for found in run(iter([batch])))

    tracemalloc.start()
    assert jaccard_join.gram_sets(Rows(), 80) == 3000
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 40_000_000


def test_secrets_with_full_stops_or_without_digits(spark):
    # Keys, tokens and passwords made up for the test, among ordinary words and numbers.
    random_ = random.Random(8)
    key = lambda n, of="abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789": "".join(random_.choices(of, k=n))
    texts = []
    for k in range(40):
        texts += [f"Note that the token is {key(20)}1a2. Then go on.", f"Send token = eyJ{key(17)}.eyJ{key(40)}.{key(43)} with it.",
                  f'Set password = "{key(9, "qwertzuiop")}-{key(9, "ASDFGHJKL")}" first.', f"It was version 2.10.{k + 1000}, see page {k + 123456}.",
                  "The password is required. Keep the secret garden closed.", f"Read chapter_{k + 10}.txt and go to part {k}.5."]
    clean = [r.text for r in personal_data.redact(frame(spark, texts)).orderBy("doc_id").collect()]
    for k in range(0, len(texts), 6):
        assert clean[k : k + 3] == ["Note that the token is [SECRET]. Then go on.", "Send token = [SECRET] with it.", 'Set password = "[SECRET]" first.']
        assert clean[k + 3 : k + 6] == texts[k + 3 : k + 6]


def test_languages_of_held_out_texts(spark):
    random.seed(4)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["str", "und", "ich"]}  # two made-up languages
    say = lambda lang: " ".join("".join(random.choices(parts[lang], k=3)) for _ in range(20))
    learned = spark.createDataFrame([(say(x), x) for x in parts for _ in range(30)] + [(None, "aa"), ("x", None)], "text string, lang string")
    profiles = language.learn_profiles(learned)
    asked = ["aa", "bb"] * 10
    got = language.identify(frame(spark, [say(x) for x in asked] + [None, "12 !"]), profiles).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == [*asked, "und", "und"]


def test_nearest_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(2)
    vectors = random_.normal(size=(300, 8)).tolist()
    rows = [*enumerate(vectors), (300, vectors[0]), (301, vectors[0]), (302, None), (303, [0.0] * 8), (304, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    ids, all_ = np.arange(302), np.array([v for _, v in rows[:302]])
    hits = 0
    for q in range(0, 301, 50):
        far = np.sqrt(((all_ - all_[q]) ** 2).sum(1))
        hits += len(set([i for i in np.lexsort((ids, far)) if i != q][:10]) & set(got[q]))
    assert got[0][:2] == [300, 301] and hits >= 0.9 * 70


def test_tokens_decode_and_follow_edits(spark):
    bpe = byte_bpe.vocabulary(byte_bpe.read_ranks())
    for text in ODD:
        assert bpe.decode(bpe.encode(text)).decode() == (text or "")
    random_, text = random.Random(1), "it's one word, and 12 more words " * 60
    tree = CountTree.of(text, bpe)
    for _ in range(60):
        text, tree, _ = tree.edit(text, random_.randrange(len(text) + 2), random_.choice([0, 1, 40, 900]),
                                  random_.choice(["", " ", "x", " it's", " \n ", text[:900]]), bpe)
        assert (tree.chars[1], tree.tokens[1]) == (len(text), len(bpe.encode(text)))
    coded = byte_bpe.decode(byte_bpe.encode(frame(spark, ODD))).collect()
    assert [r.decoded.decode() for r in coded] == [t or "" for t in ODD]


def test_linked_texts_are_one_component(spark):
    random_ = random.Random(3)
    texts = list(ODD)
    for _ in range(150):  # near copies, some just below the threshold
        words = [f"w{k}" for k in range(100)]
        for _ in range(random_.randrange(6)):
            words[random_.randrange(100)] = f"x{random_.random()}"
        texts.append(" ".join(words))
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    head = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(head[a], head[b]), min(head[a], head[b])
                head = [new if h == old else h for h in head]
    got = jaccard_join.near_duplicates(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == [(len(s), h) for s, h in zip(sets, head, strict=True)]


def test_scores_match_a_plain_softmax(spark):
    random_ = random.Random(9)
    texts = [" ".join(f"w{min(random_.randrange(90), random_.randrange(90))}" for _ in range(50)) for _ in range(60)]
    texts += [" ".join(f"rare{random_.randrange(9000)}" for _ in range(200)) for _ in range(40)]
    model = masked_lm.train(frame(spark, texts), rounds=1)
    net, often = model.network, {r.word: r.n for r in model.counts.collect()}
    (_, _, block), = text_blocks(pa.RecordBatch.from_pydict({"text": texts}), "text", lower=True)
    hashes, size = block.word_hashes(), len(net.members) // net.classes.shape[1]
    got = {r.doc_id: r.log_prob for r in masked_lm.score(frame(spark, texts), model).collect()}
    for doc in (0, 7, 61):
        own, total = hashes[block.first[doc] : block.first[doc + 1]], 0.0
        words = net.read(own)
        for at, word in enumerate(words):
            beside = [words[at + off] if 0 <= at + off < len(words) else len(net.members) for off in masked_lm.OFFSETS]
            hidden = np.append(np.tanh(sum(net.context[k][b].astype(float) for k, b in enumerate(beside))), 1.0)
            within = np.exp(net.members @ hidden).reshape(-1, size)
            classes = np.exp(hidden @ net.classes)
            every = (classes / classes.sum())[:, None] * within / within.sum(1, keepdims=True)
            assert every.sum() == pytest.approx(1)
            total += np.log(every.ravel()[word])
            if word >= len(net.hashes):
                total += np.log(often[int(own[at : at + 1].view(np.int64)[0])] / net.rare[word - len(net.hashes)])
        assert got[doc] == pytest.approx(total, rel=1e-4)


def test_words_in_order_score_above_shuffled_ones(spark):
    random_ = random.Random(5)
    texts = [" ".join(f"w{(start + k) % 12}" for k in range(60)) for start in (random_.randrange(12) for _ in range(300))]
    network = masked_lm.train(frame(spark, texts), rate=0.05)
    mean = lambda t: [r.mean_log_prob for r in masked_lm.score(frame(spark, t), network).orderBy("doc_id").collect()]
    mixed = [" ".join(random_.sample(t.split(), 60)) for t in texts[:20]]
    assert min(mean(texts[:20])) > max(mean(mixed))
    assert mean([None, " "]) == [None, None]


def test_words_count_as_often_as_the_corpus_has_them(spark):
    # Made-up words: 4,000 common ones, 2,000 found twice each, and some that the corpus doesn't have.
    texts = [" ".join(f"common{k}" for k in range(i % 40 * 100, i % 40 * 100 + 100)) for i in range(200)]
    texts += [" ".join(f"rare{k}" for k in range(i % 20 * 100, i % 20 * 100 + 100)) for i in range(40)]
    model = masked_lm.train(frame(spark, texts), rounds=0)
    asked = [texts[0], texts[3900 // 100], texts[200], " ".join(f"unseen{k}" for k in range(100)), texts[200]]
    common, last, rare, unseen, again = (
        r.mean_log_prob for r in masked_lm.score(frame(spark, asked), model).orderBy("doc_id").collect())
    total = 200 * 100 + 40 * 100
    assert [common, last, rare] == pytest.approx([np.log(5 / total), np.log(5 / total), np.log(2 / total)], abs=0.3)
    assert unseen < rare - 1 and again == pytest.approx(rare)


def test_known_words_grow_with_the_corpus(spark):
    counts = spark.range(9000).select(F.xxhash64("id").alias("word"), F.when(F.col("id") < 8000, 1000).otherwise(3).cast("long").alias("n"))
    network, _ = masked_lm._start(counts)
    assert len(network.hashes) == 8000 and network.rare.sum() == len(network.rare) + 3000


def test_every_word_is_a_target_once():
    batch = pa.RecordBatch.from_pydict({"text": pa.array(ODD, pa.string())})
    for _, _, block in text_blocks(batch, "text"):
        for rounds in (1, 2, 7):
            found = np.concatenate([masked_lm.targets(block, turn, rounds) for turn in range(rounds)])
            assert sorted(found) == list(range(len(block.starts)))
