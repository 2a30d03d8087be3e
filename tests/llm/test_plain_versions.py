"""Token ids, chat digests and quality verdicts against plain versions, on texts made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter

import tiktoken

from stoplens.llm import byte_bpe, chat, language, repetition


def test_ids_equal_those_of_whole_texts(spark):
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, byte_bpe.read_ranks().splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    random_ = random.Random(6)
    parts = ["it's", " we'll", " one", " word", "  ", "\n", " \n\t", " 12", "345", "é", " ñandú", "😀", " ?!", "<|endoftext|>", "'", " 漢字", " ", "x"]
    texts = ["".join(random_.choices(parts, k=k)) for k in (1, 2, 5, 40, 300, 9_000, 30_000)]
    assert len(texts[-1]) > 3 * byte_bpe.PIECE_CHARS
    rows = spark.createDataFrame([*enumerate(texts), (len(texts), None)], "doc_id long, text string")
    got = [list(r.token_ids) for r in byte_bpe.encode(rows).orderBy("doc_id").collect()]
    assert got == [*map(plain.encode_ordinary, texts), []]


def test_verdicts_of_varied_and_repeated_texts(spark):
    words = [f"word{k}" for k in range(100)]
    texts = {
        "varied": " ".join(words),
        "symbols": " ".join(words[:50]) + " #*$%&|<>",
        "short": " ".join(words[:19]),
        "twice": " ".join(words[:50] * 2),
        "just enough": " ".join(words[:20]),
    }
    rows = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    got = dict(zip(texts, repetition.repetition_quality(rows).orderBy("doc_id").collect(), strict=True))
    assert {name: (r.n_symbols, r.n_repeat_words, r.base_failed, r.kept) for name, r in got.items()} == {
        "varied": (0, 0, False, True), "symbols": (8, 0, False, True), "short": (0, 0, True, False),
        "twice": (0, 100, True, False), "just enough": (0, 0, False, True)}


def test_chat_digests_of_made_up_turns(spark):
    # Turns made up of the template's own control strings and its escape character.
    random_ = random.Random(7)
    parts = ["</s>", "[INST]", " [/INST]", "<<SYS>>", "\\", "\n", " ", "ok", "é😀", "[SAYS]", ""]
    chats = {k: [(role, "".join(random_.choices(parts, k=random_.randrange(8)))) for role in ["user", "assistant"] * random_.randrange(1, 5)]
             for k in range(60)}
    rows = [(k, at, role, text or None) for k, turns in chats.items() for at, (role, text) in enumerate(turns)]
    random_.shuffle(rows)
    got = {r.conv_id: r for r in chat.chat_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(got) == len(chats)
    for k, turns in chats.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (got[k].n_turns, got[k].turns_sha256) == (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (got[k].loss_chars, got[k].loss_sha256) == (len(learned), sha(learned))


def test_languages_equal_those_of_plain_distances(spark):
    # Made-up words of three sets of syllables, some shared.
    random_ = random.Random(8)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ka"], "cc": ["ñe", "lo", "qui", "os"]}
    write = lambda lang, n: " ".join("".join(random_.choices(syllables[lang], k=random_.randrange(1, 4))) for _ in range(n))
    taught = [(k, write(lang, 80), lang) for k, lang in enumerate([*syllables] * 4)]
    profiles = language.learn_profiles(spark.createDataFrame(taught, "doc_id long, text string, lang string"))

    def grams(text):
        """Counts of all n-grams of one to three letters, a blank at each end of a word, numbered as the library does."""
        found = Counter()
        for word in text.split():
            found.update(language.letter_grams(word).tolist())
        return found

    ranks = {}
    for lang in syllables:
        total = sum((grams(text) for _, text, of in taught if of == lang), Counter())
        ranks[lang] = {gram: at for at, gram in enumerate(sorted(total, key=lambda g: (-total[g], g)))}

    def plain(text):
        """The language with the smallest sum of distances between places; equally frequent n-grams share a place."""
        found = grams(text)
        places = {g: sum(n > found[g] for n in found.values()) + (sum(n == found[g] for n in found.values()) - 1) / 2 for g in found}
        size = language.PROFILE_SIZE
        apart = {lang: sum(min(abs(rank[g] - at), size) if g in rank else size for g, at in places.items()) for lang, rank in ranks.items()}
        best = min(apart, key=apart.get)
        return best, 1 - apart[best] / size / len(found)

    for text in [write(lang, n) for lang in syllables for n in (2, 5, 12)]:
        lang, score = profiles.nearest(text)
        assert (lang, round(score, 5)) == (plain(text)[0], round(plain(text)[1], 5))
