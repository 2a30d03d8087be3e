"""Spelling variants: words one letter apart, and the common form that each stands for.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Such an edit leaves at least one half of a word as it is. So each word
gives its two halves, and each word gives, of all the pieces of the same length
that it has, those that lie where a half can be found again: at the same place,
or one further if it is longer. Words that meet in such a piece are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplens.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[A-Za-zÀ-ÿ]+"
# Each step to a more common form takes at least ``ratio`` times its count, so 2**5 steps are more than any count allows.
_DOUBLINGS = 5


def letter_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """A row with the column ``word`` for each run of letters of each text, with all other columns of ``docs``.

    A to Z become lower case, other letters stay as they are. A null text has no runs.
    """
    runs = F.regexp_extract_all(F.translate(docs[text_column], UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select(*[docs[c] for c in docs.columns if c not in (text_column, "word")], F.explode(runs).alias("word"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of different words of ``words`` (word, n) that one edit turns into one another, both ways round.

    Returns word, near and near_n, the count n of the near word.
    """
    # (length of the halved word, part, piece); a half of a word as long as this one, or one shorter, could match here.
    halves = _pieces(0)
    grams = f"{halves}, {_pieces(1)}"
    left = words.selectExpr("word", "n", f"inline(array({halves}))")
    right = words.selectExpr("word as near", "n as near_n", f"inline(array({grams}))")
    # Equally long words meet twice, and a longer one may share both halves: each pair counts once.
    once = F.expr("""(length(word) < length(near) or word < near)
        and (part = 0 or left(word, shiftright(length(word), 1)) <> left(near, shiftright(length(word), 1)))""")
    pairs = left.hint("merge").join(right, ["length", "part", "piece"]).where(once & (F.levenshtein("word", "near", 1) == 1))
    return pairs.selectExpr("inline(array(struct(word, near, near_n), struct(near as word, word as near, n as near_n)))")


def _pieces(less: int) -> str:
    """Where the halves of a word ``less`` characters shorter than ``word`` would lie in it."""
    size = f"length(word) - {less}"
    return (f"struct({size} as length, 0 as part, left(word, shiftright({size}, 1)) as piece), "
            f"struct({size} as length, 1 as part, substr(word, shiftright({size}, 1) + {less + 1}) as piece)")


def spelling_forms(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Each word of ``words`` (a row for each occurrence, column ``word``) with the form it is a variant of.

    Only words of at least ``least_length`` characters and ``least_count``
    occurrences take part. A word's form is the most common word near it, the
    first in code-point order of equals, if that is at least ``ratio`` times as
    common; its root is where following forms ends. Returns word, n, n_near,
    form, form_n and root.

    Null words don't count, other columns are ignored, and an empty table gives no rows.
    """
    checkpoint_root(words.sparkSession)
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    found = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    formed = counts.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n")).checkpoint()

    steps = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(_DOUBLINGS):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return formed.join(steps, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
