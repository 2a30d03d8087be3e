"""Personal data and credentials in texts, found with Spark's own functions alone.

E-mail and IP addresses, card and phone numbers have a form that can be
checked. Passwords, tokens and keys have none, so several weak labelers vote on
every string that might be one: its shape, the word before it, how it is
assigned, how it mixes digits and letters, its length. Expectation-maximisation
estimates from the votes over the whole corpus how reliable each labeler is, and
the resulting probabilities train a classifier that decides on each span.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")

# Each pattern takes a whole run at once and starts only where one can begin, so
# that a very long run costs no more than its length.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){13,18}+(?![\x20-]?[0-9])"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SECRET_WORDS = "password|passwd|passwort|passphrase|pwd|token|secret|key|apikey|api_key|access_key|auth|bearer|credential|login|pin"

# Parts of letters, digits, - and _, joined by single full stops, with at least six
# characters besides these; a full stop at the end belongs to the sentence. The
# string needs a digit, or else a word like "password" before it.
_BEGIN = r"(?<![\p{L}\p{N}_@+-])(?<![A-Za-z0-9_-]\.)(?=(?:\.?[A-Za-z0-9_-]){6})"
_DIGIT = r"(?:\.?[A-Za-z_-])*+\.?[0-9]"
_PARTS = r"[A-Za-z0-9_-]++(?:\.[A-Za-z0-9_-]++)*+(?![\p{L}\p{N}@])"
_WITH_DIGIT = rf"{_BEGIN}(?={_DIGIT}){_PARTS}"
_ANNOUNCED = rf"{_BEGIN}(?!{_DIGIT})(?<=(?i:{_SECRET_WORDS})[\"']?\s{{0,2}}(?:[=:]|is|was)?\s{{0,2}}[\"']?){_PARTS}"
_WORD = "^[A-Z]?[a-z]+$"
_IS = rf"(?:{_SECRET_WORDS})\s+(?:is|was)\s+[\"']?$"

_PLAIN_WORDS = "version|page|chapter|figure|table|section|part|line|no|number|year|isbn|doi|order|item|size|model"
LABELERS = ("shape", "word", "assigned", "mixed", "length")
FEATURES = ("letters", "runs", "size", "before", "near")


def _no_spans() -> Column:
    return F.expr("CAST(array() AS array<struct<start: int, end: int, hit: string, before: string>>)")


def find_spans(text: Column, pattern: str) -> Column:
    """All matches as (start, end, hit, before): code points, end exclusive; before: what leads up to it."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    none = _no_spans()

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["hit"].alias("hit"),
                        F.right(piece["gap"], F.lit(24)).alias("before"))
        return F.when(piece["hit"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def checked_spans(text: Column) -> Column:
    """E-mail and IP addresses, card and phone numbers as (start, kind_no, end), in that order."""
    digits = lambda s: F.regexp_replace(s["hit"], "[^0-9]", "")
    checks: list[tuple[str, Callable[[Column], Column]]] = [
        (_EMAIL, lambda s: F.lit(True)),
        (_IP, lambda s: s["hit"].rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$")),
        (_CARD, lambda s: F.call_function("luhn_check", digits(s))),
        (_PHONE, lambda s: F.length(digits(s)).between(10, 15)),
    ]
    return F.sort_array(F.concat(*(
        _named(F.filter(find_spans(text, pattern), check), k) for k, (pattern, check) in enumerate(checks))))


def _named(spans: Column, kind_no: int) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(kind_no).alias("kind_no"), s["end"].alias("end")))


def _runs(hit: Column) -> Column:
    """How often the string turns from digits to other characters or back, plus one."""
    return F.length(F.regexp_replace(hit, "[0-9]+|[^0-9]+", "x"))


def votes(span: Column) -> dict[str, Column]:
    """Each labeler's opinion of a candidate: true (secret), false, or null for none."""
    hit, before = span["hit"], F.lower(span["before"])
    known = r"^(?:(?:AKIA|ASIA)[0-9A-Z]{16}|(?:ghp|gho|sk|pk|xox[abp])[_-][A-Za-z0-9_-]{16,}|(?:[0-9a-f]{2}){8,}|[0-9A-F]{16,}|eyJ[A-Za-z0-9_-]+(?:\.[A-Za-z0-9_-]+){2})$"
    return {
        "shape": F.when(hit.rlike(rf"^[0-9.-]+$|{_WORD}|\.[a-z]{{2,4}}$"), False).when(hit.rlike(known), True),
        "word": F.when(before.rlike(rf"(?:{_SECRET_WORDS})[^a-z0-9]*$|{_IS}"), True)
                 .when(before.rlike(rf"\b(?:{_PLAIN_WORDS})[^a-z0-9]*$"), False),
        "assigned": F.when(before.rlike(rf"\w\s*[=:]\s*[\"']?$|{_IS}"), True).when(before.rlike(r"[\w,.]\s$"), False),
        "mixed": F.when(_runs(hit) >= 5, True).when(_runs(hit) <= 2, False),
        "length": F.when(F.length(hit) >= 16, True).when(F.length(hit) < 10, False),
    }


def features(span: Column) -> dict[str, Column]:
    """What the final classifier sees of a candidate: a few short categories."""
    hit, before = span["hit"], F.lower(span["before"])
    return {
        "letters": F.when(hit.rlike("^[0-9_.-]+$"), "none").when(hit.rlike(_WORD), "word").when(hit.rlike("^[0-9a-f]+$"), "hex")
                    .when(hit.rlike("^[0-9A-Z]+$"), "upper").when(hit.rlike("^[0-9a-z]+$"), "lower").otherwise("mixed"),
        "runs": F.least(_runs(hit), F.lit(8)).cast("string"),
        "size": F.least(F.floor(F.length(hit) / 4), F.lit(12)).cast("string"),
        "before": F.when(before.rlike(rf"[=:]\s*[\"']?$|{_IS}"), "assigned").when(before.rlike("[\"'(]$"), "quoted").otherwise("text"),
        "near": F.when(before.rlike(_SECRET_WORDS), "secret").otherwise("other"),
    }


@dataclass(frozen=True)
class SecretClassifier:
    """Log-odds of a candidate being a secret: a start value and one for each feature's value."""

    start: float
    weights: dict[tuple[str, str], float]
    reliability: dict[str, tuple[float, float]]
    threshold: float = 0.9

    def accepts(self, span: Column) -> Column:
        """Whether the candidate is at least as likely a secret as the threshold asks."""
        if not self.weights:
            return F.lit(False)
        odds = F.lit(self.start)
        for name, value in features(span).items():
            known = [F.lit(x) for (of, v), w in sorted(self.weights.items()) if of == name for x in (v, w)]
            odds = odds + F.coalesce(F.try_element_at(F.create_map(*known), value), F.lit(0.0))
        return odds >= math.log(self.threshold / (1 - self.threshold))


def _candidates(text: Column) -> Column:
    """All strings that might be secrets; few texts have the words that announce one without digits."""
    announced = F.when(text.rlike(rf"(?i)(?:{_SECRET_WORDS})[^\p{{L}}\p{{N}}]"), find_spans(text, _ANNOUNCED))
    return F.concat(find_spans(text, _WITH_DIGIT), F.coalesce(announced, _no_spans()))


def fit_classifier(docs: DataFrame, text_column: str = "text", rounds: int = 25) -> SecretClassifier:
    """Learn from all texts, without labels, which candidates are secrets.

    The candidates are counted by votes and features in one pass. All that
    follows needs only how often each feature's values meet each combination of
    votes: a few thousand counts at most, however many texts there are. Without
    candidates the classifier accepts nothing.
    """
    span = F.col("span")
    counts = (docs.select(F.explode(_candidates(docs[text_column])).alias("span"))
              .select(*(v.alias(f"vote_{k}") for k, v in votes(span).items()), *(f.alias(k) for k, f in features(span).items()))
              .groupBy(*(f"vote_{k}" for k in LABELERS), *FEATURES).agg(F.count("*").alias("n")))
    voted = F.array(*(f"vote_{k}" for k in LABELERS)).alias("votes")
    each = F.explode(F.array(*(F.struct(F.lit(k).alias("name"), F.col(k).alias("value")) for k in FEATURES))).alias("f")
    met = counts.select(voted, "n", each).groupBy("votes", "f.name", "f.value").agg(F.sum("n").alias("n")).collect()
    if not met:
        return SecretClassifier(0.0, {}, {})
    seen: Counter[tuple[bool | None, ...]] = Counter()
    for r in met:
        if r["name"] == FEATURES[0]:
            seen[tuple(r["votes"])] += r["n"]
    share, yes = 0.2, dict.fromkeys(LABELERS, (0.8, 0.2))

    def likely(votes: tuple[bool | None, ...]) -> float:
        """Probability that a candidate with these votes is a secret."""
        odds = math.log(share / (1 - share))
        for vote, (a, b) in zip(votes, yes.values(), strict=True):
            if vote is not None:
                odds += math.log(a / b) if vote else math.log((1 - a) / (1 - b))
        return 1 / (1 + math.exp(-odds))

    for _ in range(rounds):
        sides = [(v, n * p, n * (1 - p)) for v, n in seen.items() for p in [likely(v)]]
        last, share = share, (sum(x[1] for x in sides) + 1) / (seen.total() + 2)
        yes = {k: tuple((sum(x[side] for x in sides if x[0][i]) + 1) / (sum(x[side] for x in sides if x[0][i] is not None) + 2)
                        for side in (1, 2)) for i, k in enumerate(LABELERS)}
        if abs(last - share) < 1e-6:
            break

    inside: Counter[tuple[str, str]] = Counter()
    outside: Counter[tuple[str, str]] = Counter()
    for r in met:
        p = likely(tuple(r["votes"]))
        inside[r["name"], r["value"]] += r["n"] * p
        outside[r["name"], r["value"]] += r["n"] * (1 - p)
    a, b = (sum(n for (name, _), n in side.items() if name == FEATURES[0]) for side in (inside, outside))
    weights = {f: math.log((inside[f] + 0.5) / (a + 1)) - math.log((outside[f] + 0.5) / (b + 1)) for f in inside}
    return SecretClassifier(math.log((a + 0.5) / (b + 0.5)), weights, yes)


def private_spans(text: Column, classifier: SecretClassifier) -> Column:
    """All spans of personal data in a text as (start, kind_no, end), in that order."""
    both = F.array(F.struct(checked_spans(text).alias("sure"), _candidates(text).alias("maybe")))

    def merge(x: Column) -> Column:
        free = F.filter(x["maybe"], lambda c: classifier.accepts(c) & ~F.exists(
            x["sure"], lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
        return F.sort_array(F.concat(x["sure"], _named(free, KINDS.index("secret"))))

    return F.element_at(F.transform(both, merge), 1)


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind_no"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(docs: DataFrame, classifier: SecretClassifier | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Where each whole text has personal data, and how much of each kind.

    ``spans`` lists kind:start:end by start, then kind, in code points, end
    exclusive; ``base_sha256`` is the hash of the same list without secrets.
    A null text is empty. Without a ``classifier`` one is learned from ``docs``
    first. Repeated rows stay, other columns are ignored.
    """
    classifier = classifier or fit_classifier(docs, text_column)
    text = F.coalesce(docs[text_column], F.lit(""))
    found = docs.select(docs[id_column].cast("long").alias("doc_id"), private_spans(text, classifier).alias("spans"))
    n = lambda k: F.size(F.filter("spans", lambda s: s["kind_no"] == k)).cast("long")
    base = F.filter("spans", lambda s: s["kind_no"] != KINDS.index("secret"))
    return found.select("doc_id", *(n(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)),
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def redact(docs: DataFrame, classifier: SecretClassifier | None = None, text_column: str = "text") -> DataFrame:
    """The documents with each span of personal data replaced by its kind, like ``[EMAIL]``.

    All columns and rows stay; null texts stay null. Of overlapping spans the
    first names the kind and all are covered. ``n_chars``, where there is such a
    column, is counted anew.
    """
    classifier = classifier or fit_classifier(docs, text_column)
    text = docs[text_column]
    labels = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))

    def cover(x: Column) -> Column:
        def step(s: Column, span: Column) -> Column:
            gap = F.substring(x["text"], s["at"] + 1, span["start"] - s["at"])
            fresh = F.struct(span["end"].alias("at"), F.concat(
                s["parts"], F.array(F.concat(gap, F.element_at(labels, span["kind_no"] + 1)))).alias("parts"))
            longer = F.struct(F.greatest(s["at"], span["end"]).alias("at"), s["parts"].alias("parts"))
            return F.when(span["start"] >= s["at"], fresh).otherwise(longer)

        start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<string>)").alias("parts"))
        rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(x["text"], s["at"] + 1, F.length(x["text"])))
        return F.when(F.size(x["spans"]) == 0, x["text"]).otherwise(F.aggregate(x["spans"], start, step, rest))

    one = F.array(F.struct(text.alias("text"), private_spans(text, classifier).alias("spans")))
    clean = docs.withColumn(text_column, F.when(text.isNotNull(), F.element_at(F.transform(one, cover), 1)))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length(clean[text_column]).cast(docs.schema["n_chars"].dataType))
    return clean

