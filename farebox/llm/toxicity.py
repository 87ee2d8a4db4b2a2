"""Toxicity of texts by a weighted finite-state pattern grammar.

Words become symbols: insult, threat, target (the person addressed), negation, reporting verb, clause
end, or other.  Three small transducers then rewrite the insults and threats they read: after a negation
they come out as denied, after a reporting verb as quoted, near a target as aimed.  Composed, they are one
table that reads a text once, so a text is scored on matched clauses, not on isolated words.

Insults are a short list of common words and, for any language, the word beginnings that mark the toxic
rows of a labelled sample and that the common words leave unexplained.  A beginning counts only if chance
would hardly produce it among all the beginnings that are as frequent, and only if it explains rows that
no other one does, so copies of one toxic text do not turn all its words into insults.  The sample also
sets how much a denied, quoted, aimed or plain match weighs.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored

INSULTS = ("bastard", "clown", "coward", "disgusting", "fool", "idiot", "imbecile", "loser", "moron", "pathetic", "scum",
           "stupid", "trash", "vermin", "worthless")
THREATS = ("beat", "burn", "destroy", "hurt", "kill", "murder", "shoot", "stab", "strangle")
TARGETS = ("you", "your", "yours", "yourself", "u", "du", "dich", "dir", "tu", "te", "toi", "vous", "usted", "ustedes")
NEGATIONS = ("not", "never", "no", "isn", "aren", "don", "nicht", "kein", "keine", "pas", "jamais", "nunca")
REPORTS = ("said", "says", "wrote", "called", "claimed", "quoted", "sagte", "disait", "dijo")

_WORD = re.compile(r"[^\W\d_]+|[.!?;:\n]+")
_SHORTEST, _LONGEST = 3, 10
_SCOPE = 3
#: Least share of toxic texts among those with a learned form.
_CLEAR = 0.9


@dataclass(frozen=True)
class Transducer:
    """A finite-state machine that reads a symbol, moves on and writes a symbol."""

    start: object
    steps: dict  # (state, symbol) -> (next state, written symbol); anything else stays and is copied

    def step(self, state: object, symbol: str) -> tuple[object, str]:
        return self.steps.get((state, symbol), (state, symbol))

    def compose(self, after: "Transducer", symbols: set[str]) -> "Transducer":
        """The machine that feeds what this one writes to ``after``."""
        start = (self.start, after.start)
        steps, seen, waiting = {}, {start}, [start]
        while waiting:
            one, two = waiting.pop()
            for symbol in symbols:
                first, written = self.step(one, symbol)
                second, written = after.step(two, written)
                steps[(one, two), symbol] = (first, second), written
                if (first, second) not in seen:
                    seen.add((first, second))
                    waiting.append((first, second))
        return Transducer(start, steps)


def _within(trigger: str, matched: dict[str, str], scope: int) -> Transducer:
    """Rewrites ``matched`` symbols up to ``scope`` words after ``trigger``, within a clause."""
    steps = {}
    for left in range(scope + 1):
        steps[left, trigger] = scope, trigger
        steps[left, "end"] = 0, "end"
        for symbol in ("insult", "threat", "target", "negation", "report", "other", "denied", "quoted"):
            if symbol != trigger:
                steps[left, symbol] = max(left - 1, 0), matched.get(symbol, symbol) if left else symbol
    return Transducer(0, steps)


SYMBOLS = {"insult", "threat", "target", "negation", "report", "other", "end"}
GRAMMAR = (_within("negation", {"insult": "denied", "threat": "denied"}, _SCOPE)
           .compose(_within("report", {"insult": "quoted", "threat": "quoted"}, 3 * _SCOPE), SYMBOLS)
           .compose(_within("target", {"insult": "aimed", "threat": "aimed"}, 2 * _SCOPE), SYMBOLS))
#: What a matched clause weighs before any labels are seen, as toxic rows out of ten.
CLAUSES = {"aimed": 9, "insult": 8, "threat": 4, "denied": 3, "quoted": 3}


@dataclass(frozen=True)
class ToxicityModel:
    """Learned forms and the chances that a text with a kind of clause, or with none, is toxic.

    A form is a word, or with a star the beginning of a longer one; a number after it says how many different
    words of that beginning it takes.
    """

    beginnings: tuple[str, ...]
    chances: dict[str, float]
    without: float

    @cached_property
    def _match(self) -> re.Pattern:
        initials = defaultdict(list)
        for word in (*self._learned, *INSULTS, *THREATS):
            initials[word[0]].append(word[1:-1] + r"\w" if word[-1] == "*" else word[1:] + r"\b")
        return re.compile(r"\b(?:" + "|".join(f"{c}(?:{'|'.join(sorted(rest))})" for c, rest in sorted(initials.items())) + ")")

    @cached_property
    def _symbols(self) -> dict[str, str]:
        lists = {"insult": INSULTS, "threat": THREATS, "target": TARGETS, "negation": NEGATIONS, "report": REPORTS}
        return {word: symbol for symbol, words in lists.items() for word in words}

    @cached_property
    def _learned(self) -> dict[str, float]:
        """What a learned form adds to a clause: one over the number of its words that mark a toxic text."""
        return {form.rstrip("23"): 1 / int(form[-1]) if form[-1] in "23" else 1.0 for form in self.beginnings}

    def clauses(self, text: str | None) -> Counter:
        """How often each kind of clause occurs in the text."""
        text = (text or "").lower()
        found = Counter()
        if not self._match.search(text):
            return found
        state, seen = GRAMMAR.start, set()
        for word in _WORD.findall(text):
            symbol, weight = self._symbols.get(word), 1.0
            if symbol is None and not word[0].isalpha():
                symbol = "end"
            elif symbol is None:
                weight = max((self._learned.get(form, 0.0) for form in _forms(word)), default=0.0)
                symbol = "insult" if weight else "other"
            state, written = GRAMMAR.step(state, symbol)
            if written in CLAUSES and (weight == 1 or word not in seen):
                found[written] += weight
                seen.add(word)
        return Counter({kind: int(times + 0.01) for kind, times in found.items() if times > 0.99})

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic: that not all of its matched clauses are harmless."""
        harmless = 1 - self.without
        for kind, times in self.clauses(text).items():
            harmless *= (1 - self.chances[kind]) ** min(times, 8)
        return 1 - harmless


def _forms(word: str) -> list[str]:
    """The word itself, and each of its beginnings that goes on, marked with a star."""
    return [word, *(f"{word[:n]}*" for n in range(_SHORTEST, min(len(word) - 1, _LONGEST) + 1))]


def _parts(text: str | None) -> set[str]:
    words = {w for w in _WORD.findall((text or "").lower()) if len(w) >= _SHORTEST}
    times = Counter(form for w in words for form in _forms(w))
    return times.keys() | {f"{form}{n}" for form, most in times.items() for n in (2, 3) if n <= most}


def _beginnings(sample: DataFrame) -> tuple[str, ...]:
    """Beginnings of words that mark the toxic texts of ``sample(text, toxic)``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[int(toxic)].update(_parts(text))
        yield pd.DataFrame([(w, seen[1][w], seen[0][w]) for w in seen[0].keys() | seen[1].keys()], columns=["word", "toxic", "clean"])

    sizes = dict(sample.groupBy("toxic").count().collect())
    if not sizes.get(1) or not sizes.get(0):
        return ()
    share = sizes[1] / (sizes[0] + sizes[1])
    counts = stored(sample.mapInPandas(count, "word string, toxic long, clean long").groupBy("word")
                    .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                    .withColumn("texts", F.col("toxic") + F.col("clean")), "beginnings")
    alike = counts.groupBy("texts").agg(F.count(F.lit(1)).alias("alike"))
    part = F.col("toxic") / F.col("texts")
    surprise = F.col("texts") * (part * F.log(part / share) + F.when(part < 1, (1 - part) * F.log((1 - part) / (1 - share))).otherwise(0))
    # Chernoff's bound on the number of beginnings that do as well by chance.
    marked = dict(counts.where((F.col("texts") > 2) & (part > _CLEAR) & (part > share)).join(alike, "texts")
                  .where(F.log("alike") - surprise < math.log(0.1)).select("word", part).collect())

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"words": [sorted(_parts(t) & marked.keys()) for t in batch["text"]]})

    covers = defaultdict(set)
    for i, (words,) in enumerate(sample.where("toxic = 1").mapInPandas(present, "words array<string>").collect()):
        for word in words:
            covers[word].add(i)
    kept = []
    while covers:
        word = max(covers, key=lambda w: (len(covers[w]) * marked[w] ** 4, len(w), w))
        explained = set(covers[word])
        if len(explained) < 3:
            break
        kept.append(word)
        covers = {w: rest for w, rows in covers.items() if (rest := rows - explained)}
    return tuple(sorted(kept))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit the grammar on at most ``most_rows`` labelled rows, chosen by a hash of their ids.

    Rows without a label or text are left out.  Without labels of both kinds the common words alone are used.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("_id"), "_id").limit(most_rows))
    sample = stored(docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).where(F.col(text_col).isNotNull())
                    .select(F.col(text_col).alias("text"), "toxic"), "toxicity_sample")
    common = ToxicityModel((), {}, 0.0)
    unexplained = F.udf(lambda text: not common.clauses(text), "boolean")
    draft = ToxicityModel(_beginnings(stored(sample.where(unexplained("text")), "unexplained")), {}, 0.0)

    def kinds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"kinds": [" ".join(sorted(draft.clauses(t))) for t in batch["text"]], "toxic": batch["toxic"]})

    rows = sample.mapInPandas(kinds, "kinds string, toxic int").groupBy("kinds").agg(F.sum("toxic"), F.count(F.lit(1))).collect()
    counts = {kinds: (toxic, n) for kinds, toxic, n in rows}
    chances = {}
    for kind, prior in CLAUSES.items():
        toxic, n = counts.get(kind, (0, 0))
        chances[kind] = (toxic + prior) / (n + 10)
    toxic, n = counts.get("", (0, 0))
    return ToxicityModel(draft.beginnings, chances, min((toxic + 0.5) / (n + 10), 0.45))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1.  Null and empty texts score as texts without any match."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype(float)

    return docs.withColumn("score", score(F.col(text_col).cast("string")))


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score at least ``limit``, columns as they were."""
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col("text").alias("_text"))
    return score_toxicity(rows, fit_toxicity(docs, labels), "_text").where(F.col("score") < limit).select("_row.*")
