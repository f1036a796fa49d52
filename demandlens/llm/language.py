"""The language of a text, by a sparse linear model over character n-grams.

Texts become TF-IDF vectors of hashed one- to four-letter sequences.  A
multinomial logistic regression is fitted to labelled passages by
follow-the-regularised-leader steps, whose elastic-net penalty leaves most
weights at zero, and its confidence is calibrated on passages it hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Hashed features.
FEATURES = 1 << 16
ORDERS = (1, 2, 3, 4)
#: Labelled rows of each language from which passages are taken for the fit, about.
ROWS_PER_LANGUAGE = 1_500
#: Characters of a training passage; every second one is much shorter.
PASSAGE_CHARS = 400
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_PLAIN = np.full(128, 32, np.uint32)
_PLAIN[97:123] = np.arange(97, 123)


def grams(text: str) -> np.ndarray:
    """The hashed n-grams of a text in lower case; all but letters counts as space."""
    codes = np.frombuffer(f" {text} ".lower().encode("utf-32-le", "replace"), np.uint32)
    ascii_ = codes < 128
    codes = np.where(ascii_, _PLAIN[np.where(ascii_, codes, 0)], codes)
    codes = codes[np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))]
    out, rolled = [], np.zeros(codes.size, np.uint32)
    for n in ORDERS:
        rolled = (rolled[:-1] if n > 1 else rolled) * np.uint32(0x01000193) + codes[n - 1:]
        out.append((rolled * np.uint32(0x9E3779B1)) >> np.uint32(16))
        if rolled.size < 2:
            break
    return np.concatenate(out)


class LanguageModel(NamedTuple):
    """Feature scores by language; the last column holds squared IDF weights."""

    languages: list[str]
    table: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` without a letter."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        used = grams(text)
        if used.size < FEATURES:
            sums = np.ones(used.size, np.float32) @ self.table.take(used, axis=0)
        else:  # memory doesn't grow with a long text
            sums = np.bincount(used, minlength=FEATURES).astype(np.float32) @ self.table
        scores = sums[:-1] / np.sqrt(max(float(sums[-1]), 1e-9)) / self.temperature
        chances = np.exp(scores - scores.max())
        best = int(chances.argmax())
        return self.languages[best], float(chances[best] / chances.sum())


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many rows of ``docs(text)`` each feature occurs, and the number of rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros(FEATURES, np.int64), 0
        seen, few = np.zeros(FEATURES, np.uint8), np.zeros(FEATURES, np.uint8)
        for batch in batches:
            for text in batch["text"]:
                if text:
                    seen[:] = 0
                    seen[grams(text)] = 1
                    few += seen  # small counters are fast, but hold 255 texts at most
                    rows += 1
                    if rows % 255 == 0:
                        total += few
                        few[:] = 0
        total += few
        used = np.flatnonzero(total)
        yield pd.DataFrame({"feature": np.append(used, -1), "rows": np.append(total[used], rows)})

    out, rows = np.zeros(FEATURES, np.int64), 0
    summed = docs.select("text").mapInPandas(count, "feature long, rows long").groupBy("feature").agg(F.sum("rows"))
    for feature, n in summed.collect():
        if feature < 0:
            rows = n
        else:
            out[feature] = n
    return out, rows


def _passages(docs: DataFrame, languages: dict[str, int]) -> list[tuple[str, str]]:
    """A bounded sample of (language, passage), from anywhere in the sampled texts."""
    share = F.create_map(*[F.lit(x) for lang, n in languages.items()
                           for x in (lang, min(1.0, ROWS_PER_LANGUAGE / n))])
    mark = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003))
    start = F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.length("text") - PASSAGE_CHARS)).cast("int") + 1
    rows = (docs.where(mark < share[F.col("lang")] * 1_000_003)
            .select("lang", F.substring("text", start, F.lit(PASSAGE_CHARS)), mark)
            .orderBy(mark, "lang").limit(2 * ROWS_PER_LANGUAGE * len(languages)).collect())
    return [(lang, text if i % 2 else text[:40]) for i, (lang, text, _) in enumerate(rows)]


def fit(docs: DataFrame, rounds: int = 3, alpha: float = 0.5, beta: float = 1.0,
        l1: float = 0.02, l2: float = 0.001) -> LanguageModel:
    """A model of the languages in ``docs(doc_id, text, lang)``.

    Rows without a language or text are left out.  Document frequencies cover all
    rows; the weights are fitted to a sample of about ``ROWS_PER_LANGUAGE`` rows
    of each language.  Without labelled rows the model answers ``und``.
    """
    labelled = docs.where("lang is not null and text is not null")
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 1), np.float32), 1.0)
    frequency, rows = document_frequencies(labelled)
    idf = np.log((1 + rows) / (1 + frequency)) + 0.1
    examples = []
    for lang, text in _passages(labelled, counts):
        used, times = np.unique(grams(text), return_counts=True)
        values = times * idf[used]
        examples.append((used, values / np.sqrt((values * idf[used]).sum()), languages.index(lang)))
    kept_out = examples[::5]
    weights = _follow_leader([e for i, e in enumerate(examples) if i % 5], len(languages), rounds,
                             alpha, beta, l1, l2)
    scores = np.array([values @ weights[used] for used, values, _ in kept_out])
    gold = np.array([g for *_, g in kept_out])
    table = np.concatenate((weights * idf[:, None], (idf ** 2)[:, None]), axis=1)
    return LanguageModel(languages, table.astype(np.float32), _temperature(scores, gold))


def _follow_leader(examples: Sequence, classes: int, rounds: int, alpha: float, beta: float,
                   l1: float, l2: float) -> np.ndarray:
    pulls, squares = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    order = np.random.default_rng(11)
    for _ in range(rounds):
        for i in order.permutation(len(examples)):
            used, values, gold = examples[i]
            n = squares[used]
            weights = leader(pulls[used], n)
            scores = values @ weights
            slope = np.exp(scores - scores.max())
            slope /= slope.sum()
            slope[gold] -= 1
            steps = values[:, None] * slope
            grown = n + steps ** 2
            pulls[used] += steps - (np.sqrt(grown) - np.sqrt(n)) / alpha * weights
            squares[used] = grown
    return leader(pulls, squares)


def _temperature(scores: np.ndarray, gold: np.ndarray) -> float:
    """The divisor of the scores under which the true languages are likeliest."""
    if not gold.size:
        return 1.0

    def loss(t: float) -> float:
        x = scores / t
        top = x.max(axis=1)
        return float((np.log(np.exp(x - top[:, None]).sum(axis=1)) + top - x[np.arange(gold.size), gold]).mean())

    return min(np.geomspace(0.05, 20, 241).tolist(), key=loss)


def identify(text: Column | str, model: LanguageModel) -> Column:
    """(lang, score) of a text column: the likeliest language and its probability.

    Texts are read whole.  Null, empty and letterless texts are ``und`` with score 0.
    """

    @F.pandas_udf("struct<lang:string,score:double>")
    def language(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return language(text)


def keep_identified(docs: DataFrame, min_score: float = 0.3) -> DataFrame:
    """``docs`` without the rows whose language is unknown or less likely than ``min_score``.

    The model is fitted to the labelled rows of ``docs`` itself.
    """
    found = identify("text", fit(docs))
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= min_score))
