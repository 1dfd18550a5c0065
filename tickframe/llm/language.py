"""Language identification by interpolated Kneser-Ney models of characters."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickframe.llm.shingles import mix
from tickframe.session import ship_package

ORDER, DISCOUNT, UNKNOWN = 4, 0.75, "und"
_FACTORS = mix(np.arange(1, ORDER + 1, dtype=np.uint64)) | np.uint64(1)
# Nats per symbol above a language's usual texts that it still takes; short texts and those with names or codes need them.
MARGIN = 1.2
# Symbols that are looked up at once.
STEP = 1 << 18


class Level(NamedTuple):
    """One order of all languages' models: n-grams and their contexts by sorted hash, with a column per language."""

    grams: np.ndarray
    log_probs: np.ndarray
    contexts: np.ndarray
    log_backoffs: np.ndarray


class LanguageModel(NamedTuple):
    languages: list[str]
    levels: list[Level]
    # A text whose cross-entropy is above its language's limit is in none of them.
    limits: np.ndarray
    # How much a difference in cross-entropy says, from the calibration texts.
    sharpness: float


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def symbols(text: str | None) -> np.ndarray:
    """The text's letters, lower-cased, with one 0 for all that stands between words and at both ends; empty without a letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    points = np.where(_letters()[points], points, 0)
    if not points.any():
        return points[:0]
    points = np.concatenate(([0], points, [0])).astype(np.uint64)
    return points[(points != 0) | (np.concatenate(([1], points[:-1])) != 0)]


def gram_hashes(points: np.ndarray) -> list[np.ndarray]:
    """For each order from 0, a hash of the n-gram that ends at each symbol; before the start all symbols are 0."""
    found = [np.zeros(len(points), np.uint64)]
    for k in range(min(ORDER, len(points))):
        longer = found[k].copy()
        longer[k:] += points[: len(points) - k] * _FACTORS[k]
        found.append(longer)
    return found + found[-1:] * (ORDER + 1 - len(found))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def log_probabilities(levels: list[Level], hashes: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
    """A row per symbol and a column per language, from the longest n-gram that any language has.

    ``hashes`` and ``contexts`` hold, by order, the n-grams that end at the
    symbol and those that end before it.
    """
    order = len(hashes) - 1
    if not order:  # a symbol that no language has
        return np.broadcast_to(levels[0].log_probs, (len(hashes[0]), levels[0].log_probs.shape[1]))
    level = levels[order]
    at, known = _find(level.grams, hashes[order])
    result = level.log_probs[at]
    if not known.all():
        lost = ~known
        shorter = log_probabilities(levels, [h[lost] for h in hashes[:order]], [c[lost] for c in contexts[:order]])
        at, seen = _find(level.contexts, contexts[order - 1][lost])
        result[lost] = shorter + np.where(seen[:, None], level.log_backoffs[at], 0)
    return result


def _before(hashes: list[np.ndarray]) -> list[np.ndarray]:
    """The n-grams that end one symbol earlier."""
    return [np.concatenate((np.zeros(1, np.uint64), h[:-1])) for h in hashes]


def cross_entropies(model: LanguageModel, text: str | None) -> np.ndarray | None:
    """Nats per symbol of the text under each language's model, or None if it has no letter or there is no model."""
    points = symbols(text)
    if not len(points) or not model.languages:
        return None
    total = np.zeros(len(model.languages))
    for at in range(0, len(points), STEP):
        lead = min(at, ORDER)
        hashes = gram_hashes(points[at - lead : at + STEP])
        part = log_probabilities(model.levels, [h[lead:] for h in hashes], [h[lead:] for h in _before(hashes)])
        total -= part.sum(axis=0, dtype=np.float64)
    return total / len(points)


def train(texts: dict[str, list[str]]) -> list[Level]:
    """Kneser-Ney levels of the languages' texts, interpolated down to single characters.

    The longest n-grams count how often they occur, shorter ones how many
    different symbols they follow.
    """
    grams = [[] for _ in range(ORDER + 1)]  # by order: hash, context, suffix, language, count
    for column, some in enumerate(texts.values()):
        found = [gram_hashes(p) for p in map(symbols, some) if len(p)]
        rows = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.uint64)] * (ORDER + 1)
        before = [np.concatenate(x) for x in zip(*map(_before, found))] if found else rows
        counts = None
        for k in range(ORDER, 0, -1):
            if counts is None:
                keys, first, counts = np.unique(rows[k], return_index=True, return_counts=True)
            else:  # distinct longer n-grams by their suffix
                longer = first
                keys, at, counts = np.unique(rows[k][longer], return_index=True, return_counts=True)
                first = longer[at]
            grams[k].append((keys, before[k - 1][first], rows[k - 1][first], np.full(len(keys), column), counts))
    symbols_known = len(np.unique(np.concatenate([g[0] for g in grams[1]]))) + 1
    empty = np.empty(0, np.uint64)
    levels = [Level(empty, np.full((1, len(texts)), -np.log(symbols_known)), empty, np.zeros((0, len(texts))))]
    for k in range(1, ORDER + 1):
        key, context, suffix, column, count = (np.concatenate(x) for x in zip(*grams[k]))
        keys, first, row = np.unique(key, return_index=True, return_inverse=True)
        contexts, place = np.unique(context, return_inverse=True)
        totals, kinds = np.zeros((2, len(contexts), len(texts)))
        np.add.at(totals, (place, column), count)
        np.add.at(kinds, (place, column), 1)
        backoffs = np.where(totals > 0, DISCOUNT * kinds / np.maximum(totals, 1), 1)
        seen = np.zeros((len(keys), len(texts)))
        seen[row, column] = (count - DISCOUNT) / totals[place, column]
        shorter = np.exp(levels[0].log_probs if k == 1 else levels[k - 1].log_probs[_find(levels[k - 1].grams, suffix[first])[0]])
        probs = seen + backoffs[place[first]] * shorter
        levels.append(Level(keys, np.log(probs).astype(np.float32), contexts, np.log(backoffs).astype(np.float32)))
    return levels


def fit_languages(
    docs: DataFrame, sample: int = 1000, longest: int = 20_000, text: str = "text", doc_id: str = "doc_id", language: str = "lang"
) -> LanguageModel:
    """Learn from at most ``sample`` documents of each language, of at most ``longest`` characters.

    The sample is taken by a hash of ``doc_id`` and is all that reaches the
    driver; documents without a language or text are left out. Without any
    document left the model has no languages, and all text is ``und``. Two
    thirds of the sample make the models. The rest calibrates them: the limit above which a
    text is rejected lies well above the texts of the language, and the
    sharpness makes the right language likeliest.
    """
    short = docs.where(F.char_length(text).between(1, longest)).select(F.col(doc_id).alias("id"), F.col(language).alias("lang"), F.col(text).alias("text"))
    known = short.where("lang is not null and id is not null").select("id", "lang", F.shiftright(F.xxhash64("id"), 48).alias("part"))
    # Only the parts of the hashes' range that make up the sample are ranked.
    parts = known.groupBy("lang", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("lang").orderBy("part")) - F.col("n")
    few = known.join(parts.withColumn("before", before).where(F.col("before") < sample).select("lang", "part"), ["lang", "part"])
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    picked = few.withColumn("rank", rank).where(F.col("rank") <= sample).select("id", "lang", "rank")
    # The ids that are broadcast are no more than the texts that the driver takes.
    rows = short.join(F.broadcast(picked), ["id", "lang"]).toPandas().sort_values(["lang", "rank", "text"])
    if rows.empty:
        return LanguageModel([], [], np.empty(0), 1.0)
    held = rows["rank"] % 3 == 0
    languages = sorted(rows.lang.unique())
    model = LanguageModel(languages, train({x: rows.text[~held & (rows.lang == x)].tolist() for x in languages}), np.full(len(languages), np.inf), 1.0)
    tried = [(languages.index(r.lang), e) for r in rows[held].itertuples() if (e := cross_entropies(model, r.text)) is not None]
    if not tried:
        return model
    right, values = np.array([k for k, _ in tried]), np.stack([e for _, e in tried])
    own = values[np.arange(len(right)), right]
    limits = np.array([own[right == k].mean() + max(8 * own[right == k].std(), MARGIN) if (right == k).any() else np.inf for k in range(len(languages))])

    def loss(sharpness: float) -> float:
        return float(np.mean([-np.log(_shares(e, sharpness)[k] + 1e-9) for k, e in tried]))

    return model._replace(limits=limits, sharpness=min((0.5 * 2**k for k in range(10)), key=loss))


def _shares(entropies: np.ndarray, sharpness: float) -> np.ndarray:
    weights = np.exp(sharpness * (entropies.min() - entropies))
    return weights / weights.sum()


def identified_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct of each text of ``docs``: ``lang``, ``score``, ``entropy`` and ``rejected``.

    ``lang`` has the lowest cross-entropy per symbol and ``score``, from 0 to
    1, is its calibrated probability among the languages. A text is rejected
    if even the best language finds it too unlikely, or if it is null or has
    no letter; only then ``lang`` is ``und``, with score 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tuple(model))  # as large as the sample allows

    @F.pandas_udf("lang string, score double, entropy double, rejected boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(*shared.value)
        for texts in batches:
            rows = []
            for text in texts:
                found = cross_entropies(model, text)
                if found is None:
                    rows.append((UNKNOWN, 0.0, None, True))
                else:
                    best = int(found.argmin())
                    rows.append((model.languages[best], _shares(found, model.sharpness)[best], found[best], bool(found[best] > model.limits[best])))
            yield pd.DataFrame(rows, columns=["lang", "score", "entropy", "rejected"]).astype({"entropy": float})

    return identify(F.col(text))
