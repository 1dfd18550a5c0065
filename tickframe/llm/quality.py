"""Quality of texts by how well dictionaries of good and of bad text compress them."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.session import ship_package

# Texts are compressed in pieces of this size, so that a dictionary counts as much at a long text's end as at its start.
PIECE, DICTIONARY, LEVEL = 1000, 1 << 16, 3
# Added to each text's length, so that a byte more or less means little in a very short one.
LEAST = 10


class QualityModel(NamedTuple):
    """Two dictionaries, and the slope and offset that turn the difference of compressed sizes into a probability."""

    good: bytes
    bad: bytes
    weights: tuple[float, float]


def _pieces(text: str | None) -> list[bytes]:
    raw = (text or "").encode("utf-8", "surrogatepass")
    return [raw[i : i + PIECE] for i in range(0, max(len(raw), 1), PIECE)]


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train on."""
    pieces = [p for t in texts for p in _pieces(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join([b" " * 8, *pieces])[-DICTIONARY:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=False, write_dict_id=False)


def size_differences(texts: list[str | None], model: QualityModel) -> np.ndarray:
    """A row per text: how many bytes more of each of its bytes the good dictionary leaves than the bad one, and 1."""
    good, bad = _compressor(model.good), _compressor(model.bad)
    rows = []
    for text in texts:
        pieces = _pieces(text)
        g, b = (sum(len(c.compress(p)) for p in pieces) for c in (good, bad))
        rows.append(((g - b) / (sum(map(len, pieces)) + LEAST), 1.0))
    return np.array(rows).reshape(-1, 2)


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample: int = 3000, longest: int = 20_000, text: str = "text", doc_id: str = "doc_id", label: str = "quality"
) -> QualityModel:
    """Learn from at most ``sample`` documents of each label, 1 for good and 0 for bad, of at most ``longest`` characters.

    The sample is taken by a hash of ``doc_id`` and is all that reaches the
    driver. Half of it makes the dictionaries; the other half, which they
    haven't seen, calibrates the score. Documents with null or other labels
    are left out; one with several labels counts as bad if one of them is.
    """
    marked = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("id")).agg(F.min(label).alias("label"))
    order = F.xxhash64("id")
    picked = [marked.where(F.col("label") == k).orderBy(order, "id").limit(sample) for k in (0, 1)]
    short = docs.where(F.char_length(text) <= longest).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    # The ids that are broadcast are at most twice the sample's size.
    rows = short.join(F.broadcast(picked[0].union(picked[1])), "id").select("text", "label", order.alias("order")).toPandas()
    rows = rows.sort_values(["order", "text"], ignore_index=True)
    seen = rows.index % 2 == 0
    good, bad = (_dictionary(rows.text[seen & (rows.label == k)].tolist()) for k in (1, 0))
    model = QualityModel(good, bad, (0.0, 0.0))
    held = rows[~seen]
    return model._replace(weights=_logistic(size_differences(held.text.tolist(), model), held.label.to_numpy(float)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression by Newton steps, with a small penalty against infinite ones."""
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights)), x.T @ (y - p) - 1e-3 * weights)
    return tuple(weights.tolist())


def quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """The probability, from 0 to 1, that a text of ``docs`` is good; null counts as empty."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(1 / (1 + np.exp(-np.clip(size_differences(texts.tolist(), model) @ model.weights, -30, 30))))

    return score(F.col(text))
