"""A text quality classifier learnt from trusted positives and unlabelled text.

A linear model on a few surface measures of a text is fitted by positive-unlabelled
learning: trusted good texts show what good looks like, and any text of the corpus
stands for the mixture of good and bad.  The share of good texts, estimated from the
texts themselves, turns the two into an unbiased risk; its part for bad texts is kept
from falling below zero, so the model cannot win by fitting the sample.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import text_bytes, text_slices, word_hashes

#: Texts of each kind, positive and unlabelled, that a model is fitted on at most.
FIT_ROWS = 8000
ACCEPT = 0.3
#: The share of good texts that the first model assumes; a low one ranks texts well whatever the true share is.
FIRST_SHARE = 0.2
MEASURES = 17
_UPPER, _MARK, _DIGIT, _SPACE = 1, 2, 4, 8
_KIND = np.zeros(256, np.uint8)
_KIND[65:91] = _UPPER
_KIND[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = _MARK
_KIND[48:58] = _DIGIT
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_STOPS = np.isin(np.arange(256), [*b".,;:?'-()\""])


def surface_measures(texts: pa.Array) -> np.ndarray:
    """A row of measures for each text: shares of capitals, marks, digits and repeated words, and word length.

    A few megabytes of text, or one text, are taken apart at a time.
    """
    return np.concatenate([_measured(texts[part]) for part in text_slices(texts)]) if len(texts) else np.zeros((0, MEASURES))


def _measured(texts: pa.Array) -> np.ndarray:
    data, ends = text_bytes(texts)
    begins = np.concatenate([[0], ends[:-1]])
    count = lambda hit: np.add.reduceat(hit, begins, dtype=np.int64)
    kind = _KIND[data]
    hashes, words_to = word_hashes(data, ends)
    again = np.zeros(len(hashes) + 1, np.int64)
    again[2:] = np.cumsum(hashes[1:] == hashes[:-1]) if len(hashes) > 1 else 0
    n_words = np.diff(words_to, prepend=0)
    repeats = np.diff(again[words_to], prepend=0)
    words, size = np.maximum(n_words, 1), np.maximum(ends - begins - 1, 1)
    shares = np.stack([
        count(kind == _UPPER) / size, count((kind == _MARK) & ~_STOPS[data]) / words, count(_STOPS[data]) / words,
        count(kind == _DIGIT) / size, repeats / words], 1)
    return np.concatenate([shares, np.sqrt(shares), np.minimum(shares * 20, 1),
                           np.log1p(words)[:, None] / 10, (size / words)[:, None].clip(0, 30) / 10], 1)


def _measure(texts: pa.Array) -> pa.Array:
    rows = surface_measures(texts)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            steps: int = 3000, rate: float = 0.05, decay: float = 1e-5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise the non-negative unbiased risk of a logistic model; returns weights (bias last), centre and scale.

    With the positives' share `prior`, the risk of bad texts is what the unlabelled texts lose as bad ones, less
    `prior` times what the positives would.  Where that estimate falls below zero, the step undoes it instead.
    """
    centre, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-6
    p, u = (np.c_[(x - centre) / scale, np.ones(len(x))] for x in (positive, unlabelled))
    w, m, v = np.zeros(p.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        p_score, u_score = p @ w, u @ w
        p_prob, u_prob = 1 / (1 + np.exp(-p_score)), 1 / (1 + np.exp(-u_score))
        bad_risk = np.logaddexp(0, u_score).mean() - prior * np.logaddexp(0, p_score).mean()
        bad = u.T @ u_prob / len(u) - prior * (p.T @ p_prob) / len(p)
        good = prior * (p.T @ (p_prob - 1)) / len(p)
        slope = (good + bad if bad_risk >= 0 else -bad) + decay * w
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope ** 2
        w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w, centre, scale


def good_share(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled, from the scores of both.

    Above a score that bad texts don't reach, the unlabelled texts are as many as the positives times that share.
    Of all scores that half of the positives reach, the one with the lowest ratio counts, with room for chance.
    """
    positive, unlabelled = np.sort(positive), np.sort(unlabelled)
    cuts = positive[:len(positive) // 2 + 1]
    p, u = (1 - np.searchsorted(x, cuts) / len(x) for x in (positive, unlabelled))
    chance = sum(np.sqrt(np.log(40) / 2 / len(x)) for x in (positive, unlabelled))
    best = np.argmin((u + chance) / p)
    return float(min(u[best] / p[best], 1))


def held_out(id_column: Column, folds: int = 5) -> Column:
    """Whether a row is kept from the classifier's labels: one in `folds`, by a checksum of the id."""
    return F.crc32(id_column.cast("string")) % folds == 0


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                fit_rows: int = FIT_ROWS) -> Callable[[Column], Column]:
    """Learn to score texts like those of `docs` from `labels` (the id and a 0 or 1); returns a function of a text column.

    The model is fitted on at most `fit_rows` positives and as many unlabelled texts, chosen by a hash of the id;
    labels of held-out rows are never read.  The score is from 0 to 1, and higher is better.  How many
    texts get a low one follows from the texts of `docs`, not from the share of bad labels.
    A null text is scored as an empty one.  Without positive labels every score is the share of good labels, or 0.5
    without any.
    """
    measure = F.arrow_udf(_measure, "array<double>")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("good")).where(
        ~held_out(F.col("id")) & F.col("good").isNotNull())
    prior = known.agg(F.avg("good")).first()[0]
    chosen = [found.orderBy(F.xxhash64("id"), "id").limit(fit_rows).select("id", F.lit(kind).alias("kind")) for found, kind in (
        (known.where("good = 1").select("id").distinct().join(rows.select("id"), "id", "left_semi"), 1),
        (rows.select("id").where(~held_out(F.col("id"))), 0))]
    # The chosen ids are bounded by the limits, so they can be sent to every task.
    sample = rows.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").select("kind", measure("text").alias("m")).collect()
    positive, unlabelled = (np.array([r["m"] for r in sample if r["kind"] == kind]) for kind in (1, 0))
    if not len(positive) or not len(unlabelled):
        return lambda text: F.lit(0.5 if prior is None else float(prior))
    weights, _, scale = fit_positive_unlabelled(positive, unlabelled, FIRST_SHARE)
    share = good_share(*(x @ (weights[:-1] / scale) for x in (positive, unlabelled)))
    weights, centre, scale = fit_positive_unlabelled(positive, unlabelled, share)
    slopes = weights[:-1] / scale
    bias = float(weights[-1] - centre @ slopes)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-(surface_measures(texts) @ slopes + bias).clip(-500, 500))))

    return F.arrow_udf(score, "double")


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  accept: float = ACCEPT, **fit) -> DataFrame:
    """Score the texts of `docs` by a model that `fit_quality` learns from `labels`.

    Returns the id, held_out (its label was not used), score and predicted (1 from
    `accept` on), one row for each row of `docs`.  A row with a null id is scored but
    never learnt from.  An empty table gives an empty result.  Other columns are ignored.
    """
    score = fit_quality(docs, labels, id_col, text_col, **fit)
    return (docs.select(F.col(id_col).alias("id"), score(F.col(text_col)).alias("score"))
            .select(F.col("id").alias(id_col), F.coalesce(held_out(F.col("id")), F.lit(False)).alias("held_out"),
                    "score", (F.col("score") >= accept).cast("int").alias("predicted")))
