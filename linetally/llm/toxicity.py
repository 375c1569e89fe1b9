"""Toxicity scores from a sparse logistic regression trained by FTRL-proximal.

A text's features are its hashed words, word pairs and pairs with one word between them, each
counted once. Every coordinate has its own learning rate, and the L1 term keeps most weights at
exactly zero, so the trained model is a short list that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.batches import bounded_sample, quoted, with_computed
from linetally.llm.words import NOT_ALPHANUMERIC, hashed_words, mixed

BITS = 20
BIAS = 1 << BITS


@dataclass(frozen=True)
class ToxicityModel:
    """The weights that are not zero, by feature; ``bias`` is always there."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """For each slice of rows: first row, feature and row of every gram, and the number of rows."""
    shift = np.uint64(64 - BITS)
    for words in hashed_words(column, NOT_ALPHANUMERIC, lower=True):
        rows = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        h = words.hashes
        grams, of = [h >> shift], [rows]
        for gap, seed in ((1, 0x51ED27), (2, 0xA24BAED)):
            same = rows[:-gap] == rows[gap:]
            pair = mixed(h[:-gap] + np.uint64(seed) + (h[gap:] << np.uint64(1)))
            grams.append((pair >> shift)[same])
            of.append(rows[:-gap][same])
        yield words.row, np.concatenate(grams).astype(np.int64), np.concatenate(of), len(words.first) - 1


def _ftrl(examples: list[np.ndarray], labels: np.ndarray, passes: int, rate: float, l1: float, l2: float) -> np.ndarray:
    z, n = np.zeros(BIAS + 1), np.zeros(BIAS + 1)

    def weights(x: np.ndarray) -> np.ndarray:
        zx = z[x]
        free = np.where(x == BIAS, 0.0, l1)
        return np.where(np.abs(zx) <= free, 0.0, (np.sign(zx) * free - zx) / ((1 + np.sqrt(n[x])) / rate + l2))

    order = np.random.default_rng(11)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            x = examples[i]
            w = weights(x)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            before = n[x]
            n[x] = before + g * g
            z[x] += g - (np.sqrt(n[x]) - np.sqrt(before)) / rate * w
    return weights(np.arange(BIAS + 1))


def train_toxicity_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    key: str = "doc_id",
    max_rows: int = 24_000,
    shard_rows: int = 6_000,
    passes: int = 8,
    rate: float = 1.5,
    l1: float = 0.2,
    l2: float = 0.1,
) -> ToxicityModel:
    """Train on rows with a 0/1 label.

    At most about ``max_rows`` rows are used, chosen by a hash of ``key``, in shards of about
    ``shard_rows``. Each shard trains alone in a task; the model is the mean of the shards'
    sparse weights. The L1 threshold is ``l1`` times the root of a shard's rows, as the noise in its
    summed gradients grows with that root. Rows with a NULL label are left out and a NULL text counts as empty. Without
    rows every text scores 0.5.
    """
    rows = bounded_sample(labelled.where(F.col(quoted(label)).isNotNull()), key, max_rows).select(
        F.col(quoted(label)).cast("int").alias("label"), F.col(quoted(text)).alias("text"), F.xxhash64(quoted(key)).alias("place")
    )
    shards = -(-min(rows.count(), 2 * max_rows) // shard_rows)
    if not shards:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)

    def featured(batches):
        for batch in batches:
            for row, grams, of, size in text_features(batch.column(1)):
                both = np.unique(of * BIAS + grams)
                cuts = np.searchsorted(both, np.arange(size + 1) * BIAS)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, size),
                        batch.column(2).slice(row, size),
                        pa.array([(both[a:b] % BIAS).astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    ],
                    names=["label", "place", "grams"],
                )

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("label", "ascending")])
        examples = [np.append(np.frombuffer(x, np.int32), BIAS) for x in table["grams"].to_pylist()]
        w = _ftrl(examples, table["label"].to_numpy(), passes, rate, l1 * len(examples) ** 0.5, l2)
        kept = np.flatnonzero(w)
        return pa.table({"feature": pa.array(kept), "weight": pa.array(w[kept])})

    learned = (
        rows.mapInArrow(featured, "label int, place long, grams binary")
        .withColumn("shard", F.pmod(F.col("place"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(lambda t: fit(t), "feature long, weight double")
        .groupBy("feature")
        .agg((F.sum("weight") / shards).alias("weight"))
        .orderBy("feature")
        .toArrow()
    )
    features, weights = learned["feature"].to_numpy(), learned["weight"].to_numpy()
    plain = features != BIAS
    return ToxicityModel(features[plain], weights[plain], float(weights[~plain].sum()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more likely toxic) and ``predicted`` (1 from 0.5 on).

    A NULL or empty text has no features and gets the score of the bias alone.
    """

    def compute(column: pa.Array) -> list:
        dense = np.zeros(BIAS)
        dense[model.features] = model.weights
        total = np.full(len(column), model.bias)
        for row, grams, of, size in text_features(column):
            hit = np.flatnonzero(dense[grams])
            both = np.unique(of[hit] * BIAS + grams[hit])
            total[row : row + size] += np.bincount(both // BIAS, dense[both % BIAS], size)
        score = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
        return [score, (score >= 0.5).astype(np.int32)]

    return with_computed(docs, keep, text, "score double, predicted int", compute)
