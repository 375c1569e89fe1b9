"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit, a log-odds table over hashed
byte trigrams, says how strongly a text speaks for the bit. A text gets the language whose
codeword costs the least logistic loss over all bits, so a few wrong bits are outvoted.

The bits only compare known languages, and one of them wins for any text. Whether the text is in a
known language at all shows in how likely its trigrams are in the winner, compared with labelled
texts that were left out when those likelihoods were learned.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.batches import bounded_sample, quoted, spare_name, with_computed
from linetally.llm.words import text_slices

BUCKETS = 1 << 12
UNDETERMINED = "und"

# Known texts may fit worse than the poorest hundredth of those left out, by this much a trigram.
LOW_SHARE = 0.01
SLACK = 2.0
# The mean over n trigrams strays by about 1.4 / sqrt(n); short texts are given three times that.
SHORT_TEXT_SLACK = 4.0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    codes: np.ndarray  # language x bit, -1 or 1
    weights: np.ndarray  # bucket x bit
    likelihoods: np.ndarray  # bucket x language, logarithms
    least_fit: np.ndarray  # by language


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language.

    Up to seven languages get every split of the languages into two sides. More get that many
    pseudo-random splits that rows stay far apart.
    """
    if languages <= 7:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        bits = (splits[None, :] >> np.arange(languages)[:, None]) & 1
    else:
        bits = np.random.default_rng(5).integers(0, 2, (languages, 16 * int(np.ceil(np.log2(languages)))))
        bits = bits[:, (bits.min(axis=0) == 0) & (bits.max(axis=0) == 1)]
    return (bits * 2 - 1).astype(np.float32)


def _trigram_counts(column: pa.Array):
    """For each slice of rows: first row and a matrix of counts, row x bucket."""
    fold = np.arange(256, dtype=np.uint32)
    fold[:65] = fold[91:97] = fold[123:128] = 32
    fold[65:91] += 32
    for row, bounds, data in text_slices(column):
        codes = fold[data]
        rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        grams = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
        buckets = ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(20)).astype(np.int64)
        inside = (rows[:-2] == rows[2:]) & (codes[1:-1] != 32)
        counts = np.bincount((rows[:-2] * BUCKETS + buckets)[inside], minlength=(len(bounds) - 1) * BUCKETS)
        yield row, counts.reshape(-1, BUCKETS)


def _shares(counts: np.ndarray) -> np.ndarray:
    return (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)


def _fit(counts: np.ndarray, likelihoods: np.ndarray) -> np.ndarray:
    """Row x language: mean log-likelihood of a trigram, raised for short texts."""
    n = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return counts.astype(np.float32) @ likelihoods / n + SHORT_TEXT_SLACK / np.sqrt(n)


def _least_fit(left_out: DataFrame, languages: Sequence[str], likelihoods: np.ndarray) -> np.ndarray:
    """How well a text has to fit each language, from known texts that taught nothing.

    No text may fit worse than evenly spread trigrams do, which also bounds languages of which no
    text was left out.
    """
    place = {name: i for i, name in enumerate(languages)}

    def fits(batches):
        for batch in batches:
            own = np.array([place[x] for x in batch.column(0).to_pylist()], np.int64)
            for row, counts in _trigram_counts(batch.column(1)):
                part = slice(row, row + len(counts))
                fit = _fit(counts, likelihoods)[np.arange(len(counts)), own[part]]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], pa.array(fit.astype(np.float64))], names=["language", "fit"])

    low = left_out.mapInArrow(fits, "language string, fit double").groupBy("language").agg(F.percentile_approx("fit", LOW_SHARE).alias("fit"))
    least = np.full(len(languages), -np.log(BUCKETS))
    for r in low.collect():
        least[place[r["language"]]] = max(least[place[r["language"]]], r["fit"] - SLACK)
    return least


def train_language_model(
    labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", max_rows: int = 50_000
) -> LanguageModel:
    """Fit the bit classifiers on rows whose language is known.

    At most about ``max_rows`` rows are used, chosen by a hash of ``key``. Trigram counts per
    language are summed in Spark; only that table (languages x 4,096) reaches the driver. Rows
    with a NULL text or language teach nothing; without any row the model has no language. How
    well texts fit is measured on a tenth of them, by a hash of the text, with counts of the rest.
    """
    known = labelled.where(F.col(quoted(text)).isNotNull() & F.col(quoted(language)).isNotNull())
    rows = bounded_sample(known, key, max_rows).select(
        F.col(quoted(language)).alias("language"), F.col(quoted(text)).alias("text")
    )
    rows = rows.withColumn("left_out", F.pmod(F.xxhash64("text", F.lit(23)), F.lit(10)) == 0)

    def count(batches):
        for batch in batches:
            names = batch.column(0).dictionary_encode()
            labels = names.indices.to_numpy() * 2 + batch.column(2).to_numpy(zero_copy_only=False)
            sums = np.zeros((len(names.dictionary) * 2, BUCKETS), np.int64)
            for row, counts in _trigram_counts(batch.column(1)):
                np.add.at(sums, labels[row : row + len(counts)], counts)
            of, bucket = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array(of // 2)), pa.array(of % 2), pa.array(bucket), pa.array(sums[of, bucket])],
                names=["language", "left_out", "bucket", "n"],
            )

    found = (
        rows.mapInArrow(count, "language string, left_out long, bucket long, n long")
        .groupBy("language", "left_out", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .to_pydict()
    )
    languages = tuple(sorted(set(found["language"])))
    counts = np.zeros((2, len(languages), BUCKETS))
    place = {name: i for i, name in enumerate(languages)}
    counts[found["left_out"], [place[x] for x in found["language"]], found["bucket"]] = found["n"]
    codes = codewords(len(languages))
    if not languages:
        return LanguageModel(languages, codes, np.zeros((BUCKETS, 0), np.float32), np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    shares = _shares(counts.sum(axis=0))
    sides = [shares.T @ (codes == side) / np.maximum((codes == side).sum(axis=0), 1) for side in (1, -1)]
    least_fit = _least_fit(rows.where("left_out").select("language", "text"), languages, np.log(_shares(counts[0])).T.astype(np.float32))
    return LanguageModel(languages, codes, np.log(sides[0] / sides[1]).astype(np.float32), np.log(shares).T.astype(np.float32), least_fit)


def _decision(model: LanguageModel, least_lead: float) -> Callable[[pa.Array], list]:
    names = np.array([*model.languages, UNDETERMINED], object)

    def decide(column: pa.Array) -> list:
        chosen = np.full(len(column), len(model.languages))
        score, lead = np.zeros(len(column)), np.zeros(len(column))
        foreign = np.zeros(len(column), bool)
        lettered = np.array([x.is_valid and any(map(str.isalpha, x.as_py())) for x in column], bool)
        for row, counts in _trigram_counts(column):
            if not model.languages:
                break
            evidence = counts.astype(np.float32) @ model.weights
            evidence /= np.sqrt(np.maximum(counts.sum(axis=1), 1))[:, None]
            loss = np.stack([np.logaddexp(0, -evidence * code).sum(axis=1) for code in model.codes], axis=1)
            share = np.exp(loss.min(axis=1, keepdims=True) - loss)
            share /= share.sum(axis=1, keepdims=True)
            part = slice(row, row + len(counts))
            chosen[part], score[part] = share.argmax(axis=1), share.max(axis=1)
            ranked = np.sort(share, axis=1)
            lead[part] = ranked[:, -1] - (ranked[:, -2] if ranked.shape[1] > 1 else 0)
            fit = _fit(counts, model.likelihoods)[np.arange(len(counts)), chosen[part]]
            foreign[part] = fit < model.least_fit[chosen[part]]
        chosen[~lettered] = len(model.languages)
        score[~lettered] = 0
        return [names[chosen].tolist(), score, (lead < least_lead) | foreign | (chosen == len(model.languages))]

    return decide


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text", keep: Sequence[str] = ("doc_id",), least_lead: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` to the columns ``keep``.

    ``lang_pred`` is ``und``, with score 0, for a NULL text and for one without a letter.
    ``score`` is the winner's share against all languages, from 0 to 1. ``ambiguous`` marks a
    text whose winner leads the next language by less than ``least_lead``, a text that fits its
    winner worse than known texts do, as one in a language the model never learned, and every
    ``und``.
    """
    return with_computed(docs, keep, text, "lang_pred string, score double, ambiguous boolean", _decision(model, least_lead))


def drop_unknown_languages(docs: DataFrame, model: LanguageModel, text: str = "text", least_lead: float = 0.01) -> DataFrame:
    """The rows of ``docs`` whose language is known and not ambiguous, with the same columns."""
    decide = _decision(model, least_lead)
    unknown = spare_name(docs, "_unknown")
    judged = with_computed(docs, docs.columns, text, f"{unknown} boolean", lambda column: decide(column)[2:])
    return judged.where(~F.col(unknown)).drop(unknown)
