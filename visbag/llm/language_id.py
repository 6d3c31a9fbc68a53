"""Language identification with error-correcting output codes.

Each language has a codeword. One binary n-gram classifier per bit tells the
languages with a 1 there from those with a 0; the language whose codeword loses
least against all the bits wins, so single wrong bits are outvoted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visbag.functions.names import unused_name
from visbag.llm.bytewise import LOWER, text_blocks
from visbag.session import ship_package

GRAMS = 4096
UNKNOWN = "und"

# Letters in lower case, everything else as a space; bytes above 0x7F belong to letters.
_LETTER = np.full(256, 0x20, np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 per language: all distinct splits for up to 6
    languages, otherwise the most spread of a few fixed random codes."""
    if n < 2:
        return np.zeros((n, 0))
    if n <= 6:
        bits = [[1 if i == 0 or (b >> (i - 1)) & 1 else -1 for i in range(n)] for b in range(2 ** max(n - 1, 0) - 1)]
        return np.array(bits, float).reshape(-1, n).T
    best, apart = None, -1
    for seed in range(50):
        code = np.where(np.random.default_rng(seed).random((n, int(10 * np.log2(n)))) < 0.5, 1.0, -1.0)
        code = code[:, np.abs(code.sum(0)) < n]
        distance = min(int((code[i] != code[j]).sum()) for i in range(n) for j in range(i))
        if distance > apart:
            best, apart = code, distance
    return best


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(document, gram)`` of letter trigrams, word edges included, hashed."""
    low = _LETTER[LOWER[data]]
    accent = np.flatnonzero(data[:-1] == 0xC3) + 1  # capital letters of Latin-1
    accent = accent[(data[accent] < 0x9F) & (data[accent] != 0x97)]
    low[accent] += 0x20
    if len(low) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    wide = low.astype(np.uint32)
    gram = ((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761)) >> np.uint32(20)
    space = low == 0x20
    use = space[:-2].astype(np.int8) + space[1:-1] + space[2:] < 2
    edge = offsets[1:-1]
    for back in (1, 2):
        use[edge[(edge >= back) & (edge - back < len(use))] - back] = False
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:-2]
    return doc[use], gram[use].astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    code: np.ndarray  # language x bit
    weights: np.ndarray  # gram x bit: log odds of the bit being 1

    typical: np.ndarray  # per language: what a trigram of it says for its codeword, on average

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the language of each text, its share of belief, and how much
        its trigrams say for that language, beside what is typical there. The
        last allows for chance in short texts."""
        n = len(offsets) - 1
        doc, gram = _grams(data, offsets)
        margin = np.stack([np.bincount(doc, self.weights[gram, b], n) for b in range(self.weights.shape[1])], 1) if self.weights.shape[1] else np.zeros((n, 0))
        loss = np.logaddexp(0, -margin[:, None, :] * self.code[None]).sum(2)
        belief = np.exp(loss.min(1, keepdims=True) - loss)
        best, grams = loss.argmin(1), np.maximum(np.bincount(doc, minlength=n), 1)
        said = (margin * self.code[best]).sum(1) / grams
        likeness = said / np.maximum(self.typical[best], 1e-9) + 1 / np.sqrt(grams) if self.code.size else np.ones(n)
        return best, (belief / belief.sum(1, keepdims=True)).max(1), likeness


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled`` (``text``, ``lang``); rows without
    either are passed over.

    One pass counts hashed trigrams per language; every bit's classifier is the
    log odds between the two sides of its split, each language weighing alike.
    """
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for row, data, offsets in text_blocks(batch.column(0)):
                doc, gram = _grams(data, offsets)
                names, which = np.unique(langs[row : row + len(offsets) - 1].astype(str), return_inverse=True)
                sums = np.bincount(which[doc] * GRAMS + gram, minlength=len(names) * GRAMS).reshape(-1, GRAMS)
                for name, s in zip(names, sums):
                    totals[str(name)] = totals.get(str(name), 0) + s
        for name, s in totals.items():
            seen = np.flatnonzero(s)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen)), pa.array(seen), pa.array(s[seen])], names=["lang", "gram", "n"])

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect()
    languages = tuple(sorted({r["lang"] for r in counts}))
    table = np.full((len(languages), GRAMS), 0.5)
    for r in counts:
        table[languages.index(r["lang"]), r["gram"]] += r["n"]
    share = table / table.sum(1, keepdims=True)
    code = codewords(len(languages))
    ones, zeros = (code > 0).astype(float), (code < 0).astype(float)
    weights = np.log((ones / ones.sum(0)).T @ share) - np.log((zeros / zeros.sum(0)).T @ share) if code.size else np.zeros((0, GRAMS))
    return LanguageModel(languages, code, np.ascontiguousarray(weights.T), (share @ weights.T * code).sum(1))


def identify_languages(docs: DataFrame, model: LanguageModel, sure: float = 0.6) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1),
    ``lang_ambiguous`` (a score below ``sure``) and ``lang_likeness``: what the
    text's trigrams say for the language found, where 1 is usual. Texts in a
    language that the model hasn't learnt are far from every codeword and get low values.

    Texts that are null or hold no letter are ``und`` with score and likeness 0, as is
    everything under a model without languages. Existing columns of these names
    are replaced; all others are kept.
    """
    ship_package(docs.sparkSession)
    added = ("lang_pred", "lang_score", "lang_likeness", "lang_ambiguous")
    keep = [c for c in docs.columns if c not in added]
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    packed = docs.select(*keep, F.when(known, F.col("text")).alias(unused_name(docs, "_known")))
    schema = T.StructType(
        [*packed.schema.fields[:-1], T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()), T.StructField("lang_likeness", T.DoubleType())]
    )
    names = np.array([*model.languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.num_columns - 1)
            best, score, likeness = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]
            for _, data, offsets in text_blocks(text) if model.languages else ():
                b, s, like = model.predict(data, offsets)
                likeness.append(like)
                best.append(b)
                score.append(s)
            missing = text.is_null().to_numpy(zero_copy_only=False) if model.languages else np.ones(len(text), bool)
            best = np.where(missing, len(names) - 1, np.concatenate(best) if model.languages else 0)
            score = np.where(missing, 0.0, np.concatenate(score) if model.languages else 0)
            likeness = np.where(missing, 0.0, np.concatenate(likeness) if model.languages else 0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names[best], pa.string()), pa.array(score), pa.array(likeness)], names=[f.name for f in schema.fields]
            )

    return packed.mapInArrow(run, schema).withColumn("lang_ambiguous", F.col("lang_score") < sure)


def drop_foreign(docs: DataFrame, sure: float = 0.45) -> DataFrame:
    """``docs`` (``text``, ``lang``) without the texts in a language that the
    labelled ones don't teach, and without those that hold no letter.

    A text goes if it is less like its language than every labelled text is, and
    less than ``sure``; so the labelled ones stay. Without labels nothing stays.
    Columns named like those that ``identify_languages`` adds are replaced.
    """
    named = identify_languages(docs, fit_language_model(docs))
    labelled = named.where((F.col("lang_pred") != UNKNOWN) & F.col("lang").isNotNull())
    least = labelled.agg(F.min("lang_likeness")).first()[0]
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("lang_likeness") >= min(sure, sure if least is None else least))
    return named.where(known).select(*[named[c] for c in docs.columns])


def held_out(folds: int, fold: int) -> Column:
    """Rows set aside from training: a CRC of the id picks the fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))
