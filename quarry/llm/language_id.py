"""Identify the language of whole texts with error-correcting output codes.

Every language has a codeword. For each bit of the codewords, a logistic regression over
hashed character n-grams predicts the bit. A text gets the language whose codeword costs
least, where each bit's cost is the logistic loss of its prediction, weighted by how well
that bit's classifier did on texts set aside from training. A text is ambiguous if the
second-best language costs nearly the same.

A text is seen as its lower-case (A-Z) UTF-8 bytes. NULL texts and texts without a letter
are ``und``. The model is fitted on a bounded sample and is a small table of weights. If no
text is labelled, there is no language to choose: texts with letters are ``und`` and ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import slices
from quarry.sources.tables import table_path

UNKNOWN = "und"
BUCKETS = 1 << 13
ORDERS = (2, 3, 4)
TEXT_SLICE = 1 << 20
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[9, 10, 13]] = 32


def _grams(data: np.ndarray) -> Iterator[np.ndarray]:
    """The bucket of the n-gram that begins at each byte, for each order."""
    folded = _FOLD[data]
    h = folded.copy()
    for order in range(2, max(ORDERS) + 1):
        h = h[:-1] * np.uint32(0x01000193) ^ folded[order - 1:]
        if order in ORDERS:
            yield ((h * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)).astype(np.int64)


def gram_counts(text: bytes) -> np.ndarray:
    """How many n-grams of the whole text fall into each bucket."""
    counts = np.zeros(BUCKETS)
    for at in range(0, len(text), TEXT_SLICE):
        for grams in _grams(np.frombuffer(text[at:at + TEXT_SLICE + max(ORDERS) - 1], dtype=np.uint8)):
            counts += np.bincount(grams[:TEXT_SLICE], minlength=BUCKETS)
    return counts


def codewords(classes: int) -> np.ndarray:
    """A row of -1 and 1 for each class. Up to six classes get every split into two sides, so any two rows differ in more
    than half of their bits; more classes get random splits."""
    if classes <= 6:
        splits = range(1, max(2, (1 << classes) // 2))
        bits = np.array([[s >> c & 1 for s in splits] for c in range(classes)]).reshape(classes, len(splits))
    else:
        bits = np.random.default_rng(7).integers(0, 2, (classes, 12 * classes.bit_length()))
    return bits * 2.0 - 1


class LanguageModel:
    """Fitted on texts, given as rows ``x`` of n-gram shares (of length 1), and their languages."""

    def __init__(self, x: np.ndarray, langs: Sequence[str], steps: int = 150, rate: float = 30.0, decay: float = 1e-5):
        self.langs = sorted(set(langs))
        self.codes = codewords(len(self.langs))
        y = self.codes[np.searchsorted(self.langs, langs)] if len(x) else np.zeros((0, self.codes.shape[1]))
        test = np.arange(len(x)) % 5 == 4
        w, b = np.zeros((BUCKETS, y.shape[1]), dtype=np.float32), np.zeros(y.shape[1], dtype=np.float32)
        fit, goal = x[~test], y[~test].astype(np.float32)
        speed, shift = np.zeros_like(w), np.zeros_like(b)
        for _ in range(steps if len(fit) else 0):
            slope = -goal / (1 + np.exp(np.clip(goal * (fit @ w + b), -30, 30))) / len(fit)
            speed = 0.9 * speed - rate * (fit.T @ slope + decay * w)
            shift = 0.9 * shift - rate / 10 * slope.sum(axis=0)
            w, b = w + speed, b + shift
        self.weights, self.bias = w, b
        right = ((x[test] @ w + b) * y[test] > 0).mean(axis=0) if test.any() else np.ones(y.shape[1])
        self.trust = np.maximum(right - 0.5, 0.01) / np.maximum(right - 0.5, 0.01).sum()

    def margins(self, texts: Sequence[bytes]) -> np.ndarray:
        """What each bit's classifier says of each text."""
        sums, squares = np.zeros((len(texts), len(self.bias))), np.zeros(len(texts))
        for i, text in enumerate(texts):
            counts = gram_counts(text)
            used = np.flatnonzero(counts)
            sums[i] = counts[used] @ self.weights[used]
            squares[i] = counts[used] @ counts[used]
        return sums / np.maximum(np.sqrt(squares), 1)[:, None] + self.bias

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """(language, score from 0 to 1, ambiguous or not) of each text."""
        known = np.array([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)
        if not self.langs or not known.any():
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), known
        said = self.margins([t.encode() if k else b"" for t, k in zip(texts, known)])
        cost = np.stack([(np.logaddexp(0, -said * code) * self.trust).sum(axis=1) for code in self.codes], axis=1)
        chance = np.exp(cost.min(axis=1, keepdims=True) - cost)  # a cost is a mean negative log-likelihood
        chance = chance ** self.codes.shape[1]
        chance /= chance.sum(axis=1, keepdims=True)
        best = cost.argmin(axis=1)
        second = np.sort(chance, axis=1)[:, -2] if len(self.langs) > 1 else np.zeros(len(texts))
        score = np.where(known, chance.max(axis=1), 0)
        return [self.langs[i] if k else UNKNOWN for i, k in zip(best, known)], score, known & (score - second < 0.02)


def fit_languages(docs: DataFrame, per_language: int = 600, text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model of the languages in ``docs``, from ``per_language`` texts each, chosen by a hash of the text. Whole
    texts are counted in tasks; the driver holds the n-gram counts of that sample alone."""
    labelled = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(
        F.col(lang).alias("lang"), F.xxhash64(text).alias("draw"), F.col(text).cast("binary").alias("text"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    chosen: Column = F.lit(False)
    for name, n in sizes.items():  # hashes are spread evenly, so a range of them holds its share of the texts
        upto = min(int(per_language / n * (1 << 64)) - (1 << 63), (1 << 63) - 1)
        chosen = chosen | ((F.col("lang") == name) & (F.col("draw") <= F.lit(upto)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = []
            for t in batch.column(2):
                counts = gram_counts(t.as_py())
                used = np.flatnonzero(counts)
                grams.append(np.stack([used, counts[used]]).astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(grams, pa.binary())], names=["lang", "draw", "grams"])

    counted = labelled.where(chosen).mapInArrow(count, "lang string, draw bigint, grams binary").distinct()
    rows = counted.orderBy("draw", "grams", "lang").limit(2 * per_language * max(1, len(sizes))).collect()
    x = np.zeros((len(rows), BUCKETS), dtype=np.float32)
    for shares, row in zip(x, rows):
        used, counts = np.frombuffer(row["grams"], dtype=np.uint32).reshape(2, -1)
        shares[used] = counts / max(np.linalg.norm(counts), 1)
    return LanguageModel(x, [r["lang"] for r in rows])


def language_of(spark: SparkSession, text: str, model: LanguageModel) -> Column:
    """(lang, score from 0 to 1, ambiguous) of the texts of a column."""
    shared = spark.sparkContext.broadcast(model)  # a table of BUCKETS rows

    @F.arrow_udf("struct<lang string, score double, ambiguous boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores, unclear = [], [], []
        for part in slices(pc.binary_length(texts).fill_null(0).to_pylist(), TEXT_SLICE):
            a, b, c = shared.value.predict(texts[part].to_pylist())
            langs, scores, unclear = langs + a, scores + b.tolist(), unclear + c.tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(unclear, pa.bool_())],
                                          names=["lang", "score", "ambiguous"])

    return predict(F.col(text))


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, in place of columns of these names."""
    new = {"lang_pred": "lang", "score": "score", "ambiguous": "ambiguous"}
    said = docs.withColumn("_said", language_of(docs.sparkSession, text, model))
    return said.select(*[c for c in docs.columns if c not in new], *[F.col(f"_said.{field}").alias(name) for name, field in new.items()])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a model that saw three of four documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous")
