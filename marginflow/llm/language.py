"""Language identification with a blended-spectrum string kernel.

A text is the set of its character n-grams of one to three bytes (presence, not counts).  The kernel
of two texts is the size of the common set over the geometric mean of both sizes.  A few labelled
texts serve as Nystroem landmarks, and one ridge regression per language is fitted on the kernel
values; whole batches are scored with two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.llm.common import read

UNDETERMINED = "und"
FEATURES = 8192
BYTES_AT_ONCE = 1 << 20
ROWS_AT_ONCE = 256
#: Digits, punctuation and white space count as one separator; bytes of letters beyond ASCII stay.
CLASSES = np.array([i if i >= 128 or chr(i).isalpha() else 32 for i in range(256)], np.uint32)


def gram_presence(text: str) -> np.ndarray:
    """Which hashed n-grams of one to three bytes the lower-cased text has."""
    present = np.zeros(FEATURES, bool)
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    for at in range(0, len(data), BYTES_AT_ONCE):
        one = CLASSES[data[at : at + BYTES_AT_ONCE + 2]]
        two = one[:-1] * np.uint32(256) + one[1:]
        three = two[:-1] * np.uint32(256) + one[2:]
        for n, gram in enumerate((one, two, three)):
            present[((gram + np.uint32(n << 24)) * np.uint32(2654435761)) >> np.uint32(19)] = True
    return present


@dataclass
class LanguageModel:
    """Landmark texts (one column each, scaled), one weight column and offset per language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, present: np.ndarray) -> np.ndarray:
        size = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
        return (present @ self.landmarks) / size

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Best language and its score, from 0 to 1; ``und`` and 0 for texts without a letter."""
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        rows = [i for i, text in enumerate(texts) if self.languages and text and any(map(str.isalpha, text))]
        for at in range(0, len(rows), ROWS_AT_ONCE):
            part = rows[at : at + ROWS_AT_ONCE]
            values = self.kernel(np.stack([gram_presence(texts[i]) for i in part]).astype(np.float32)) @ self.weights
            best = values.argmax(axis=1)
            for i, k, value in zip(part, best, values[np.arange(len(part)), best]):
                names[i], scores[i] = self.languages[k], min(1.0, max(0.0, (float(value) + 1) / 2))
        return names, scores


def fit(languages: list[str], present: np.ndarray, landmarks_each: int = 40, ridge: float = 1e-2) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regressions on the presence rows of labelled texts."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0), np.float32))
    labels = np.array(languages)
    chosen = np.concatenate([np.flatnonzero(labels == name)[:landmarks_each] for name in names])
    present = present.astype(np.float32)
    scaled = present / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
    between = scaled @ scaled[chosen].T
    values, vectors = np.linalg.eigh(between[chosen].astype(np.float64))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    mapped = between @ root
    target = np.where(labels[:, None] == np.array(names), 1.0, -1.0)
    weight = 1.0 / np.array([(labels == name).sum() for name in labels])  # each language counts alike
    gram = mapped.T @ (mapped * weight[:, None]) + ridge * np.eye(mapped.shape[1]) / len(names)
    solved = np.linalg.solve(gram, mapped.T @ (target * weight[:, None]))
    return LanguageModel(names, np.ascontiguousarray(scaled[chosen].T), (root @ solved).astype(np.float32))


def train(labelled: DataFrame, texts_each: int = 300) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of a DataFrame.

    The fit uses a bounded sample: about ``texts_each`` different whole texts of every language, picked
    by a hash of the text, or all of them if there are fewer.  Copies count once, and texts without a
    letter not at all.  Executors reduce each text to its n-gram bits; only those reach the driver.
    """
    usable = labelled.select("text", "lang", F.xxhash64("text").alias("text_hash")).where(r"lang is not null and text rlike '\\p{L}'")
    different = usable.select("lang", "text_hash").distinct()
    counts = {r["lang"]: r["count"] for r in different.groupBy("lang").count().collect()}
    if not counts:
        return fit([], np.zeros((0, FEATURES)))
    share = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(1.0, texts_each / n))))
    draw = F.pmod(F.xxhash64("text_hash", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            keys = list(zip(batch["lang"], batch["text_hash"]))
            new = {key: text for key, text in zip(keys, batch["text"]) if key not in seen}
            seen.update(new)
            packed = [np.packbits(gram_presence(text)).tobytes() for text in new.values()]
            yield pd.DataFrame({"lang": [k[0] for k in new], "text_hash": [k[1] for k in new], "bits": packed})

    drawn = usable.where(draw < share[F.col("lang")]).mapInPandas(bits, "lang string, text_hash long, bits binary")
    rows = drawn.distinct().collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["bits"])[::-1]))
    present = np.unpackbits(np.frombuffer(b"".join(bytes(r["bits"]) for r in rows), np.uint8).reshape(-1, FEATURES // 8), axis=1)
    return fit([r["lang"] for r in rows], present)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every row, from its whole text alone.

    A null text, or one without a letter, is ``und`` with score 0; so is every text if the model has
    learned no language.  Columns of those names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    score = F.pandas_udf(_scorer(model), "lang string, score double")
    found = docs.select(F.struct(*kept).alias("row"), score("text").alias("found"))
    return found.select("row.*", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("lang_score"))


def _scorer(model: LanguageModel):
    def score(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(texts.tolist())
        return pd.DataFrame({"lang": names, "score": scores})

    return score


def held_out(column: str = "doc_id"):
    """Every fourth document, by checksum of its id, is kept from training."""
    return F.crc32(F.col(column).cast("string")) % 4 == 2


def learn_and_identify(docs: DataFrame) -> DataFrame:
    """Train on the labelled documents that are not held out, then label all."""
    return identify(docs, train(docs.where(~held_out())))


def language_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with a flag for those kept from training."""
    found = learn_and_identify(read(spark, folder, "documents"))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
