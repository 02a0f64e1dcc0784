"""Identify a text's language with a multinomial logistic regression on its character n-grams.

Features are hashed two- and three-letter sequences, weighted by TF-IDF. The
model is trained with follow-the-regularised-leader, whose elastic-net penalty
leaves most weights at zero. A temperature, fitted on texts left out of the
training, makes its probabilities honest.
"""

from __future__ import annotations

import functools
import sys
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm.storage import carried

BITS = 15
UNKNOWN = "und"
#: A score that is always enough; less is if one in a hundred texts left out of the training has less.
SURE = 0.99


class Model(NamedTuple):
    """Texts that score less than ``least_score`` may be in a language that the model has not learned."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float
    least_score: float


@functools.cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def term_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The features of a text and how often it has them; none if it has no letter."""
    chars = np.frombuffer((" " + (text or "").lower() + " ").encode("utf-32-le", "replace"), np.uint32)
    chars = np.where(_letters()[chars], chars, np.uint32(32))
    chars = chars[np.concatenate([[True], (chars[1:] != 32) | (chars[:-1] != 32)])]
    if len(chars) < 2:
        return np.empty(0, np.int64), np.empty(0)
    pairs = chars[:-1] * np.uint32(0x9E3779B1) + chars[1:] * np.uint32(0x85EBCA77)
    triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + chars[2:] * np.uint32(0x27D4EB2F)
    counts = np.bincount(np.concatenate([pairs, triples]) >> np.uint32(32 - BITS), minlength=1 << BITS)
    seen = np.flatnonzero(counts)
    return seen, counts[seen].astype(float)


def _weighted(seen: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = (1 + np.log(counts)) * idf[seen]
    return x / max(np.linalg.norm(x), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    p = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return p / p.sum(axis=-1, keepdims=True)


def train(docs: DataFrame, per_language: int = 400, rounds: int = 4, alpha: float = 0.5, l1: float = 0.02, l2: float = 0.1, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model | None:
    """Fit a model on labelled texts; None if there are none.

    At most about ``per_language`` texts of each language are used, chosen by a
    hash of their ids (of the text, where there is none); their feature counts are what reaches the driver. A fifth
    of them only serves the temperature and the least score.
    """
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col)).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    share = labelled.groupBy("lang").agg((per_language / F.count("*")).alias("share"))
    chosen = labelled.join(F.broadcast(share), "lang").where("pmod(xxhash64(id), 1000000) < share * 1000000").select("id", "text", "lang")  # a row per language

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [term_counts(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.string()), batch.column(2), pa.array([s.astype("<i4").tobytes() for s, _ in found], pa.binary()), pa.array([c.astype("<f4").tobytes() for _, c in found], pa.binary())], names=["id", "lang", "seen", "counts"])

    rows = chosen.mapInArrow(features, "id string, lang string, seen binary, counts binary").collect()
    rows = [(r.id, r.lang, np.frombuffer(r.seen, "<i4"), np.frombuffer(r.counts, "<f4")) for r in rows if r.seen]
    if not rows:
        return None
    rows.sort(key=lambda r: zlib.crc32(r[0].encode()))  # mixes the languages, alike in every run
    languages = sorted({r[1] for r in rows})
    in_texts = np.bincount(np.concatenate([r[2] for r in rows]), minlength=1 << BITS)
    idf = np.log((1 + len(rows)) / (1 + in_texts)) + 1
    data = [(seen, _weighted(seen, counts, idf), languages.index(lang)) for _, lang, seen, counts in rows]
    held = data[: len(data) // 5]
    z, n = np.zeros((1 << BITS, len(languages))), np.zeros((1 << BITS, len(languages)))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / alpha + l2))

    for _ in range(rounds):
        for seen, x, y in data[len(held) :]:
            w = weights(z[seen], n[seen])
            p = _softmax(x @ w)
            p[y] -= 1
            g = x[:, None] * p
            z[seen] += g - (np.sqrt(n[seen] + g * g) - np.sqrt(n[seen])) / alpha * w
            n[seen] += g * g
    w = weights(z, n)
    temperature, least_score = 1.0, SURE
    if held:
        scores, y = np.array([x @ w[seen] for seen, x, _ in held]), [y for *_, y in held]
        loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(y)), y] + 1e-12).mean()
        temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))
        least_score = min(SURE, float(np.quantile(_softmax(scores / temperature).max(axis=1), 0.01)))
    if len(languages) == 1:  # every text scores 1, whatever its language
        least_score = np.inf
    return Model(languages, idf, w, temperature, least_score)


def identify(docs: DataFrame, model: Model | None, carry: Sequence[str] = (), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for every row.

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text if there is no model. The columns in ``carry`` come back as the
    struct ``carried``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few MB: 2^BITS weights per language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                seen, counts = term_counts(text.as_py())
                p = _softmax(_weighted(seen, counts, m.idf) @ m.weights[seen] / m.temperature) if m and len(seen) else None
                names.append(UNKNOWN if p is None else m.languages[int(p.argmax())])
                scores.append(0.0 if p is None else float(p.max()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), batch.column(2)], names=["doc_id", "lang_pred", "score", "carried"])

    docs = docs.select(F.col(id_col).cast("long"), F.col(text_col), carried(carry))
    return docs.mapInArrow(predict, StructType.fromDDL("doc_id long, lang_pred string, score double").add(docs.schema["carried"]))
