"""Language identification with a convolutional network over bytes.

A text is cut into windows of a fixed number of bytes.  Filters of several widths slide
over a window, each keeps its strongest response, and a softmax layer turns these into a
probability for each language.  The network is small, trained in NumPy on the caller's
side from a bounded sample, and sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.tables import rows_of

WINDOW = 256  # bytes
WIDTHS = (2, 3, 4)  # bytes that a filter sees
FILTERS = 8  # of each width
UNKNOWN = "und"
AT_ONCE = 64  # windows whose responses fit a processor's cache


@dataclass
class ByteNetwork:
    """``filters[o, b]`` holds what byte b at offset o adds to each filter's response;
    offsets beyond a filter's width stay zero."""

    languages: list[str]
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Every filter at every place: (window, place, filter)."""
        padded = np.pad(windows, ((0, 0), (0, len(self.filters) - 1)))
        total = self.filters[0][padded[:, :windows.shape[1]]]
        for offset in range(1, len(self.filters)):
            total += self.filters[offset][padded[:, offset:offset + windows.shape[1]]]
        return total

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        parts = []
        for at in range(0, len(windows), AT_ONCE):
            pooled = np.maximum(self.responses(windows[at:at + AT_ONCE]).max(1) + self.bias, 0)
            parts.append(pooled @ self.output + self.output_bias)
        scores = np.concatenate(parts)
        scores -= scores.max(1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def windows_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, the last one of each filled up with zeros, and the number
    of bytes in each text.  Case carries no language, so texts are lower-cased."""
    raw = [t.lower().encode("utf-8", "surrogatepass") for t in texts]
    filled = b"".join(r.ljust(max(1, -(-len(r) // WINDOW)) * WINDOW, b"\0") for r in raw)
    return np.frombuffer(filled, np.uint8).reshape(-1, WINDOW), np.fromiter(map(len, raw), np.int64, len(raw))


def fit(texts: list[str], languages: list[str], epochs: int = 12, seed: int = 0) -> ByteNetwork:
    """Train on labelled texts with Adagrad steps on small batches.

    Each epoch sees the windows in another order and cuts half of them short, so that the
    network also learns texts of a few words.
    """
    names = sorted(set(languages))
    windows, sizes = windows_of(texts)
    per_text = np.maximum(1, -(-sizes // WINDOW))
    target = np.repeat([names.index(x) for x in languages], per_text)
    rng, count = np.random.default_rng(seed), len(WIDTHS) * FILTERS
    model = ByteNetwork(names, rng.normal(0, 0.3, (max(WIDTHS), 256, count)).astype(np.float32),
                        np.zeros(count, np.float32), rng.normal(0, 0.3, (count, len(names))).astype(np.float32),
                        np.zeros(len(names), np.float32))
    seen = np.repeat(WIDTHS, FILTERS)[None, :] > np.arange(max(WIDTHS))[:, None]
    model.filters *= seen[:, None, :]
    weights = [model.filters, model.bias, model.output, model.output_bias]
    squares = [np.full_like(w, 1e-2) for w in weights]
    filters, offsets = np.arange(count), np.arange(max(WIDTHS))
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), AT_ONCE):
            chosen = order[at:at + AT_ONCE]
            batch = windows[chosen].copy()
            short = rng.integers(8, 2 * WINDOW, len(batch))
            batch[np.arange(WINDOW)[None, :] >= short[:, None]] = 0
            responses = model.responses(batch)
            place = responses.argmax(1)
            raw = np.take_along_axis(responses, place[:, None, :], 1)[:, 0] + model.bias
            pooled = np.maximum(raw, 0)
            scores = pooled @ model.output + model.output_bias
            error = np.exp(scores - scores.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(batch)), target[chosen]] -= 1
            error /= len(batch)
            back = (error @ model.output.T) * (raw > 0)
            padded = np.pad(batch, ((0, 0), (0, max(WIDTHS) - 1)))
            into = np.zeros_like(model.filters)
            for offset in offsets:
                bytes_there = np.take_along_axis(padded, place + offset, 1)
                np.add.at(into[offset], (bytes_there, filters[None, :]), back)
            gradients = [into * seen[:, None, :], back.sum(0), pooled.T @ error, error.sum(0)]
            for weight, square, gradient in zip(weights, squares, gradients):
                square += gradient**2
                weight -= 0.1 * gradient / np.sqrt(square)
    return model


def train(labelled: DataFrame, per_language: int = 1000, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> ByteNetwork | None:
    """A network for the languages of ``labelled``, or None if it has no labelled text.

    It learns from a sample of about ``per_language`` texts of each language, chosen by a
    hash of the id, and from one stretch of four windows at a random place of each.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    shares = {r["lang"]: per_language / r["count"] for r in rows.groupBy("lang").count().collect()}
    if not shares:
        return None
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    start = F.pmod(F.xxhash64("id", F.lit("start")), F.greatest(F.lit(1), F.char_length("text") - 4 * WINDOW)) + 1
    sample = rows.where(chance < share).select("id", "lang", F.substr("text", start.cast("int"), F.lit(4 * WINDOW)).alias("text"))
    learned = sorted(sample.collect(), key=lambda r: (r["id"] is None, r["id"], r["text"]))
    return fit([r["text"] for r in learned], [r["lang"] for r in learned]) if learned else None


def identify(docs: DataFrame, model: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` of every document, from all windows of its whole text.

    The score is the geometric mean of the language's probability over the windows, each
    weighted by its bytes, scaled to sum to 1 over the languages.  NULL texts and texts
    without a letter get ``und`` and 0, as does every text if there is no model.  Rows are
    returned one by one; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in rows_of(batches, "doc_id", "text"):
            known = [i for i, t in enumerate(texts) if t is not None and model is not None]
            names, scores = [UNKNOWN] * len(ids), np.zeros(len(ids))
            for at in range(0, len(known), 500):
                part = known[at:at + 500]
                windows, sizes = windows_of([texts[i] for i in part])
                counts = np.maximum(1, -(-sizes // WINDOW))
                ends = np.cumsum(counts)
                weight = np.full(len(windows), float(WINDOW))
                weight[ends - 1] = np.maximum(1, sizes - (counts - 1) * WINDOW)
                total = np.add.reduceat(model.log_probabilities(windows) * weight[:, None], ends - counts)
                mean = np.exp(total / np.maximum(1, sizes)[:, None])
                mean /= mean.sum(1, keepdims=True)
                for i, best, row in zip(part, mean.argmax(1).tolist(), mean):
                    names[i], scores[i] = model.languages[best], row[best]
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(names), pa.array(scores)],
                                  ["doc_id", "lang_pred", "score"])

    letters = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), letters.alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
