"""Language of texts, by a small convolutional network over bytes.

Each byte has a learned vector; filters of several widths slide over a window
of bytes, the strongest response of each filter is kept, and a softmax over
these responses gives the languages' probabilities.  The network is trained in
numpy on labelled texts.  A text is cut into windows of fixed length, all of
which are classified, and its language is the one with the greatest mean
probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from cellfeed.llm.batches import strings
from cellfeed.llm.samples import smallest_hashes

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
VECTOR = 8
# Training data: documents with the smallest hashes of their ids, and windows at even steps in each.
MAX_DOCUMENTS = 4_000
MAX_WINDOWS = 6
BATCH = 512


def windows_of(text: str) -> np.ndarray:
    """The text's bytes in rows of WINDOW, zeros after the last; rows overlap so that no filter misses a place."""
    data, step = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8), WINDOW - max(WIDTHS) + 1
    rows = max(1, -(-(len(data) - max(WIDTHS) + 1) // step))
    padded = np.zeros((rows - 1) * step + WINDOW, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step]


@dataclass
class ByteNetwork:
    languages: list[str]
    vectors: np.ndarray  # (256, VECTOR)
    filters: list[np.ndarray]  # for each width w: (w * VECTOR, FILTERS)
    bias: np.ndarray  # (widths * FILTERS,)
    out: np.ndarray  # (widths * FILTERS + 1, languages)

    @classmethod
    def start(cls, languages: list[str], seed: int = 3) -> ByteNetwork:
        pick = np.random.default_rng(seed)
        draw = lambda *shape, scale: (pick.standard_normal(shape) * scale).astype(np.float32)
        n = len(WIDTHS) * FILTERS
        filters = [draw(w * VECTOR, FILTERS, scale=(w * VECTOR) ** -0.5) for w in WIDTHS]
        return cls(languages, draw(256, VECTOR, scale=1), filters, np.zeros(n, np.float32), draw(n + 1, len(languages), scale=0.1))

    def _slices(self, bytes_: np.ndarray, width: int) -> np.ndarray:
        """(windows, places, width * VECTOR): the vectors under a filter at each place."""
        x = self.vectors[bytes_]
        return np.concatenate([x[:, k : x.shape[1] - width + 1 + k] for k in range(width)], axis=2)

    def responses(self, bytes_: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's strongest response in each window, and its place."""
        best, places = [], []
        for width, f in zip(WIDTHS, self.filters):
            r = self._slices(bytes_, width) @ f
            places.append(r.argmax(axis=1))
            best.append(np.take_along_axis(r, places[-1][:, None], axis=1)[:, 0])
        return np.concatenate(best, axis=1), places

    def _softmax(self, best: np.ndarray) -> np.ndarray:
        hidden = np.maximum(best + self.bias, 0)
        z = hidden @ self.out[:-1] + self.out[-1]
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def probabilities(self, bytes_: np.ndarray) -> np.ndarray:
        """(windows, languages), a bounded number of windows at a time."""
        out = []
        for k in range(0, len(bytes_), 64):
            x = self.vectors[bytes_[k : k + 64]]
            flat = x.reshape(len(x), -1)
            best = []
            for width, f in zip(WIDTHS, self.filters):
                part = np.lib.stride_tricks.sliding_window_view(flat, width * VECTOR, axis=1)[:, ::VECTOR]
                best.append((part.reshape(-1, width * VECTOR) @ f).reshape(len(x), -1, FILTERS).max(axis=1))
            out.append(self._softmax(np.concatenate(best, axis=1)))
        return np.concatenate(out)

    def fit(self, bytes_: np.ndarray, truth: np.ndarray, epochs: int = 3, rate: float = 0.004, seed: int = 5) -> None:
        """Adam on the cross-entropy of labelled windows."""
        pick, step = np.random.default_rng(seed), 0
        weights = [self.vectors, *self.filters, self.bias, self.out]
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for _ in range(epochs):
            order = pick.permutation(len(truth))
            for k in range(0, len(order), 64):
                step += 1
                rows = order[k : k + 64]
                for w, g, m, v in zip(weights, self._slopes(bytes_[rows], truth[rows]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def _slopes(self, bytes_: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        best, places = self.responses(bytes_)
        hidden = np.maximum(best + self.bias, 0)
        wrong = self._softmax(best)
        wrong[np.arange(len(truth)), truth] -= 1
        wrong /= len(truth)
        out = np.concatenate([hidden.T @ wrong, wrong.sum(axis=0)[None]])
        back = (wrong @ self.out[:-1].T) * (hidden > 0)
        vectors, filters, rows = np.zeros_like(self.vectors), [], np.arange(len(bytes_))[:, None, None]
        for i, (width, f) in enumerate(zip(WIDTHS, self.filters)):
            g = back[:, i * FILTERS : (i + 1) * FILTERS]
            under = bytes_[rows, places[i][:, :, None] + np.arange(width)]  # bytes that gave the response
            x = self.vectors[under].reshape(len(bytes_), FILTERS, -1)
            filters.append(np.einsum("nf,nfd->df", g, x))
            np.add.at(vectors, under, (g[:, :, None] * f.T[None]).reshape(*under.shape, VECTOR))
        return [vectors, *filters, back.sum(axis=0), out]


def scrambled(windows: np.ndarray, seed: int = 9) -> np.ndarray:
    """The windows with the letters a-z exchanged, in each by an order of its own: texts in no known language."""
    tables = np.tile(np.arange(256, dtype=np.uint8), (len(windows), 1))
    first, last = ord("a"), ord("z") + 1
    tables[:, first:last] = first + np.random.default_rng(seed).random((len(windows), last - first)).argsort(axis=1)
    return np.take_along_axis(tables, windows.astype(np.intp), axis=1)


def learn_languages(docs: DataFrame, strangers: bool = False) -> ByteNetwork | None:
    """A network trained on ``docs`` (doc_id, text, lang), or None if no row has a text and a language.

    With ``strangers``, it also learns to tell other languages apart, as
    UNKNOWN, from scrambled copies of every second window.
    """
    known = docs.where("lang is not null and text is not null")
    chosen = smallest_hashes(known.select("doc_id").distinct(), MAX_DOCUMENTS)

    @F.arrow_udf(T.ArrayType(T.BinaryType()))
    def some_windows(text: pa.Array) -> pa.Array:
        out = []
        for w in map(windows_of, strings(text)):
            out.append([r.tobytes() for r in w[:: max(1, -(-len(w) // MAX_WINDOWS))]])
        return pa.array(out, pa.list_(pa.binary()))

    rows = known.join(F.broadcast(chosen), "doc_id").select("doc_id", "lang", some_windows("text").alias("w")).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    if rows.empty:
        return None
    languages = sorted(set(rows["lang"]))
    truth = np.repeat([languages.index(x) for x in rows["lang"]], rows["w"].map(len))
    bytes_ = np.frombuffer(b"".join(w for ws in rows["w"] for w in ws), np.uint8).reshape(-1, WINDOW)
    if strangers:
        languages.append(UNKNOWN)
        bytes_ = np.concatenate([bytes_, scrambled(bytes_[::2])])
        truth = np.concatenate([truth, np.full(len(bytes_) - len(truth), len(languages) - 1)])
    network = ByteNetwork.start(languages)
    network.fit(bytes_, truth)
    return network


def language_of(network: ByteNetwork | None) -> Column:
    """lang_pred and score (mean probability over the windows of the column ``text``).

    A text that is null or has no letter gets ``und`` and score 0, as does every text without a network.
    """

    def classify(text: pa.Array) -> pa.Array:
        texts = strings(text)
        found, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        rows = [k for k, t in enumerate(texts) if network and any(map(str.isalpha, t))]
        while rows:  # texts together up to a bounded number of windows, a long one by itself
            some, windows, n = [], [], 0
            while rows and (not n or n < BATCH):
                some.append(rows.pop())
                windows.append(windows_of(texts[some[-1]]))
                n += len(windows[-1])
            sizes = np.fromiter(map(len, windows), np.int64, len(windows))
            sums = np.add.reduceat(network.probabilities(np.concatenate(windows)), np.cumsum(sizes) - sizes, axis=0)
            mean = sums / sizes[:, None]
            for k, best, score in zip(some, mean.argmax(axis=1), mean.max(axis=1)):
                found[k], scores[k] = network.languages[best], min(float(score), 1.0)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    kind = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return F.arrow_udf(classify, kind).asNondeterministic()("text")


def identify_languages(docs: DataFrame, training: Column) -> DataFrame:
    """doc_id, held_out, lang_pred and score for each row of ``docs``.

    The network learns from rows where ``training`` holds and lang is not null; all others are held_out.
    """
    network = learn_languages(docs.where(training))
    held_out = ~F.coalesce(training, F.lit(False))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(network).alias("l")).select("doc_id", "held_out", "l.*")


def in_known_languages(docs: DataFrame, certain: float = 0.8) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages that ``docs`` is labelled with.

    Texts without letters go, and those that are in another language, or
    garbled, with a probability of at least ``certain``.
    """
    marked = docs.select(F.struct(*docs.columns).alias("row"), language_of(learn_languages(docs, strangers=True)).alias("l"))
    doubtful = (F.col("l.score") > 0) & (F.col("l.score") < certain)
    return marked.where((F.col("l.lang_pred") != UNKNOWN) | doubtful).select("row.*")
