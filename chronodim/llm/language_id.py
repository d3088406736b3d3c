"""The language of each text by a byte convolutional network trained in numpy.

A text is cut into windows of ``WINDOW`` bytes. Each byte has a small embedding; filters two to six
bytes wide slide over the window and keep their largest response, and a softmax over these gives the
window's languages. A text gets the mean over all its windows, weighted by their letters, so tables of
numbers or markup inside a text hardly count.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronodim.llm.texts import NO_LETTER, map_texts

WINDOW = 256
DIMENSIONS = 8
WIDTHS = (2, 4, 6)  # even, as prediction looks up pairs of bytes
FILTERS = 16
UNDETERMINED = "und"
# Training reads about this many labelled texts of each language, and this many windows of each text.
SAMPLE_PER_LANGUAGE = 1500
WINDOWS_PER_TEXT = 3
EPOCHS = 3
BATCH = 64
# Windows that go through the network at once.
BLOCK = 64


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, filled up with zero bytes, and each text's first window.

    An empty text has one window of zeros.
    """
    raw = [np.frombuffer(t.encode(), np.uint8) for t in texts.to_pylist()]
    count = np.array([max(1, -(-len(r) // WINDOW)) for r in raw], np.int64)
    first = np.cumsum(count) - count
    out = np.zeros((int(count.sum()), WINDOW), np.uint8)
    flat = out.reshape(-1)
    for start, r in zip((first * WINDOW).tolist(), raw):
        flat[start:start + len(r)] = r
    return out, first


class ByteNetwork:
    """Embedding, filters of several widths, largest response of each, softmax over ``languages``."""

    def __init__(self, languages: list[str], seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.embedding = rng.normal(0, 0.5, (256, DIMENSIONS)).astype(np.float32)
        self.embedding[0] = 0
        self.filters = [rng.normal(0, (w * DIMENSIONS) ** -0.5, (w * DIMENSIONS, FILTERS)).astype(np.float32)
                        for w in WIDTHS]
        self.output = np.zeros((len(WIDTHS) * FILTERS, len(languages)), np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def _weights(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.output, self.bias]

    def _pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Largest response of every filter, and for each width the patches and where they won."""
        vectors = self.embedding[windows]
        pooled, won = [], []
        for width, filters in zip(WIDTHS, self.filters):
            places = WINDOW - width + 1
            patches = np.concatenate([vectors[:, i:i + places] for i in range(width)], 2)
            response = (patches.reshape(-1, width * DIMENSIONS) @ filters).reshape(len(windows), places, FILTERS)
            pooled.append(response.max(1))
            won.append((patches, response))
        return np.maximum(np.concatenate(pooled, 1), 0), won

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.output + self.bias
        raised = np.exp(logits - logits.max(1, keepdims=True))
        return raised / raised.sum(1, keepdims=True)

    @functools.cached_property
    def _pair_responses(self) -> list[list[np.ndarray]]:
        """For each width, what every pair of bytes adds to the responses at each pair of places."""
        tables = []
        for width, filters in zip(WIDTHS, self.filters):
            single = [self.embedding @ filters[i * DIMENSIONS:(i + 1) * DIMENSIONS] for i in range(width)]
            tables.append([(a[:, None] + b).reshape(-1, FILTERS) for a, b in zip(single[::2], single[1::2])])
        return tables

    def shares(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window; the trained weights must not change any more."""
        shares = []
        for i in range(0, len(windows), BLOCK):
            block = windows[i:i + BLOCK].astype(np.int64)
            pairs = block[:, :-1] * 256 + block[:, 1:]
            pooled = []
            for width, tables in zip(WIDTHS, self._pair_responses):
                places = WINDOW - width + 1
                response = tables[0].take(pairs[:, :places], 0)
                for k, table in enumerate(tables[1:], 1):
                    response += table.take(pairs[:, 2 * k:2 * k + places], 0)
                while places > 1:  # the larger of both halves; faster than a maximum over a middle axis
                    half = places // 2
                    np.maximum(response[:, :half], response[:, places - half:places], response[:, :half])
                    places -= half
                pooled.append(response[:, 0])
            shares.append(self._softmax(np.maximum(np.concatenate(pooled, 1), 0)))
        return np.concatenate(shares)

    def _gradients(self, windows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss; a window's gradient reaches the bytes that won the pooling."""
        pooled, won = self._pooled(windows)
        miss = self._softmax(pooled)
        miss[np.arange(len(wanted)), wanted] -= 1
        miss /= len(wanted)
        push = (miss @ self.output.T) * (pooled > 0)
        embedding, filters = np.zeros_like(self.embedding), []
        row = np.arange(len(windows))[:, None]
        for k, (width, (patches, response)) in enumerate(zip(WIDTHS, won)):
            place = response.argmax(1)
            own = push[:, k * FILTERS:(k + 1) * FILTERS]
            filters.append(np.einsum("nfk,nf->kf", patches[row, place], own))
            back = (own[:, :, None] * self.filters[k].T).reshape(len(windows), FILTERS, width, DIMENSIONS)
            for i in range(width):
                np.add.at(embedding, windows[row, place + i], back[:, :, i])
        embedding[0] = 0
        return [embedding, *filters, pooled.T @ miss, miss.sum(0)]

    def train(self, windows: np.ndarray, wanted: np.ndarray, rate: float = 0.01, seed: int = 3) -> None:
        """Adam on the log loss. Every other window is cut short, as many texts are."""
        rng = np.random.default_rng(seed)
        means = [[np.zeros_like(w), np.zeros_like(w)] for w in self._weights()]
        step = 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(windows))
            for rows in np.split(order, range(BATCH, len(order), BATCH)):
                keep = np.where(rng.random(len(rows)) < 0.5, WINDOW, rng.integers(6, WINDOW, len(rows)))
                batch = windows[rows] * (np.arange(WINDOW) < keep[:, None])
                step += 1
                for weight, grad, (mean, square) in zip(self._weights(), self._gradients(batch, wanted[rows]), means):
                    mean += 0.1 * (grad - mean)
                    square += 0.001 * (grad ** 2 - square)
                    size = np.sqrt(square / (1 - 0.999 ** step)) + 1e-8
                    weight -= rate * mean / (1 - 0.9 ** step) / size

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text the index of its likeliest language, and the share of that language."""
        windows, first = windows_of(texts)
        letters = (~NO_LETTER[windows]).sum(1) + 1e-3
        total = np.add.reduceat(self.shares(windows) * letters[:, None], first)
        shares = total / total.sum(1, keepdims=True)
        return shares.argmax(1), shares.max(1)


def labelled_windows(docs: DataFrame, usable: Column, lang: str = "lang", text: str = "text") -> DataFrame:
    """``lang, part`` for windows of about ``SAMPLE_PER_LANGUAGE`` texts of each language.

    Rows are drawn by a hash of ``doc_id``, windows lie evenly over the text. The list of languages is
    small: one count for each is collected.
    """
    known = docs.where(usable & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in docs.where(usable & F.col(lang).isNotNull()).groupBy(lang).count().collect()}
    if not counts:
        return known.select(F.col(lang).alias("lang"), F.col(text).alias("part")).limit(0)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, SAMPLE_PER_LANGUAGE / n)])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col(lang)] * (1 << 30)
    room = F.greatest(F.char_length(text) - WINDOW, F.lit(0))
    parts = F.array_distinct(F.array(*[F.substr(text, (room * i / max(1, WINDOWS_PER_TEXT - 1)).cast("int") + 1, F.lit(WINDOW))
                                       for i in range(WINDOWS_PER_TEXT)]))
    # Rows that repeat an id are drawn together; the limit bounds what they can add.
    return (known.where(drawn).select(F.col(lang).alias("lang"), F.explode(parts).alias("part"))
            .limit(2 * WINDOWS_PER_TEXT * SAMPLE_PER_LANGUAGE * len(counts)))


def train_network(languages: list[str], parts: list[str]) -> ByteNetwork:
    """A network from pieces of text and the language of each."""
    names = sorted(set(languages))
    network = ByteNetwork(names)
    index = {name: i for i, name in enumerate(names)}
    windows, first = windows_of(pa.array(parts, pa.string()))
    network.train(windows[first], np.array([index[name] for name in languages], np.int64))
    return network


def text_languages(docs: DataFrame, usable: Column, lang: str = "lang") -> DataFrame:
    """``doc_id, lang_pred, score`` (0 to 1) for every row of ``docs``.

    The network learns from the ``text`` and ``lang`` of rows for which ``usable`` holds; only the text
    enters a prediction. Texts that are NULL or have no letter get ``und`` and the score 0, and so does
    every text if no row has a language to learn.
    """
    sample = sorted(map(tuple, labelled_windows(docs, usable, lang).collect()))
    if not sample:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(train_network(*map(list, zip(*sample))))

    def work(texts: pa.Array) -> dict[str, object]:
        which, score = shared.value.predict(texts)
        return {"lang_pred": [shared.value.languages[i] for i in which], "score": score.astype(float)}

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = map_texts(docs.select("doc_id", "text", lettered.alias("lettered")), work,
                      "lang_pred string, score double", keep=("doc_id", "lettered"))
    return found.select("doc_id", F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))
