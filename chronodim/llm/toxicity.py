"""Toxicity scores by a convolutional text classifier trained in numpy.

A word's vector is the sum of hashed embeddings of the word and of its beginnings, so inflected
and compound forms share what is learnt of their stem. Filters one, two and three words wide
slide over the whole text, and each keeps its largest response. The embeddings start from each
feature's log odds in the labelled texts and are then trained with the filters.

The decision threshold is calibrated for each language, told from the text's own function words,
and moved to one common score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from chronodim.llm.storage import stored
from chronodim.llm.texts import NO_LETTER, Words, map_texts, text_slices, words_of

BUCKETS = 1 << 18
PREFIXES = (3, 4, 5, 6, 7)
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
THRESHOLD = 0.7
# Labelled texts of each class that training reads, the bytes of all of them, and passes over them.
SAMPLE_PER_CLASS = 3000
SAMPLE_BYTES = 128_000_000
EPOCHS = 4
BATCH = 64
# Texts of the smaller class that must share a feature before its log odds count for much.
SMOOTHING = 2.0
FUNCTION_WORDS = {
    "de": "der die das und den von mit ist nicht",
    "en": "the and of to in is that for with",
    "es": "el los que del las por con una para",
    "fr": "les des est dans pour qui une sur pas",
}


@dataclass
class Texts:
    """Texts as feature rows of their distinct words."""

    features: np.ndarray  # distinct word x feature: embedding row
    which: np.ndarray  # by position: distinct word
    first: np.ndarray  # by text: first position; the number of positions at the end
    language: np.ndarray


#: Some texts with their labels.
Batch = tuple[Texts, np.ndarray]


def _language(words: Words) -> np.ndarray:
    """Index of the language with most function words in each text; the last one: none found."""
    counts = np.zeros((len(FUNCTION_WORDS) + 1, len(words.first) - 1), np.int64)
    counts[-1] = 1
    for i, listed in enumerate(FUNCTION_WORDS.values()):
        hashes = words_of(pa.array([listed])).hash
        seen = np.concatenate([[0], np.cumsum(np.isin(words.hash, hashes))])
        counts[i] = 2 * np.diff(seen[words.first])
    return counts.argmax(0)


def features_of(texts: pa.Array) -> Texts:
    words = words_of(texts, lower=True, separators=NO_LETTER)
    _, where, which = np.unique(words.hash, return_index=True, return_inverse=True)
    size = words.end[where] - words.start[where]
    hashes = [words.hash[where]]
    # A word that ends with the prefix has no such beginning: it is that word, not a form of it.
    hashes += [np.where(size > n, words.prefix_hash(where, n) + np.uint64(n), hashes[0]) for n in PREFIXES]
    rows = np.stack([h % np.uint64(BUCKETS) for h in hashes], 1)
    return Texts(rows.astype(np.int32), which.astype(np.int32), words.first, _language(words))


class ConvolutionalClassifier:
    def __init__(self, prior: float = 0.5, seed: int = 5):
        rng = np.random.default_rng(seed)
        shape = (sum(WIDTHS), FILTERS)
        self.embedding = rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.filters = rng.normal(0, 0.1, (DIMENSIONS, *shape)).astype(np.float32)
        self.filters[0] = 1.0 / np.repeat(WIDTHS, WIDTHS)[:, None]
        self.output = np.full(len(WIDTHS) * FILTERS, 1.0 / (len(WIDTHS) * FILTERS), np.float32)
        self.bias = float(np.log(prior / (1 - prior)))
        self.shift = np.zeros(len(FUNCTION_WORDS) + 1)

    def start_from_log_odds(self, batches: list[Batch]) -> None:
        """First dimension: how much more often a feature occurs in toxic texts than in others."""
        counts, texts_of = np.zeros((2, BUCKETS)), np.zeros(2)
        for texts, labels in batches:
            texts_of += np.bincount(labels, minlength=2)
            for i, label in enumerate(labels):
                words = np.unique(texts.which[texts.first[i]:texts.first[i + 1]])
                counts[label, np.unique(texts.features[words])] += 1
        share = counts / texts_of[:, None] + SMOOTHING / texts_of.min()
        self.embedding[:, 0] = np.log(share[1] / share[0])
        self.bias = -float(np.median(np.concatenate([self.logits(texts) for texts, _ in batches])))

    def _pooled(self, texts: Texts, place: np.ndarray | None = None) -> np.ndarray:
        """Largest response of every filter in each text; 0 where the text has too few words.

        ``place`` gets the position where that response begins.
        """
        vectors = self.embedding[texts.features].sum(1)
        response = np.tensordot(vectors, self.filters, 1)[texts.which]
        n, begin, count = len(texts.which), texts.first[:-1], np.diff(texts.first)
        pooled = np.zeros((len(begin), len(WIDTHS), FILTERS), np.float32)
        row = 0
        for k, width in enumerate(WIDTHS):
            some = np.flatnonzero(count >= width)
            if len(some):
                total = np.full((n, FILTERS), -np.inf, np.float32)
                total[:n - width + 1] = sum(
                    response[i:n - width + 1 + i, row + i] for i in range(width))
                for back in range(1, width):  # a window must not run into the next text
                    total[texts.first[1:][count >= back] - back] = -np.inf
                edges = begin[some]
                pooled[some, k] = np.maximum.reduceat(total, edges)
                if place is not None:
                    top = np.repeat(pooled[:, k], count, 0) == total
                    order = np.where(top & np.isfinite(total), np.arange(n)[:, None], n)
                    place[some, k] = np.minimum.reduceat(order, edges)
            row += width
        return pooled.reshape(len(begin), -1)

    def logits(self, texts: Texts) -> np.ndarray:
        return self._pooled(texts) @ self.output + self.bias

    def train(self, batches: list[Batch], rate: float = 0.05) -> None:
        """Adagrad on the logistic loss; a text's gradient reaches the words that won the pooling."""
        squares = [np.full(a.shape, 1e-2, np.float32) for a in (self.embedding, self.filters, self.output)]
        offsets = np.repeat(np.cumsum([0, *WIDTHS[:-1]]), FILTERS)
        for texts, labels in batches:
            place = np.full((len(labels), len(WIDTHS), FILTERS), -1)
            pooled = self._pooled(texts, place)
            place = place.reshape(pooled.shape)
            miss = 1 / (1 + np.exp(-(pooled @ self.output + self.bias))) - labels
            self.bias -= rate * float(miss.mean())
            grads = [np.zeros_like(self.filters), miss @ pooled / len(labels)]
            rows, steps = [], []
            for j in range(len(self.output)):
                won = np.flatnonzero(place[:, j] >= 0)
                push = (miss[won] * self.output[j] / len(labels))[:, None]
                for i in range(WIDTHS[j // FILTERS]):
                    features = texts.features[texts.which[place[won, j] + i]]
                    grads[0][:, offsets[j] + i, j % FILTERS] += (
                        push * self.embedding[features].sum(1)).sum(0)
                    rows.append(features.ravel())
                    steps.append(np.repeat(push * self.filters[:, offsets[j] + i, j % FILTERS],
                                           features.shape[1], 0))
            touched, back = np.unique(np.concatenate(rows), return_inverse=True)
            step = np.zeros((len(touched), DIMENSIONS), np.float32)
            np.add.at(step, back, np.concatenate(steps))
            squares[0][touched] += step ** 2
            self.embedding[touched] -= rate * step / np.sqrt(squares[0][touched])
            for value, grad, square in zip((self.filters, self.output), grads, squares[1:]):
                square += grad ** 2
                value -= rate * grad / np.sqrt(square)

    def calibrate(self, logits: np.ndarray, labels: np.ndarray, language: np.ndarray) -> None:
        """For each language, move the cut with the fewest mistakes to the common threshold."""
        target = np.log(THRESHOLD / (1 - THRESHOLD))
        self.shift[:] = target - best_cut(logits, labels)
        for k in range(len(self.shift)):
            own = language == k
            if np.bincount(labels[own], minlength=2).min() >= 5:
                self.shift[k] = target - best_cut(logits[own], labels[own])

    def scores(self, texts: pa.Array) -> np.ndarray:
        found = features_of(texts)
        logits = self.logits(found) + self.shift[found.language]
        return 1 / (1 + np.exp(-np.clip(logits.astype(float), -30, 30)))


def best_cut(logits: np.ndarray, labels: np.ndarray) -> float:
    """Middle of the gap that separates the classes with the fewest mistakes."""
    order = np.argsort(logits, kind="stable")
    value, label = logits[order], labels[order]
    missed = np.cumsum(label)
    accused = (1 - label).sum() - np.cumsum(1 - label)
    at = int(np.argmin((missed + accused)[:-1]))
    return float(value[at] + value[at + 1]) / 2


def train_classifier(texts: list[str], labels: list[int], seed: int = 5) -> ConvolutionalClassifier:
    """A classifier from labelled texts; without both labels it scores every text alike."""
    marks = np.asarray(labels, np.int64)
    model = ConvolutionalClassifier(seed=seed)
    if len(np.unique(marks)) < 2:
        model.output[:] = 0
        model.bias = 3.0 if marks.any() else -3.0
        return model
    order = np.random.default_rng(seed).permutation(len(marks))
    checked, fitted = order[::5], np.delete(order, np.s_[::5])
    if len(np.unique(marks[checked])) < 2 or len(np.unique(marks[fitted])) < 2:
        checked = fitted = order

    def batches(rows: np.ndarray) -> list[Batch]:
        return [(features_of(pa.array([texts[i] for i in some], pa.large_string())), marks[some])
                for some in np.array_split(rows, -(-len(rows) // BATCH))]

    learnt = batches(fitted)
    model.start_from_log_odds(learnt)
    model.train(learnt * EPOCHS)
    held = batches(checked)
    model.calibrate(np.concatenate([model.logits(found) for found, _ in held]), marks[checked],
                    np.concatenate([found.language for found, _ in held]))
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column, seed: int = 5) -> DataFrame:
    """``doc_id, text, toxic`` of up to ``SAMPLE_PER_CLASS`` rows with either label, drawn by id hash.

    A repeated id counts once for each label. Together the texts take at most ``SAMPLE_BYTES``.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & usable).select("doc_id", "toxic").distinct()
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    drawn = [known.where(F.col("toxic") == k).sort(order, "doc_id").limit(SAMPLE_PER_CLASS)
             for k in (0, 1)]
    # Two bounded samples of ids: small enough to send to every task that reads texts.
    sample = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                    .join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
                    .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")), "labelled-texts")
    so_far = F.sum(F.octet_length("text")).over(Window.orderBy(order, "doc_id", "toxic"))
    kept = sample.select("doc_id", "toxic", so_far.alias("bytes")).where(F.col("bytes") <= SAMPLE_BYTES)
    return sample.join(F.broadcast(kept), ["doc_id", "toxic"], "left_semi").select("doc_id", "text", "toxic")


def _trained(docs: DataFrame, labels: DataFrame, usable: Column) -> Broadcast:
    rows = sorted(labelled_sample(docs, labels, usable).collect())
    model = train_classifier([r.text for r in rows], [r.toxic for r in rows])
    return docs.sparkSession.sparkContext.broadcast(model)


def toxicity_scores(docs: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` for every row of ``docs``.

    ``labels`` has ``doc_id, toxic``; the classifier learns only from its rows for which ``usable``
    holds. Only the text enters a score. NULL, empty and wordless texts get the score of a text in
    which no filter responds; labels other than 0 and 1 are ignored.
    """
    shared = _trained(docs, labels, usable)

    def work(texts: pa.Array) -> dict[str, object]:
        scores = shared.value.scores(texts)
        return {"score": scores, "predicted": (scores >= THRESHOLD).astype(np.int32)}

    return map_texts(docs, work, "score double, predicted int")


def without_toxic_documents(docs: DataFrame, labels: DataFrame, usable: Column) -> DataFrame:
    """The rows of ``docs`` that score below ``THRESHOLD``, all columns unchanged."""
    shared = _trained(docs, labels, usable)

    at = docs.columns.index("text")
    arrow = to_arrow_schema(docs.schema)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(at), "")
            for start, stop in text_slices(texts):
                below = shared.value.scores(texts.slice(start, stop - start)) < THRESHOLD
                kept = batch.slice(start, stop - start).filter(pa.array(below))
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(kept.columns, arrow)], schema=arrow)

    # Whole rows pass through Python: a scoring expression would make the JVM keep every row until its
    # score comes back.
    return docs.mapInArrow(keep, docs.schema)
