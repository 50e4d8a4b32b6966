"""Toxicity: a bidirectional gated recurrent network with attention pooling, in numpy.

A text is read in overlapping windows of words. Each word enters as a word input (how strongly the
word itself marks toxic texts) and as character inputs (the same for its character n-grams, so an
inflected or unseen form of an insult is still recognised). A gated recurrent network reads the
window in both directions, attention pools its states, and a logistic unit scores the window. The
score of a text is that of its highest window, so one insult in a long text counts.

Only document labels exist. Training therefore takes from each toxic document the window that the
current network scores highest, and from each clean document the windows that come nearest to a
false alarm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.language import held_out
from tillwise.llm.texts import Words, lower_ascii, mixed, rows_where, shingles_of, span_hashes, text_blocks, words_of

WINDOW = 32
STRIDE = 16
HIDDEN = 6
INPUTS = 4
TRAINING_TEXTS = 4000
"""At most this many labelled texts of each class are read for training."""

TABLE_BITS = 20
THRESHOLD = 0.3


@dataclass
class Evidence:
    """How strongly hashed words and character n-grams mark toxic texts, each from 0 to about 1."""

    words: np.ndarray
    chars: np.ndarray


def _trimmed(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of words without punctuation (ASCII) before and after them."""
    visible = (data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))
    at = np.arange(len(data))
    following = np.minimum.accumulate(np.where(visible, at, len(data))[::-1])[::-1]
    preceding = np.maximum.accumulate(np.where(visible, at, -1))
    starts = np.minimum(following[words.starts], words.stops)
    return starts, np.maximum(preceding[words.stops - 1] + 1, starts)


def word_keys(block) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block; of its distinct words the table keys of the word and of its character
    n-grams (with the number of the distinct word each belongs to); and the distinct word of each."""
    words = words_of(block)
    data = lower_ascii(block.data)
    starts, stops = _trimmed(data, words)
    _, first, distinct = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, stops = starts[first], stops[first]
    shift = np.uint64(64 - TABLE_BITS)
    keys = span_hashes(data, starts, stops) >> shift
    grams, owners = [], []
    for size in (4, 5, 6):  # each n-gram at the beginning of a word, and 5-grams inside it
        longer = np.flatnonzero(stops - starts >= size)
        grams.append(mixed(span_hashes(data, starts[longer], starts[longer] + size) + np.uint64(1)) >> shift)
        owners.append(longer)
    counts = np.maximum(stops - starts - 5, 0)
    inner = np.repeat(starts + 1, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    grams.append(span_hashes(data, inner, inner + 5) >> shift)
    owners.append(np.repeat(np.arange(len(starts)), counts))
    return words, keys, np.concatenate(grams), np.concatenate(owners), distinct


def _evidence(toxic: np.ndarray, clean: np.ndarray, toxic_texts: int, clean_texts: int) -> np.ndarray:
    """A cautious log ratio of the shares of toxic and clean texts that hold a feature: its lower
    bound, so that a feature of one or two toxic texts says little. 0 where it speaks for nothing."""
    ratio = np.log((toxic + 0.5) / (toxic_texts + 1)) - np.log((clean + 0.5) / (clean_texts + 1))
    doubt = 1.6 * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5) * (clean > 0))
    return (np.clip(ratio - doubt, 0, 5) / 5 * (toxic > 1)).astype(np.float32)


def learn_evidence(texts: pa.Array, labels: np.ndarray) -> Evidence:
    """Count the texts of each class that hold each hashed word and n-gram."""
    counts = np.zeros((2, 2, 1 << TABLE_BITS), np.int32)
    for block in text_blocks(texts):
        words, keys, grams, owners, distinct = word_keys(block)
        by_gram = np.argsort(owners, kind="stable")
        ends = np.searchsorted(owners[by_gram], np.arange(len(keys) + 1))
        for row in range(block.last - block.first):
            own = np.unique(distinct[words.row_starts[row] : words.row_starts[row + 1]])
            label = labels[block.first + row]
            counts[label, 0, np.unique(keys[own]).astype(np.int64)] += 1
            held = np.concatenate([by_gram[ends[i] : ends[i + 1]] for i in own]) if len(own) else own
            counts[label, 1, np.unique(grams[held]).astype(np.int64)] += 1
    sizes = int((labels == 1).sum()), int((labels == 0).sum())
    return Evidence(*(_evidence(counts[1, kind], counts[0, kind], *sizes) for kind in (0, 1)))


def window_inputs(block, evidence: Evidence) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of every overlapping window of a block [step, window, input] and its row.

    The last window of a text ends with the text; a text of fewer words than a window is one
    window, padded with zeros. A text without words has none.
    """
    words, keys, grams, owners, distinct = word_keys(block)
    chars = np.zeros((2, len(keys)), np.float32)
    if len(grams):
        strength = evidence.chars[grams.astype(np.int64)]
        held = np.bincount(owners, minlength=len(keys))
        np.maximum.at(chars[0], owners, strength)
        chars[1] = np.bincount(owners, strength, len(keys)) / np.maximum(held, 1)
    table = np.stack([evidence.words[keys.astype(np.int64)], *chars, np.ones(len(keys), np.float32)], 1)
    table = np.concatenate([table, np.zeros((1, INPUTS), np.float32)])
    sizes = np.diff(words.row_starts)
    windows = np.where(sizes > 0, 1 + -(-np.maximum(sizes - WINDOW, 0) // STRIDE), 0)
    rows = np.repeat(np.arange(len(sizes)), windows)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = np.minimum(nth * STRIDE, np.maximum(sizes[rows] - WINDOW, 0))
    at = starts[None, :] + np.arange(WINDOW)[:, None]
    inside = at < sizes[rows][None, :]
    of_word = np.append(distinct, len(keys))
    position = np.where(inside, at + words.row_starts[:-1][rows][None, :], len(distinct))
    return table[of_word[position]], rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class AttentiveReader:
    """The recurrent network: two directions of gated units, attention pooling, one output."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)
        fresh = lambda *shape: (draw.normal(0, 0.4, shape)).astype(np.float32)
        self.p = {"v": fresh(2 * HIDDEN), "a": fresh(2 * HIDDEN), "b": np.zeros(1, np.float32) - 1}
        for way in "fb":
            self.p |= {f"W{way}": fresh(INPUTS, 3 * HIDDEN), f"U{way}": fresh(HIDDEN, 3 * HIDDEN), f"c{way}": np.zeros(3 * HIDDEN, np.float32)}

    def _read(self, x: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        """States [step, window, unit] of one direction, in the order of the words."""
        W, U, c = (self.p[k + way] for k in "WUc")
        steps = range(len(x)) if way == "f" else range(len(x) - 1, -1, -1)
        h, out = np.zeros((x.shape[1], HIDDEN), np.float32), np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in steps:
            given = x[t] @ W + c
            gates = _sigmoid(given[:, : 2 * HIDDEN] + h @ U[:, : 2 * HIDDEN])
            reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
            inner = h @ U[:, 2 * HIDDEN :]
            new = np.tanh(given[:, 2 * HIDDEN :] + reset * inner)
            if keep is not None:
                keep.append((t, h, reset, update, inner, new))
            h = out[t] = new + update * (h - new)
        return out

    def _pooled(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        said = states @ self.p["a"]
        share = np.exp(said - said.max(0))
        share /= share.sum(0)
        pooled = (states * share[..., None]).sum(0)
        return share, pooled, pooled @ self.p["v"] + self.p["b"]

    def scores(self, x: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._read(x, way, None) for way in "fb"], 2)
        return _sigmoid(self._pooled(states)[2])

    def gradients(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted logistic loss by backpropagation through time."""
        kept: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self._read(x, way, kept[way]) for way in "fb"], 2)
        share, pooled, out = self._pooled(states)
        d_out = (_sigmoid(out) - y) * weight / weight.sum()
        g = {"v": pooled.T @ d_out, "b": d_out.sum(keepdims=True)}
        d_pooled = d_out[:, None] * self.p["v"]
        d_share = (states * d_pooled).sum(2)
        d_said = share * (d_share - (share * d_share).sum(0))
        g["a"] = np.einsum("tn,tnh->h", d_said, states)
        d_states = share[..., None] * d_pooled + d_said[..., None] * self.p["a"]
        for k, way in enumerate("fb"):
            W, U = self.p[f"W{way}"], self.p[f"U{way}"]
            gW, gU, gc = np.zeros_like(W), np.zeros_like(U), np.zeros(3 * HIDDEN, np.float32)
            d_h = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, h, reset, update, inner, new in reversed(kept[way]):
                d_h = d_h + d_states[t, :, k * HIDDEN : (k + 1) * HIDDEN]
                d_new = d_h * (1 - update) * (1 - new**2)
                d_gates = np.concatenate([d_new * inner * reset * (1 - reset), d_h * (h - new) * update * (1 - update)], 1)
                d_given = np.concatenate([d_gates, d_new], 1)
                gW += x[t].T @ d_given
                gc += d_given.sum(0)
                gU[:, : 2 * HIDDEN] += h.T @ d_gates
                gU[:, 2 * HIDDEN :] += h.T @ (d_new * reset)
                d_h = d_h * update + d_gates @ U[:, : 2 * HIDDEN].T + (d_new * reset) @ U[:, 2 * HIDDEN :].T
            g |= {f"W{way}": gW, f"U{way}": gU, f"c{way}": gc}
        return g

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int, rate: float, seed: int, batch: int = 256) -> None:
        """Adam over random batches."""
        draw = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = draw.choice(len(y), min(batch, len(y)), replace=False)
            for k, g in self.gradients(x[:, chosen], y[chosen], weight[chosen]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.p[k] = self.p[k] - (rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)


@dataclass
class ToxicityModel:
    evidence: Evidence
    reader: AttentiveReader

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The highest window score of each text; texts without words get 0."""
        out = np.zeros(len(texts))
        for block in text_blocks(texts):
            x, rows = window_inputs(block, self.evidence)
            for at in range(0, len(rows), 8192):
                np.maximum.at(out, block.first + rows[at : at + 8192], self.reader.scores(x[:, at : at + 8192]))
        return out


def without_near_copies(texts: pa.Array) -> np.ndarray:
    """Row numbers of the texts that share none of eight smallest shingle hashes with an earlier
    one. Without this, words of a text copied many times would pass for marks of its class."""
    seen: set[tuple[int, int]] = set()
    kept = []
    for block in text_blocks(texts):
        hashes, ends = shingles_of(words_of(block), 4)
        for row in range(block.last - block.first):
            own = hashes[ends[row] : ends[row + 1]]
            marks = {(seed, int(mixed(own ^ np.uint64(seed)).min())) for seed in range(8)} if len(own) else set()
            if seen.isdisjoint(marks):
                kept.append(block.first + row)
            seen |= marks
    return np.array(kept, np.int64)


def train(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Fit evidence and network to labelled texts (1 toxic, 0 clean), near copies left out.

    The evidence of a text's own words would be flattered by the text itself, so the network learns
    from each half of the texts with the evidence of the other half.
    """
    kept = without_near_copies(texts)
    texts, labels = texts.take(pa.array(kept)), labels[kept]
    half = np.arange(len(labels)) % 2
    windows, owners = [], []
    for part in (0, 1):
        own, other = np.flatnonzero(half == part), np.flatnonzero(half != part)
        learnt = learn_evidence(texts.take(pa.array(other)), labels[other])
        for block in text_blocks(texts.take(pa.array(own))):
            x, rows = window_inputs(block, learnt)
            rows = own[block.first + rows]
            strength = x[..., :3].max(0).sum(1)
            # Windows without any evidence look alike; one of a text stands for the rest.
            order = np.lexsort((-strength, rows))
            rank = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
            chosen = order[rank < 3]
            windows.append(x[:, chosen])
            owners.append(rows[chosen])
    x, owners = np.concatenate(windows, 1), np.concatenate(owners)
    reader = AttentiveReader()
    order = np.argsort(owners, kind="stable")
    x, owners = x[:, order], owners[order]
    first = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
    toxic = labels[owners] == 1
    strength = x[..., :3].max(0).sum(1)
    for turn in range(3):
        scores = strength if turn == 0 else reader.scores(x)
        best = np.maximum.reduceat(scores, first)[np.searchsorted(first, np.arange(len(owners)), "right") - 1]
        used = np.flatnonzero(~toxic | (scores >= best))
        y = toxic[used].astype(np.float32)
        weight = (1 / np.bincount(owners[used])[owners[used]]).astype(np.float32)  # each text counts once
        reader.fit(x[:, used], y, weight, steps=150, rate=0.02 / (turn + 1), seed=turn)
    return ToxicityModel(learn_evidence(texts, labels), reader)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Train on a bounded sample: of each class the TRAINING_TEXTS labelled texts whose hashed id
    is smallest. Rows with a null text or label are no examples. None if a class has no example.
    """
    marked = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    examples = []
    for label in (1, 0):
        ids = marked.filter(F.col("toxic") == label).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
        examples.append(docs.filter(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(ids), "doc_id"))
    rows = examples[0].union(examples[1]).toArrow().combine_chunks().sort_by("doc_id")
    labels_of = rows["toxic"].to_numpy().astype(np.int64)
    if len(set(labels_of)) < 2:
        return None
    return train(rows["text"].combine_chunks() if hasattr(rows["text"], "combine_chunks") else rows["text"], labels_of)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The toxicity of every whole text: id, ``score`` (0 to 1) and ``predicted`` (1 from 0.3 on).

    Null texts, texts without words, and all texts where no model could be trained score 0.
    Repeated rows are answered one by one; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size: two hash tables

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column(1)) if shared.value else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores.astype(float)), pa.array((scores >= THRESHOLD).astype(np.int32))], ["id", "score", "predicted"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(scored, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return rows_where(docs, lambda texts: shared.value.scores(texts) < THRESHOLD) if model else docs


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of every document, by a model of labelled documents that are not held out."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    found = score_toxicity(docs, fit_toxicity_model(docs, labels.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")
