"""A quality classifier by attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label. Every passage is encoded
from its mix of characters and the words it holds; gated attention, learned from the document labels, weighs the
passages; and the weighted sum of their encodings gives the score. A short piece of junk in a
long text can therefore decide the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled_sample import labelled_sample
from tessera.llm.texts import ALPHANUMERIC, GOLDEN, Texts, add_text_columns, find_words, hash_spans, mix, slices, texts_of

KINDS = 24
#: Words are told apart by a hash of so many values.
BUCKETS = 1 << 14
#: Word vectors learn by plain gradient steps: scaled ones would let rare words learn single documents by heart.
WORD_RATE = 0.3


def _kinds() -> np.ndarray:
    """The kind of each byte: letters by case, digits, blanks, marks of their own, other marks."""
    kind = np.full(256, KINDS - 1)
    kind[0x61:0x7B], kind[0x41:0x5B], kind[0x30:0x3A], kind[0x80:] = 0, 1, 2, 3
    for i, mark in enumerate(b" \n\t.,!?#$%&*|<>@:/\""):
        kind[mark] = 4 + i
    return kind


BYTE_KIND = _kinds()


def _members(first: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all members of the ``groups``, one group after the other, and where each group then begins."""
    counts = np.diff(first)[groups]
    bounds = np.concatenate([[0], np.cumsum(counts)])
    return np.arange(bounds[-1]) + np.repeat(first[groups] - bounds[:-1], counts), bounds


@dataclass
class Passages:
    """Passages ``first[i]:first[i + 1]`` are those of text i; passage k holds ``words[word_first[k]:word_first[k + 1]]``."""

    features: np.ndarray
    words: np.ndarray
    word_first: np.ndarray
    first: np.ndarray

    @classmethod
    def joined(cls, parts: list[Passages]) -> Passages:
        counts = [np.concatenate([np.diff(bounds) for bounds in each]) for each in zip(*[(p.word_first, p.first) for p in parts], strict=True)]
        bounds = [np.concatenate([[0], np.cumsum(each)]) for each in counts]
        return cls(np.concatenate([p.features for p in parts]), np.concatenate([p.words for p in parts]), *bounds)

    def of_texts(self, texts: np.ndarray) -> Passages:
        passages, first = _members(self.first, texts)
        words, word_first = _members(self.word_first, passages)
        return Passages(self.features[passages], self.words[words], word_first, first)

    def word_weights(self) -> np.ndarray:
        """The weight of each word of a passage; their squares add up to 1."""
        return 1 / np.sqrt(np.maximum(np.diff(self.word_first), 1))[:, None]

    def sum_words(self, vectors: np.ndarray) -> np.ndarray:
        """The weighted sum of the vectors of each passage's words."""
        total = np.zeros((len(self.features), vectors.shape[1]))
        filled = np.diff(self.word_first) > 0
        if filled.any():
            total[filled] = np.add.reduceat(vectors[self.words], self.word_first[:-1][filled])
        return total * self.word_weights()

    def spread_to_words(self, values: np.ndarray) -> np.ndarray:
        """The gradient of the word vectors, from that of the sums of each passage."""
        each = np.repeat(values * self.word_weights(), np.diff(self.word_first), axis=0)
        size = values.shape[1]
        places = self.words[:, None] * size + np.arange(size)
        return np.bincount(places.ravel(), each.ravel(), BUCKETS * size).reshape(BUCKETS, size)


def encode_passages(part: Texts, length: int) -> Passages:
    """All passages of ``length`` words.

    The features are the square roots of the shares of neighbouring kinds of bytes, and the
    share of words that occur earlier in the passage. The words are hashes of the different
    lower-cased runs of letters and digits. A text without words is one passage without
    features.
    """
    words = find_words(part)
    passages = np.maximum(-(-words.counts // length), 1)
    first = np.concatenate([[0], np.cumsum(passages)])
    inside = np.arange(len(words.starts)) - words.first[words.text_of()]
    begins = words.starts[inside % length == 0]
    filled = np.flatnonzero(words.counts)
    of_begin = first[words.text_of()[inside % length == 0]] + inside[inside % length == 0] // length
    passage = np.searchsorted(begins, np.arange(len(part.data)), "right") - 1
    text = np.repeat(np.arange(len(part)), np.diff(part.offsets))
    size = len(begins)
    kind = BYTE_KIND[part.data]
    pair = kind[:-1] * KINDS + kind[1:]
    same = (text[1:] == text[:-1]) & (passage[1:] == passage[:-1]) & (passage[1:] >= 0) if len(text) else np.zeros(0, bool)
    counts = np.zeros((first[-1], KINDS * KINDS), np.float32)
    if size and len(filled):
        flat = np.bincount(passage[1:][same] * KINDS * KINDS + pair[same], minlength=size * KINDS * KINDS)
        counts[of_begin] = flat.reshape(size, -1)
    pairs = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    of_word = first[words.text_of()] + inside // length
    keyed = mix(hash_spans(part.data, words.starts, words.ends) + of_word.astype(np.uint64) * GOLDEN)
    _, new = np.unique(keyed, return_index=True)
    total, distinct = (np.bincount(x, minlength=first[-1]) for x in (of_word, of_word[new]))
    features = np.column_stack([pairs, 1 - distinct / np.maximum(total, 1)]).astype(np.float32)

    lowered = part.lowered()
    plain = find_words(lowered, ALPHANUMERIC)
    bucket = (hash_spans(lowered.data, plain.starts, plain.ends) % np.uint64(BUCKETS)).astype(np.int64)
    held = np.unique(of_begin[passage[plain.starts]] * BUCKETS + bucket)
    return Passages(features, held % BUCKETS, np.searchsorted(held, np.arange(first[-1] + 1) * BUCKETS), first)


@dataclass
class PassageAttention:
    """The layers: encoder of features and of words, two sides of the attention gate, attention and output weights."""

    encoder: np.ndarray
    words: np.ndarray
    tanh_gate: np.ndarray
    open_gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray

    @classmethod
    def new(cls, inputs: int, hidden: int, gate: int, seed: int) -> PassageAttention:
        random = np.random.default_rng(seed)
        sizes = [(inputs + 1, hidden), (hidden, gate), (hidden, gate), (gate,), (hidden + 1,)]
        encoder, *others = [random.normal(0, 1 / np.sqrt(size[0]), size) for size in sizes]
        return cls(encoder, np.zeros((BUCKETS, hidden)), *others)

    def layers(self) -> list[np.ndarray]:
        return [self.encoder, self.tanh_gate, self.open_gate, self.attention, self.output]

    def forward(self, passages: Passages) -> dict[str, np.ndarray]:
        """All steps from passages to document scores."""
        first = passages.first
        hidden = np.tanh(passages.features @ self.encoder[:-1] + self.encoder[-1] + passages.sum_words(self.words))
        side, gate = np.tanh(hidden @ self.tanh_gate), 1 / (1 + np.exp(-(hidden @ self.open_gate)))
        weight = np.exp(np.clip((side * gate) @ self.attention, -30, 30))
        weight /= np.repeat(np.add.reduceat(weight, first[:-1]), np.diff(first))
        pooled = np.add.reduceat(hidden * weight[:, None], first[:-1])
        score = 1 / (1 + np.exp(-np.clip(pooled @ self.output[:-1] + self.output[-1], -30, 30)))
        return {"hidden": hidden, "side": side, "gate": gate, "weight": weight, "pooled": pooled, "score": score}

    def gradients(self, passages: Passages, truth: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Gradient of each layer for documents with the given labels and weights."""
        run, first = self.forward(passages), passages.first
        wrong = (run["score"] - truth) * weight
        output = np.append(run["pooled"].T @ wrong, wrong.sum())
        spread = np.repeat(wrong, np.diff(first))
        pull = run["hidden"] @ self.output[:-1]
        mean = np.repeat(run["pooled"] @ self.output[:-1], np.diff(first))
        attend = spread * run["weight"] * (pull - mean)
        product = attend[:, None] * self.attention
        side = product * run["gate"] * (1 - run["side"] ** 2)
        gate = product * run["side"] * run["gate"] * (1 - run["gate"])
        hidden = (spread * run["weight"])[:, None] * self.output[:-1] + side @ self.tanh_gate.T + gate @ self.open_gate.T
        hidden *= 1 - run["hidden"] ** 2
        encoder = np.vstack([passages.features.T @ hidden, hidden.sum(axis=0)])
        attention = (run["side"] * run["gate"]).T @ attend
        return [encoder, run["hidden"].T @ side, run["hidden"].T @ gate, attention, output, passages.spread_to_words(hidden)]


def fit_passage_attention(
    texts: list[str], labels: list[int], shares: dict[int, float], passage: int = 64, steps: int = 600, batch: int = 128, seed: int = 0
) -> PassageAttention:
    """Fit on whole texts with labels 0 and 1 by Adam, word vectors by plain steps; ``shares`` weighs the labels in the loss."""
    encoded = [encode_passages(part, passage) for _, _, part in slices(texts_of(pa.array(texts, pa.string())), 1 << 19)]
    passages = Passages.joined(encoded or [encode_passages(texts_of(pa.array([""])), passage)])
    model = PassageAttention.new(passages.features.shape[1], 24, 12, seed)
    random, truth = np.random.default_rng(seed), np.array(labels, float)
    weight = np.array([shares[label] for label in labels])
    mean = [np.zeros_like(layer) for layer in model.layers()]
    spread = [np.zeros_like(layer) for layer in model.layers()]
    for step in range(1, steps + 1 if texts else 1):
        docs = random.integers(0, len(texts), batch)
        *changes, words = model.gradients(passages.of_texts(docs), truth[docs], weight[docs] / batch)
        model.words -= WORD_RATE * words
        for layer, change, m, v in zip(model.layers(), changes, mean, spread, strict=True):
            m += 0.1 * (change - m)
            v += 0.001 * (change**2 - v)
            layer -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    per_label: int = 1500,
    passage: int = 64,
    text_col: str = "text",
    id_col: str = "doc_id",
    label_col: str = "quality",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``score``: how likely each whole text has label 1, from 0 to 1.

    The model is fitted on at most ``per_label`` documents of each label in ``labels`` (id and
    label; null labels are left out), weighted by how frequent the labels are. Null and empty
    texts are scored as a passage without characters. Without labels every score is 0.5 or
    near it. ``keep`` names the columns that stay, all by default; a new column replaces one of
    the same name.
    """
    named = labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label")).filter("__label in (0, 1)")
    named = named.dropDuplicates(["__id"])
    counts = dict(named.groupBy("__label").count().collect())
    joined = docs.select(id_col, text_col).join(named, F.col(id_col) == F.col("__id"))
    texts, truth = labelled_sample(joined, F.col(id_col), F.col(text_col), F.col("__label"), per_label)
    shares = {c: n / sum(counts.values()) * len(truth) / max(truth.count(c), 1) for c, n in counts.items()}
    model = fit_passage_attention(texts, truth, shares, passage)

    def score(part: Texts) -> list:
        return [model.forward(encode_passages(part, passage))["score"]]

    return add_text_columns(docs, lambda: score, "score double", text_col, keep)
