"""Language identification of every word with a linear-chain conditional random field.

Each word scores each language by its affixes, its character pairs and a hashed lexicon;
learned transitions tie neighbouring words together, so a text that switches language is
followed from word to word. Forward-backward gives each word's language probabilities, and a
document gets the language with the largest share.

Long texts cost no long loops: forward-backward first multiplies the transitions of blocks of
words side by side, passes the results from block to block, and then fills in all blocks at
once. The outcome is that of one pass over the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled_sample import labelled_sample
from tessera.llm.texts import ALPHANUMERIC, Texts, Words, add_text_columns, byte_set, find_words, hash_spans, sum_by_text, texts_of

SLOTS = 1 << 16
BLOCK = 64
ASCII_LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A))
UNKNOWN = "und"


@dataclass
class Features:
    """Slots of the weight tables that each word switches on."""

    pairs: np.ndarray
    pair_bounds: np.ndarray
    single: np.ndarray


def word_features(part: Texts) -> tuple[Words, Features]:
    """Character pairs (with the word's beginning), first and last three bytes, and the word."""
    part = part.lowered()
    words = find_words(part, ALPHANUMERIC)
    lengths = words.ends - words.starts
    first = np.cumsum(lengths) - lengths
    at = np.arange(int(lengths.sum())) + np.repeat(words.starts - first, lengths)
    data = part.data.astype(np.int64)
    before = data[at - 1]
    before[first] = 0
    head = hash_spans(part.data, words.starts, np.minimum(words.starts + 3, words.ends))
    tail = hash_spans(part.data, np.maximum(words.ends - 3, words.starts), words.ends)
    whole = hash_spans(part.data, words.starts, words.ends)
    single = np.column_stack([head, tail, whole]).astype(np.uint64) % np.uint64(SLOTS)
    return words, Features(before * 256 + data[at], first, single.astype(np.int64))


@dataclass
class LanguageField:
    """Weights: ``tables[0]`` for character pairs, then affixes and lexicon; log transitions."""

    languages: list[str]
    tables: np.ndarray
    transitions: np.ndarray

    def scores(self, features: Features) -> np.ndarray:
        """Score of every word for every language."""
        if not len(features.single):
            return np.zeros((0, len(self.languages)), np.float32)
        total = np.add.reduceat(self.tables[0][features.pairs], features.pair_bounds, axis=0)
        for k in range(3):
            total += self.tables[k + 1][features.single[:, k]]
        return total

    def posteriors(self, scores: np.ndarray, words: Words) -> np.ndarray:
        """Probability of every language at every word, given its whole text."""
        n, k = scores.shape
        if not n:
            return scores
        blocks = -(-words.counts // BLOCK)
        block_first = np.concatenate([[0], np.cumsum(blocks)])
        text = words.text_of()
        inside = np.arange(n) - words.first[text]
        row, column = block_first[text] + inside // BLOCK, inside % BLOCK
        likely = np.ones((BLOCK, block_first[-1], k), np.float32)
        likely[column, row] = np.exp(scores - scores.max(axis=1, keepdims=True))
        used = np.zeros((BLOCK, block_first[-1]), bool)
        used[column, row] = True
        step = np.exp(self.transitions - self.transitions.max()).astype(np.float32)

        product = np.tile(np.eye(k, dtype=np.float32), (block_first[-1], 1, 1))
        for t in range(BLOCK):
            moved = (product.reshape(-1, k) @ step).reshape(-1, k, k) * likely[t][:, None, :]
            moved /= moved.sum(axis=(1, 2), keepdims=True)
            product = np.where(used[t][:, None, None], moved, product)

        enter = np.full((block_first[-1], k), 1 / k, np.float32)
        leave = np.full((block_first[-1], k), 1 / k, np.float32)
        for b in range(1, int(blocks.max())):
            to = block_first[:-1][blocks > b] + b
            enter[to] = np.einsum("nk,nkj->nj", enter[to - 1], product[to - 1])
            enter[to] /= enter[to].sum(axis=1, keepdims=True)
            to = block_first[1:][blocks > b] - 1 - b
            leave[to] = np.einsum("nkj,nj->nk", product[to + 1], leave[to + 1])
            leave[to] /= leave[to].sum(axis=1, keepdims=True)

        ahead, state = np.empty_like(likely), enter
        for t in range(BLOCK):
            moved = (state @ step) * likely[t]
            state = np.where(used[t][:, None], moved / moved.sum(axis=1, keepdims=True), state)
            ahead[t] = state
        state = leave
        for t in range(BLOCK - 1, -1, -1):
            ahead[t] *= state
            moved = (likely[t] * state) @ step.T
            state = np.where(used[t][:, None], moved / moved.sum(axis=1, keepdims=True), state)
        found = ahead[column, row]
        return found / found.sum(axis=1, keepdims=True)


def _pick(features: Features, chosen: np.ndarray) -> Features:
    """The features of some words."""
    ends = np.append(features.pair_bounds[1:], len(features.pairs))
    lengths = (ends - features.pair_bounds)[chosen]
    first = np.cumsum(lengths) - lengths
    at = np.arange(int(lengths.sum())) + np.repeat(features.pair_bounds[chosen] - first, lengths)
    return Features(features.pairs[at], first, features.single[chosen])


def _gradient(field: LanguageField, scores: np.ndarray, truth: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Expected minus observed labels per word, and transitions, for sequences of ``length`` words."""
    k = scores.shape[1]
    likely = np.exp(scores - scores.max(axis=1, keepdims=True)).reshape(-1, length, k)
    step = np.exp(field.transitions)
    ahead, back = np.empty_like(likely), np.ones_like(likely)
    state = np.full((len(likely), k), 1 / k)
    for t in range(length):
        state = (state @ step) * likely[:, t]
        state /= state.sum(axis=1, keepdims=True)
        ahead[:, t] = state
    for t in range(length - 2, -1, -1):
        state = (likely[:, t + 1] * back[:, t + 1]) @ step.T
        back[:, t] = state / state.sum(axis=1, keepdims=True)
    words = ahead * back
    words /= words.sum(axis=2, keepdims=True)
    labels = truth.reshape(-1, length)
    expected = np.zeros((k, k))
    for t in range(1, length):
        both = ahead[:, t - 1, :, None] * step * (likely[:, t] * back[:, t])[:, None, :]
        expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    seen = np.bincount((labels[:, :-1] * k + labels[:, 1:]).ravel(), minlength=k * k).reshape(k, k)
    return words.reshape(-1, k) - np.eye(k)[truth], expected - seen


def fit_language_field(
    texts: list[str], languages: list[str], epochs: int = 4, stretch: int = 40, length: int = 200, seed: int = 0
) -> LanguageField:
    """Learn from whole texts of one language each.

    The texts are cut into stretches of ``stretch`` words that are shuffled into sequences of
    ``length`` words, so the field also learns how a text goes from one language to another.
    """
    names = sorted(set(languages))
    words, features = word_features(texts_of(pa.array(texts, pa.string())))
    labels = np.repeat(np.searchsorted(names, languages) if names else np.zeros(0, int), words.counts)
    k, n = len(names), len(labels)
    field = LanguageField(names, np.zeros((4, SLOTS, k), np.float32), np.zeros((k, k)))
    speed, move = np.full(field.tables.shape, 1e-4, np.float32), np.full((k, k), 1e-4)
    random = np.random.default_rng(seed)
    batch = 200 * length
    for _ in range(epochs if k > 1 else 0):
        begins = random.permutation(np.arange(0, n, stretch))
        order = (begins[:, None] + np.arange(stretch)).ravel()
        order = np.resize(order[order < n], max(-(-n // length), 1) * length)
        for low in range(0, len(order), batch):
            chosen = order[low : low + batch]
            own = _pick(features, chosen)
            wrong, moved = _gradient(field, field.scores(own), labels[chosen], length)
            moved /= len(chosen) / length
            move += moved**2
            field.transitions -= 0.3 * moved / np.sqrt(move)
            lengths = np.diff(np.append(own.pair_bounds, len(own.pairs)))
            slots = [(own.pairs, np.repeat(np.arange(len(chosen)), lengths))]
            slots += [(own.single[:, i], slice(None)) for i in range(3)]
            for table, (slot, word) in enumerate(slots):
                for j in range(k):
                    change = np.bincount(slot, wrong[word, j], SLOTS).astype(np.float32) / 100
                    speed[table, :, j] += change**2
                    field.tables[table, :, j] -= 0.2 * change / np.sqrt(speed[table, :, j])
    return field


def _has_letters(part: Texts) -> np.ndarray:
    found = sum_by_text(ASCII_LETTERS[part.data], part.offsets) > 0
    for i in np.flatnonzero(~found & (sum_by_text(part.data > 0x7F, part.offsets) > 0)):
        found[i] = any(character.isalpha() for character in part.text(i))
    return found


def identify_language(
    docs: DataFrame,
    learn_from: Column,
    per_language: int = 500,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``lang_pred``, the main language of each whole text, and ``score``, its share of the words.

    The field is fitted on at most ``per_language`` documents of each language among those for
    which ``learn_from`` holds. A text without letters, or a table without labels, gives
    ``und`` with score 0. ``keep`` names the columns that stay, all by default; a new column
    replaces one of the same name.
    """
    field = fit_language_field(*labelled_sample(docs.filter(learn_from), F.col(id_col), F.col(text_col), F.col(lang_col), per_language))
    names = [*field.languages, UNKNOWN]

    def predict(part: Texts) -> list:
        words, features = word_features(part)
        known = _has_letters(part) & bool(field.languages)
        if not known.any():
            return [[UNKNOWN] * len(part), np.zeros(len(part))]
        likely = field.posteriors(field.scores(features), words)
        share = np.column_stack([np.bincount(words.text_of(), p, len(part)) for p in likely.T]) / np.maximum(words.counts, 1)[:, None]
        best = np.where(known, share.argmax(axis=1), len(names) - 1)
        return [[names[i] for i in best], np.where(known, share.max(axis=1), 0.0).clip(0, 1)]

    return add_text_columns(docs, lambda: predict, "lang_pred string, score double", text_col, keep)
