"""Finding secrets in texts by known formats and by how badly a string tokenizes.

A byte-pair vocabulary packs several characters of any language or identifier into a token,
but a random string falls apart into very short ones. Long strings that yield few characters
per token are therefore reported, unless they are known digests or identifiers. Readable text
in front of a random string must not hide it, as in a path or behind a long name, so the parts of
a string are judged as well.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame

from tessera.llm.texts import LOWER, Texts, add_text_columns, byte_set, runs

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
STRING = re.compile(r"[A-Za-z0-9+/_=-]+")
#: A UUID, or hexadecimal digits as long as an MD5, SHA-1, SHA-224, SHA-256, SHA-384 or SHA-512 digest.
KNOWN = re.compile(
    r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}",
    re.IGNORECASE,
)
#: Marks that can join a string to others.
JOINTS = ("+", "/", "_", "=", "-")
#: Letters and digits of a string up to the next joint, in group 1. Of several marks in a row only the first
#: is a joint and the others belong to the part behind them; marks at the end belong to the last part.
PART = re.compile(
    rf"([+/_=-]*+(?:(?P<known>{KNOWN.pattern})(?![a-z0-9])|[a-z0-9]++(?:[+/_=-]++$)?)?)[+/_=-]?", re.IGNORECASE | re.ASCII
)
#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

DIGITS, UPPER, SMALL = byte_set((0x30, 0x39)), byte_set((0x41, 0x5A)), byte_set((0x61, 0x7A))
STRING_BYTES = DIGITS | UPPER | SMALL | byte_set((0x2B, 0x2B), (0x2D, 0x2D), (0x2F, 0x2F), (0x3D, 0x3D), (0x5F, 0x5F))
HEX_BYTES = DIGITS | byte_set((0x61, 0x66))
ASSIGN_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")

HEX_LENGTH, ACCESS_LENGTH, VALUE_LENGTH = 24, 20, 6


def _places(data: bytes, name: bytes) -> list[int]:
    found, at = [], data.find(name)
    while at >= 0:
        found.append(at)
        at = data.find(name, at + 1)
    return found


def _suspects(part: Texts, length: int) -> np.ndarray:
    """The texts that can hold a secret; all others are done without a look at their characters."""
    low, high = runs(HEX_BYTES[part.data], part)
    hits = [low[high - low >= HEX_LENGTH]]
    low, high = runs(STRING_BYTES[part.data], part)
    long = high - low >= length
    low, high = low[long], high[long]
    mixed = np.zeros(len(low), int)
    for kind in (DIGITS, UPPER, SMALL):
        before = np.append(0, np.cumsum(kind[part.data]))
        mixed += before[high] > before[low]
    hits.append(low[mixed > 1])
    data, lowered = part.data.tobytes(), LOWER[part.data].tobytes()
    hits.append(np.array(_places(data, b"AKIA") + [at for name in ASSIGN_NAMES for at in _places(lowered, name)], np.int64))
    return np.unique(np.searchsorted(part.offsets, np.concatenate(hits), "right") - 1)


def _outside(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with blanks in place of the spans and of the marks that join them to other text."""
    left = list(text)
    for _, start, end in spans:
        start -= text[start - 1 : start] in JOINTS
        end += text[end : end + 1] in JOINTS
        left[start:end] = " " * (end - start)
    return "".join(left)


def _random_spans(
    text: str, start: int, end: int, length: int, least_efficiency: float, tokens: Callable[[str], list[int]]
) -> Iterator[tuple[int, int]]:
    """The string from ``start`` to ``end`` if it is random, or else every random stretch of its parts."""

    def is_inefficient(string: str) -> bool:
        return len(string) < least_efficiency * len(tokens(string))

    def is_random(string: str) -> bool:
        kinds = sum(re.search(kind, string) is not None for kind in ("[0-9]", "[A-Z]", "[a-z]"))
        return len(string) >= length and kinds > 1 and not KNOWN.fullmatch(string) and is_inefficient(string)

    if is_random(text[start:end]):
        yield start, end
        return
    for inefficient, group in groupby(PART.finditer(text, start, end), lambda part: not part["known"] and is_inefficient(part[1])):
        parts = list(group)
        low, high = parts[0].start(1), parts[-1].end(1)
        if inefficient and is_random(text[low:high]):
            yield low, high


def _scan(text: str, length: int, least_efficiency: float, tokens: Callable[[str], list[int]]) -> list[dict]:
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= VALUE_LENGTH]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_LENGTH]
    spans += [("hex", *m.span()) for m in HEX.finditer(text) if len(m[0]) >= HEX_LENGTH]
    left = _outside(text, spans) if spans else text
    for m in STRING.finditer(left):
        if len(m[0]) >= length:
            spans += [("random", *span) for span in _random_spans(left, *m.span(), length, least_efficiency, tokens)]
    spans.sort(key=lambda span: (span[1], KINDS.index(span[0])))
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]


def find_secrets(
    docs: DataFrame,
    vocabulary: str | None = None,
    length: int = 20,
    least_efficiency: float = 2.2,
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``secrets``: the (kind, start, end) of every secret in the whole text.

    Places count characters, the end excluded. Kinds: ``assign`` (a value given to a name such
    as password or token), ``access`` (a cloud access key id), ``hex`` (24 or more hexadecimal
    digits) and ``random``: a string of at least ``length`` characters outside all of these that
    gives fewer than ``least_efficiency`` characters per token. If a string gives more, its parts
    between + / _ = and - are tested, neighbours that all give fewer being taken together.
    ``vocabulary`` is the path of a .tiktoken rank file, by default byte_bpe_50k.tiktoken in
    TOKENIZER_DIR; it is read here and sent to the workers. A null or empty text has no secrets.
    ``keep`` names the columns that stay, all by default; a new column replaces one of the same
    name.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = lines.read()

    def make() -> Callable[[Texts], list]:
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines())
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs}
        encoding = tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})

        def scan(part: Texts) -> list:
            found: list[list] = [[] for _ in range(len(part))]
            for i in _suspects(part, length):
                found[i] = _scan(part.text(i), length, least_efficiency, encoding.encode_ordinary)
            return [found]

        return scan

    return add_text_columns(docs, make, "secrets array<struct<kind string, start int, end int>>", text_col, keep)
