"""Property tests: Spark tokenizers against Python's regular expressions on random lines."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.functions.tokens import delimiter_tokens, word_tokens, word_tokens_keep_empty

DELIMITER = re.compile(r"""[^ \r\n.,;:!?#"()\-'*]+""")
WORD = re.compile(r"[A-Za-z0-9_]+")
SEPARATOR = re.compile(r"[^A-Za-z0-9_]+")

# Lines mixing delimiters, word characters, non-ASCII letters and other symbols.
ALPHABET = st.sampled_from(list(" \r\n\t.,;:!?#\"()-'*/_ab Zz09äöüßéø�𝄞€"))
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=25), min_size=1, max_size=40)


def _split_like_regex(line: str) -> list[str]:
    if not SEPARATOR.search(line):
        return [line]
    pieces = SEPARATOR.split(line)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_tokenizers_match_python(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    rows = df.select(
        "i", delimiter_tokens("line").alias("d"), word_tokens("line").alias("w"), word_tokens_keep_empty("line").alias("k")
    ).collect()
    for r in sorted(rows, key=lambda r: r["i"]):
        line = lines[r["i"]]
        assert r["d"] == DELIMITER.findall(line)
        assert r["w"] == WORD.findall(line)
        assert r["k"] == _split_like_regex(line)
