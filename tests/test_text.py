"""Tokenizers, word counts, ranking, line filters and speaker statistics on small inputs."""

from __future__ import annotations

import os

from tessera.functions.tokens import word_tokens_keep_empty
from tessera.operators import text
from tessera.plans import text_jobs
from tessera.sources.sequence import read_sequence_file, write_sequence_file

LINES = [
    "Und und, und.",
    " a b.",
    "",
    "...",
    "schön",
    "a/b_c-d",
]


def _lines(spark, lines):
    return spark.createDataFrame([(i + 1, 1, s) for i, s in enumerate(lines)], "line_id long, work_id long, line string")


def _tokens_by_line(df):
    out: dict[int, list[str]] = {}
    for r in df.orderBy("line_id", "pos").collect():
        out.setdefault(r["line_id"], []).append(r["token"])
    return out


def test_delimiter_tokens(spark):
    got = _tokens_by_line(text.tokenize_delimited(_lines(spark, LINES)))
    assert got == {1: ["Und", "und", "und"], 2: ["a", "b"], 5: ["schön"], 6: ["a/b_c", "d"]}


def test_nonword_tokens(spark):
    got = _tokens_by_line(text.tokenize_nonword(_lines(spark, LINES)))
    assert got == {1: ["Und", "und", "und"], 2: ["a", "b"], 5: ["sch", "n"], 6: ["a", "b_c", "d"]}


def test_nonword_tokens_keep_empty(spark):
    got = _tokens_by_line(text.tokenize_nonword(_lines(spark, LINES), keep_empty=True))
    assert got == {1: ["Und", "und", "und"], 2: ["", "a", "b"], 3: [""], 5: ["sch", "n"], 6: ["a", "b_c", "d"]}


def test_keep_empty_matches_a_regex_split(spark):
    import re

    samples = ["", " x", "x ", "..", ".x.", "x", "  ", "ä", "äx", "_a", "\ta b"]
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    got = [r[0] for r in df.select(word_tokens_keep_empty("line")).collect()]
    separator = re.compile(r"[^A-Za-z0-9_]+")
    for s, tokens in zip(samples, got):
        # A split without any separator returns the whole line; otherwise trailing
        # empty pieces are dropped.
        if not separator.search(s):
            pieces = [s]
        else:
            pieces = separator.split(s)
            while pieces and pieces[-1] == "":
                pieces.pop()
        assert tokens == pieces, repr(s)


def test_delimiter_law_tokens_concatenate_to_line_without_delimiters(spark):
    lines = LINES + ["  x--y''z  ", "tab\tand/slash", "a\r", "üß 12 �"]
    df = _lines(spark, lines)
    got = _tokens_by_line(text.tokenize_delimited(df))
    for i, s in enumerate(lines, start=1):
        stripped = "".join(ch for ch in s if ch not in " \r\n.,;:!?#\"()-'*")
        assert "".join(got.get(i, [])) == stripped


def test_ranking_and_vocabulary(spark):
    df = _lines(spark, ["b a c b a d a c"])
    counts = text.word_count(df)
    assert sorted(map(tuple, text.frequent_terms(counts, 2).collect())) == [(2, "b"), (2, "c"), (3, "a")]
    assert tuple(text.vocabulary_size(counts).first()) == (8, 4)
    empty = text.vocabulary_size(text.word_count(_lines(spark, ["...", ""])))
    assert tuple(empty.first()) == (0, 0)


def test_line_filter_is_case_sensitive(spark):
    df = _lines(spark, ["Liebe Liebe", "Liebeslied", "liebe"])
    assert text.filter_lines(df, "Liebe").count() == 2
    assert text.count_matching_lines(df, "Liebe").first()["matching_lines"] == 2
    assert text.count_matching_lines(df, "").first()["matching_lines"] == 3


def test_speakers_and_words(spark):
    df = _lines(spark, ["ANNA: Hallo Welt", "ANNA (leise): hallo", "DER SCHÜLER.", "O Welt", "Quelle: https://x.example/a"])
    stats = {(r["kind"], r["term"]): r["count"] for r in text.speaker_word_stats(df).collect()}
    assert stats == {
        ("speaker", "ANNA"): 2,
        ("speaker", "DER SCHÜLER"): 1,
        ("word", "hallo"): 2,
        ("word", "welt"): 2,
        ("word", "leise"): 1,
        ("word", "o"): 1,
    }
    turns = {r["speaker"]: r["turns"] for r in text.speaker_turns(df).collect()}
    assert turns == {"ANNA": 2, "DER SCHÜLER": 1}


def test_speaker_words_ignore_case_outside_labels(spark):
    lines = ["ANNA: Hallo WELT", "Ein Satz."]
    upper = ["ANNA: HALLO welt", "EIN satz."]

    def words(ls):
        rows = text.speaker_word_stats(_lines(spark, ls)).filter("kind = 'word'").collect()
        return sorted(map(tuple, rows))

    assert words(lines) == words(upper)


def test_top_words_per_group(spark):
    rows = [(1, w) for w in "a b c d e f g h i j k l".split()] + [(1, "a"), (1, "b"), (2, "z")]
    df = spark.createDataFrame([(i, g, w) for i, (g, w) in enumerate(rows)], "line_id long, work_id long, line string")
    top = text.top_k_per_group(text.word_count(df, by=("work_id",)), "work_id", 10)
    got = [(r["work_id"], r["rank"], r["word"], r["count"]) for r in top.orderBy("work_id", "rank").collect()]
    assert got[:3] == [(1, 1, "a", 2), (1, 2, "b", 2), (1, 3, "c", 1)]
    assert [g for g in got if g[0] == 1][-1] == (1, 10, "j", 1)
    assert [g for g in got if g[0] == 2] == [(2, 1, "z", 1)]


def test_sampled_word_count_is_deterministic_and_close(spark, sf_small):
    a = {r["word"]: r["estimate"] for r in text_jobs.sampled_word_count(spark, sf_small).collect()}
    b = {r["word"]: r["estimate"] for r in text_jobs.sampled_word_count(spark, sf_small).collect()}
    assert a == b
    exact = {r["word"]: r["count"] for r in text_jobs.delimiter_word_counts(spark, sf_small).collect()}
    for word, n in exact.items():
        est = a.get(word, 0)
        assert est % 8 == 0
        assert abs(est - n) <= 6 * (7 * n) ** 0.5
    assert sum(a.values()) > 0


def test_word_count_job_writes_four_sorted_hash_files(spark, sf_small, tmp_path):
    back = text_jobs.word_count_job(spark, sf_small, output_dir=str(tmp_path / "out"))
    exact = sorted(map(tuple, text_jobs.delimiter_word_counts(spark, sf_small).collect()))
    assert sorted(map(tuple, back.collect())) == exact
    (run,) = [p for p in (tmp_path / "out").iterdir()]
    assert run.name.startswith("wc-")
    parts = sorted(p for p in run.iterdir() if p.name.startswith("part-"))
    assert len(parts) == 4
    seen = set()
    for part in parts:
        words = [line.rsplit("\t", 1)[0] for line in part.read_text(encoding="utf-8").split("\n") if line]
        assert [w.encode() for w in words] == sorted(w.encode() for w in words)
        assert not seen & set(words)
        seen |= set(words)


def test_ranked_job_files_do_not_overlap(spark, sf_small, tmp_path):
    ranked = text_jobs.ranked_word_count_job(spark, sf_small, output_dir=str(tmp_path / "out"))
    rows = sorted(ranked.collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    expected = sorted(((-r["count"], r["word"]) for r in rows))
    assert [(-r["count"], r["word"]) for r in rows] == expected
    (run,) = [p for p in (tmp_path / "out").iterdir()]
    lines = []
    ranges = []
    for part in sorted((run / "sorted").glob("part-*")):
        chunk = [line.split("\t", 1) for line in part.read_text(encoding="utf-8").split("\n") if line]
        if chunk:
            counts = [int(c) for c, _ in chunk]
            ranges.append((max(counts), min(counts)))
        lines += [(int(c), w) for c, w in chunk]
    assert lines == [(r["count"], r["word"]) for r in rows]
    for (hi1, lo1), (hi2, lo2) in zip(ranges, ranges[1:]):
        assert lo1 > hi2
    assert (run / "counts").exists()


def test_sequence_file_keeps_64_bit_values(spark, tmp_path):
    df = spark.createDataFrame([("und", 3), ("schön", 2**40), ("x", 1), ("", 7)], "word string, count long")
    path = str(tmp_path / "seq")
    write_sequence_file(df, path, "word", "count")
    header = next(p for p in sorted(os.listdir(path)) if p.startswith("part-") and os.path.getsize(os.path.join(path, p)) > 0)
    with open(os.path.join(path, header), "rb") as fh:
        assert b"org.apache.hadoop.io.LongWritable" in fh.read(200)
    back = read_sequence_file(spark, path, "word", "count")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert dict(back.dtypes)["count"] == "bigint"


def test_union_word_counts_adds_both_inputs(spark, table_dir):
    d = table_dir(
        script_lines=([(1, 1, "a b a")], "line_id long, work_id long, line string"),
        edit_events=(
            [(1, None, None, "p", "a c", 1), (2, None, None, "p", None, 1), (2, None, None, "p", None, 1)],
            "event_id long, ts timestamp, user_name string, page_title string, summary string, byte_diff long",
        ),
    )
    got = sorted(map(tuple, text_jobs.union_word_counts(spark, d).collect()))
    assert got == [("a", 3), ("b", 1), ("c", 1)]


def test_ranked_counts_fill_four_files_where_most_words_occur_twice(spark, table_dir, tmp_path):
    lines = [(f"w{i} w{i}",) for i in range(300)] + [(" ".join(["often"] * 9 + ["some"] * 5 + ["few"] * 3),)]
    folder = table_dir(script_lines=(lines, "line string"))
    text_jobs.ranked_word_count_job(spark, folder, output_dir=str(tmp_path / "out"))
    files = [f.read_text().splitlines() for f in sorted((tmp_path / "out").glob("*/sorted/part-*")) if f.stat().st_size]
    assert [int(line.split("\t")[0]) for f in files for line in f] == [9, 5, 3] + [2] * 300
    assert [len(f) for f in files] == [1, 1, 1, 300]
