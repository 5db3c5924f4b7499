"""The Merkle tree and its proofs against a plain version that builds every level in memory."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle_manifest
from tessera.llm.merkle_manifest import build_manifest, fold_proof, missing_nodes, prove_rows
from tessera.llm.queries import document_proofs

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return digest(*["-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS])


def levels_of(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def plain_proofs(rows: list) -> list[tuple]:
    """``doc_id, leaf, subroot, root, siblings`` of every row, by building all trees."""
    groups: dict = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, leaf_of(row)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels_of([leaf for *_, leaf in sorted(groups[g])]) for g in order]
    top = levels_of([tree[-1][0] for tree in trees])
    proofs = []
    for number, (name, tree) in enumerate(zip(order, trees)):
        for place, (known, doc_id, leaf) in enumerate(sorted(groups[name])):
            siblings = []
            for levels, at in ((tree, place), (top, number)):
                for level in levels[:-1]:
                    run = range(at // 8 * 8, min(at // 8 * 8 + 8, len(level)))
                    siblings += [level[i] for i in run if i != at]
                    at //= 8
            proofs.append((doc_id if known else None, leaf, tree[-1][0], top[-1][0], "".join(siblings)))
    return sorted(proofs, key=str)


@pytest.fixture(scope="module")
def docs(spark):
    langs = [None, "de", "éa", "zz", "one", "DE"] + [f"l{i}" for i in range(8)]
    rows = [(i * 7 % 1000, "web" if i % 3 else None, langs[min(i % 40, 13) if i % 3 else 1], i, f"Text {i}ß") for i in range(600)]
    rows += [(5, None, "single", None, None), (6, "a", "de", 1, ""), (6, "a", "de", 1, ""), (None, "a", "de", 1, "x"), (1, "q" * 5000, None, 0, "A\n" * 9000)]
    return spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(5).persist()


@pytest.mark.parametrize("part", [4096, 37])
def test_proofs_equal_those_of_trees_built_in_memory(docs, monkeypatch, part):
    monkeypatch.setattr(merkle_manifest, "PART", part)
    monkeypatch.setattr(merkle_manifest, "LIFT", 4 if part > 100 else 1)
    proofs = prove_rows(build_manifest(docs, COLUMNS)).withColumn("folded", fold_proof(F.col("leaf"), F.col("proof")))
    rows = proofs.collect()
    found = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], "".join(s["before"] + s["after"] for s in r["proof"])) for r in rows]
    assert sorted(found, key=str) == plain_proofs(docs.collect())
    assert all(r["folded"] == r["root"] for r in rows)


def test_some_rows_can_be_proven_alone(docs):
    proofs = prove_rows(build_manifest(docs, COLUMNS), F.col("doc_id") % 50 == 0).collect()
    expected = [p for p in plain_proofs(docs.collect()) if p[0] is not None and p[0] % 50 == 0]
    found = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], "".join(s["before"] + s["after"] for s in r["proof"])) for r in proofs]
    assert found and sorted(found, key=str) == expected


def test_missing_nodes_are_the_fewest():
    # Of 20 leaves, 0 to 7 are known; their parent follows from them, so only its siblings lack.
    assert [level.tolist() for level in missing_nodes(np.arange(8), 20)] == [[], [1, 2]]
    assert [level.tolist() for level in missing_nodes(np.array([9, 19]), 20)] == [[8, 10, 11, 12, 13, 14, 15, 16, 17, 18], [0]]
    assert list(missing_nodes(np.array([0]), 1)) == []


def test_a_changed_row_fails_and_others_hold(spark, table_dir):
    rows = [(i, "s", "en", 3, "Abc" if i % 2 else "abc") for i in range(100)] + [(200, None, None, None, None)]
    folder = table_dir(documents=(rows, "doc_id long, source string, lang string, n_chars long, text string"))
    found = {r["doc_id"]: r["verified"] for r in document_proofs(spark, folder).collect()}
    changed = {i for i, in spark.range(100).filter("crc32(cast(cast(id as string) as binary)) % 3 = 0").collect() if i % 2}
    assert changed and {i for i, ok in found.items() if not ok} == changed


def test_empty_table_and_clashing_names(spark, docs):
    assert prove_rows(build_manifest(docs.limit(0), COLUMNS)).count() == 0
    odd = docs.withColumns({"tree": F.lit(1), "Root": F.lit("x"), "place": F.lit(2), "level": F.lit(3), "digest": F.lit("d")})
    result = prove_rows(build_manifest(odd, COLUMNS, keep=odd.columns))
    assert result.count() == docs.count()
    assert set(result.columns) == {*docs.columns, "tree", "place", "level", "digest", "leaf", "subroot", "root", "proof"}
