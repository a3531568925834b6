"""Dataset manifests against a plain Python hash tree, on rows made up here."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest

from staylens.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars int, text string, tree int, root string"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each node the siblings before and after its path at each level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
    root, above = _tree([_hash(*run) for run in runs])
    return root, [[(run[:k], run[k + 1 :]), *above[i]] for i, run in enumerate(runs) for k in range(len(run))]


def _expected(rows):
    by_lang = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        by_lang[row[2]].append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = [_tree([_leaf(*row[:5]) for row in by_lang[lang]]) for lang in langs]
    root, onward = _tree([subroot for subroot, _ in trees])
    out = set()
    for lang, (subroot, paths), rest in zip(langs, trees, onward, strict=True):
        for row, path in zip(by_lang[lang], paths, strict=True):
            text = row[4]
            if text and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = _leaf(*row[:4], text)
            for before, after in path + rest:
                node = _hash(*before, node, *after)
            proof = _hash(*(x for before, after in path + rest for x in before + after))
            out.add((row[0], _leaf(*row[:5]), subroot, root, proof, node, node == root))
    return out


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 9, "": 1, "en": 83, "é": 8, "z": 65}, {f"l{i}": 1 + i % 3 for i in range(11)}])
def test_manifest_equals_a_plain_hash_tree(spark, sizes):
    rows, doc_id = [], -5
    for k in range(max(sizes.values())):
        for lang, n in sizes.items():
            if k < n:
                doc_id += 3
                text = [None, "", "Abc É", "abc", "X" * 5000][doc_id % 5]
                rows.append((doc_id, None if k % 4 == 0 else "s", lang, None if k % 5 == 0 else k, text, 1, "x"))
    got = manifest.document_manifest(spark.createDataFrame(rows, COLUMNS).repartition(4)).collect()
    assert {tuple(r) for r in got} == _expected(rows) and len(got) == len(rows)


def test_no_rows_and_repeated_rows(spark):
    assert manifest.document_manifest(spark.createDataFrame([], COLUMNS)).isEmpty()
    twice = manifest.document_manifest(spark.createDataFrame([(1, "s", "en", 3, "abc", 0, "")] * 10, COLUMNS)).collect()
    assert len(twice) == 10 and all(r["verified"] for r in twice) and len({r["leaf"] for r in twice}) == 1
