"""Collocations against counting every phrase in plain Python, on texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from staylens.llm import phrases

COLUMNS = "doc_id long, text string, lang string, phrase string, n int"


def _expected(rows, least, most):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts.update((lang, *words[i : i + n]) for i in range(len(words) - n + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        around = [
            f for (other, *longer), f in counts.items()
            if other == lang and len(longer) > len(words) and f >= least and 100 * f >= 80 * a
            and any(longer[i : i + len(words)] == words for i in range(len(longer)))
        ]
        if not around:
            cuts = []
            for k in range(1, len(words)):
                l, r = counts[lang, *words[:k]], counts[lang, *words[k:]]
                cuts.append((2_000_000 * a // (l + r), k, l, r))
            score, _, l, r = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, i + 1, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, ranked in found.items()
        for i, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:most])
    }


@pytest.fixture(scope="module")
def rows():
    chosen, made = random.Random(7), []
    words = ["New", "york", "city", "élan", "É", "Z", "\x0bx", " ", "a-b", "the", "of"]
    for i in range(300):
        text = ""
        for _ in range(chosen.randint(0, 25)):
            text += chosen.choice([*words, "in New  York\tCity", "of the"]) + chosen.choice([" ", " ", " ", "\t", ", ", ".", "\r\n"])
        made.append((chosen.choice(["en", "fr", None, "und"]), text))
    return [*made, ("en", None), ("en", ""), ("xx", " \n"), ("yy", "once only"), ("fr", "la la " * 3000)]


def test_collocations_equal_counting_everything(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "LEAST_PARTS", 3)
    table = spark.createDataFrame([(i, text, lang, "x", 1) for i, (lang, text) in enumerate(rows)], COLUMNS)
    for least, most in ((5, 2000), (12, 4)):
        got = phrases.collocations(table.repartition(5), least, most).collect()
        assert {tuple(r) for r in got} == _expected(rows, least, most) and got
        assert len(got) == len({tuple(r) for r in got})


def test_no_documents_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], COLUMNS)).isEmpty()


def test_summaries_keep_every_frequent_code():
    chosen = np.random.default_rng(3)
    for least in (5, 30):
        codes = np.concatenate((chosen.integers(0, 1 << 31, 400_000), np.repeat(np.arange(50), least)))
        chosen.shuffle(codes)
        summary = phrases.FrequentCodes(len(codes) // least + 1)
        for part in np.array_split(codes, 40):
            summary.add(*np.unique(part, return_counts=True))
        kept = summary.reaching(least)
        assert summary.error < least
        assert set(range(50)) <= set(kept.tolist()) and len(kept) <= summary.capacity
