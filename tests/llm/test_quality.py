"""Text quality without labels, on texts made up here."""

from __future__ import annotations

import random

from staylens.llm import quality


def _texts(n: int) -> tuple[list[str], list[str]]:
    chosen = random.Random(2)
    words = ["the", "of", "river", "and", "winter", "a", "people", "in", "small", "house", "to", "walked"]
    good = [" ".join(chosen.choices(words, k=60)) + f" {i}." for i in range(n)]
    bad = [" ".join(w.upper() + "!!" for w in chosen.choices(["win", "cash", "now", *words[:3]], k=60)) for _ in range(n // 5)]
    return good, bad


def test_a_score_depends_on_the_text_alone(spark):
    good, bad = _texts(200)
    table = lambda texts: spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    model = quality.train_quality(table(good + bad))
    odd = [None, "", " \n", "asdf", "river winter", "WIN CASH!!", good[0], bad[0], "", "WIN CASH!! " * 8]
    alone = [quality.score_quality(table([text]), model).first() for text in odd]
    together = quality.score_quality(table(odd + bad * 3), model).orderBy("doc_id").collect()
    assert [r["score"] for r in alone] == [r["score"] for r in together[: len(odd)]]
    scores = [r["score"] for r in alone]
    assert scores[:3] == [0, 0, 0] and not any(r["kept"] for r in alone[:3])
    assert abs(scores[3] - 0.5) < 0.2 and scores[6] > 0.8 and scores[7] < 0.1
    assert scores[9] < scores[5] < 0.5  # the fewer words, the nearer to 0.5
