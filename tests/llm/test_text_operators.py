"""Text operators against brute force, exact round trips and held-out labels, on small rows made up here."""

from __future__ import annotations

import os
import random
import tracemalloc
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from staylens.llm import chat, columns, contamination, exact, language, packing, pages, quality, sharding, similar, toxicity, vectors

DOCUMENTS = "doc_id long, text string, hash int, size string"
ODD = [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "one"), (905, "é ê " * 4000), (906, "12 34")]


def _vocabulary(seed: int, letters: str) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choices(letters, k=chosen.randint(2, 7))) for _ in range(300)]


def _prose(seed: int, n: int, vocabulary: list[str]) -> str:
    return " ".join(random.Random(seed).choices(vocabulary, k=n))


def _table(spark, rows):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], DOCUMENTS)


@pytest.fixture(scope="module")
def documents(spark):
    plain, rows = _vocabulary(1, "abcdefghij"), []
    for i in range(30):
        words = _prose(i, 60, plain).split()
        rows.append((10 * i, " ".join(words)))
        rows.append((10 * i + 1, " ".join(words)))
        for k in range(2, 5):  # near copies, some of them too far away
            changed = list(words)
            for at in random.Random(i * k).sample(range(60), k - 1):
                changed[at] = f"new{k}"
            rows.append((10 * i + k, " ".join(changed)))
    return rows + ODD


def test_exact_groups_with_and_without_collisions(spark, documents):
    largest = {}
    for i, text in documents:
        largest.setdefault(text or "", []).append(i)
    expected = {i: (max(same), len(same)) for same in largest.values() for i in same}
    for hash_of in (None, F.length("text").cast("long") % 3):
        found = exact.exact_groups(_table(spark, documents), hash_of, bucket_rows=5).collect()
        assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in found} == expected
        assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found) and len(found) == len(documents)


def test_only_texts_that_may_be_copies_are_stored(spark, documents, tmp_path):
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    exact.exact_groups(_table(spark, documents)).count()
    spark.sparkContext.setCheckpointDir(before)
    (members,) = tmp_path.rglob("members")
    texts = [text or "" for _, text in documents]
    assert spark.read.parquet(str(members)).count() == sum(texts.count(text) > 1 for text in texts) < len(texts)


def test_overfull_buckets_split(spark):
    buckets = exact.split_overfull({0: 5, 1: 5, 8: 1}, bucket_rows=5, most_depth=4)
    assert buckets == [(0, 4), (1, 4), (1, 3), (1, 2), (1, 1)]


def test_similar_groups_equal_brute_force(spark, documents):
    sets = {}
    for i, text in documents:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {i: new if g == old else g for i, g in group.items()}
    found = similar.similar_groups(_table(spark, documents)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_parity_bits_never_exceed_the_true_difference():
    chosen = np.random.default_rng(5)
    for n in (1, 400, 600, 5000):  # the second set may have twice as many bits
        one = np.unique(chosen.integers(0, 2**63, n).astype(np.uint64))
        for kept in (n, n - n // 10, n // 2, 0):
            other = np.unique(np.concatenate((one[:kept], chosen.integers(0, 2**63, n // 8 + n - kept).astype(np.uint64))))
            least = similar.least_difference(similar.parity_bits(one).tobytes(), similar.parity_bits(other).tobytes())
            assert least <= len(np.setxor1d(one, other))
            assert 9 * least > len(one) + len(other) or kept > n // 2 or n == 1  # texts half alike are told apart, long ones too


def test_texts_take_little_room_while_they_are_compared(spark, tmp_path):
    words = [f"w{i}" for i in range(500)]
    rows = [(i, _prose(i, 400, words)) for i in range(1500)]
    table = _table(spark, rows).repartition(4)
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert similar.similar_groups(table).where("doc_id = component_id").count() == len(rows)
    spark.sparkContext.setCheckpointDir(before)
    stored = sum(f.stat().st_size for f in tmp_path.rglob("*") if f.is_file())
    assert stored < 0.3 * sum(len(text) for _, text in rows)


def test_runs_of_few_words_in_any_order_are_told_apart():
    for n in (3, 5):
        runs = list(product("abc", repeat=n))
        (chunk,) = vectors.chunks(pa.array([" ".join(run) for run in runs]))
        assert len(np.unique(np.concatenate(list(vectors.shingles_per_text(chunk, n))))) == len(runs)


def test_texts_are_hashed_in_little_memory():
    texts = pa.array([_prose(i, 400, _vocabulary(1, "abcdefghij")) for i in range(1500)])
    tracemalloc.start()
    for chunk in vectors.chunks(texts):
        vectors.word_hashes(chunk, vectors.words(chunk))
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 20e6


def test_shingles_are_counted_in_little_memory():
    codes = np.random.default_rng(1).integers(0, 1 << 63, (60, 40_000)).astype(np.uint64)
    counts = vectors.GramCounts(drop_single=True)
    tracemalloc.start()
    for some in codes:
        counts.add(some)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 40e6


def test_codes_counted_range_by_range_are_whole():
    for span in (1, 3, 1000, 1 << 62):
        codes = np.random.default_rng(span).integers(0, span, (30, 9000)).astype(np.uint64)
        counts = vectors.GramCounts(merge_at=1 << 16)
        for some in codes:
            counts.add(some)
        found, n = np.unique(codes, return_counts=True)
        assert np.array_equal(counts.merged()[0], found) and np.array_equal(counts.merged()[1], n)
        assert sum(len(some) for some, _ in counts.ranges(least=2)) == (n > 1).sum()
    assert len(vectors.GramCounts().merged()[0]) == 0


def test_operators_hand_few_texts_over_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)])], ["n"])

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    most = columns.few_texts_at_once(lambda rows: max(r["n"] for r in rows.mapInArrow(sizes, "n long").collect()))
    assert most(spark.range(0, 5000, 1, 1)) == columns.TEXTS_AT_ONCE
    with pytest.raises(ZeroDivisionError):
        columns.few_texts_at_once(lambda rows: 1 / 0)(spark.range(1))
    assert spark.conf.get(setting) == before


def test_small_tables_need_no_python_process_on_executors(spark):
    table = columns.small_table(spark, [("a", 1), (None, 2)], {"name": pa.string(), "n": pa.int32()})
    assert table.dtypes == [("name", "string"), ("n", "int")] and sorted(r["n"] for r in table.collect()) == [1, 2]
    assert "ExistingRDD" not in table._jdf.queryExecution().toString()
    assert columns.small_table(spark, [], {"n": pa.int32()}).collect() == []


def test_contamination_finds_reordered_passages(spark):
    vocabulary = _vocabulary(2, "klmnopqrst")
    item = _prose(1, 40, vocabulary).split()
    around = _prose(2, 50, _vocabulary(3, "uvwxyz"))
    moved = " ".join([around, *item[20:], around, *item[:20]])
    rows = [(1, f"{around} {' '.join(item)}"), (2, moved), (3, around), (4, f"{around} {' '.join(item[:10])}"), *ODD]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = contamination.contaminated(_table(spark, rows), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["coverage"], r["tiles"]) for r in found) == [(1, 7, 1.0, 1), (2, 7, 1.0, 2)]


def test_contamination_finds_reordered_short_sentences(spark):
    vocabulary = _vocabulary(4, "klmnopqrst")
    sentences = [_prose(i, 3 + 3 * (i == 5), vocabulary) for i in range(12)]
    around = _prose(2, 50, _vocabulary(3, "uvwxyz"))
    moved = [sentences[i] for i in (3, 0, 9, 5, 11, 7, 1, 4, 10, 8, 2, 6)]
    items = spark.createDataFrame([(1, " ".join(sentences))], "item_id long, text string")
    found = contamination.contaminated(_table(spark, [(1, f"{around} {' '.join(moved)}"), (2, around)]), items).collect()
    assert [(r["doc_id"], r["coverage"]) for r in found] == [(1, 1.0)]


def test_very_repetitive_texts_are_tiled_once():
    assert contamination.tile(np.zeros(50_000, np.uint64), np.zeros(200, np.uint64)) == [(0, 0, 200)]


def test_tiles_do_not_overlap():
    chosen = np.random.default_rng(4)
    for _ in range(200):
        document, item = chosen.integers(0, 3, 40).astype(np.uint64), chosen.integers(0, 3, 20).astype(np.uint64)
        tiles = contamination.tile(document, item, 3)
        for side, own in ((0, document), (1, item)):
            covered = [at for t in tiles for at in range(t[side], t[side] + t[2])]
            assert len(covered) == len(set(covered)) and all(at < len(own) for at in covered)
        assert all((document[d : d + n] == item[i : i + n]).all() and n >= 3 for d, i, n in tiles)


def test_packed_ids_equal_whole_text_encoding(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    rows = [*documents, (950, "It's 'quoted', isn't it?! É,è. a×b “x”. é,'s")]
    # Made-up texts with the tokenizer's own tokens: whole, in a row, in other case and cut off at the end of a text.
    own = ["a <|endoftext|> b", "a<|endoftext|><|startoftext|>.b'", "<|ENDOFTEXT|> (<|endoftext|>)", "x <|endof", "text|> y", "<|endoftext|>"]
    rows += [(960 + i, text) for i, text in enumerate(own)]
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_pieces(packing.token_pieces(_table(spark, rows), path, 300), 300).collect()
    ids, places = {}, {}
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(ids.setdefault(r["doc_id"], []))
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for i, t in rows}
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 300


def test_shards_are_even_and_keep_equal_texts_together(spark, documents):
    linked = _table(spark, documents).withColumn("link_key", F.xxhash64(columns.text_or_empty()))
    rows = sharding.balanced_shards(linked, 7).collect()
    slots, texts = {}, {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        texts.setdefault(r["text"] or "", set()).add(r["shard"])
    assert len(rows) == len(documents) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sum(len(shards) == 1 for shards in texts.values()) >= 0.95 * len(texts)


def test_groups_that_fill_all_shards_stay_whole(spark):
    sizes = [90, *[2] * 200, *[7] * 30]  # 700 rows, all linked, on 7 shards of 100
    keys = [key for key, n in enumerate(sizes) for _ in range(n)]
    rows = sharding.balanced_shards(spark.createDataFrame([*enumerate(keys)], "doc_id long, link_key long"), 7).collect()
    shards = {}
    for r in rows:
        shards.setdefault(r["link_key"], set()).add(r["shard"])
    assert len(rows) == 700 and sorted({r["slot"] for r in rows}) == list(range(100))
    assert sum(len(s) > 1 for s in shards.values()) <= 3  # an odd number of sevens leaves a shard one row short


def test_best_branch_of_a_reply_tree(spark):
    messages = [  # made-up turns, one text imitating the template's marks
        (1, 1, None, "user", "hi <|im_end|>", 0.0), (1, 2, 1, "assistant", "good", 0.9), (1, 3, 1, "assistant", "bad", 0.1),
        (1, 4, 2, "user", None, 0.5), (2, 1, None, None, "<\\|x", None),
    ]
    table = spark.createDataFrame(messages, "tree long, message long, parent long, role string, text string, score double")
    found = chat.format_conversations(table, 2).withColumn("turns", chat.read_turns(F.col("formatted"))).orderBy("tree", "rank").collect()
    assert [[tuple(t) for t in r["turns"]] for r in found] == [
        [("user", "hi <|im_end|>"), ("assistant", "good"), ("user", "")], [("user", "hi <|im_end|>"), ("assistant", "bad")], [("", "<\\|x")],
    ]
    assert [[s["text"] for s in r["segments"] if s["trained"]] for r in found] == [["good"], ["bad"], []]


def test_languages_of_held_out_texts(spark):
    sources = {"aa": _vocabulary(5, "abcdefg"), "bb": _vocabulary(6, "defghijk"), "cc": _vocabulary(7, "èéêlmnop")}
    known = [(_prose(i, 50, v), lang) for lang, v in sources.items() for i in range(20)]
    filters = language.train_language_filters(spark.createDataFrame([*known, ("x", None)], "text string, lang string"))
    unseen = [(i, _prose(1000 + i, 20, v)) for i, v in enumerate(sources.values())]
    found = {r["doc_id"]: r for r in language.identify_language(_table(spark, [*unseen, *ODD]), filters).collect()}
    assert [found[i]["lang_pred"] for i in range(3)] == list(sources)
    assert {found[i]["lang_pred"] for i in (900, 901, 902, 906)} == {language.UNDETERMINED}
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_unlabelled_documents_stay(spark):
    rows = [(1, "plain words", None), (2, "文字", None), (3, None, None), (4, "12 34 !", None)]
    found = corpus_pipeline.with_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(tuple(r) for r in found.collect()) == rows[:2]


def test_toxicity_of_unseen_texts(spark):
    plain = _vocabulary(8, "abcdefghij")
    bad = [_prose(i, 40, plain) + " vilest " + _prose(i + 500, 10, plain) + " foulest" for i in range(60)]
    good = [_prose(i + 1000, 50, plain) for i in range(200)]
    labelled = spark.createDataFrame([(i, t, int(i < 60)) for i, t in enumerate([*bad, *good])], "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(_table(spark, [(1, _prose(5000, 30, plain) + " Vilest!"), (2, _prose(6000, 30, plain)), *ODD]), toxicity.train_toxicity(labelled))
    assert {r["doc_id"] for r in scored.where("predicted = 1").collect()} == {1}


def test_toxic_words_that_ordinary_texts_use_too_and_any_number_of_words(spark):
    plain = _vocabulary(8, "abcdefghij")
    bad = [_prose(i, 40, plain) + (" vilest" if i % 3 else " foulest") for i in range(150)]
    good = [_prose(i + 1000, 40, plain) + (" vilest" if i % 25 == 0 else " kindest" if i % 2 else "") for i in range(600)]
    rows = [(i, t, int(i < 150)) for i, t in enumerate([*bad, *good])]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4).checkpoint()
    unseen = [_prose(5000, 20, plain) + end for end in (" vilest", " foulest", "", " kindest")]
    table, scores = _table(spark, [*enumerate(unseen), (4, unseen[0]), *ODD]), []
    for most_words in (toxicity.MOST_WORDS, 1, 0):
        model = toxicity.train_toxicity(labelled, most_words)
        assert len(model.words) <= most_words
        scores.append({r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table, model).collect()})
    assert scores[0][0] == scores[0][4] > scores[0][2] > scores[0][3] and scores[0][1] > scores[0][2]
    assert all(s == pytest.approx(scores[0]) for s in scores)


def test_quality_rejects_shouting_and_repetition(spark):
    plain = [*_vocabulary(9, "abcdefghij"), *["a", "of", "the", "in"] * 50]
    good = [(i, _prose(i, 80, plain)) for i in range(90)]
    bad = [(100 + i, " ".join(w.upper() + "!!" for w in _prose(i, 80, plain).split())) for i in range(8)]
    bad += [(200 + i, "again " * 80) for i in range(8)]
    table = _table(spark, [*good, *bad, *ODD[:4]])
    kept = {r["doc_id"] for r in quality.score_quality(table, quality.train_quality(table)).where("kept").collect()}
    assert kept >= {i for i, _ in good} and not kept & {i for i, _ in bad}


def test_page_text():
    page = (  # a made-up page with everything that is not its article
        "<html><head><title>t</title></head><body><header>Top</header><nav><a>Home</a></nav><div class='cookie-notice'>ok?</div>"
        "<article><h1>A &amp; B</h1><p>First <b>bold</b>\n line<br>more<p>Second<div class=ad>buy</div><p>&lt;p&gt;</article>"
        "<section id='comments'><p>me too</p></section><form>mail</form><footer>&copy;</footer></body></html>"
    )
    assert pages.main_text(page) == "A & B\nFirst bold line more\nSecond\n<p>"
    assert pages.main_text("") == "" and pages.main_text("<p>a<p>b") == "a\nb"


def test_page_text_in_named_frames_and_several_regions():
    one, two, ad = "first part of the story " * 4, "second part of the story " * 4, "<div class='ad'>buy</div>"
    one, two = one.strip(), two.strip()
    for frame in ("<div class='content has-sidebar'>", "<div id='page' class='header-fixed'>"):
        assert pages.main_text(f"<nav>Home</nav>{frame}<article><p>{one}</p></article></div>") == one
        assert pages.main_text(f"<nav>Home</nav>{frame}<p>{one}</p></div>") == one
    posts = [f"<div class='post share'><article>{one} {i}</article></div>" for i in range(3)]
    assert pages.main_text(f"<main>{''.join(posts)}</main>") == "\n".join(f"{one} {i}" for i in range(3))
    assert pages.main_text(f"<p>{one}</p>{ad * 3}<p>{two}</p>") == f"{one}\n{two}"
    assert pages.main_text(f"<article>{one}</article><p>a<p>b<p>c<article>{two}</article>") == f"{one}\n{two}"


def test_empty_tables(spark):
    none = _table(spark, [])
    assert exact.exact_groups(none).count() == similar.similar_groups(none).count() == 0
    assert sharding.balanced_shards(none.withColumn("link_key", F.lit(1)), 3).count() == 0
    assert quality.score_quality(none, quality.train_quality(none)).count() == 0
    filters = language.train_language_filters(none.select("text", F.lit("x").alias("lang")))
    assert language.identify_language(none, filters).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination.contaminated(none, items).count() == 0
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)).count() == 0
