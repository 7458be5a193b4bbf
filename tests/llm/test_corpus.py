"""The corpus operators against brute force, round trips and laws. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from timbertrace.llm import (bpe, components, embedding_dedup, language_id, line_dedup, lm_scoring, minhash_dedup, packing,
                             quality_rules, sharding, toxicity)
from timbertrace.llm.shared_files import settings
from timbertrace.llm.text_arrays import hashed_words, text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, score string, n_tokens string, ids string, kept string"


def texts() -> list[str | None]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["don't", "ÉTÉ", "naïve", "中文", "#", "<|endoftext|>", "12"]
    base = [" ".join(rng.choices(words, k=n)) for n in (3, 25, 40, 60, 90)]
    edited = [b.replace(" w1 ", " changed ", 1) for b in base]
    return [None, "", " \n\t ", "one", *base, *base[:2], *edited, "\n".join(base), base[2] * 40, "a b c d e f g h " * 9, "　x  'll  it's\r\n"]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd rows, with columns named like those that the operators add."""
    return spark.createDataFrame([(i, t, "en", "x", "x", "x", "x") for i, t in enumerate(texts())], SCHEMA).cache()


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def groups(links: list[tuple[int, int]], nodes) -> dict[int, int]:
    found = {n: n for n in nodes}
    for _ in found:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_counts_of_the_rules_equal_brute_force(documents):
    def count(text):
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)

    rows = quality_rules.with_counts(documents).select("text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert [tuple(r)[1:] for r in rows] == [count(r["text"]) for r in rows]


def test_likeness_rejects_what_no_trusted_text_is_like(spark):
    good = [(i, " ".join(f"plain{(i + k) % 50}" for k in range(40))) for i in range(60)]
    docs = spark.createDataFrame([*good, (99, " ".join(f"junk{k}%%" for k in range(40)))], "doc_id long, text string")
    model = quality_rules.train(spark, docs, docs.where("doc_id < 60"))
    assert [r["doc_id"] for r in quality_rules.judge(docs, model).where("not kept").collect()] == [99]


def test_ids_equal_the_tokenizers_library_and_decode_to_the_text(spark, documents, vocabulary):
    lexicon = bpe.compile_lexicon(spark, bpe.frequent_words(spark, documents), vocabulary)
    rows = bpe.decode(bpe.encode(documents, vocabulary, lexicon), vocabulary).orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    for row, text in zip(rows, texts(), strict=True):
        assert np.frombuffer(row["ids"], "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row["decoded"] == (text or "")


def test_automaton_is_minimal_and_holds_its_words():
    words = sorted(b"tap taps top tops stop stops".split())
    arcs, final = bpe.minimal_automaton(words)
    spelled = lambda state, prefix: ([prefix] if final[state] else []) + [w for b, t in arcs[state].items() for w in spelled(t, prefix + bytes([b]))]
    assert sorted(spelled(len(arcs) - 1, b"")) == words
    assert len(arcs) == 7


def test_first_of_equal_and_edited_lines_stays(spark):
    line = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    other = " ".join(f"else{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    rows = [(1, f"short\n{line}"), (2, f"short\n{line.upper()}!\n{other}"), (3, other), (4, None), (5, "")]
    out = line_dedup.deduplicate(spark, spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["text"], r["removed_lines"]) for r in out] == [(rows[0][1], 0), (other, 2), ("", 1), (None, 0), ("", 0)]


@pytest.mark.parametrize("length", [5, 9, 12, 23, 54, 104])
def test_lines_with_up_to_a_fifth_of_their_words_replaced_are_found(spark, length):
    rng = random.Random(length)
    rows = []
    for i in range(60):
        words = [f"v{rng.randrange(3000)}" for _ in range(length)]
        changed = set(rng.sample(range(length), 1 + i % (length // 5)))
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(f"new{k}" if k in changed else w for k, w in enumerate(words)))]
    out = line_dedup.deduplicate(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["removed_lines"] for r in out} == {i: i % 2 for i, _ in rows}


def test_short_lines_go_if_they_repeat_and_letters_count_as_words_without_spaces(spark):
    unspaced = "春眠不觉晓处处闻啼鸟夜来风雨声花落知多少"
    rows = [(1, f"Read more\n\n---\n{unspaced}"), (2, f"Read more\n\n---\nRead less\n{unspaced.replace('鸟', '鸡')}")]
    out = line_dedup.deduplicate(spark, spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["text"] for r in out] == [rows[0][1], "\n---\nRead less"]


def test_lines_with_exactly_a_fifth_of_their_words_replaced_are_found(spark):
    rows = []
    for n in (10, 15, 20, 35):
        words = [f"of{n}x{k}" for k in range(n)]
        rows += [(n, " ".join(words)), (n + 1, " ".join(["other"] * (n // 5) + words[n // 5 :]))]
    out = line_dedup.deduplicate(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["removed_lines"] for r in out} == {i: i % 5 for i, _ in rows}


def edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_groups_of_lines_equal_brute_force(spark):
    rng = random.Random(8)
    words = [f"w{'x' * (k % 7)}{k}" for k in range(300)]
    lines = [rng.choices(words, k=rng.randint(1, 24)) for _ in range(60)]
    for line in lines[:60]:
        for _ in range(2):  # edited around a fifth: some too much to be removed
            copy = list(line)
            for _ in range(round(len(line) * rng.choice([0, 0.1, 0.2, 0.3]))):
                at = rng.randrange(len(copy))
                copy[at : at + 1] = rng.choice([[], [rng.choice(words)], [copy[at], rng.choice(words)]])
                copy = copy or ["w0"]
            lines.append(copy)
    wanted = groups([(i, k) for i, a in enumerate(lines) for k, b in enumerate(lines[:i]) if 5 * edits(a, b) <= max(len(a), len(b))], range(len(lines)))
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    assert {r["doc_id"]: r["removed_lines"] for r in line_dedup.deduplicate(spark, docs).collect()} == {i: int(first != i) for i, first in wanted.items()}


def test_like_lines_share_one_of_few_pairs_of_words(spark):
    rng, lines = random.Random(5), []
    for n in range(4, 64):
        for kind in ("replace", "remove", "mixed"):
            line = [f"{'x' * rng.randint(1, 9)}{rng.randrange(10 ** 6)}" for _ in range(n)]
            copy = list(line)
            for at in sorted(rng.sample(range(n), n // 5), reverse=True):
                copy[at : at + 1] = [] if kind == "remove" or kind == "mixed" and rng.random() < 0.5 else [f"new{rng.randrange(10 ** 6)}"]
            lines += [(len(lines), line), (len(lines) + 1, copy)]
    classes = spark.createDataFrame(lines, "class long, words array<string>").withColumn("signs", line_dedup._signs(F.col("words")))
    pairs = {r["class"]: r["pairs"] for r in line_dedup._with_first_pairs(classes).collect()}
    for i, line in lines[::2]:
        assert len(pairs[i]) <= 2 * len(line) / 5 + 1.4
        assert len(lines[i + 1][1]) < 4 or set(pairs[i]) & set(pairs[i + 1])


def test_only_lines_that_may_be_alike_are_candidates(spark):
    lines = [[f"x{i}w{k}" for k in range(28)] + ["commonest", "everywhere"] for i in range(40)]
    copies = [[*lines[0][:i], "edited", *lines[0][i + 1:]] for i in range(20)]

    def found(rows):
        classes = spark.createDataFrame(list(enumerate(rows)), "class long, words array<string>").withColumn("copies", F.lit(1))
        classes = line_dedup._with_first_pairs(classes.withColumn("signs", line_dedup._signs(F.col("words"))))
        return line_dedup._candidates(classes.withColumn("own", line_dedup._sketch(F.col("signs"))), 3).collect()

    assert len(found(lines)) < 10  # of 780 pairs that share two words; sketches part nearly all
    assert {i for r in found(copies) for i in (r["class"], r["centre"])} == set(range(20))
    assert any(r["key"] is not None for r in found(copies))  # so many like ones are put beside a centre first


def test_no_line_with_three_of_ten_words_replaced_is_removed(spark):
    rows = [(2 * i + k, " ".join([*(f"{'own' if k else 'its'}{i}x{j}" for j in range(3)), *(f"w{i}x{j}" for j in range(7))])) for i in range(4000) for k in (0, 1)]
    assert line_dedup.deduplicate(spark, spark.createDataFrame(rows, "doc_id long, text string")).where("removed_lines > 0").isEmpty()


def test_odd_sketches_never_differ_in_more_than_the_sets_do():
    rng = np.random.default_rng(3)
    for common, own, other in ((0, 1, 0), (100, 0, 0), (100, 12, 9), (3000, 400, 500)):
        values = rng.integers(0, 1 << 63, common + own + other, dtype=np.uint64)
        a, b = values[: common + own], np.concatenate([values[:common], values[common + own :]])
        apart = sum(int(x).bit_count() for x in (minhash_dedup.odd_sketch(a) ^ minhash_dedup.odd_sketch(b)).view(np.uint64))
        assert apart <= own + other and (own + other > 30 or apart >= (own + other) / 2)


def test_only_members_outside_the_largest_component_are_compared(spark):
    members = spark.createDataFrame([(1, 10, 5), (1, 11, 5), (1, 12, 7), (2, 13, 5), (2, 14, 8), (2, 15, 8)], "bucket int, id int, component int")
    assert sorted(r["id"] for r in components.apart_from_largest(members, "bucket").collect()) == [12, 13]


def test_near_duplicates_equal_brute_force(spark, documents):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {i: shingles(t) for i, t in enumerate(texts())}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    wanted = groups(links, sets)
    rows = minhash_dedup.near_duplicates(spark, documents, minhash_dedup.NearDuplicates(3, 85)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {i: (len(s), wanted[i], wanted[i] == i) for i, s in sets.items()}


def test_near_duplicate_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(12, 16))
    vectors = [*base, *(base[:6] + rng.normal(scale=0.02, size=(6, 16))), base[0], base[0] * 3]
    rows = [(i, [float(x) for x in v], 1 if i != 13 else 2) for i, v in enumerate(vectors)]
    rows += [(30, None, 1), (31, [0.0] * 16, 1), (32, [float("nan")] * 16, 1), (33, [None] * 16, 1), (34, rows[0][1], None), (35, [], 1)]
    good = [r for r in rows[: len(vectors)]]
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    links = [(a[0], b[0]) for a in good for b in good if a[0] < b[0] and a[2] == b[2] and cosine(a[1], b[1]) >= 0.98]
    wanted, counts = groups(links, [r[0] for r in rows]), Counter(i for link in links for i in link)
    out = embedding_dedup.near_duplicates(spark, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in out} == {i: (counts[i], c) for i, c in wanted.items()}


def test_passes_go_on_where_vectors_lie_close_together(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "WINDOW", 2)
    rng = np.random.default_rng(6)
    base = 2 * np.ones(32) + rng.normal(size=(1500, 32))
    vectors = np.concatenate([base, base + rng.normal(scale=0.2, size=base.shape)])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    out = embedding_dedup.near_duplicates(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    wanted = (unit @ unit.T >= 0.98).sum() - len(unit)
    assert wanted > 2000 and sum(r["n_links"] for r in out) >= 0.99 * wanted


def test_a_group_that_fits_into_a_shard_stays_whole(spark):
    rows = [(i, i % 4 if i < 900 else None) for i in range(2400)]  # four groups of three quarters of a shard
    out = sharding.balanced_shards(spark, spark.createDataFrame(rows, "id long, link long"), 8).collect()
    assert len({(r["id"] % 4, r["shard"]) for r in out if r["id"] < 900}) == 4


def test_shards_are_even_and_keep_links_together(spark):
    rows = [(i, i % 40 if i < 200 else 7 if i < 500 else None) for i in range(1500)]
    out = sharding.balanced_shards(spark, spark.createDataFrame(rows, "id long, link long"), 5).collect()
    by_shard = {s: sorted(r["slot"] for r in out if r["shard"] == s) for s in range(5)}
    assert all(slots == list(range(300)) for slots in by_shard.values())
    link, shard = dict(rows), {r["id"]: r["shard"] for r in out}
    spread = [len({shard[i] for i in shard if link[i] == g}) for g in range(40)]
    assert sum(s > 1 for s in spread) <= 2


def kneser_ney(texts: list[str]):
    """The probability of a word after another one, by plain counting; words are lower-cased already."""
    lines = [["<start>", *t.split(), "<end>"] for t in texts]
    pairs = Counter(p for line in lines for p in zip(line, line[1:]))
    contexts = Counter(w for line in lines for w in line[:-1])
    kinds = Counter(b for _, b in pairs)
    d, e = ([lm_scoring.discounts(*[sum(n == k for n in c.values()) for k in (1, 2, 3, 4)])[min(n, 3) - 1] for n in range(1, 4)] for c in (pairs, kinds))
    less = lambda n, by: n - by[min(n, 3) - 1]
    unseen = (1 - sum(less(n, e) for n in kinds.values()) / len(pairs)) / (len(kinds) + 1)

    def probability(word: str, before: str) -> float:
        low = less(kinds[word], e) / len(pairs) + unseen if word in kinds else unseen
        if not contexts[before]:
            return low
        held = sum(less(n, d) for (a, _), n in pairs.items() if a == before)
        seen = less(pairs[before, word], d) if (before, word) in pairs else 0
        return seen / contexts[before] + (1 - held / contexts[before]) * low

    return probability, sorted(kinds)


def test_scores_equal_a_plain_kneser_ney_model_that_sums_to_one(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(25)]
    texts = [" ".join(rng.choices(words, weights=range(1, 26), k=rng.randint(0, 12))) for _ in range(60)]
    probability, known = kneser_ney(texts)
    for before in ("w24", "w3", "<start>", "never"):
        assert sum(probability(w, before) for w in [*known, "never"]) == pytest.approx(1)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model = lm_scoring.train(spark, docs)
    asked = ["", "w1", "never", "w24 w24 never w3", "W3 w5", *texts[:20]]
    rows = lm_scoring.score(spark.createDataFrame([(i, t) for i, t in enumerate(asked)], docs.schema), model).collect()
    counts, total = Counter(w for t in texts for w in [*t.split(), "<end>"]), sum(len(t.split()) + 1 for t in texts)
    for row in rows:
        line = ["<start>", *asked[row["doc_id"]].lower().split(), "<end>"]
        assert row["score"] == pytest.approx(sum(np.log10(probability(b, a)) for a, b in zip(line, line[1:])), abs=1e-5)
        assert row["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in line[1:]))
        assert (row["n_tokens"], row["n_known"]) == (len(line) - 1, sum(w in counts for w in line[1:]))


def test_pairs_of_words_seen_once_are_known(spark):
    docs = spark.createDataFrame([(i, f"a{i} b{i}") for i in range(20)], "doc_id long, text string")
    seen, new = lm_scoring.score(spark.createDataFrame([(0, "a1 b1"), (1, "a1 b2")], docs.schema), lm_scoring.train(spark, docs)).orderBy("doc_id").collect()
    assert seen["score"] > new["score"] + 0.3


def test_rare_languages_are_learned(spark):
    rows = spark.range(200_000).selectExpr("id doc_id", "if(id % 10000 = 7, concat('žluťoučký kůň ', id), concat('plain horse ', id)) text", "if(id % 10000 = 7, 'cs', 'en') lang")
    assert language_id.train(rows).predict("žluťoučký kůň")[0] == "cs"


def test_packing_fills_bins_without_overlap():
    rng = random.Random(4)
    lengths = [rng.randint(1, 100) for _ in range(3000)]
    bins, places = packing.best_fit(lengths, 100, open_bins=64)
    filled: dict[int, int] = {}
    for number, place, length in zip(bins, places, lengths):
        assert place == filled.get(number, 0)
        filled[number] = place + length
    assert max(filled.values()) <= 100 and len(filled) < 1.1 * sum(lengths) / 100


def test_pieces_cover_the_ids(spark):
    ids = np.arange(10, dtype="<u4").tobytes()
    out = packing.cut(spark.createDataFrame([(1, ids), (2, b""), (3, None)], "doc_id long, ids binary"), 4, end_id=99).orderBy("doc_id", "piece").collect()
    assert [(r["doc_id"], r["piece"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in out] == [
        (1, 0, 0, [0, 1, 2]), (1, 1, 3, [3, 4, 5, 6]), (1, 2, 7, [7, 8, 9, 99]), (2, 0, 0, [99]), (3, 0, 0, [99])]


def test_models_are_right_on_held_out_texts(spark, data_dir):
    docs, labels = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet"), spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    languages = language_id.predict(docs.where("doc_id % 4 = 0").withColumnRenamed("lang", "truth"), language_id.train(docs.where("doc_id % 4 != 0")))
    assert languages.where("truth = lang_pred").count() > 0.97 * languages.count()
    model = toxicity.train(docs, labels.where("doc_id % 3 != 0"))
    rated = toxicity.score(docs, model).join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    toxic, clean = rated[rated.toxic == 1].score, rated[rated.toxic == 0].score
    assert np.mean(toxic.to_numpy()[:, None] > clean.to_numpy()) > 0.95


def test_empty_tables_give_empty_results(spark, documents, vocabulary):
    none = documents.limit(0)
    keys = none.select("doc_id")
    assert quality_rules.judge(none, quality_rules.train(spark, none, keys)).isEmpty()
    assert line_dedup.deduplicate(spark, none).isEmpty()
    assert minhash_dedup.near_duplicates(spark, none).isEmpty()
    assert lm_scoring.score(none, lm_scoring.train(spark, none)).isEmpty()
    assert language_id.predict(none, language_id.train(none)).isEmpty()
    assert toxicity.score(none, toxicity.train(none, none.selectExpr("doc_id", "1 toxic"))).isEmpty()
    assert sharding.balanced_shards(spark, none.selectExpr("doc_id id", "text link"), 4).isEmpty()
    assert bpe.encode(none, vocabulary, bpe.compile_lexicon(spark, [], vocabulary)).isEmpty()
    assert embedding_dedup.near_duplicates(spark, none.selectExpr("doc_id vec_id", "array(1.0f) embedding", "1 label")).isEmpty()


def test_only_trusted_texts_are_moved_to_be_counted(spark, tmp_path, monkeypatch):
    plans, write = [], quality_rules.write_once
    monkeypatch.setattr(quality_rules, "write_once", lambda s, frame, purpose: (plans.append(frame._jdf.queryExecution().optimizedPlan().toString()), write(s, frame, purpose))[1])
    spark.range(200).selectExpr("id AS doc_id", "concat('text of number ', id) AS text").write.parquet(f"{tmp_path}/documents")
    spark.range(200).selectExpr("id AS doc_id", "int(id % 4 = 0) AS quality").write.parquet(f"{tmp_path}/labels")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        quality_rules.train(spark, spark.read.parquet(f"{tmp_path}/documents"), spark.read.parquet(f"{tmp_path}/labels").where("quality = 1"))
    assert "might_contain" in plans[0]


def test_training_stores_counts_and_no_texts(spark, monkeypatch):
    stored, write = [], quality_rules.write_once
    monkeypatch.setattr(quality_rules, "write_once", lambda s, frame, purpose: (stored.append(write(s, frame, purpose)), stored[-1])[1])
    monkeypatch.setattr(quality_rules, "discard", lambda *_: None)
    docs = spark.createDataFrame([(i, "one two") for i in range(50)], "doc_id long, text string")
    quality_rules.train(spark, docs, docs)
    assert [sorted(r["count"] for r in frame.collect()) for frame in stored] == [[50, 50, 50]]  # two words and their pair


def test_toxicity_fit_holds_no_words_of_single_texts():
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdef", k=4)) for _ in range(200)) for _ in range(2000)]
    tracemalloc.start()
    toxicity.fit(texts[:500], texts[500:], 0.2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25e6


@pytest.mark.parametrize("read", [hashed_words, line_dedup._words])
def test_words_of_many_texts_are_read_in_little_memory(read):
    column = pa.array(["some words of a text " * 50] * 4000)
    tracemalloc.start()
    for _, data, offsets in text_blocks(column):
        read(data, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6
