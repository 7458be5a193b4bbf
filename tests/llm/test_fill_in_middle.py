"""Rearranged texts against a plain version that handles each text as a whole. All texts are made up."""

from __future__ import annotations

import hashlib
import re

import pytest

from timbertrace.llm import fill_in_middle

TEXTS = [None, "", "\n", "one line", "a\nb\nc", "a\nb\n", "ünï\n中文字\n\n😀 x", "holds <S> a mark\nand more", "ends with <", "<\nP>\nS>", "long " * 40_000 + "\n" + "é" * 70_000 + "\nend",
         "\n".join(f"line {i}" for i in range(30_000)), "a\r\nb c\x0bd\n"]


def plainly(key, text, rule):
    """The whole output of one text, its lines, form, and the lengths of prefix and middle."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digest = hashlib.sha256(f"{rule.seed}:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rule.rearranged:
        return text or "", len(units), "plain", None, None
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < rule.suffix_first:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", len(units), "spm", len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", len(units), "psm", len(prefix), len(middle)


@pytest.mark.parametrize("rule", [fill_in_middle.FillInMiddle(), fill_in_middle.FillInMiddle(rearranged=60, suffix_first=20, seed=3)])
def test_outputs_and_restored_texts_equal_the_plain_version(spark, rule):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(5 * len(TEXTS))]
    documents = spark.createDataFrame(rows, "doc_id long, text string, piece string").repartition(3)
    pieces = fill_in_middle.rearrange(documents, rule)
    assert pieces.selectExpr("max(octet_length(piece))").first()[0] <= fill_in_middle.PIECE_BYTES + 3
    wanted = {i: plainly(i, t, rule) for i, t, _ in rows}
    assert {r["key"]: r["text"] for r in fill_in_middle.whole_texts(pieces).collect()} == {i: w[0] for i, w in wanted.items()}
    restored = fill_in_middle.restore(pieces, rule)
    assert {r["key"]: r["text"] for r in fill_in_middle.whole_texts(restored).collect()} == {i: t or "" for i, t, _ in rows}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r["key"]: tuple(r)[2:] for r in fill_in_middle.digests(restored).collect()}
    assert found == {i: (*wanted[i][1:], sha(wanted[i][0]), sha(t or "")) for i, t, _ in rows}
    assert {w[2] for w in wanted.values()} == {"plain", "psm", "spm"}


def test_repeated_and_missing_keys_stay_apart(spark):
    rows = [(1, "a\nb\nc\n"), (1, "a\nb\nc\n"), (1, "d\ne"), (None, "f\ng"), (None, None)]
    pieces = fill_in_middle.rearrange(spark.createDataFrame(rows, "doc_id long, text string"))
    restored = fill_in_middle.whole_texts(fill_in_middle.restore(pieces)).collect()
    assert sorted((r["key"] or 0, r["text"]) for r in restored) == [(0, ""), (0, "f\ng"), (1, "a\nb\nc\n"), (1, "a\nb\nc\n"), (1, "d\ne")]


def test_an_empty_table_has_no_pieces(spark):
    pieces = fill_in_middle.rearrange(spark.createDataFrame([], "doc_id string, text string"))
    assert fill_in_middle.digests(fill_in_middle.restore(pieces)).isEmpty()


def test_the_texts_are_shuffled_once(spark):
    pieces = fill_in_middle.rearrange(spark.createDataFrame([(1, "a")], "doc_id long, text string"))
    plan = fill_in_middle.digests(fill_in_middle.restore(pieces))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
