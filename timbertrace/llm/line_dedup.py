"""Removal of lines that occur before, in the same or in slightly different words.

Lines are normalised to their words, and equal ones are one class. Two classes are alike if at most
a fifth of the longer one's words have to be edited. An edit changes two pairs of neighbouring words
at most, so if all pairs of words are put in one order, like classes share one among the first few of
each. Classes are joined on these, and the edits of the candidates are counted. Longer pairs
come first, as they are rarer; the order has no effect on the result.

Of each connected group of lines the first occurrence stays, by document and place. A line of fewer
than four words, such as a heading, is removed only if all its words repeat, as a fifth of it and of
any line one word longer is no whole word. Lines without a letter or digit, such as blank ones and rulers, part the text and stay.
Signs, pairs and sketches of lines are computed as numpy arrays over batches of rows.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from timbertrace.llm.components import apart_from_largest, components
from timbertrace.llm.shared_files import discard, write_once
from timbertrace.llm.text_arrays import gather_runs, mix, span_hashes, text_blocks

EDITED = 5  # one word of so many may be edited
UNSPACED = "([\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}\\p{IsThai}\\p{IsLao}\\p{IsKhmer}\\p{IsMyanmar}]\\p{M}*)"  # each letter counts as a word
MAY_BE_UNSPACED = "[^\\x{0}-\\x{DFF}]"  # a quick test that the texts in most scripts fail
PARITIES = [f"odd{i}" for i in range(4)]  # of 64 parts of the words each: enough to tell lines of 250 words apart
PAIR_BITS = 45
LAST_PAIR = (1 << PAIR_BITS) - 1
WIDTHS = 5, 8, 1, 1, 8  # bytes of a pair's hash within its part, of a class, the digits of its copies, its words and their parities
MOST_WORDS = 255  # what a byte holds: lines of so many words or more are not told apart by their lengths
MOST_COMPARED = 1000  # classes with one pair of words that are compared with each other at once
MOST_ALIKE = 8  # others, on average, that they may be like
CLASSES_A_PART = 10_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether a word may hold a code point: letters, marks and numbers."""
    return np.array([unicodedata.category(chr(i))[0] in "LMN" for i in range(0x110000)])


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and length of each word of a run of texts, and each text's first word's number."""
    if len(data) and data.max() > 127:
        places = np.append(0, np.cumsum(data & 0xC0 != 0x80))
        data, offsets = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32), places[offsets]
    inside = _letters()[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | np.append(True, ~inside[:-1])[: len(data)]))
    ends = np.flatnonzero(inside & (edge[1:] | np.append(~inside[1:], True)[: len(data)])) + 1
    return span_hashes(data, starts, ends), ends - starts, np.searchsorted(starts, offsets)


def _read(lines: pa.Array) -> pa.Array:
    """A hash of all words of each line, and its signs; a line is a list of texts."""
    flat = lines.flatten()
    found = [(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64))]
    found += [_words(data, offsets) for _, data, offsets in (text_blocks(flat) if len(flat) else ())]
    hashes, lengths = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    first = np.append(0, np.cumsum(np.concatenate([np.diff(f[2]) for f in found])))
    ends = first[np.cumsum(np.append(0, pc.fill_null(pc.list_value_length(lines), 0).to_numpy(zero_copy_only=False)))]
    place = np.arange(len(hashes)) - np.repeat(ends[:-1], np.diff(ends))
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes + mix(place.astype(np.uint64) + np.uint64(1)))))
    codes = (np.minimum(lengths, 15) + 1 << 16).astype(np.uint32) + (hashes & np.uint64(0xFFFF)).astype(np.uint32)
    written = 0x808080F0 | codes >> 18 | (codes >> 12 & 63) << 8 | (codes >> 6 & 63) << 16 | (codes & 63) << 24
    signs = pa.LargeStringArray.from_buffers(len(lines), pa.py_buffer(ends * 4), pa.py_buffer(written)).cast(pa.string())
    return pa.StructArray.from_arrays([pa.array((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)), signs], names=["class", "signs"])


_coded_lines = F.arrow_udf(_read, StructType().add("class", "long").add("signs", "string"))


def _signs(texts: Column) -> Column:
    """A text with one sign for each word, of 20 bits: its length up to 15, and 16 bits of its hash.

    Two different words have the same sign about once in half a million cases. All signs are of those
    that UTF-8 writes in four bytes, so that a text is an array of numbers and back.
    """
    return _coded_lines(texts)["signs"]


def _coded(signs: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of lines as the 20 bits of each word, and the lines' offsets in them."""
    for _, data, offsets in text_blocks(signs) if len(signs) else ():
        written = data.view(np.uint32)
        codes = (written & 7) << 18 | (written >> 8 & 63) << 12 | (written >> 16 & 63) << 6 | written >> 24 & 63
        yield codes.astype(np.int64) - 0x10000, offsets // 4


def _with_first_pairs(classes: DataFrame) -> DataFrame:
    """Add pairs: the first pairs of neighbouring words of which like lines share one, longest first.

    Of a line of n words, n / 5 edits change two pairs each. Only a longer line may be further away: four words
    left over allow for one more edit, which adds a word and so parts one pair.
    """

    def first_pairs(signs: pa.Array) -> pa.Array:
        found, sizes = [np.zeros(0, dtype=np.int64)], [np.zeros(1, dtype=np.int64)]
        for codes, offsets in _coded(signs):
            n = np.diff(offsets)
            line = np.repeat(np.arange(len(n)), n)
            pairs = (codes[:-1] >> 16) + (codes[1:] >> 16) << 40 | codes[:-1] << 20 | codes[1:]
            placed = np.sort((line[:-1] << PAIR_BITS | LAST_PAIR - pairs)[line[:-1] == line[1:]])  # by line, longest pairs first
            there = np.maximum(n - 1, 0)
            wanted = np.minimum(2 * (n // EDITED) + np.where(n % EDITED == EDITED - 1, 2, 1), there)
            first = gather_runs(placed, np.cumsum(there) - there, wanted)
            first = first[np.append(True, first[1:] != first[:-1])[: len(first)]]
            found.append(LAST_PAIR - (first & LAST_PAIR))
            sizes.append(np.bincount(first >> PAIR_BITS, minlength=len(n)))
        return pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes)).astype(np.int32), np.concatenate(found))

    return classes.withColumn("pairs", F.arrow_udf(first_pairs, "array<bigint>")("signs"))


def _sketch(signs: Column) -> Column:
    """The number of a line's words, and which of 256 parts hold an odd number of them."""

    def sketched(signs: pa.Array) -> pa.Array:
        columns = [[np.zeros(0, dtype=np.int64)] for _ in range(len(PARITIES) + 1)]
        for codes, offsets in _coded(signs):
            columns[0].append(np.diff(offsets))
            bits, part = np.left_shift(1, codes & 63), codes >> 6 & len(PARITIES) - 1
            for i in range(len(PARITIES)):
                columns[i + 1].append(np.bitwise_xor.reduceat(np.where(part == i, bits, 0), offsets[:-1]))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in columns], names=["n", *PARITIES])

    return F.arrow_udf(sketched, ", ".join(f"{name} bigint" for name in ["n", *PARITIES]))(signs)


def _candidates(compared: DataFrame, parts: int) -> DataFrame:
    """Classes that share a pair of words and may be alike, as class and centre; key is null.

    Where a pair has very many classes, or many that may be alike, each is only put beside the most frequent one
    of them, its centre, and key is the pair. Most pairs occur once: they are dealt into parts as arrays, byte by
    byte, which takes less room than rows.
    """

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = pc.list_value_length(batch["pairs"]).to_numpy()
            keys = mix(batch["pairs"].flatten().to_numpy().view(np.uint64))
            part = (keys >> np.uint64(40)).astype(np.int64) % parts
            order = np.argsort(part, kind="stable")
            owners = np.repeat(np.arange(len(held)), held)[order]
            columns = keys[order], *(batch[name].to_numpy()[owners] for name in ("class", "digits", "n", "odd"))
            table = np.concatenate([_bytes(c)[:width] for c, width in zip(columns, WIDTHS)])
            ends = np.cumsum(np.bincount(part, minlength=parts))
            some = np.flatnonzero(np.diff(ends, prepend=0))
            members = [table[:, start:end].tobytes() for start, end in zip(np.append(0, ends)[some], ends[some])]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(members, pa.binary())], names=["part", "members"])

    def met(part: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        table = np.concatenate([np.frombuffer(m.as_buffer(), dtype=np.uint8).reshape(sum(WIDTHS), -1) for m in rows["members"]], axis=1)
        key, node, digits, n, odd = (_numbers(t) for t in np.split(table, np.cumsum(WIDTHS)[:-1]))
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        order = order[np.append(same, False) | np.append(False, same)]
        order = order[np.lexsort((node[order], -digits[order], key[order]))]
        key, node, n, odd = key[order], node[order], n[order], odd[order]
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        sizes = np.diff(starts, append=len(key))
        bucket = np.repeat(np.arange(len(starts)), sizes)
        crowded, alike = sizes > MOST_COMPARED, np.zeros(len(starts), dtype=np.int64)
        left, pairs, step = np.arange(len(key)), [np.zeros((2, 0), dtype=np.int64)], 1
        while len(left := left[left + step < len(key)]):
            left = left[(bucket[left] == bucket[left + step]) & ~crowded[bucket[left]]]
            other = left + step
            edits = np.maximum(np.abs(n[left] - n[other]), np.bitwise_count((odd[left] ^ odd[other]).view(np.uint64)) / 2)
            longest = np.maximum(n[left], n[other])
            near = (edits * EDITED <= longest) | (longest == MOST_WORDS)
            pairs.append(np.stack([left[near], other[near]]))
            alike += np.bincount(bucket[left[near]], minlength=len(starts))
            crowded |= alike > MOST_ALIKE * sizes
            step += 1
        one, two = np.concatenate(pairs, axis=1)
        one, two = (side[~crowded[bucket[one]]] for side in (one, two))
        member = crowded[bucket]
        member[starts] = False
        keys = pa.concat_arrays([pa.nulls(len(one), pa.int64()), pa.array((part[0].as_py() << 40) + key[member])])
        centres = node[starts][bucket[member]]
        return pa.table([keys, np.append(node[one], node[member]), np.append(node[two], centres)], names=["key", "class", "centre"])

    odd = F.col("own")[PARITIES[0]]
    for name in PARITIES[1:]:
        odd = odd.bitwiseXOR(F.col("own")[name])
    columns = {"digits": F.length(F.bin("copies")).cast("long"), "n": F.least(F.col("own")["n"], F.lit(MOST_WORDS)), "odd": odd}
    packed = compared.withColumns(columns).select("class", *columns, "pairs").mapInArrow(dealt, "part bigint, members binary")
    return packed.groupBy("part").applyInArrow(met, "key bigint, class bigint, centre bigint")


def _bytes(values: np.ndarray) -> np.ndarray:
    """The bytes of 64-bit integers, one row for each place, lowest first."""
    return values.view(np.uint8).reshape(-1, 8).T


def _numbers(table: np.ndarray) -> np.ndarray:
    """The integers of which _bytes gave the lowest places."""
    whole = np.zeros((table.shape[1], 8), dtype=np.uint8)
    whole[:, : len(table)] = table.T
    return whole.view(np.int64).ravel()


def _lines(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Each line with words: its place, class and signs."""
    lines = documents.select(F.col(key).alias("id"), F.posexplode(F.split(text, "\n")).alias("line", "content")).where(F.col("content").rlike("[\\p{L}\\p{N}]"))
    content = F.lower("content")
    spaced = F.array(F.when(F.col("content").rlike(MAY_BE_UNSPACED), F.regexp_replace(content, UNSPACED, " $1 ")).otherwise(content))
    return lines.select("id", "line", _coded_lines(spaced)["class"].alias("class"), _signs(spaced).alias("signs"))


def _may_be_alike(one: str, other: str) -> Column:
    """False only for lines that are not alike: an edit changes two parities and the length by one at most."""
    a, b = F.col(one), F.col(other)
    flipped = sum(F.bit_count(a[name].bitwiseXOR(b[name])) for name in PARITIES)
    edits = F.greatest(F.abs(a["n"] - b["n"]), flipped / 2)
    return edits * EDITED <= F.greatest(a["n"], b["n"])


def _groups(spark: SparkSession, classes: DataFrame) -> DataFrame:
    """The connected groups of classes whose words are alike in their order, as class and component.

    Where many like classes share a pair of words, all are first compared with the most frequent one only.
    Its edited copies are one group then, and of the others, pairs are formed only of classes that are not
    yet connected.
    """
    compared = _with_first_pairs(classes.where(F.length("signs") >= EDITED - 1)).withColumn("own", _sketch(F.col("signs")))
    sketches = write_once(spark, compared.select("class", "own"), "line-sketches")
    dealt = write_once(spark, _candidates(compared, 1 + classes.count() // CLASSES_A_PART), "line-keys")

    stars = dealt.select(F.least("class", "centre").alias("a"), F.greatest("class", "centre").alias("b")).distinct()
    side = lambda node: sketches.select(F.col("class").alias(node), F.col("own").alias(f"own_{node}"))
    stars = stars.join(side("a"), "a").join(side("b"), "b").where(_may_be_alike("own_a", "own_b")).select("a", "b")
    links = write_once(spark, _verified(classes, stars), "line-links")
    found = components(spark, links)

    rest = dealt.where("key IS NOT NULL").select("key", "class").join(sketches, "class").join(found.withColumnRenamed("node", "class"), "class", "left")
    placed = write_once(spark, rest.withColumn("component", F.coalesce("component", "class")), "line-buckets")
    discard(spark, dealt, links, sketches)
    other = apart_from_largest(placed, "key").select("key", F.col("class").alias("class2"), F.col("own").alias("own2"), F.col("component").alias("component2"))
    met = placed.join(other, (placed["key"] == other["key"]) & (F.col("component") != F.col("component2")) & _may_be_alike("own", "own2"))
    pairs = met.select(F.least("class", "class2").alias("a"), F.greatest("class", "class2").alias("b")).distinct()
    groups = components(spark, found.union(_verified(classes, pairs)).toDF("a", "b")).withColumnRenamed("node", "class")
    discard(spark, placed)
    return groups


def _verified(classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes of which at most a fifth of the words have to be edited."""
    side = lambda name: classes.select(F.col("class").alias(name), F.col("signs").alias(f"of_{name}"))
    met = pairs.join(side("a"), "a").join(side("b"), "b")
    allowed = F.floor(F.greatest(F.length("of_a"), F.length("of_b")) / EDITED).cast("int")
    return met.withColumn("allowed", allowed).where(F.expr("levenshtein(of_a, of_b, allowed) >= 0")).select("a", "b")


def deduplicate(spark: SparkSession, documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the lines that have an earlier like, and removed_lines, their number.

    Keys are distinct. A document stays even if all of its lines go: its text is then empty. A
    null text stays null.
    """
    lines = write_once(spark, _lines(documents, key, text), "lines")
    classes = lines.groupBy("class").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("copies"), F.min("signs").alias("signs"))
    # Numbers take less room than hashes wherever classes are joined.
    classes = write_once(spark, classes.withColumnRenamed("class", "hash").withColumn("class", F.monotonically_increasing_id()), "line-classes")
    places = write_once(spark, lines.select("id", "line", F.col("class").alias("hash")), "line-places")
    discard(spark, lines)
    linked = classes.select("class", "hash", "first", "copies").join(_groups(spark, classes), "class", "left")
    linked = linked.where((F.col("copies") > 1) | F.col("component").isNotNull()).withColumn("component", F.coalesce("component", "class"))
    linked = write_once(spark, linked, "line-groups")
    kept = linked.groupBy("component").agg(F.min("first").alias("kept"))
    repeated = linked.select("hash", "component").join(kept, "component").select("hash", "kept")
    gone = places.join(repeated, "hash").where(F.struct("id", "line") != F.col("kept"))
    gone = write_once(spark, gone.groupBy("id").agg(F.collect_list("line").alias("_gone")).withColumnRenamed("id", key), "removed-lines")  # of one document
    discard(spark, places, classes, linked)
    joined = documents.drop("removed_lines", "_gone").join(gone, key, "left").withColumn("_lines", F.when(F.col("_gone").isNotNull(), F.split(text, "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")
    rest = F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n")
    return joined.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(rest)).withColumn("removed_lines", F.coalesce(F.size("_gone"), F.lit(0))).drop("_gone", "_lines")
