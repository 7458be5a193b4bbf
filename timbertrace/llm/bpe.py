"""Exact byte-level BPE of whole texts through a minimal acyclic transducer of frequent words.

Spark counts the words of the corpus. The most frequent ones are compiled into a minimal acyclic
automaton whose arcs carry numbers; the sum along a word's path is its entry in a table of token
ids. Words share prefixes and suffixes, the arrays are written once to the shared folder, and the
workers map them into memory. A word outside the lexicon is merged by the vocabulary's rules, so
the lexicon's size changes the speed and never the ids.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from timbertrace.llm.shared_files import map_array, new_folder, save_array, write_once
from timbertrace.llm.text_arrays import gather_runs, span_hashes, text_blocks

OTHER, LETTER, NUMBER, SPACE = range(4)
LEXICON_WORDS = 50_000
HELD_WORDS = 4_000_000


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of each Unicode code point: letter, number, white space or other.

    Libraries know different versions of Unicode. A letter or number of a later version than the
    tokenizers library's is a sign of another kind there, and so here.
    """
    splitter = ByteLevel(add_prefix_space=False, use_regex=True)
    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])
    text = "".join(map(chr, points))
    classes = np.zeros(len(points), dtype=np.uint8)
    for number, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for found in regex.finditer(pattern, text):
            classes[found.start() : found.end()] = number
    for number, before in ((LETTER, "a"), (NUMBER, "1")):
        for at in np.flatnonzero(classes == number).tolist():
            if len(splitter.pre_tokenize_str(before + text[at])) > 1:
                classes[at] = OTHER
    table = np.zeros(0x110000, dtype=np.uint8)
    table[points] = classes
    return table


def split_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark the first byte of each word of a run of texts.

    Words are runs of letters, of numbers or of other signs, each with one space before it if
    there is one; English contractions such as 's; and what white space remains.
    """
    table = character_classes()
    padded = np.concatenate([data, np.zeros(3, dtype=np.uint8)])
    kind = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
        point = data[lead].astype(np.int64) & (0xFF >> (size + 1))
        for k in (1, 2, 3):
            point = np.where(size > k, (point << 6) | (padded[lead + k] & 0x3F), point)
        kind[lead] = table[point]
        for k in (1, 2, 3):
            more = lead[size > k]
            kind[more + k] = kind[more]
    fresh = np.zeros(len(data) + 1, dtype=bool)
    fresh[offsets] = True
    starts = fresh[:-1].copy()
    starts[1:] |= kind[1:] != kind[:-1]

    after_space = np.flatnonzero(starts & (kind != SPACE) & ~fresh[:-1])
    after_space = after_space[kind[after_space - 1] == SPACE]
    blank = after_space - 1
    for _ in range(3):
        blank = blank - ((data[blank] & 0xC0) == 0x80)
    starts[blank] = True
    starts[after_space[data[blank] == 32]] = False

    quote = np.flatnonzero((data == 39) & starts)
    room = offsets[np.searchsorted(offsets, quote, side="right")] - quote if len(quote) else quote
    one, two = padded[quote + 1], padded[quote + 2]
    short = (room > 1) & np.isin(one, list(b"stmd"))
    long = (room > 2) & (((one == ord("r")) & (two == ord("e"))) | ((one == ord("v")) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l"))))
    for found, length in ((short, 2), (long, 3)):
        starts[quote[found] + 1] = False
        rest = quote[found & (room > length)] + length
        starts[rest] = True
    return starts


def byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in the vocabulary file: printable bytes stand
    for themselves, the others are counted from code point 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """A byte-level BPE vocabulary file of the tokenizers library, with its special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        signs = byte_signs()
        ids = content["model"]["vocab"]
        self.tokens = {i: bytes(signs[c] for c in token) for token, i in ids.items()}
        made = [ids["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in content["model"]["merges"]]
        if any(a >= b for a, b in zip(made, made[1:])):
            raise ValueError(f"{path}: the merges are not in the order of their ids")
        self.special = {t["content"].encode(): t["id"] for t in content["added_tokens"]}
        self.tokens |= {i: t for t, i in self.special.items()}
        ranks = {self.tokens[i]: i for i in ids.values()}
        self._single = tiktoken.Encoding("word", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self._listed = tiktoken.Encoding("words", pat_str=r"[^\x00]+|\x00", mergeable_ranks=ranks, special_tokens={})
        self._zero = ranks[b"\0"]

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word, by merging its bytes."""
        return self._single.encode_ordinary(word.decode())

    def merge_all(self, words: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words that each end with a zero byte and hold no other, and their numbers."""
        ids = self._listed.encode_to_numpy(words.decode(), disallowed_special=())
        stops = ids == self._zero
        return ids[~stops], np.diff(np.flatnonzero(stops), prepend=-1) - 1


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def minimal_automaton(words: Iterable[bytes]) -> tuple[list[dict[int, int]], list[bool]]:
    """The smallest acyclic automaton of sorted, distinct words: arcs and finality by state; the root is last.

    Words are added in order. What the next word can no longer change is merged with an equal
    state made before, so that equal suffixes are stored once.
    """
    arcs: list[dict[int, int]] = []
    final: list[bool] = []
    known: dict[tuple, int] = {}
    path: list[list] = [[{}, False]]  # open states along the last word: arcs, finality
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            out, ends = path.pop()
            key = (ends, *out.items())
            if key not in known:
                known[key] = len(arcs)
                arcs.append(out)
                final.append(ends)
            path[-1][0][last[len(path) - 1]] = known[key]

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(shared)
        path += [[{}, False] for _ in word[shared:]]
        path[-1][1] = True
        last = word
    close(0)
    arcs.append(path[0][0])
    final.append(path[0][1])
    return arcs, final


@dataclass(frozen=True)
class Lexicon:
    """Paths of a transducer's arrays, which are small enough to be mapped by every worker."""

    columns: str  # the arc table's column of each byte; 0 is a byte that no word has
    targets: str
    outputs: str
    final: str
    first_ids: str
    ids: str
    width: int

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The entry of each word [start, end), all words at once, byte by byte; -1 without one."""
        columns, targets, outputs, final = map_array(self.columns, "int32"), map_array(self.targets, "int32"), map_array(self.outputs, "int32"), map_array(self.final, "bool")
        entries = np.full(len(starts), -1, dtype=np.int64)
        words, at, state, total = np.arange(len(starts)), starts, np.ones(len(starts), dtype=np.int64), np.zeros(len(starts), dtype=np.int64)
        stops = ends
        while len(words):
            arc = state * self.width + columns[data[at]]
            state, total, at = targets[arc].astype(np.int64), total + outputs[arc], at + 1
            over = at == stops
            done = over & final[state]
            entries[words[done]] = total[done]
            on = ~over & (state > 0)
            words, at, state, total, stops = words[on], at[on], state[on], total[on], stops[on]
        return entries


def compile_lexicon(spark: SparkSession, words: Iterable[bytes], vocabulary_path: str) -> Lexicon:
    """Compile words and their token ids into a transducer in the shared folder."""
    words = sorted(set(words) - {b""})
    arcs, final = minimal_automaton(words)
    below = [0] * len(arcs)  # words that can be read from each state
    for state, out in enumerate(arcs):
        below[state] = final[state] + sum(below[t] for t in out.values())
    used = sorted({b for out in arcs for b in out})
    columns = np.zeros(256, dtype=np.int32)
    columns[used] = np.arange(1, len(used) + 1)
    width = len(used) + 1
    targets, outputs = np.zeros((len(arcs) + 1, width), dtype=np.int32), np.zeros((len(arcs) + 1, width), dtype=np.int32)
    number = {state: state + 2 for state in range(len(arcs) - 1)} | {len(arcs) - 1: 1}  # 0: no word goes on; 1: the root
    for state, out in enumerate(arcs):
        before = int(final[state])
        for byte in sorted(out):
            targets[number[state], columns[byte]] = number[out[byte]]
            outputs[number[state], columns[byte]] = before
            before += below[out[byte]]
    ends = np.zeros(len(arcs) + 1, dtype=bool)
    ends[[number[s] for s, f in enumerate(final) if f]] = True
    ids = [vocabulary(vocabulary_path).merge(w) for w in words]
    first = np.concatenate([[0], np.cumsum([len(i) for i in ids], dtype=np.int64)]).astype(np.int64)
    folder = new_folder(spark, "lexicon")
    flat = np.array([i for one in ids for i in one], dtype=np.uint32)
    save = lambda name, values: save_array(folder, name, values)
    return Lexicon(save("columns", columns), save("targets", targets), save("outputs", outputs), save("final", ends), save("first", first), save("ids", flat), width)


def frequent_words(spark: SparkSession, documents: DataFrame, text: str = "text", limit: int = LEXICON_WORDS) -> list[bytes]:
    """The corpus's most frequent words, counted over all texts: at most `limit`, and all or none of
    those that are equally frequent. A word that occurs once is not among them."""

    def count(batches):
        held: list[tuple[np.ndarray, np.ndarray, list[bytes]]] = []

        def rows():
            codes, first, place = np.unique(np.concatenate([h[0] for h in held]), return_index=True, return_inverse=True)
            n = np.bincount(place, weights=np.concatenate([h[1] for h in held])).astype(np.int64)
            words = [w for h in held for w in h[2]]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([words[i] for i in first.tolist()], pa.binary()), pa.array(n)], ["word", "n"])

        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                starts = np.flatnonzero(split_words(data, offsets))
                ends = np.append(starts[1:], len(data))
                codes, first, n = np.unique(span_hashes(data, starts, ends), return_index=True, return_counts=True)
                joined = data.tobytes()
                held.append((codes, n, [joined[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]))
                if sum(len(h[0]) for h in held) > HELD_WORDS:
                    yield rows()
        if held:
            yield rows()

    counted = documents.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = write_once(spark, counted.where((F.col("n") > 1) & (F.length("word") <= 64)), "words")
    # The least count that leaves no more than `limit` words, from the numbers of words by count.
    least, words = 2, 0
    for row in counted.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        words += row["words"]
        if words > limit:
            least = row["n"] + 1
            break
    return [bytes(r["word"]) for r in counted.where(F.col("n") >= least).select("word").collect()]


class Encoder:
    """Encodes runs of texts."""

    def __init__(self, vocabulary_path: str, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary(vocabulary_path), lexicon

    def _special(self, data: np.ndarray, offsets: np.ndarray) -> dict[int, bytes]:
        """Where special tokens' texts stand, none across two texts."""
        joined, found = data.tobytes(), {}
        for token in self.vocabulary.special:
            at = joined.find(token)
            while at >= 0:
                if offsets[np.searchsorted(offsets, at, side="right")] >= at + len(token):
                    found[at] = token
                at = joined.find(token, at + len(token))
        return found

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a run of texts, and each text's first id's number (one more than texts)."""
        if not len(data):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets), dtype=np.int64)
        special = self._special(data, offsets)
        cuts = np.unique(np.concatenate([offsets, *([at, at + len(t)] for at, t in special.items())])).astype(np.int64)
        marks = split_words(data, cuts)
        for at, token in special.items():
            marks[at + 1 : at + len(token)] = False
        starts = np.flatnonzero(marks)
        ends = np.append(starts[1:], len(data))
        entries = self.lexicon.lookup(data, starts, ends)
        if special:
            entries[np.searchsorted(starts, list(special))] = -1
        first_ids, known = map_array(self.lexicon.first_ids, "int64"), map_array(self.lexicon.ids, "uint32")
        counts = first_ids[entries + 1] - first_ids[np.maximum(entries, 0)]
        begins = first_ids[np.maximum(entries, 0)]

        odd = np.isin(starts, list(special)) | (np.add.reduceat(data == 0, starts) > 0)
        new = np.flatnonzero((entries < 0) & ~odd)
        sizes = ends[new] - starts[new] + 1
        words = gather_runs(np.append(data, np.uint8(0)), starts[new], sizes)
        words[np.cumsum(sizes) - 1] = 0
        merged, counts[new] = self.vocabulary.merge_all(words.tobytes())
        begins[new] = len(known) + np.cumsum(counts[new]) - counts[new]
        flat = [known, merged]
        for word in np.flatnonzero(odd):
            piece = data[starts[word] : ends[word]].tobytes()
            ids = [self.vocabulary.special[piece]] if int(starts[word]) in special else self.vocabulary.merge(piece)
            begins[word], counts[word] = sum(map(len, flat)), len(ids)
            flat.append(np.array(ids, dtype=np.uint32))
        ids = gather_runs(np.concatenate(flat).astype("<u4"), begins, counts)
        return ids, np.append(0, np.cumsum(counts))[np.searchsorted(starts, offsets)]


def _binary(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """A column of byte strings: values cut at firsts, which count values."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(firsts) - 1, [None, pa.py_buffer(firsts * values.itemsize), pa.py_buffer(values.tobytes())])


def encode(documents: DataFrame, vocabulary_path: str, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Replace the texts by n_tokens and ids: little-endian unsigned 32-bit token ids as bytes.

    A null text is an empty one. Special tokens' texts become the special ids.
    """
    others = [c for c in documents.columns if c not in (text, "n_tokens", "ids")]

    def encoded(batches):
        encoder = Encoder(vocabulary_path, lexicon)
        for batch in batches:
            row = 0
            for row, data, offsets in text_blocks(batch.column(0)):
                ids, firsts = encoder.encode(data, offsets)
                kept = batch.slice(row, len(offsets) - 1).columns[1:]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(np.diff(firsts)), _binary(ids.astype("<u4"), firsts).cast(pa.binary())], [*batch.schema.names[1:], "n_tokens", "ids"])

    schema = documents.select(*others).schema.add("n_tokens", "long").add("ids", "binary")
    return documents.select(F.col(text).alias("_text"), *others).mapInArrow(encoded, schema)


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add the decoded text of each row's ids; bytes that are no UTF-8 become replacement signs."""
    others = [c for c in encoded.columns if c != "decoded"]

    def decoded(batches):
        tokens = vocabulary(vocabulary_path).tokens
        ends = np.zeros(max(tokens) + 2, dtype=np.int64)
        ends[1:] = np.cumsum([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)])
        joined = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(max(tokens) + 1)), dtype=np.uint8)
        for batch in batches:
            texts = []
            for value in batch.column("ids"):
                ids = np.frombuffer(value.as_buffer() or b"", dtype="<u4")
                texts.append(gather_runs(joined, ends[ids], ends[ids + 1] - ends[ids]).tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.select(*others).mapInArrow(decoded, encoded.select(*others).schema.add("decoded", "string"))
