"""Stretches of words that repeat with a period, such as a line said fifty times over.

Each document's word ids are compressed by Re-Pair: a pair of neighbouring
symbols that occurs again becomes one new symbol, until no pair repeats.  A run
lies across the middle of exactly one symbol (or across one border of the final
sequence), so it is searched there once per distinct symbol and then carried to
all places where that symbol stands.

A run counts from ``least_length`` words and two whole periods on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seoframe.llm.wordarrays import mix, split_words, text_pieces
from seoframe.session import ensure_python_workers

LEAST_LENGTH = 12
_SEED_WORDS = 4  # equal words in a row from which a run's period is guessed; fits runs of 12 words and more
_PRIMES = (2**31 - 1, 2**31 - 19)
_BASES = (1_000_003, 998_244_353)
_PAIRS_AT_ONCE = 4_000_000

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_NUMBERS = ("n_words", "n_runs", "start", "length", "period", "exponent_milli")
_FIELDS = {name: pa.int64() for name in _NUMBERS} | {"runs": pa.list_(_RUN), "collapsed": pa.string()}
_SCHEMA = ", ".join(f"{name} long" for name in _NUMBERS) + (
    ", runs array<struct<start: long, length: long, period: long>>, collapsed string")


class Nodes(NamedTuple):
    """Symbols with two parts: word ranges ``[begin, end)`` that meet at ``middle``."""

    begin: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(3) ^ right)


def _repeated(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of codes that occur more than once, and how often each does."""
    bits = np.uint64(64 - max(8, int(len(codes)).bit_length() + 1))
    slots = (codes >> bits).astype(np.int64)
    at = np.flatnonzero(np.bincount(slots)[slots] > 1) if len(codes) else np.zeros(0, np.int64)
    _, which, count = np.unique(codes[at], return_inverse=True, return_counts=True)
    often = count[which]
    return at[often > 1], often[often > 1]


def compress_pairs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, Nodes]:
    """Re-Pair over a sequence of ids: borders of the final symbols, and name and range of each replaced pair.

    A pass replaces every pair that is more frequent than the pairs it overlaps,
    so passes grow with the logarithm of the length, not with the rules.
    """
    symbols, borders = words, np.arange(len(words) + 1)
    open_pairs = np.ones(max(0, len(words) - 1), bool)  # False: this pair is known to occur once
    names, nodes = [], []
    while True:
        at = np.flatnonzero(open_pairs)
        codes = _join(symbols[at], symbols[at + 1])
        found, often = _repeated(codes)
        if not len(found):
            break
        at, codes = at[found], codes[found]
        # in "a a a a" the pairs at even places are taken
        follows = np.zeros(len(at), bool)
        follows[1:] = (at[1:] == at[:-1] + 1) & (codes[1:] == codes[:-1])
        stretch = np.maximum.accumulate(np.where(follows, 0, np.arange(len(at))))
        even = (np.arange(len(at)) - stretch) % 2 == 0
        rank = np.zeros(len(symbols) + 1, np.uint64)
        size = np.log2(often).astype(np.uint64)
        rank[at[even] + 1] = (size[even] << np.uint64(58)) | (codes[even] >> np.uint64(6)) | np.uint64(1)
        own = rank[at + 1]
        after = np.where(at + 2 < len(rank), rank[np.minimum(at + 2, len(rank) - 1)], 0)
        taken = even & (own > rank[at]) & (own > after)
        left = at[taken]
        names.append(codes[taken])
        nodes.append((borders[left], borders[left + 1], borders[left + 2]))
        open_pairs[:] = False
        open_pairs[at] = True
        open_pairs[left[left > 0] - 1] = True
        later = left + 1
        open_pairs[later[later < len(open_pairs)]] = True
        symbols = symbols.copy()
        symbols[left] = codes[taken]
        keep = np.ones(len(symbols), bool)
        keep[left + 1] = False
        symbols, borders = symbols[keep], borders[np.append(keep, True)]
        # a pair is named by its left symbol; pairs inside a new symbol are gone
        open_pairs = np.append(open_pairs, False)
        open_pairs[left] = open_pairs[left + 1]
        open_pairs = open_pairs[keep][:-1]
    joined = [np.concatenate(part) for part in zip(*nodes)] if nodes else [np.zeros(0, np.int64)] * 3
    return borders, np.concatenate(names) if names else np.zeros(0, np.uint64), Nodes(*joined)


def _balanced(borders: np.ndarray, first: np.ndarray) -> Nodes:
    """Pairs up the final symbols of each text as a balanced tree: one node for each border between two of them."""
    low = np.searchsorted(borders, first[:-1])
    high = np.searchsorted(borders, first[1:])
    sizes = np.maximum(high - low - 1, 0)
    base, top = np.repeat(low, sizes), np.repeat(high, sizes)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1
    span = place & -place
    return Nodes(borders[base + place - span], borders[base + place], borders[np.minimum(base + place + span, top)])


class _Matcher:
    """How far two places of one sequence agree, by binary search over prefix hashes."""

    def __init__(self, words: np.ndarray) -> None:
        self.powers, self.sums = [], []
        for prime, base in zip(_PRIMES, _BASES):
            p = np.uint64(prime)
            power = np.ones(1, np.uint64)
            while len(power) <= len(words):
                power = np.concatenate([power, power * np.uint64(pow(base, len(power), prime)) % p])
            terms = words % p * power[:len(words)] % p
            self.powers.append(power)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % p]))

    def equal(self, begin: np.ndarray, end: np.ndarray, shift: np.ndarray) -> np.ndarray:
        """Whether words ``begin:end`` equal those ``shift`` further on."""
        same = np.ones(len(begin), bool)
        for prime, power, sums in zip(_PRIMES, self.powers, self.sums):
            p = np.uint64(prime)
            here = (sums[end] + p - sums[begin]) % p * power[shift] % p
            same &= here == (sums[end + shift] + p - sums[begin + shift]) % p
        return same

    def reach(self, place: np.ndarray, shift: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """Number of equal words from ``place`` on, forwards (step 1) or backwards before it (step -1)."""
        low, high = np.zeros(len(place), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            begin, end = (place, place + middle) if step > 0 else (place - middle, place)
            same = self.equal(begin, end, shift)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _guesses(nodes: Nodes, seeds: np.ndarray, seed_at: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(node, place, period) where a run across a node's middle may have that period.

    One side of the middle holds a whole period, so ``least_length`` leaves at
    least four equal words in a row, a period apart, beside the middle.
    """
    rank = np.full(n + 1, -1)
    rank[seed_at] = np.arange(len(seed_at))
    key = seeds * (n + 1) + seed_at
    before, after = nodes.middle - nodes.begin, nodes.end - nodes.middle
    named = np.full(n + 1, -1)
    named[seed_at] = seeds
    for nearest, offset, forwards in ((-1, -1, True), (-1, -_SEED_WORDS, True), (0, 0, False), (0, 1 - _SEED_WORDS, False)):
        place = nodes.middle + offset
        node = np.flatnonzero((place >= 0) & (before + after >= LEAST_LENGTH))
        own = rank[place[node]]
        node, own = node[own >= 0], own[own >= 0]
        at = place[node]
        if forwards:
            low, high = own + 1, np.searchsorted(key, seeds[own] * (n + 1) + np.minimum(at + after[node], n), "right")
        else:
            low, high = np.searchsorted(key, seeds[own] * (n + 1) + np.maximum(at - before[node], 0), "left"), own
        count = np.maximum(high - low, 0)
        total = np.cumsum(count)
        begin = 0
        while begin < len(node):
            passed = total[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, passed + _PAIRS_AT_ONCE, "right")))
            part = slice(begin, end)
            size = count[part]
            which = np.repeat(np.arange(begin, min(end, len(node))), size)
            other = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + low[which]
            period = np.abs(seed_at[other] - at[which])
            middle = nodes.middle[node[which]]
            if offset != nearest:  # leave out what the words nearest the middle have shown already
                side = named[middle + nearest]
                fresh = (side < 0) | (side != named[np.clip(middle + nearest + (period if forwards else -period), 0, n)])
                which, period, middle = which[fresh], period[fresh], middle[fresh]
            yield node[which], middle - 1 if forwards else middle - period, period
            begin = end


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Of rows (node, start, stop, period) with the same first three, the one with the smallest period."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(axis=1))] if len(runs) else runs


def find_runs(words: np.ndarray, first: np.ndarray, least_length: int = LEAST_LENGTH) -> np.ndarray:
    """Rows (start, length, smallest period) of all runs, by start and period.

    Text ``i`` owns ``words[first[i]:first[i + 1]]``; no id may occur in two texts.
    """
    n = len(words)
    none = np.zeros((0, 3), np.int64)
    if n < least_length:
        return none
    four = _join(_join(words[:-3], words[1:-2]), _join(words[2:-1], words[3:]))
    seed_at, _ = _repeated(four)
    if not len(seed_at):
        return none
    _, seeds = np.unique(four[seed_at], return_inverse=True)
    by_seed = np.lexsort((seed_at, seeds))
    seeds, seed_at = seeds[by_seed], seed_at[by_seed]

    borders, names, pairs = compress_pairs(words)
    order = np.argsort(names, kind="stable")
    new = np.append(True, names[order][1:] != names[order][:-1]) if len(order) else np.zeros(0, bool)
    firsts = order[new]  # one occurrence of each symbol
    top = _balanced(borders, first)
    nodes = Nodes(*(np.concatenate([pair[firsts], own]) for pair, own in zip(pairs, top)))

    matcher, found = None, []
    for node, place, period in _guesses(nodes, seeds, seed_at, n):
        if not len(node):
            continue
        matcher = matcher or _Matcher(words)
        begin, end = nodes.begin[node], nodes.end[node]
        start = place - matcher.reach(place, period, place - begin, -1)
        stop = place + period + matcher.reach(place, period, end - place - period, 1)
        good = (stop - start >= np.maximum(least_length, 2 * period)) & (start < nodes.middle[node]) & (
            stop > nodes.middle[node])
        found.append(np.stack([node, start, stop, period], 1)[good])
    runs = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
    if not len(runs):
        return none
    runs = _smallest_periods(runs)

    # carry each symbol's runs to all its places; nodes of the final sequence have one place
    size = np.append(np.diff(np.append(np.flatnonzero(new), len(order))), np.ones(len(top.begin), np.int64)).astype(np.int64)
    offset = np.cumsum(size) - size
    places = np.concatenate([pairs.begin[order], top.begin])
    times = size[runs[:, 0]]
    which = np.repeat(np.arange(len(runs)), times)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)
    node = runs[which, 0]
    moved = places[offset[node] + nth] - nodes.begin[node]
    start, stop, period = runs[which, 1] + moved, runs[which, 2] + moved, runs[which, 3]
    # a run that goes on beyond the symbol is found whole at a larger one
    open_left = (start > 0) & (words[start - 1] == words[np.minimum(start - 1 + period, n - 1)])
    open_right = (stop < n) & (words[np.minimum(stop, n - 1)] == words[stop - period])
    whole = ~(open_left | open_right)
    start, stop, period = start[whole], stop[whole], period[whole]
    out = _smallest_periods(np.stack([np.zeros_like(start), start, stop, period], 1))[:, 1:]
    out[:, 1] -= out[:, 0]
    return out[np.lexsort((out[:, 2], out[:, 0]))]


def _describe(piece: pa.RecordBatch, least_length: int) -> Iterator[tuple]:
    words = split_words(piece.column("text"), keep_case=True)
    n_words = np.diff(words.first)
    text_no = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
    ids = mix(words.hashes ^ mix(text_no + np.uint64(1)))  # the same word in two texts gets two ids
    runs = find_runs(ids, words.first, least_length)
    steps = np.zeros(len(ids) + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(steps[:-1]) == 0
    borders = np.searchsorted(runs[:, 0], words.first)
    ends = np.append(words.text_begin[1:], len(words.data) - 8)
    for i, count in enumerate(n_words.tolist()):
        low, high = words.first[i], words.first[i + 1]
        text = words.data[words.text_begin[i]:ends[i]].tobytes().split()
        own = runs[borders[i]:borders[i + 1]] - [low, 0, 0]
        if not len(own):
            yield count, 0, None, None, None, None, [], b" ".join(text).decode()
            continue
        start, length, period = own[np.lexsort((own[:, 2], own[:, 0], -own[:, 1]))[0]].tolist()
        yield (count, len(own), start, length, period, 1000 * length // period,
               [dict(zip(("start", "length", "period"), run)) for run in own.tolist()],
               b" ".join(compress(text, kept[low:high].tolist())).decode())


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least_length: int = LEAST_LENGTH) -> DataFrame:
    """One row per document: its runs and its text with each run cut down to one period.

    ``start``, ``length``, ``period`` and ``exponent_milli`` describe the longest
    run (of equal ones the first) and are null without any; ``runs`` lists all by
    start; ``collapsed`` joins the words left by single spaces.  Words are split
    at white space and compared exactly.  Null and empty texts have no words;
    repeated rows are each answered; an empty table gives no rows.  A run of
    fewer than 12 words can't be asked for.
    """
    if least_length < LEAST_LENGTH:
        raise ValueError(f"least_length must be {LEAST_LENGTH} or more")
    ensure_python_workers(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_pieces(batches):
            rows = zip(*_describe(piece, least_length))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), *[pa.array(column, kind) for column, kind in zip(rows, _FIELDS.values())]],
                ["doc_id", *_FIELDS])

    return texts.mapInArrow(describe, f"doc_id {id_type}, {_SCHEMA}")


def run_digests(found: DataFrame) -> DataFrame:
    """``periodic_runs`` with checksums in place of the lists and texts, to compare two versions of a corpus."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.select("doc_id", "n_runs", "start", "length", "period", "exponent_milli",
                        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
