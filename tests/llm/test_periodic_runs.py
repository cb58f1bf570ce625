"""Periodic runs against a search of every period, on small made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from seoframe.llm.periodic_runs import compress_pairs, find_runs, periodic_runs


def runs_of(words, least=12):
    """All runs by trying each period from the smallest on."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(least, 2 * period):
                found.setdefault((start, i + period), period)
            i += i == start
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def made_up_words(rng):
    kinds, n = rng.choice([1, 2, 3, 5, 30]), rng.randint(0, rng.choice([15, 40, 150]))
    words = [rng.randrange(kinds) for _ in range(n)]
    start, period = rng.randrange(n + 1), rng.randint(1, 20)
    cycle = [words[i] if i < start else words[start + (i - start) % period] for i in range(n)]
    return rng.choice([words, cycle + [rng.randrange(kinds) for _ in range(9)]])


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(11)
    for _ in range(600):
        texts = [made_up_words(rng) for _ in range(3)]
        first = np.cumsum([0] + [len(t) for t in texts])
        ids = np.array([1000 * i + word for i, t in enumerate(texts) for word in t], np.uint64)
        expected = [(start + first[i], *rest) for i, t in enumerate(texts) for start, *rest in runs_of(t)]
        assert [tuple(run) for run in find_runs(ids, first)] == expected


def test_compressed_pairs_spell_out_the_words_again():
    words = np.array([1, 2, 3, 1, 2, 3, 1, 2, 9, 9, 9, 9, 9], np.uint64)
    borders, names, pairs = compress_pairs(words)
    assert borders[0] == 0 and borders[-1] == len(words) and len(borders) < len(words)
    spelt = {}
    for name, begin, end in zip(names, pairs.begin, pairs.end):
        assert spelt.setdefault(name, tuple(words[begin:end])) == tuple(words[begin:end])


def test_documents_with_odd_rows(spark):
    line = "buy one get one free today"
    texts = ["before\n" + f"{line}\n" * 4 + "after", None, "", " \n", "word " * 50_000, "a b c " * 3, " ".join(map(str, range(99)))]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (None, texts[0], None, None)],
                                 "doc_id int, text string, runs string, start string")
    found = periodic_runs(docs).collect()
    assert len(found) == 9
    by_id = {r.doc_id: r for r in found}
    first = by_id[0]
    assert (first.n_words, first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (26, 1, 1, 24, 6, 4000)
    assert first.collapsed == f"before {line} after"
    assert [r.doc_id for r in found].count(0) == 2 and by_id[None].collapsed == first.collapsed
    assert all((by_id[i].n_words, by_id[i].n_runs, by_id[i].start, by_id[i].collapsed) == (0, 0, None, "") for i in (1, 2, 3))
    assert (by_id[4].length, by_id[4].period, by_id[4].collapsed) == (50_000, 1, "word")
    assert by_id[5].n_runs == 0 and by_id[5].collapsed == "a b c a b c a b c"  # nine words are too few
    assert by_id[6].n_runs == 0
    assert periodic_runs(docs.where(F.lit(False))).count() == 0
