"""Spelling groups against a comparison of all words, on small made-up texts."""

import random
from collections import Counter

from pyspark.sql import functions as F

from seoframe.llm.spelling import spelling_groups


def differ_by_one(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_groups_equal_a_comparison_of_all_words(spark):
    rng = random.Random(4)
    stems = ["".join(rng.choices("abé", k=rng.randint(7, 9))) for _ in range(40)]
    counts = Counter({stem: 3 * 12 ** rng.randint(0, 2) for stem in stems})
    for stem in stems:  # slips of one letter, and slips in those
        slip = stem[:3] + rng.choice(["", "z", stem[3] + stem[3]]) + stem[4:]
        counts[slip] += 30
        counts[slip[:5] + "y" + slip[6:]] += 2
    words = [word for word, n in counts.items() for _ in range(n)]
    rng.shuffle(words)
    texts = [" ".join(words[i:i + 500]) for i in range(0, len(words), 500)]
    rows = [(t.replace("a", "A", 1), 1, "x") for t in texts] + [(None, 1, "x"), ("", 1, "x"), ("short 1234567 onceonly", 1, "x")]
    docs = spark.createDataFrame(rows, "text string, n int, word string")

    kept = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    near = {word: [other for other in kept if differ_by_one(word, other)] for word in kept}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-kept[other], other), default=None)
        if best and kept[best] >= 10 * kept[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    found = {tuple(r) for r in spelling_groups(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()}
    assert found == {(w, n, len(near[w]), form.get(w), kept.get(form.get(w)), root(w)) for w, n in kept.items()}
    assert any(form[w] in form for w in form), "the texts should hold a chain of forms"
    assert spelling_groups(docs.where(F.lit(False))).count() == 0
