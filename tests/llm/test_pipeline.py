"""The whole corpus pipeline on a small made-up corpus with odd rows."""

import random
import tempfile

import corpus_pipeline

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("ra", "ti", "vo", "sen", "del", "pan")]
RUDE = ["bliffart", "snorgel", "krutz"]  # made-up insults


def test_each_stage_takes_out_what_it_should(spark):
    rng = random.Random(5)
    prose = lambda n=60: " ".join(rng.choices(WORDS, k=n))
    clean = [prose() for _ in range(150)]
    rude = [" ".join(rng.sample(prose(20).split() + RUDE * 4, 32)) for _ in range(60)]
    passage = " ".join(rng.choices(WORDS, k=14))
    leaked = [f"{prose()} {passage} {prose()}" for _ in range(3)]
    near = [" ".join([*text.split()[:-1], "changed"]) for text in clean[:10]]
    texts = [*clean, *rude, *leaked, *clean[20:30], *near, None, "", " " * 50_000]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    folder = tempfile.mkdtemp(prefix="corpus-")
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(150 <= i < 210)) for i in range(210)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, passage), (1, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in packed}
    rude_ids, leaked_ids = set(range(150, 210)), set(range(210, 213))
    assert len(kept & rude_ids) <= 3 and not kept & leaked_ids
    assert len(kept & set(range(150))) >= 147 - 10
    for copy, first in [*zip(range(213, 223), range(20, 30)), *zip(range(223, 233), range(10))]:
        assert len(kept & {copy, first}) <= 1, "one of two copies stays at most"
    used = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 1024
