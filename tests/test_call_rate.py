"""Slow calls reach the allowed rate and stay within it."""

import time
from statistics import median

from seoframe.operators import generate

CALL, GAP = 0.15, 0.2


def _assert_paced(starts):
    starts = sorted(starts)
    gaps = [b - a for a, b in zip(starts, starts[1:])]
    assert len(gaps) == 9 and min(gaps) > 0.95 * GAP and median(gaps) < GAP + CALL / 2


def test_model_calls_begin_at_the_allowed_rate(spark):
    def model(prompt):
        began = time.monotonic()
        time.sleep(CALL)
        return str(began)

    prompts = spark.range(10).selectExpr("cast(id as string) url", "1 attempt", "'p' prompt")
    rows = generate.batch_generate(prompts, model, partitions=1, max_rate_per_s=1 / GAP).collect()
    _assert_paced(float(r["response"]) for r in rows)
