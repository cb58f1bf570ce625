"""Model replies: first valid attempt wins, retries and failures, template fallback, failing models."""

import datetime as dt

from seoframe.config import MASTER_COLUMNS
from seoframe.operators import generate

T0 = dt.datetime(2026, 5, 1, 10, 0)
REPLY_SCHEMA = ("reply_id long, page_url string, kind string, attempt int, requested_at timestamp, "
                "response string, error string")


def _master(spark, rows):
    full = []
    for i, (url, url_type, label, title_action) in enumerate(rows, 1):
        full.append((url, "es", url_type, "title_too_long", "t" * 70, "", label, "", "", title_action, "",
                     "pending", i))
    schema = ", ".join(f"{c} {'long' if c == 'row_ord' else 'string'}" for c in MASTER_COLUMNS)
    return spark.createDataFrame(full, schema)


def test_title_attempts(spark):
    # made-up model replies for the test
    ok45, ok30, short = "a" * 45, "b" * 30, "c" * 29
    master = _master(spark, [("u1", "product", "", "needs_ai"), ("u2", "product", "", "needs_ai"),
                             ("u3", "product", "", "needs_ai"), ("u4", "product", "", "needs_ai"),
                             ("u5", "product", "", "trimmed")])
    replies = spark.createDataFrame([
        (1, "u1", "title", 1, T0, f'  "{ok45}"\n', None),
        (2, "u2", "title", 1, T0, "d" * 61, None),
        (3, "u2", "title", 2, T0, ok30, None),
        (4, "u3", "title", 1, T0, short, None),
        (5, "u3", "title", 2, T0, None, "timeout"),
        (6, "u5", "title", 1, T0, ok45, None),
    ], REPLY_SCHEMA)
    out = {r["url"]: (r["new_title"], r["title_action"]) for r in generate.resolve_ai_titles(master, replies).collect()}
    assert out == {"u1": (ok45, "ai_generated"), "u2": (ok30, "ai_generated"), "u3": ("", "ai_failed"),
                   "u4": ("", "ai_failed"), "u5": ("", "trimmed")}


def test_latest_reply_per_attempt_wins(spark):
    master = _master(spark, [("u1", "product", "", "needs_ai")])
    replies = spark.createDataFrame([
        (1, "u1", "title", 1, T0, "x" * 40, None),
        (2, "u1", "title", 1, T0 + dt.timedelta(hours=1), "y" * 10, None),
    ], REPLY_SCHEMA)
    row = generate.resolve_ai_titles(master, replies).first()
    assert row["title_action"] == "ai_failed"


def test_page_replies_and_fallback(spark):
    title, meta = "T" * 40, "M" * 100
    master = _master(spark, [("c1", "category", "Poesia", ""), ("c2", "category", "Novela", ""),
                             ("c3", "category", "", "")])
    replies = spark.createDataFrame([
        (1, "c1", "page", 1, T0, f'{{"meta_title": "{title}", "meta_description": "{meta}"}}', None),
        (2, "c2", "page", 1, T0, f'{{"meta_title": "{title}", "meta_description": "{"m" * 69}"}}', None),
        (3, "c2", "page", 2, T0, f'```json\n{{"meta_title": "{title}", "meta_description": "{meta}"}}\n```', None),
    ], REPLY_SCHEMA)
    out = {r["url"]: r for r in generate.resolve_ai_pages(master, replies).collect()}
    assert (out["c1"]["new_title"], out["c1"]["new_meta"], out["c1"]["title_action"]) == (title, meta, "ai_seo")
    assert out["c2"]["title_action"] == out["c2"]["meta_action"] == "ai_seo_fallback"
    assert out["c2"]["new_title"].startswith("Novela") and "Novela" in out["c2"]["new_meta"]
    assert out["c3"]["title_action"] == ""
    dry = {r["url"]: r["title_action"] for r in generate.resolve_ai_pages(master, replies, dry_run=True).collect()}
    assert dry == {"c1": "", "c2": "", "c3": ""}


def test_batch_generate_records_errors_without_failing(spark):
    prompts = spark.createDataFrame([(f"u{i}", 1, f"prompt {i}") for i in range(20)], "url string, attempt int, prompt string")

    def flaky(prompt):
        if prompt.endswith("3"):
            raise RuntimeError("model unavailable")
        return prompt.upper()

    rows = {r["url"]: r for r in generate.batch_generate(prompts, flaky, partitions=4, max_rate_per_s=0).collect()}
    assert len(rows) == 20
    assert rows["u3"]["response"] is None and "model unavailable" in rows["u3"]["error"]
    assert rows["u1"]["response"] == "PROMPT 1" and rows["u1"]["error"] is None
