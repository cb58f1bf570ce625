"""Model-assisted generation as batch jobs over tables of prompts and replies.

Prompts are built with native string expressions.  Model calls run in
``mapInPandas`` tasks with a caller-supplied function, paced per task so the
overall rate is bounded, and every reply is meant to be written to a reply
table before use: re-running a job reads the saved replies and never calls
the model again.  Choosing the first valid attempt is one aggregation per
page, joined back only to the rows that need it.
"""

from __future__ import annotations

import json
import math
import time
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT, MASTER_COLUMNS, Settings
from ..functions import text as X
from ..functions.urls import py_strip
from ..session import ensure_python_workers


def _lang_name(settings: Settings):
    return X._by_lang(F.col("lang"), settings.lang_names, dict(settings.lang_names)[settings.default_lang])


def title_prompts(master: DataFrame, attempt: int = 1, settings: Settings = DEFAULT) -> DataFrame:
    """One prompt per ``needs_ai`` row for the given attempt (1 or 2)."""
    retry_note = (
        "Your previous answer had the wrong length. Count the characters carefully. "
        if attempt > 1 else ""
    )
    prompt = F.concat(
        F.lit(f"You write product page titles for {settings.business_name}, an online bookshop. "),
        F.lit("Write the title in "), _lang_name(settings), F.lit(". "),
        F.lit(f"It must have between {settings.title_min} and {settings.title_max} characters, "
              "keep the book's name and author, and contain no quotes. "),
        F.lit(retry_note),
        F.lit("Answer with the title only. Original title: "), F.col("title"),
    )
    return (master.filter(F.col("title_action") == "needs_ai")
            .select("url", F.lit(attempt).cast("int").alias("attempt"), prompt.alias("prompt")))


def page_prompts(master: DataFrame, retry: bool = False, settings: Settings = DEFAULT,
                 url_type: str = "category") -> DataFrame:
    """One JSON-reply prompt per labelled page of a type."""
    kw = " ".join(f"[{lang}] {v}." for lang, v in settings.keywords)
    cta = " ".join(f"[{lang}] {v}." for lang, v in settings.calls_to_action)
    retry_note = "Your previous reply was invalid: follow the format and the limits exactly. " if retry else ""
    prompt = F.concat(
        F.lit(f"Business: {settings.business_description} "),
        F.lit(f"Write the SEO title and meta description of the {url_type} page \""), F.col("category_label"),
        F.lit("\" in "), _lang_name(settings), F.lit(". "),
        F.lit(f"Keywords: {kw} Calls to action: {cta} "),
        F.lit(f"The title must have {settings.title_min}-{settings.title_max} characters and the "
              f"description {settings.meta_min}-{settings.meta_max} characters. "),
        F.lit(f"Do not add the brand name {settings.business_name}; it is appended later. "),
        F.lit(retry_note),
        F.lit("Reply with only a JSON object with the string keys meta_title and meta_description."),
    )
    rows = master.filter((F.col("url_type") == url_type) & (F.col("category_label") != ""))
    return rows.select("url", F.lit(retry).alias("retry"), prompt.alias("prompt"))


REPLY_SCHEMA = T.StructType([
    T.StructField("response", T.StringType()),
    T.StructField("error", T.StringType()),
])


def calling_tasks(max_rate_per_s: float, seconds_per_call: float) -> int:
    """Tasks that together can reach a rate, when each makes one call at a time; 8 where there is no limit."""
    return max(1, math.ceil(max_rate_per_s * seconds_per_call)) if max_rate_per_s > 0 else 8


def call_pacer(gap: float) -> Callable[[], None]:
    """A function to run before each call of a task: it waits until ``gap`` seconds after the last call began.

    The time that a call takes counts towards the gap.  The first call waits for
    a whole gap, as another task may have made a call just before.
    """
    due = time.monotonic() + gap

    def wait() -> None:
        nonlocal due
        time.sleep(max(0.0, due - time.monotonic()))
        due = time.monotonic() + gap

    return wait


def batch_generate(prompts: DataFrame, model_fn: Callable[[str], str], partitions: int | None = None,
                   max_rate_per_s: float = 10.0, seconds_per_call: float = 1.0) -> DataFrame:
    """Send each prompt to ``model_fn``; one reply or error per prompt, never a failed job.

    Prompts are spread over as many tasks as the allowed rate needs (or over
    ``partitions``).  Each begins one call every ``partitions / max_rate_per_s``
    seconds, or fewer, so all together stay within ``max_rate_per_s``.  Write the
    result once (it is not deterministic) and read it back before use.
    """
    partitions = partitions or calling_tasks(max_rate_per_s, seconds_per_call)
    out_schema = T.StructType(prompts.schema.fields + REPLY_SCHEMA.fields)
    gap = partitions / max_rate_per_s if max_rate_per_s > 0 else 0.0

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wait = call_pacer(gap)
        for pdf in batches:
            responses, errors = [], []
            for p in pdf["prompt"]:
                wait()
                try:
                    responses.append(model_fn(p))
                    errors.append(None)
                except Exception as exc:
                    responses.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pdf.assign(response=responses, error=errors)

    ensure_python_workers(prompts.sparkSession)
    return prompts.repartition(partitions).mapInPandas(call, out_schema)


def failed_titles(answers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """URLs of title prompts whose answer is an error or has the wrong length."""
    replies = answers.select(F.lit(0).alias("reply_id"), F.col("url").alias("page_url"), F.lit("title").alias("kind"),
                             "attempt", "response")
    return parse_replies(replies, settings).where(~F.col("valid")).select(F.col("page_url").alias("url"))


def _parse_page(texts: pd.Series) -> pd.DataFrame:
    titles, metas = [], []
    for s in texts:
        t = m = None
        if s is not None:
            try:
                obj = json.loads(s)
            except ValueError:
                obj = None
            if isinstance(obj, dict):
                a, b = obj.get("meta_title", ""), obj.get("meta_description", "")
                if isinstance(a, str) and isinstance(b, str):
                    t, m = a.strip(), b.strip()
        titles.append(t)
        metas.append(m)
    return pd.DataFrame({"title": titles, "meta": metas})


@F.pandas_udf(T.StructType([T.StructField("title", T.StringType()), T.StructField("meta", T.StringType())]))
def parse_page_reply(texts: pd.Series) -> pd.DataFrame:
    """Strict JSON object parse of a page reply; both keys must be strings when present."""
    return _parse_page(texts)


def parse_replies(replies: DataFrame, settings: Settings = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean recorded replies and check them against the length limits; ``keep`` names more columns to pass on."""
    stripped = py_strip("response")
    title_text = F.regexp_replace(F.regexp_replace(stripped, r'^"+|"+$', ""), r"^'+|'+$", "")
    ensure_python_workers(replies.sparkSession)
    page = parse_page_reply(F.when(F.col("kind") == "page", stripped))
    staged = replies.withColumns({
        "_tt": F.when(F.col("response").isNotNull(), title_text),
        "_pg": page,
    })
    is_title = F.col("kind") == "title"
    title = F.when(is_title, F.col("_tt")).otherwise(F.col("_pg.title"))
    meta = F.when(is_title, F.lit(None).cast("string")).otherwise(F.col("_pg.meta"))
    tlen = F.length(title)
    valid = F.when(
        is_title, F.coalesce(F.col("response").isNotNull() & tlen.between(settings.title_min, settings.title_max), F.lit(False))
    ).otherwise(F.coalesce(
        tlen.between(settings.title_min, settings.title_max)
        & F.length(meta).between(settings.meta_min, settings.meta_max), F.lit(False)))
    return staged.select("reply_id", "page_url", "kind", "attempt",
                         title.alias("title"), meta.alias("meta"), valid.alias("valid"), *keep)


def first_valid_attempt(parsed: DataFrame, kind: str) -> DataFrame:
    """Per page: the first valid of two attempts (latest reply per attempt), or none."""
    rows = parsed.filter(F.col("kind") == kind)
    reply = F.struct("valid", "title", "meta")
    per_page = rows.groupBy("page_url").agg(
        F.max_by(reply, F.when(F.col("attempt") == 1, F.struct("requested_at", "reply_id"))).alias("a1"),
        F.max_by(reply, F.when(F.col("attempt") == 2, F.struct("requested_at", "reply_id"))).alias("a2"),
    )
    ok1 = F.coalesce(F.col("a1.valid"), F.lit(False))
    ok2 = F.coalesce(F.col("a2.valid"), F.lit(False))
    return per_page.select(
        F.col("page_url").alias("url"),
        F.when(ok1, F.col("a1")).when(ok2, F.col("a2")).alias("chosen"),
    ).filter(F.col("chosen").isNotNull())


def resolve_ai_titles(master: DataFrame, replies: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """needs_ai rows take the first valid reply (ai_generated) or become ai_failed."""
    chosen = first_valid_attempt(parse_replies(replies, settings, ("requested_at",)), "title")
    target = F.col("title_action") == "needs_ai"
    targets = master.filter(target).join(chosen, "url", "left")
    updated = targets.withColumns({
        "new_title": F.when(F.col("chosen").isNotNull(), F.col("chosen.title")).otherwise(F.col("new_title")),
        "title_action": F.when(F.col("chosen").isNotNull(), F.lit("ai_generated")).otherwise(F.lit("ai_failed")),
    }).select(*MASTER_COLUMNS)
    return updated.unionByName(master.filter(~target).select(*MASTER_COLUMNS))


def resolve_ai_pages(master: DataFrame, replies: DataFrame, dry_run: bool = False,
                     settings: Settings = DEFAULT, url_type: str = "category") -> DataFrame:
    """Labelled pages of a type take the first valid reply pair, else the templates for menu labels."""
    if dry_run:
        return master.select(*MASTER_COLUMNS)
    chosen = first_valid_attempt(parse_replies(replies, settings, ("requested_at",)), "page")
    target = (F.col("url_type") == url_type) & (F.col("category_label") != "")
    from .repair import stage_text_rules

    targets = stage_text_rules(master.filter(target), settings).join(chosen, "url", "left")
    has = F.col("chosen").isNotNull()
    updated = targets.withColumns({
        "new_title": F.when(has, F.col("chosen.title")).otherwise(F.col("_label_title")),
        "new_meta": F.when(has, F.col("chosen.meta")).otherwise(F.col("_label_meta")),
        "title_action": F.when(has, F.lit("ai_seo")).otherwise(F.lit("ai_seo_fallback")),
        "meta_action": F.when(has, F.lit("ai_seo")).otherwise(F.lit("ai_seo_fallback")),
    }).select(*MASTER_COLUMNS)
    return updated.unionByName(master.filter(~target).select(*MASTER_COLUMNS))


def recorded_reply_model(prompt: str) -> str:
    """A deterministic stand-in model: answers a title prompt with the original title.

    Real runs pass a client function for a hosted model instead.
    """
    return prompt.split("Original title: ", 1)[-1]
