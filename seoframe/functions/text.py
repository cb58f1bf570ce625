"""Title and description rules as column expressions.

Lengths are code points (``length`` counts them, like Python's ``len``).
Each rule is a pure expression; jobs name intermediate results in separate
projections so the nested ``when`` trees stay small.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from .urls import _c

SEP = " - "


def _by_lang(lang, pairs: tuple[tuple[str, str], ...], default: str) -> Column:
    """Pick a per-language literal; unknown languages get ``default``."""
    expr = None
    for code, value in pairs:
        expr = (F.when(_c(lang) == code, F.lit(value)) if expr is None
                else expr.when(_c(lang) == code, F.lit(value)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def short_suffix(settings: Settings = DEFAULT) -> Column:
    return F.lit(settings.short_suffix)


def long_suffix(lang, settings: Settings = DEFAULT) -> Column:
    """The language's long brand suffix, or the short one for an unknown language."""
    return _by_lang(lang, settings.long_suffix, settings.short_suffix)


def strip_brand(text, settings: Settings = DEFAULT) -> Column:
    """Remove one trailing brand suffix: each long form in settings order, then the short one."""
    t = _c(text)
    suffixes = [v for _, v in settings.long_suffix] + [settings.short_suffix]
    expr = None
    for s in suffixes:
        cut = F.substring(t, F.lit(1), F.length(t) - F.lit(len(s)))
        expr = F.when(t.endswith(s), cut) if expr is None else expr.when(t.endswith(s), cut)
    return expr.otherwise(t)


def trim_segments(text, max_len: int) -> Column:
    """Longest leading run of ``" - "`` segments that fits ``max_len``; NULL if none does.

    Text that already fits is returned whole.
    """
    t = _c(text)
    segs = F.split(t, SEP, -1)
    fitting = F.filter(
        F.sequence(F.lit(1), F.size(segs)),
        lambda k: F.length(F.array_join(F.slice(segs, 1, k), SEP)) <= max_len,
    )
    k = F.array_max(fitting)
    trimmed = F.when(k.isNotNull(), F.array_join(F.slice(segs, F.lit(1), k), SEP))
    return F.when(F.length(t) <= max_len, t).otherwise(trimmed)


def fit_title(base, lang, settings: Settings = DEFAULT) -> Column:
    """Add the short suffix if that lands within the limits, the long one (cut) if too short."""
    b = _c(base)
    with_short = F.concat(b, short_suffix(settings))
    n = F.length(with_short)
    with_long = F.substring(F.concat(b, long_suffix(lang, settings)), 1, settings.title_max)
    return (
        F.when(n.between(settings.title_min, settings.title_max), with_short)
        .when(n < settings.title_min, with_long)
        .otherwise(b)
    )


def trimmed_product_title(title, lang, settings: Settings = DEFAULT) -> Column:
    """fit(trim(strip_brand(title), title_max)); NULL when the trim fails."""
    t = trim_segments(strip_brand(title, settings), settings.title_max)
    return F.when(t.isNotNull(), fit_title(t, lang, settings))


def extended_product_title(title, lang, settings: Settings = DEFAULT) -> Column:
    from .urls import py_strip

    return fit_title(strip_brand(py_strip(title), settings), lang, settings)


def page_label(label, url_type, settings: Settings = DEFAULT) -> Column:
    """Menu label, with the place prefix on geo pages."""
    return F.when(_c(url_type) == "geo", F.concat(F.lit(settings.geo_prefix), _c(label))).otherwise(_c(label))


def label_title(label, url_type, lang, settings: Settings = DEFAULT) -> Column:
    base = F.substring(page_label(label, url_type, settings), 1, settings.title_max)
    return fit_title(base, lang, settings)


def label_base(page_label_col, lang, settings: Settings = DEFAULT) -> Column:
    """prefix + label + infix; an unknown language takes the default language's template."""
    dflt = settings.default_lang
    prefix = _by_lang(lang, settings.meta_prefix, dict(settings.meta_prefix)[dflt])
    infix = _by_lang(lang, settings.meta_infix, dict(settings.meta_infix)[dflt])
    return F.concat(prefix, _c(page_label_col), infix)


def label_meta(label, url_type, lang, settings: Settings = DEFAULT) -> Column:
    """prefix + label + infix, then the long or short suffix if it fits, else cut to the limit."""
    return label_meta_from_base(label_base(page_label(label, url_type, settings), lang, settings), lang, settings)


def label_meta_from_base(base, lang, settings: Settings = DEFAULT) -> Column:
    base = _c(base)
    with_long = F.concat(base, long_suffix(lang, settings))
    with_short = F.concat(base, short_suffix(settings))
    m = settings.meta_max
    return (
        F.when(F.length(with_long) <= m, with_long)
        .when(F.length(with_short) <= m, with_short)
        .otherwise(F.substring(base, 1, m))
    )


def ellipsis_cut(text, settings: Settings = DEFAULT) -> Column:
    return F.concat(F.substring(_c(text), 1, settings.meta_max - 3), F.lit("..."))


def product_meta(name, lang, settings: Settings = DEFAULT) -> Column:
    """Name plus brand suffix within the description limit, with a four-step fallback."""
    n = _c(name)
    long_s = long_suffix(lang, settings)
    m = settings.meta_max
    short_len = len(settings.short_suffix)
    # trim budgets: what is left of the limit after each suffix
    t_long = trim_segments(n, m - max(len(v) for _, v in settings.long_suffix))
    t_short = trim_segments(n, m - short_len)
    whole = F.concat(n, long_s)
    return (
        F.when(F.length(whole) <= m, whole)
        .when(F.coalesce(t_long != "", F.lit(False)), F.concat(t_long, long_s))
        .when(F.coalesce(t_short != "", F.lit(False)), F.concat(t_short, short_suffix(settings)))
        .otherwise(ellipsis_cut(n, settings))
    )


def product_meta_from_trims(name, t_long, t_short, lang, settings: Settings = DEFAULT) -> Column:
    """The four-step product description from a name and its two precomputed trims."""
    n, t_long, t_short = _c(name), _c(t_long), _c(t_short)
    long_s = long_suffix(lang, settings)
    whole = F.concat(n, long_s)
    return (
        F.when(F.length(whole) <= settings.meta_max, whole)
        .when(F.coalesce(t_long != "", F.lit(False)), F.concat(t_long, long_s))
        .when(F.coalesce(t_short != "", F.lit(False)), F.concat(t_short, short_suffix(settings)))
        .otherwise(ellipsis_cut(n, settings))
    )


def extended_meta(meta, lang, settings: Settings = DEFAULT) -> Column:
    """Too-short description: meta + long suffix if it fits, else meta + short suffix, cut."""
    m = _c(meta)
    with_long = F.concat(m, long_suffix(lang, settings))
    return F.when(F.length(with_long) <= settings.meta_max, with_long).otherwise(
        F.substring(F.concat(m, short_suffix(settings)), 1, settings.meta_max)
    )


def has_issue(issue, *codes: str) -> Column:
    """True when the comma-joined issue list holds any of ``codes``."""
    arr = F.split(F.coalesce(_c(issue), F.lit("")), ",")
    return F.arrays_overlap(arr, F.array(*[F.lit(c) for c in codes]))


@cache
def _unaccented() -> tuple[str, str]:
    """Characters that consist of one character and combining marks, and those characters in the same order."""
    bases = {}
    for char in map(chr, range(0x80, sys.maxunicode + 1)):
        if unicodedata.decomposition(char)[:1] not in ("", "<"):
            plain = [c for c in unicodedata.normalize("NFD", char) if not unicodedata.category(c).startswith("M")]
            if len(plain) == 1 and plain[0] != char:
                bases[char] = plain[0]
    return "".join(bases), "".join(bases.values())


def plain_words(text) -> Column:
    """Words of a text in lower case without accents: runs of letters and digits; NULL has none."""
    plain = F.regexp_replace(F.translate(F.lower(_c(text)), *_unaccented()), r"\p{M}+", "")
    return F.filter(F.split(F.coalesce(plain, F.lit("")), r"[^\p{L}\p{Nd}]+"), lambda word: word != "")
