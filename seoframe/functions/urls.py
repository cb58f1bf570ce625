"""URL column expressions: path, page type, language, ids, slug and join key.

Everything here is a native Catalyst expression, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings

# Scheme and host, then everything up to the first ? or #.
_PATH_RE = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"
# Python-compatible white space: Unicode white space plus the separators 0x1c-0x1f.
WS = r"(?U)[\s\x{1c}-\x{1f}]"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c) -> Column:
    """Remove surrounding white space the way Python's ``str.strip`` does."""
    return F.regexp_replace(_c(c), rf"^{WS}+|{WS}+$", "")


def is_blank(c) -> Column:
    """True for NULL or text that is only white space."""
    return F.coalesce(py_strip(c) == F.lit(""), F.lit(True))


def url_path(url) -> Column:
    """Path without scheme and host, cut before ? or #, trailing slashes removed."""
    path = F.regexp_extract(_c(url), _PATH_RE, 1)
    return F.regexp_replace(path, "/+$", "")


def last_segment(path) -> Column:
    return F.substring_index(_c(path), "/", -1)


def url_type(path) -> Column:
    """Page type from a path: geo, product, category or cms (first match wins)."""
    p = _c(path)
    seg = last_segment(p)
    id_led = seg.rlike("^[0-9]+-")
    return (
        F.when(p.contains("/geo/"), F.lit("geo"))
        .when(p.endswith(".html") & id_led, F.lit("product"))
        .when(id_led, F.lit("category"))
        .otherwise(F.lit("cms"))
    )


def url_lang(path, settings: Settings = DEFAULT) -> Column:
    """First path segment, at any depth, that is a configured language; else the default."""
    langs = F.array(*[F.lit(x) for x in settings.languages])
    found = F.filter(F.split(_c(path), "/"), lambda s: F.array_contains(langs, s))
    return F.coalesce(F.try_element_at(found, F.lit(1)), F.lit(settings.default_lang))


def leading_id(path) -> Column:
    """Digits before the first dash at the start of the last segment, else NULL."""
    digits = F.regexp_extract(last_segment(path), "^([0-9]+)-", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def cms_id(path) -> Column:
    """Digits right after the first ``/content/`` that is followed by a digit."""
    digits = F.regexp_extract(_c(path), "/content/([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def url_norm(url, settings: Settings = DEFAULT, prefix_relative: bool = True) -> Column:
    """Join key: stripped, base prefixed to a leading slash, cut at ?, no trailing slash."""
    u = py_strip(url)
    if prefix_relative:
        u = F.when(u.startswith("/"), F.concat(F.lit(settings.base_url), u)).otherwise(u)
    u = F.substring_index(u, "?", 1)
    return F.regexp_replace(u, "/+$", "")


def page_type(path, settings: Settings = DEFAULT) -> Column:
    """Audit page type: the URL type, or ``home`` for an empty or language-only path."""
    p = _c(path)
    langs = "|".join(settings.languages)
    return F.when(p.rlike(f"^(/({langs}))?$"), F.lit("home")).otherwise(url_type(p))


def is_blog(url, settings: Settings = DEFAULT) -> Column:
    return F.coalesce(_c(url).contains(settings.blog_marker), F.lit(False))


def segment(url, settings: Settings = DEFAULT) -> Column:
    """``Blog`` for URLs under the blog, else ``Ecommerce`` (NULL URLs are Ecommerce)."""
    return segment_name(is_blog(url, settings))


def segment_name(in_blog) -> Column:
    return F.when(_c(in_blog), F.lit("Blog")).otherwise(F.lit("Ecommerce"))


def profile_columns(url_col: str = "url", settings: Settings = DEFAULT) -> list[Column]:
    """The url_profile columns for a URL column."""
    path = url_path(url_col)
    return [
        url_lang(path, settings).alias("lang"),
        url_type(path).alias("url_type"),
        leading_id(path).alias("leading_id"),
        cms_id(path).alias("cms_id"),
        last_segment(path).alias("slug"),
        url_norm(url_col, settings, prefix_relative=False).alias("url_norm"),
    ]
