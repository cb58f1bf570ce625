"""Shop settings shared by every job.

All text rules (brand suffixes, templates, limits) and report parameters
are read from one frozen :class:`Settings` object so that a job never
hard-codes a client's strings.  The defaults describe a bilingual (es, ca)
online bookshop at ``https://shop.example``.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    # Site
    base_url: str = "https://shop.example"
    business_name: str = "Example Book House"
    business_description: str = (
        "Example Book House is an online bookshop selling rare, second-hand and "
        "antiquarian books, shipped from its own stock."
    )
    default_lang: str = "es"
    languages: tuple[str, ...] = ("es", "ca")
    # CMS language id per language code
    lang_ids: tuple[tuple[str, int], ...] = (("es", 1), ("ca", 2))
    # Language names used in model prompts
    lang_names: tuple[tuple[str, str], ...] = (("es", "Spanish"), ("ca", "Catalan"))

    # Brand suffixes: short one for every language, long one per language
    short_suffix: str = " - Example Book House"
    long_suffix: tuple[tuple[str, str], ...] = (
        ("es", " - Example Book House, Libros Raros y Antiguos en Línea"),
        ("ca", " - Example Book House, Llibres Rars i Antics per a Tots"),
    )

    # Description template around a menu label: prefix + label + infix
    meta_prefix: tuple[tuple[str, str], ...] = (
        ("es", "Explora todos nuestros tomos de "),
        ("ca", "Consulta els nostres toms de "),
    )
    meta_infix: tuple[tuple[str, str], ...] = (
        ("es", " con entrega a tu hogar"),
        ("ca", " amb lliurament gratuït"),
    )
    # Prefix put before a place name on geo pages
    geo_prefix: str = "Literatura de "
    # Home page name in breadcrumbs
    home_names: tuple[tuple[str, str], ...] = (("es", "Inicio"), ("ca", "Inici"))

    # Inclusive length limits, in code points
    title_min: int = 30
    title_max: int = 60
    meta_min: int = 70
    meta_max: int = 155

    # Navigation menus
    category_menu_id: str = "menu-catalogo"
    geo_menu_id: str = "menu-geo"
    menu_skip_patterns: tuple[str, ...] = ("catalogo", "cataleg")

    # Page-generation prompt material, per language
    keywords: tuple[tuple[str, str], ...] = (
        ("es", "libros antiguos, libros de segunda mano, primeras ediciones"),
        ("ca", "llibres antics, llibres de segona mà, primeres edicions"),
    )
    calls_to_action: tuple[tuple[str, str], ...] = (
        ("es", "Descubre la colección"),
        ("ca", "Descobreix la col·lecció"),
    )

    # Analytics
    session_gap_s: int = 1800
    blog_marker: str = "/blog/"

    def long_suffix_of(self, lang: str) -> str:
        return dict(self.long_suffix).get(lang, self.short_suffix)

    def lang_id_map(self) -> dict[str, int]:
        return dict(self.lang_ids)


DEFAULT = Settings()


# Issue code per crawler export, in the order the exports are read.
EXPORT_ISSUES: tuple[tuple[str, str], ...] = (
    ("page_titles_missing", "missing_title"),
    ("page_titles_below_30_characters", "title_too_short"),
    ("page_titles_over_60_characters", "title_too_long"),
    ("meta_description_missing", "missing_meta"),
    ("meta_description_below_70_characters", "meta_too_short"),
    ("meta_description_over_155_characters", "meta_too_long"),
)

TITLE_ISSUES = ("missing_title", "title_too_short", "title_too_long")
META_LENGTH_ISSUES = ("meta_too_long", "meta_too_short")

MASTER_COLUMNS = (
    "url", "lang", "url_type", "issue", "title", "meta_description",
    "category_label", "new_title", "new_meta", "title_action", "meta_action",
    "status", "row_ord",
)
