"""Small helpers for CMS resource documents (standard-library ElementTree).

A CMS document holds translated fields as ``<field><language id="n">``
children.  These helpers run inside ``mapInPandas`` tasks, one document per
call.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET


def parse(xml: str | None):
    """Parsed root, or None for missing or unreadable text."""
    if xml is None:
        return None
    try:
        return ET.fromstring(xml.encode("utf-8") if isinstance(xml, str) else xml)
    except ET.ParseError:
        return None
    except ValueError:
        return None


def language_texts(root, field: str) -> list[tuple[str, str]]:
    """(id, text) of every ``field/language`` element, in document order."""
    out = []
    for el in root.iter(field):
        for lang in el.findall("language"):
            out.append((lang.get("id", ""), lang.text or ""))
    return out


def field_text(root, field: str, lang_id: int) -> str | None:
    """Stripped text of the wanted language, else of the first language; None if none exists."""
    items = language_texts(root, field)
    if not items:
        return None
    for ident, text in items:
        if ident == str(lang_id):
            return text.strip()
    return items[0][1].strip()


def set_field(root, field: str, lang_id: int, value: str) -> bool:
    """Set a field's text in one language, adding the language child if needed."""
    for el in root.iter(field):
        for lang in el.findall("language"):
            if lang.get("id") == str(lang_id):
                lang.text = value
                return True
    first = next(root.iter(field), None)
    if first is None:
        return False
    child = ET.SubElement(first, "language")
    child.set("id", str(lang_id))
    child.text = value
    return True


def to_text(root) -> str:
    return ET.tostring(root, encoding="unicode")
