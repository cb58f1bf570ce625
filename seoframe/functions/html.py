"""A forgiving HTML tree builder on the standard-library tokenizer.

Used inside ``mapInPandas`` tasks to walk one document at a time: menus and
structured-data markup need real nesting, which regular expressions cannot
give.  Comments are dropped; script and style bodies are kept as raw text
on their element so JSON-LD can be read, but never parsed as markup.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Opening one of these closes an open element of the same tag in the same list or block.
SELF_NESTING_CLOSE = {"li": ("ul", "ol"), "p": (), "option": ("select",), "tr": ("table",), "td": ("tr",), "th": ("tr",)}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "pos")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None", pos: int):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []  # Node or str
        self.parent = parent
        self.pos = pos

    def elements(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c

    def iter(self):
        """All descendant elements in document order."""
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.iter()

    def text_pieces(self):
        for c in self.children:
            if isinstance(c, str):
                yield c
            else:
                yield from c.text_pieces()

    def text(self) -> str:
        return "".join(self.text_pieces())

    def stripped_text(self) -> str:
        """Each text piece stripped, empty ones dropped, joined with nothing."""
        return "".join(p.strip() for p in self.text_pieces() if p.strip())

    def first_child(self, tag: str) -> "Node | None":
        for c in self.elements():
            if c.tag == tag:
                return c
        return None

    def find_by_id(self, ident: str) -> "Node | None":
        for n in self.iter():
            if n.attrs.get("id") == ident:
                return n
        return None


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None, -1)
        self.stack = [self.root]
        self.counter = 0

    def _close_to(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_starttag(self, tag, attrs):
        if tag in SELF_NESTING_CLOSE:
            stoppers = SELF_NESTING_CLOSE[tag]
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t == tag:
                    del self.stack[i:]
                    break
                if t in stoppers:
                    break
        parent = self.stack[-1]
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, parent, self.counter)
        self.counter += 1
        parent.children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        parent = self.stack[-1]
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, parent, self.counter)
        self.counter += 1
        parent.children.append(node)

    def handle_endtag(self, tag):
        self._close_to(tag)

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def handle_comment(self, data):
        pass


def parse(html: str) -> Node:
    b = _Builder()
    try:
        b.feed(html or "")
        b.close()
    except Exception:
        pass
    return b.root
