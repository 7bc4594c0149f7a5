"""Per-page HTML extraction, run inside Python tasks.

This is the one step Spark's built-in functions cannot express: the pages
have unclosed ``<br>``/``<p>`` tags, nested ``<li>`` and scripts holding
``"</p>"``, which XPath rejects and a regex cannot follow. The standard
library's ``html.parser`` tokenises a page; a tiny tree and four selector
forms (``tag``, ``.class``, ``tag.class``, ``tag[attr=value]``) pick the
fields. Everything else (validity, ordering, joins, dedup) happens in Spark.

Tree rules: void tags close themselves, an end tag closes everything up to
its most recent opener (an end tag without an opener is ignored), comments
are dropped, and script/style/template text is left out of every text value.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                       "meta", "param", "source", "track", "wbr"})
SILENT_TAGS = frozenset({"script", "style", "template"})

# Selectors of the search-result cards and the job detail pages.
CARD = "li"
CARD_URN = ".base-search-card--link"
CARD_DATE = "time"
CARD_TITLE = "h3.base-search-card__title"
CARD_COMPANY = "h4"
CARD_COMPANY_LINK = "a.hidden-nested-link"
CARD_LOCATION = ".job-search-card__location"
CARD_PRIMARY_LINK = "a.base-card__full-link"
CARD_FALLBACK_LINK = "a.base-search-card--link"
PAGE_KEY = 'meta[name="pageKey"]'
DETAIL_CONTENT = "div.decorated-job-posting__details"
DETAIL_DESCRIPTION = "div.description__text--rich"
DETAIL_CRITERION = "li.description__job-criteria-item"


class Node:
    __slots__ = ("tag", "attrs", "children", "classes")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.classes = frozenset((attrs.get("class") or "").split())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]
        self.silent = 0
        self.text_continues = False

    def handle_starttag(self, tag, attrs):
        self.text_continues = False
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)
            if tag in SILENT_TAGS:
                self.silent += 1

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Node(tag, {k: (v if v is not None else "") for k, v in attrs}))

    def handle_endtag(self, tag):
        self.text_continues = False
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                for node in self.stack[i:]:
                    if node.tag in SILENT_TAGS:
                        self.silent -= 1
                del self.stack[i:]
                return

    def handle_data(self, data):
        """The tokenizer hands over text in pieces, for example around a bare
        ``<``; pieces with no tag or comment between them are one text node."""
        if self.silent or not data:
            return
        siblings = self.stack[-1].children
        if self.text_continues and siblings and isinstance(siblings[-1], str):
            siblings[-1] += data
        else:
            siblings.append(data)
        self.text_continues = True

    def handle_comment(self, data):
        self.text_continues = False


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


_SELECTOR = re.compile(r"^(?P<tag>[a-zA-Z][\w-]*)?(?:\.(?P<cls>[\w-]+))?"
                       r"(?:\[\s*(?P<attr>[\w-]+)\s*=\s*[\"']?(?P<val>[^\"'\]]*)[\"']?\s*\])?$")


# Compiled selectors. A plain dict travels with the functions that use it to workers
# without this package, which a caching decorator does not.
_COMPILED: dict = {}


def compile_selector(selector: str):
    if selector not in _COMPILED:
        _COMPILED[selector] = _compile(selector)
    return _COMPILED[selector]


def _compile(selector: str):
    m = _SELECTOR.match(selector.strip())
    if not m or not any(m.group(g) for g in ("tag", "cls", "attr")):
        raise ValueError(f"unsupported selector {selector!r}")
    tag = m.group("tag").lower() if m.group("tag") else None
    cls, attr, val = m.group("cls"), m.group("attr"), m.group("val")

    def matches(node: Node) -> bool:
        return ((tag is None or node.tag == tag)
                and (cls is None or cls in node.classes)
                and (attr is None or node.attrs.get(attr) == val))
    return matches


def _descendants(node: Node):
    stack = list(reversed([c for c in node.children if isinstance(c, Node)]))
    while stack:
        n = stack.pop()
        yield n
        stack.extend(reversed([c for c in n.children if isinstance(c, Node)]))


def select_all(node: Node, selector) -> list[Node]:
    match = compile_selector(selector) if isinstance(selector, str) else selector
    return [n for n in _descendants(node) if match(n)]


def select_one(node: Node | None, selector) -> Node | None:
    if node is None:
        return None
    match = compile_selector(selector) if isinstance(selector, str) else selector
    return next((n for n in _descendants(node) if match(n)), None)


def strings(node: Node):
    stack = list(reversed(node.children))
    while stack:
        c = stack.pop()
        if isinstance(c, str):
            yield c
        else:
            stack.extend(reversed(c.children))


def inline_text(node: Node | None) -> str | None:
    """Text nodes concatenated, ends stripped."""
    return None if node is None else "".join(strings(node)).strip()


def block_text(node: Node | None) -> str | None:
    """Each text node stripped, empty ones dropped, the rest joined by newlines."""
    if node is None:
        return None
    return "\n".join(s for s in (x.strip() for x in strings(node)) if s)


def attribute(node: Node | None, name: str) -> str | None:
    return None if node is None else node.attrs.get(name)


# Card fields: (name, selector, what to take) in output order.
CARD_FIELDS = (
    ("urn", CARD_URN, "data-entity-urn"),
    ("date", CARD_DATE, "datetime"),
    ("title", CARD_TITLE, None),
    ("company", CARD_COMPANY, None),
    ("company_href", CARD_COMPANY_LINK, "href"),
    ("location", CARD_LOCATION, None),
    ("primary_href", CARD_PRIMARY_LINK, "href"),
    ("fallback_href", CARD_FALLBACK_LINK, "href"),
)


def _card(pos: int, li: Node) -> dict:
    """All card fields from one walk over the card's descendants, each from
    the first element its selector matches."""
    matchers = [(name, compile_selector(sel), attr) for name, sel, attr in CARD_FIELDS]
    found: dict[str, Node] = {}
    for n in _descendants(li):
        for name, match, _ in matchers:
            if name not in found and match(n):
                found[name] = n
        if len(found) == len(matchers):
            break
    out = {"card_pos": pos}
    for name, _, attr in matchers:
        node = found.get(name)
        out[name] = inline_text(node) if attr is None else attribute(node, attr)
    return out


def parse_search_page(html: str) -> dict:
    """Every ``<li>`` of a search page, nested ones too, in document order."""
    items = select_all(parse(html), CARD)
    return {"n_items": len(items), "cards": [_card(i, li) for i, li in enumerate(items)],
            "page_key": None, "has_content": None, "description": None, "criteria": None}


def parse_detail_page(html: str) -> dict:
    """Page key, description and criteria of a job detail page."""
    root = parse(html)
    content = select_one(root, DETAIL_CONTENT)
    criteria = None
    if content is not None:
        criteria = [{"label": inline_text(select_one(li, "h3")), "value": inline_text(select_one(li, "span"))}
                    for li in select_all(content, DETAIL_CRITERION)]
    return {"n_items": None, "cards": None,
            "page_key": attribute(select_one(root, PAGE_KEY), "content"),
            "has_content": content is not None,
            "description": block_text(select_one(content, DETAIL_DESCRIPTION)),
            "criteria": criteria}


def parse_capture(kind: str, html: str) -> dict:
    return parse_search_page(html) if kind == "search" else parse_detail_page(html)


class _FoundPageKey(Exception):
    pass


class _PageKeyScanner(HTMLParser):
    """Stops at the first ``meta[name="pageKey"]``; pages keep it in the head,
    so validity checks read a few hundred bytes instead of building a tree."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.key = None

    def handle_starttag(self, tag, attrs):
        if tag == "meta":
            a = dict(attrs)
            if a.get("name") == "pageKey":
                self.key = a.get("content")
                raise _FoundPageKey

    handle_startendtag = handle_starttag


def page_key_of(html: str) -> str | None:
    scanner = _PageKeyScanner()
    try:
        scanner.feed(html or "")
        scanner.close()
    except _FoundPageKey:
        pass
    return scanner.key


def item_count_of(html: str) -> int:
    """Number of ``<li>`` elements on a page."""
    return len(select_all(parse(html), CARD))


def item_count_batch(html):
    """:func:`item_count_of` for each of several pages."""
    return [item_count_of(h) for h in html]
