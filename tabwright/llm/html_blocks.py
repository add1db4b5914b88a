"""A lenient, linear-time HTML parser that produces a flat list of tags and text blocks."""

import re
from dataclasses import dataclass
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that end a block of text.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hr html li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)

# Tags, and keywords in class, id and role attributes, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sharing sidebar
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
ARTICLE_KEYWORDS = frozenset("article entry post story".split())

# Any other tag is inline: it is counted, but does not create an Element.
_ELEMENT_TAGS = BLOCK_TAGS | BOILERPLATE_TAGS

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s>])
          .*?(?:</(?P=raw)\s*>|\Z)
        | (?P<end>/?)(?P<name>[a-z][^\s/>]*+)
          (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
        | [!?][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" or "tag-social" describe an element's content, not its role.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""display:\s*none|^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])"""
)
_MAIN = re.compile(r"""role=["']?main\b|itemprop=["']?articleBody""")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An element that spans ``page.items[start:end]``, excluding its own start and end tags."""

    name: str
    parent: "Element | None"
    start: int
    end: int = 0
    is_main: bool = False
    in_main: bool = False
    furniture: bool = False
    has_title: bool = False
    words: int = 0


@dataclass(slots=True)
class PageItem:
    """A text block inside ``element`` or, if ``text`` is empty, one of that element's tags."""

    element: Element
    text: str = ""
    words: int = 0
    link_words: int = 0
    inline_tags: int = 0


@dataclass
class Page:
    """A parsed page's items and elements, both in document order."""

    items: list[PageItem]
    elements: list[Element]


def _is_boilerplate(name: str, attributes: str, in_main: bool) -> bool:
    keywords = set()
    if attributes and name not in ("html", "body", "main"):
        if ("hidden" in attributes or "display:" in attributes) and _HIDDEN.search(
            attributes
        ):
            return True
        attribute_values = _MODIFIER_CLASS.sub(
            "", " ".join(_NAME_ATTRIBUTES.findall(attributes))
        )
        keywords.update(map(str.lower, _NAME_WORD.findall(attribute_values)))
    markers = {name} & BOILERPLATE_TAGS | keywords & BOILERPLATE_KEYWORDS
    # An article's own header contains its title, so it is not boilerplate.
    is_article_part = in_main or name in HEADINGS or keywords & ARTICLE_KEYWORDS
    return bool(markers - {"header"} if is_article_part else markers)


class _PageParser:
    """Incremental `Page` builder. It runs for every tag, so it avoids no-op calls for speed."""

    def __init__(self):
        self.current = Element("html", None, 0)
        self.items, self.elements = [], [self.current]
        self.open_names = {}
        self.in_link = False
        self.texts = []
        self.link_words = 0
        self.inline_tags = 0

    def text(self, raw: str) -> None:
        # Truncate long numeric character references: Python rejects integers with thousands of
        # digits, and eight digits already exceed the Unicode range.
        text = unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        self.texts.append(text)
        if self.in_link:
            self.link_words += len(text.split())

    def start_tag(self, name: str, attributes: str) -> None:
        if name not in _ELEMENT_TAGS:
            self.inline_tags += 1
            if name == "a" and "href" in attributes.lower():
                self.in_link = True
            return
        current_name = self.current.name
        ends_paragraph = current_name == "p" and name in BLOCK_TAGS and name != "br"
        if ends_paragraph or current_name == name in ("li", "dd", "dt", "td", "th"):
            self.end_tag(current_name)
        elif self.texts or self.inline_tags:
            self._end_block()
        parent = self.current
        element = Element(name, parent, len(self.items) + 1)
        if attributes or name in BOILERPLATE_TAGS:
            element.furniture = _is_boilerplate(name, attributes, parent.in_main)
        if name in ("article", "main") or attributes and _MAIN.search(attributes):
            element.is_main = True
        element.in_main = element.is_main or parent.in_main
        element.has_title = name in ("h1", "main")
        self.items.append(PageItem(element))
        self.elements.append(element)
        is_self_closing = (
            name in ("br", "hr") or name == "svg" and attributes.endswith("/")
        )
        if not is_self_closing:
            self.current = element
            self.open_names[name] = self.open_names.get(name, 0) + 1

    def end_tag(self, name: str) -> None:
        if self.open_names.get(name):
            while self._close().name != name:
                pass
            self.in_link = False
        elif name in BLOCK_TAGS:
            self._end_block()
        else:
            self.inline_tags += 1
            self.in_link &= name != "a"

    def finish(self) -> Page:
        while self.current.parent:
            self._close()
        self._end_block()
        root = self.current
        root.end = len(self.items)
        for element in self.elements[1:]:
            # An element containing the title and most of the text is a layout wrapper, even if
            # its markup suggests boilerplate.
            is_wrapper = element.has_title and element.name != "header"
            if is_wrapper and 2 * element.words > root.words:
                element.furniture = False
            element.furniture |= element.parent.furniture
        return Page(self.items, self.elements)

    def _close(self) -> Element:
        if self.texts or self.inline_tags:
            self._end_block()
        element, self.current = self.current, self.current.parent
        self.open_names[element.name] -= 1
        element.end = len(self.items)
        element.parent.words += element.words
        element.parent.has_title |= element.has_title
        # The start and end tags of an element share one PageItem.
        self.items.append(self.items[element.start - 1])
        return element

    def _end_block(self) -> None:
        if text := "".join(self.texts).strip():
            # Space is the only whitespace character that `isprintable` accepts.
            if not text.isprintable() or "  " in text:
                text = " ".join(text.split())
            n_words = text.count(" ") + 1
            n_link_words = min(self.link_words, n_words)
            self.current.words += n_words - n_link_words
            self.items.append(
                PageItem(self.current, text, n_words, n_link_words, self.inline_tags)
            )
        self.texts, self.link_words, self.inline_tags = [], 0, 0


def parse_page(html: str) -> Page:
    """Parse any string as HTML, skipping scripts, styles and comments and closing unclosed tags."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        start, end = match.span()
        if start > position:
            parser.text(html[position:start])
        position = end
        _, is_end_tag, name, attributes = match.groups()
        if is_end_tag:
            parser.end_tag(name.lower())
        elif name:
            parser.start_tag(name.lower(), attributes)
    parser.text(html[position:])
    return parser.finish()
