"""Split an HTML page into text blocks, each with its path of enclosing block-level tags.

Parsing is single-pass and tolerates malformed markup. As in a browser, an open paragraph, list item or cell is
implicitly closed when the next one starts, and unmatched end tags are ignored. Paths exclude inline tags.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Region tags define the page layout; text tags structure the text within a region.
REGION_TAGS = set(
    "article aside center dialog div footer form header main nav section td".split()
)
TEXT_TAGS = HEADINGS | set(
    "address blockquote caption dd details dl dt fieldset figcaption figure hr li menu ol p pre summary table th tr "
    "ul".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = {
    "audio",
    "button",
    "canvas",
    "label",
    "object",
    "select",
    "svg",
    "template",
    "video",
}

# Tags and class, id or role keywords that indicate boilerplate around the main content.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo recommended related replies "
    "reply responses share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}

_IMPLIED_END_TAGS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr"}}
_IMPLIED_END_TAGS |= {
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "p": REGION_TAGS | TEXT_TAGS,
}
_IMPLIED_END_TAGS |= dict.fromkeys(HEADINGS, HEADINGS | {"p"})
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\b[^>]*(?:>|\Z)|\Z)
      | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?][^>]*+(?:>|\Z)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Class names like ``has-sidebar`` or ``tag-social`` describe a page's layout or topic, not the element.
_MODIFIER_CLASS = re.compile(r"(?:^|[-_])(?:category|has|no|tag|with|without)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Matches numeric character references too long to be valid, which can make ``html.unescape`` fail.
_OVERLONG_CHAR_REF = re.compile(r"&#0*+([0-9]{0,8})[0-9]*(?<=[0-9]{9})")


@dataclass(eq=False)
class TagPath:
    """A tree node grouping elements, and their direct text, that share a path of tags and classes from the root."""

    parent: "TagPath | None"
    tag: str
    words: frozenset[str] = frozenset()
    is_numbered: bool = False
    elements: int = 0
    children: dict = field(default_factory=dict, repr=False)


class TextBlock(NamedTuple):
    """The text between block-level tags, with the number of characters inside links."""

    path: TagPath
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    path: TagPath
    block_depth: int
    named_ancestors: int
    is_link: bool
    is_unread: bool


def parse_blocks(html: str) -> tuple[list[TagPath], list[TextBlock]]:
    """Return a page's tag paths (parents first) and text blocks (in order, unescaped, with whitespace collapsed)."""
    parser, position = _BlockParser(), 0
    for match in _MARKUP.finditer(html):
        parser.add_text(html[position : match.start()])
        position = match.end()
        if (tag := (match["tag"] or "html").lower()) in ("html", "head", "body"):
            continue
        if match["slash"] and tag != "br":
            parser.close(tag)
        else:
            parser.open(tag, match["attributes"])
    parser.add_text(html[position:])
    parser.end_block()
    return parser.paths, parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.paths = [TagPath(None, "body", elements=1)]
        self.blocks: list[TextBlock] = []
        self.stack = [_OpenElement("body", self.paths[0], 0, 0, False, False)]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0

    def add_text(self, raw: str) -> None:
        if raw and not self.stack[-1].is_unread:
            self.pieces.append(unescape(_OVERLONG_CHAR_REF.sub(r"&#0\1", raw)))
            self.link_chars += (
                len(self.pieces[-1].strip()) if self.stack[-1].is_link else 0
            )

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append(
                TextBlock(self.stack[-1].path, text, min(self.link_chars, len(text)))
            )
        self.pieces, self.link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if is_block := tag in REGION_TAGS or tag in TEXT_TAGS:
            self.end_block()
            while tag in _IMPLIED_END_TAGS.get(self.stack[-1].path.tag, ()):
                self.close(self.stack[-1].path.tag)
        if tag in VOID_TAGS or (
            attributes.endswith("/") and not is_block and tag != "a"
        ):
            self.add_text(" " if tag == "br" else "")
            return

        parent = self.stack[-1]
        name, keywords, is_hidden, has_href = _parse_attributes(attributes)
        is_ignored = parent.is_unread or is_hidden or tag in IGNORED_TAGS
        if is_block:
            path = self._step(parent, tag, name, keywords)
            element = _OpenElement(
                tag,
                path,
                len(self.stack),
                parent.named_ancestors + bool(name),
                parent.is_link,
                is_ignored,
            )
        else:
            is_boilerplate = (
                parent.path.tag != "pre" and not BOILERPLATE_WORDS.isdisjoint(keywords)
            )
            is_link = parent.is_link or (tag == "a" and has_href)
            element = parent._replace(
                tag=tag, is_link=is_link, is_unread=is_ignored or is_boilerplate
            )
        self.stack.append(element)
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in REGION_TAGS or tag in TEXT_TAGS:
            self.end_block()
        # A misnested formatting end tag must not close a block element.
        can_close_blocks = (
            tag in REGION_TAGS or tag in TEXT_TAGS or tag in IGNORED_TAGS or tag == "a"
        )
        initial_count = self.open_tags[tag]
        while initial_count and self.open_tags[tag] == initial_count:
            if self.stack[-1].block_depth == len(self.stack) - 1:
                if not can_close_blocks:
                    return
                self.end_block()
            self.open_tags[self.stack.pop().tag] -= 1

    def _step(
        self, parent: _OpenElement, tag: str, name: str, keywords: frozenset[str]
    ) -> TagPath:
        """Get or create the child path. Articles, and unnamed layout elements near the root, never share a path."""
        siblings = parent.path.children
        is_numbered = tag == "article" or (
            not name and tag in ("div", "td", "tr") and parent.named_ancestors <= 1
        )
        key = (
            len(siblings)
            if is_numbered
            else (tag, name if tag in REGION_TAGS else "", keywords)
        )
        if key not in siblings:
            siblings[key] = TagPath(parent.path, tag, keywords, is_numbered)
            self.paths.append(siblings[key])
        siblings[key].elements += 1
        return siblings[key]


def _parse_attributes(attributes: str) -> tuple[str, frozenset[str], bool, bool]:
    """Return an element's name (class or id), its known keywords, whether it is hidden, and whether it has an href."""
    if not attributes:
        return "", frozenset(), False, False
    values = {
        key.lower(): "".join(value_groups)
        for key, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    words = {
        word.lower()
        for name in names
        if not _MODIFIER_CLASS.search(name)
        for word in _NAME_WORD.findall(name)
    }
    is_hidden = "hidden" in values or "display:none" in values.get(
        "style", ""
    ).lower().replace(" ", "")
    name = values.get("class") or re.sub(r"[-_]\d+$", "", values.get("id", ""))
    return (
        name,
        frozenset(words & BOILERPLATE_WORDS | words & ARTICLE_WORDS),
        is_hidden,
        "href" in values,
    )
