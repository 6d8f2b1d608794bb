"""Parse an HTML page into an element tree and a list of text blocks, and flag boilerplate elements."""

import re
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Tags grouped by structural role, based on the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set(
    "article aside body center dialog div footer form header main nav section td".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_LIST_TAGS = set("dl menu ol table ul".split())
_PARAGRAPH_TAGS = set(
    "address blockquote caption dd dt figcaption li p pre summary th".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | _LIST_TAGS
    | _PARAGRAPH_TAGS
    | {"details", "fieldset", "figure", "hgroup", "tr"}
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_NON_TEXT_TAGS = set(
    "audio button canvas datalist label object select svg template video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Keywords in class, id and role attributes that indicate ads or other boilerplate.
_AD_KEYWORDS = set(
    "ad ads adsbygoogle adslot advert adverts advertisement advertising promo sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | set(
    """alert alertdialog aside banner breadcrumb breadcrumbs comment commentlist comments complementary consent
    contentinfo cookie cookies copyright dialog discussion disqus footer gdpr header login masthead menu menubar modal
    nav navbar navigation newsletter notice pager pagination popup recommended related replies reply respond search
    share sharing sidebar signup social sponsor subscribe toolbar topbar widget""".split()
)
# Boilerplate keywords that can also be a section's topic, and keywords that indicate article content.
_AMBIGUOUS_KEYWORDS = set(
    "consent copyright discussion navigation related search sharing social".split()
)
_CONTENT_KEYWORDS = set(
    "article body content continued entry intro lead lede post rest story text".split()
)
_STATE_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.I | re.S | re.X,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*+(\d{1,8})\d*+")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PATH_STEPS, _MENU_LINK_CHARS = 8, 12


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. `path` holds the selectors (tag and classes) of its nearest containers, outermost first."""

    tag: str
    parent: "Element | None"
    path: tuple[str, ...]
    furniture: bool = False
    doubtful: bool = False
    named_content: bool = False
    in_own_header: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    prose_chars: int = 0
    has_headline: bool = False
    has_subheading: bool = False
    has_main: bool = False
    has_inserts: bool = False
    cites: bool = False
    container: "Element | None" = None
    article: "Element | None" = None


@dataclass(slots=True)
class Block:
    element: Element
    text: str
    link_chars: int

    @property
    def is_heading(self) -> bool:
        return self.element.tag in _HEADING_TAGS


class _Attributes(NamedTuple):
    """Parsed attributes: a selector built from classes and id, tokens per class and role, id tokens, and a hidden flag."""

    selector: str = ""
    classes: tuple[frozenset[str], ...] = ()
    id_words: frozenset[str] = frozenset()
    hidden: bool = False


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements (parents first) and non-boilerplate blocks in document order. Tolerates malformed HTML."""
    parser, pos = _BlockParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        parser.text(html[pos : match.start()])
        pos = match.end()
        _, closing, tag, raw_attrs = match.groups()
        if tag:
            (
                parser.close(tag.lower())
                if closing
                else parser.open(tag.lower(), raw_attrs)
            )
    parser.text(html[pos:])
    parser.end_block()
    _mark_boilerplate(parser.elements)
    return parser.elements, [
        block for block in parser.blocks if _should_keep(block.element)
    ]


class _BlockParser:
    """Stack-based parser that tracks each open tag's enclosing block element and whether it is hidden or in a link."""

    def __init__(self):
        root = Element("body", None, ("body",))
        root.container = root
        self.elements, self.blocks = [root], []
        self._open = [("", root, False, False)]
        self._open_count = {}
        self._pieces, self._link_chars = [], 0

    def text(self, raw_text: str) -> None:
        _, _, hidden, in_link = self._open[-1]
        if raw_text and not hidden:
            self._pieces.append(
                unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._link_chars += len(self._pieces[-1].strip()) if in_link else 0

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).replace("﻿", "").split()):
                element = self._open[-1][1]
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(Block(element, text, link_chars))
                element.chars += len(text)
                element.link_chars += link_chars
                element.prose_chars += (
                    0 if element.tag in _HEADING_TAGS else len(text) - link_chars
                )
            self._pieces, self._link_chars = [], 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in ("br", "hr") and not self._open[-1][2]:
            self.end_block()
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (raw_attrs.endswith("/") and tag not in _BLOCK_TAGS | {"a"})
        ):
            return
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                (open_tag := self._open[-1][1].tag) == "p"
                or open_tag in _HEADING_TAGS
                or tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ())
            ):
                self.close(open_tag)
        _, element, parent_hidden, in_link = self._open[-1]
        attrs = _parse_attributes(raw_attrs) if raw_attrs else _Attributes()
        hidden = attrs.hidden
        if tag in _BLOCK_TAGS:
            element = self._new_element(tag, element, attrs)
        else:
            hidden = (
                hidden
                or tag in _NON_TEXT_TAGS
                or (element.tag != "pre" and _is_inline_boilerplate(attrs))
            )
            element.links += tag == "a"
            element.cites |= tag == "a" and "//" in raw_attrs
        self._open.append(
            (
                tag,
                element,
                parent_hidden or hidden,
                in_link or (tag == "a" and "href" in raw_attrs.lower()),
            )
        )
        self._open_count[tag] = self._open_count.get(tag, 0) + 1

    def close(self, tag: str) -> None:
        """Close the innermost matching tag and any tags nested in it. An inline end tag cannot close a block element."""
        if tag in _HEADING_TAGS and self._open[-1][1].tag in _HEADING_TAGS:
            tag = self._open[-1][1].tag
        if tag in _BLOCK_TAGS or tag == "br":
            self.end_block()
        while self._open_count.get(tag) and (
            tag in _BLOCK_TAGS or self._open[-1][0] not in _BLOCK_TAGS
        ):
            closed_tag = self._open.pop()[0]
            self._open_count[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _new_element(self, tag: str, parent: Element, attrs: _Attributes) -> Element:
        is_container = tag in _CONTAINER_TAGS
        path = (
            (*parent.path, tag + attrs.selector)[-_PATH_STEPS:]
            if is_container
            else parent.path
        )
        element = Element(tag, parent, path)
        tokens = frozenset().union(*attrs.classes)
        # Ids are often title slugs, so ignore them on headings and treat ambiguous ones in an article as a weak signal.
        if tag in _HEADING_TAGS:
            tokens -= {"header"}
        elif (
            parent.article
            and attrs.id_words & _BOILERPLATE_KEYWORDS <= _AMBIGUOUS_KEYWORDS
        ):
            element.doubtful = not attrs.id_words.isdisjoint(_AMBIGUOUS_KEYWORDS)
        else:
            tokens |= attrs.id_words
        element.furniture = tag in _BOILERPLATE_TAGS or not tokens.isdisjoint(
            _BOILERPLATE_KEYWORDS
        )
        element.named_content = any(
            name and name <= _CONTENT_KEYWORDS
            for name in (*attrs.classes, attrs.id_words)
        )
        element.has_headline, element.has_subheading = tag == "h1", tag == "h2"
        element.has_main = tag == "main" or "articlebody" in tokens
        element.container = element if is_container else parent.container
        element.article = element if tag == "article" else parent.article
        self.elements.append(element)
        return element


def _parse_attributes(raw_attrs: str) -> _Attributes:
    values = {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
            raw_attrs
        )
    }
    classes, ids = (values.get(key, "").split() for key in ("class", "id"))
    classes, ids = (
        [name for name in names if not name.startswith(_STATE_PREFIXES)]
        for names in (classes, ids)
    )
    roles = (
        frozenset([values[key].lower()])
        for key in ("role", "itemprop")
        if key in values
    )
    return _Attributes(
        "".join(sorted({f".{name}" for name in classes + ids})).replace(">", ""),
        (*map(_tokenize_name, classes), *roles),
        _tokenize_name(" ".join(ids)),
        "hidden" in values
        or bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", ""))),
    )


def _tokenize_name(name: str) -> frozenset[str]:
    return frozenset(token.lower() for token in _NAME_TOKEN_PATTERN.findall(name))


def _is_inline_boilerplate(attrs: _Attributes) -> bool:
    """Return whether an inline element has a class with an ad keyword or with only boilerplate keywords."""
    return any(
        tokens & _AD_KEYWORDS or (tokens and tokens <= _BOILERPLATE_KEYWORDS)
        for tokens in attrs.classes
    )


def _mark_boilerplate(elements: list[Element]) -> None:
    """Refine boilerplate flags using subtree content, flag unlabeled link lists, and propagate flags to descendants."""
    root, *descendants = elements
    for element in reversed(descendants):
        parent = element.parent
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.links += element.links
        parent.prose_chars += element.prose_chars
        parent.has_headline |= element.has_headline
        parent.has_subheading |= element.has_subheading
        parent.has_main |= element.has_main
        parent.cites |= element.cites
        parent.has_inserts |= (
            element.has_inserts
            or element.tag == "article"
            or _is_non_header_boilerplate(element)
        )
    for element in descendants:
        if _contains_article(element, root):
            element.furniture = False
        elif element.doubtful:
            element.furniture |= element.has_inserts or _has_high_link_density(element)
        elif (
            element.tag in _LIST_TAGS or element.tag in _CONTAINER_TAGS
        ) and _has_high_link_density(element):
            # Inside an article, only short internal links count as a menu. Other link lists are kept as references.
            is_menu = (
                not element.cites
                and element.link_chars < _MENU_LINK_CHARS * element.links
            )
            element.furniture |= is_menu or not element.parent.article
        is_article_header = (
            element.tag == "header"
            and element.article is not None
            and not element.parent.furniture
        )
        element.in_own_header = is_article_header or (
            element.parent.in_own_header and not element.furniture
        )
        element.furniture |= element.parent.furniture


def _is_non_header_boilerplate(element: Element) -> bool:
    return element.furniture and element.tag != "header"


def _has_high_link_density(element: Element) -> bool:
    return element.links > 1 and element.link_chars > 0.7 * element.chars


def _contains_article(element: Element, root: Element) -> bool:
    """Return whether an element contains enough of the article to override a boilerplate keyword match."""
    if element.tag in _BOILERPLATE_TAGS and element.tag != "form":
        return False
    prose_ratio = element.prose_chars / max(root.prose_chars, 1)
    if element.has_main or (element.has_headline and prose_ratio > 0.3):
        return True
    is_labeled_content = element.named_content or (
        element.tag == "article" and not element.parent.article
    )
    return element.has_subheading and (
        prose_ratio > 0.7
        if element.tag == "form"
        else prose_ratio > 0.3 and is_labeled_content
    )


def _should_keep(element: Element) -> bool:
    """Return whether to keep an element's text. An article's header is boilerplate, but its headings are kept."""
    if (
        element.tag == "h1"
        and element.article is not None
        and not element.article.furniture
    ):
        return True
    return not element.furniture or (
        element.tag in _HEADING_TAGS and element.in_own_header
    )
