"""Strip the markup from a web page, producing one line per text block.

Scripts, styles, comments and anything the markup identifies as boilerplate, such as navigation and ads, are removed
along with the tags. Arbitrarily malformed HTML is tolerated, and run time stays linear in the input length.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from string import digits

# Container tags divide a page into layout regions. The remaining block tags only start a new line within a region.
CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main nav section td th".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li "
    "menu ol p pre summary table tbody tfoot thead tr ul".split()
)
# Void elements, plus elements that need no end tag because they occur only once per document.
CHILDLESS_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "a": ("a",),
    "tr": ("td", "th", "tr"),
}
IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), ("td", "th"))

# Tags, and keywords in a class, id or role, that indicate boilerplate rather than content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer header label menu nav object select svg video".split()
)
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner promo sponsor sponsored".split()
)
COMMENT_WORDS = frozenset(
    "comment comments disqus replies reply respond responses".split()
)
BOILERPLATE_WORDS = frozenset(
    "aside breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright disclaimer discussion "
    "footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup related "
    "share sharing sidebar signup social subscribe toolbar topbar widget".split()
).union(ADVERT_WORDS, COMMENT_WORDS)
# Values that indicate boilerplate in ``role`` or ``itemprop``, but not necessarily as part of a class name.
BOILERPLATE_ROLES = frozenset(("alertdialog", "comment", "dialog", "search"))
ARTICLE_WORDS = frozenset(("article", "entry", "post", "story"))
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TABLE_HEADER_TAGS = frozenset(("th", "thead", "tr"))

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|title|textarea|noscript|noembed|noframes|template|iframe)(?![^\s/>])"
    r"(?:(?:[^<>]*[\s\"'])?/>|.*?(?:</\1(?![^\s/>])[^>]*>?|\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*)>?"
    r"|<[!?/][^>]*>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Matches the parts of names like ``siteFooter`` or ``ad-slot2``, but not generated names like ``x4ad9f``. Anything
# after "has", "with" or "no" is skipped because it does not describe the element itself.
_NAME_PART = re.compile(
    r"(?<![^\W_])(?:(?:has|with|no)[-_]\S*|([A-Za-z]+)\d*(?![^\W_]))"
)
# Matches the topic and state classes that blogs add to a post, such as ``tag-cookies`` and ``comments-open``.
_TOPIC = re.compile(
    r"(?<!\S)(?:(?:category|tag|topic)-\S*|[a-z]+-(?:open|closed|enabled|disabled)(?!\S))"
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits. Truncating to eight is safe: that already exceeds Unicode.
_LONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*", re.ASCII)


@dataclass(eq=False, repr=False, slots=True)
class Element:
    """An HTML element whose subtree spans the document-order indices from ``number`` to ``last``.

    ``box`` is the nearest container, which may be the element itself. ``label`` holds the classes and the id without
    trailing digits, and ``marks`` holds the boilerplate indicators found in the markup. ``anchor`` is the id of a
    section with no class. For a container, ``lines`` counts the lines that start in it, excluding nested containers.
    """

    tag: str
    number: int
    parent: "Element | None" = None
    label: str = ""
    anchor: str = ""
    marks: frozenset[str] = frozenset()
    is_furniture: bool = False
    last: int = 0
    characters: int = 0
    lines: int = 0
    landmarks: set[str] = field(default_factory=set)
    within: frozenset[str] = frozenset()
    box: "Element | None" = None
    block: "Element | None" = None
    article: "Element | None" = None

    def holds(self, other: "Element") -> bool:
        return self.number <= other.number <= self.last

    def wraps_content(self, root: "Element") -> bool:
        """Return whether apparent boilerplate wraps the main content, such as a page-wide form or an unclosed menu."""
        if "main" in self.landmarks or {"h1", "article"} <= self.landmarks:
            return True
        text_ratio = self.characters / max(root.characters, 1)
        has_most_text = text_ratio == 1 or (
            text_ratio > 2 / 3 and "h1" in self.landmarks
        )
        return (
            has_most_text
            and self.tag not in BOILERPLATE_TAGS
            and (self.tag == "form" or bool(self.landmarks))
        )


@dataclass(frozen=True, slots=True)
class Line:
    """A block's text, link count (``links``), non-link character count (``plain``) and starting element."""

    text: str
    links: int
    plain: int
    element: Element


# The text fragments of one block, each paired with its enclosing element.
Block = list[tuple[str, Element]]


def _tokenize_names(names: str) -> set[str]:
    return {
        word.lower()
        for part in _NAME_PART.findall(names)
        for word in _WORD.findall(part)
    }


def _extract_role_words(
    element: Element, classes: str, element_id: str, role: str
) -> set[str]:
    """Return the class, id and role tokens that describe an element's purpose rather than its subject matter.

    Ignores a post's topic and state classes, and heading anchors within an article, which derive from the heading text.
    """
    if element.parent.within & {"pre", "code"}:
        return set()
    is_anchor = element.block.tag in HEADING_TAGS and (
        element.article or "main" in element.within
    )
    names = f"{classes} {'' if is_anchor else element_id} {role}"
    words = _tokenize_names(names)
    return (
        _tokenize_names(_TOPIC.sub("", names))
        if element.article is element or words & ARTICLE_WORDS
        else words
    )


def _opened(tag: str, raw_attrs: str, parent: Element, index: int) -> Element:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    role = "article" if attrs.get("itemprop") == "articleBody" else attrs.get("role")
    kind = role if role in ("article", "main") else tag
    classes = attrs.get("class", "")
    element_id = attrs.get("id", "").rstrip(digits)
    node = Element(
        tag,
        index,
        parent,
        f"{classes} {element_id}".strip(),
        landmarks={kind} & {"h1", "article", "main"},
    )
    is_context = kind in ("h1", "main", "pre", "code") or (
        tag == "a" and "href" in attrs
    )
    node.within = parent.within | {kind} if is_context else parent.within
    node.box, node.block = node if tag in CONTAINER_TAGS else parent.box, (
        node if tag in BLOCK_TAGS else parent.block
    )
    node.article = node if kind == "article" else parent.article

    words = _extract_role_words(node, classes, element_id, role or "")
    indicators = (words & BOILERPLATE_WORDS) | (
        {role, attrs.get("itemprop")} & BOILERPLATE_ROLES
    )
    if tag in BOILERPLATE_TAGS or tag == "form":
        indicators.add(tag)
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        indicators.add("hidden")
    is_headline = indicators == {"header"} and bool(
        node.article or words & ARTICLE_WORDS
    )
    is_citation = indicators == {"footer"} and parent.tag == "blockquote"
    node.marks, node.is_furniture = frozenset(indicators), bool(indicators) and not (
        is_headline or is_citation
    )
    if tag == "section" and not classes and (node.article or "main" in node.within):
        node.anchor = element_id
    return node


def _is_self_closing(raw_attrs: str) -> bool:
    """Return whether a start tag ends with a slash that is not part of an unquoted attribute value."""
    return raw_attrs == "/" or raw_attrs.endswith(('"/', "'/", " /"))


class _PageParser:
    """Parses a page into elements and blocks of text fragments, each paired with its enclosing element."""

    def __init__(self):
        root = Element("body", 0)
        root.box = root.block = root
        self.elements = [root]
        self.current = root
        self._open = Counter()
        self.blocks: list[Block] = [[]]

    def read(self, markup: str) -> None:
        offset = 0
        for match in _MARKUP.finditer(markup):
            self._text(markup[offset : match.start()])
            offset = match.end()
            tag = (match["tag"] or "").lower()
            if tag in BLOCK_TAGS and self.blocks[-1]:
                self.blocks.append([])
            if match["end"]:
                self._end(tag)
            elif (
                tag
                and tag not in CHILDLESS_TAGS
                and (tag in BLOCK_TAGS or not _is_self_closing(match["attributes"]))
            ):
                self._start(tag, match["attributes"])
        self._text(markup[offset:])
        while self.current.parent:
            self._close()
        self.current.last = len(self.elements)

    def _text(self, raw: str) -> None:
        if raw:
            text = (
                html.unescape(_LONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self.blocks[-1].append((text, self.current))
            self.current.characters += (
                0 if "a" in self.current.within else len(text.strip())
            )

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS and self.current.block.tag == "p":
            self._end("p")
        while (
            nearest := self.current.block if tag in BLOCK_TAGS else self.current
        ).tag in IMPLIED_END_TAGS.get(tag, ()):
            self._end(nearest.tag)
        self.current = _opened(tag, raw_attrs, self.current, len(self.elements))
        self.elements.append(self.current)
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            self._close()

    def _close(self) -> None:
        closed, self.current = self.current, self.current.parent
        closed.last = len(self.elements) - 1
        self._open[closed.tag] -= 1
        self.current.characters += closed.characters
        self.current.landmarks |= closed.landmarks


def _find_anchored_sections(blocks: Sequence[Block]) -> Iterator[Element]:
    """Yield sections whose id is a slug of their heading, such as "Related work", when siblings follow that pattern."""
    titles = {}
    for block in blocks:
        heading = block[0][1].block
        if heading.tag in HEADING_TAGS and heading.parent.anchor:
            titles.setdefault(
                heading.parent, _tokenize_names("".join(text for text, _ in block))
            )
    anchored = [
        node
        for node, title in titles.items()
        if node.marks <= title == _tokenize_names(node.anchor)
    ]
    parents = {section.parent for section in anchored if not section.marks}
    return (
        node
        for node in anchored
        if node.parent in parents and not node.marks & (ADVERT_WORDS | COMMENT_WORDS)
    )


def _find_inline_phrases(blocks: Sequence[Block]) -> Iterator[Element]:
    """Yield inline elements that occur mid-sentence. They count as content unless their class indicates an ad."""
    allowed_words = BOILERPLATE_WORDS - ADVERT_WORDS
    for block in blocks:
        for (prev_text, left), (_, node), (_, right) in zip(
            block, block[1:], block[2:]
        ):
            in_sentence = (
                left is node.parent is right
                and node.tag not in BLOCK_TAGS
                and prev_text.rstrip()[-1].isalnum()
            )
            if in_sentence and node.marks <= allowed_words:
                yield node


def _find_false_boilerplate(
    elements: Sequence[Element], root: Element
) -> Iterator[Element]:
    """Yield elements misclassified as boilerplate.

    These are table headers, title headers in the main region of a page with no article, and containers that wrap both
    the content and a sidebar.
    """
    for node in elements:
        if node.tag == "th":
            headers = (node, node.parent, node.parent.parent)
            yield from (
                el
                for el in headers
                if el and el.tag in TABLE_HEADER_TAGS and el.marks == {"header"}
            )
        elif (
            node.tag in HEADING_TAGS
            and node.parent.marks == {"header"}
            and "main" in node.parent.parent.within
        ):
            if "article" not in root.landmarks:
                yield node.parent
        elif (
            "sidebar" in node.marks
            and node.parent.marks == {"sidebar"}
            and "content" in node.parent.label
        ):
            if 3 * (node.parent.characters - node.characters) > 2 * root.characters:
                yield node.parent


def _find_comment_articles(elements: Sequence[Element]) -> Iterator[Element]:
    """Yield likely user comments, which HTML conventionally marks up as nested articles.

    A nested article qualifies if it has no headline and is shorter than the enclosing article's own text.
    """
    nested_articles = [
        node for node in elements if node.tag == "article" and node.parent.article
    ]
    nested_chars = Counter()
    for node in nested_articles:
        nested_chars[node.parent.article] += node.characters
    for node in nested_articles:
        outer = node.parent.article
        if (
            "h1" not in node.landmarks
            and node.characters < outer.characters - nested_chars[outer]
        ):
            yield node


def _resolve_boilerplate(parser: _PageParser) -> None:
    """Correct each element's boilerplate flag using its context in the page, then propagate it to descendants."""
    root, *elements = parser.elements
    blocks = [
        fragments
        for block in parser.blocks
        if (fragments := [frag for frag in block if frag[0].strip()])
    ]
    for node in (
        *_find_anchored_sections(blocks),
        *_find_inline_phrases(blocks),
        *_find_false_boilerplate(elements, root),
    ):
        node.is_furniture = False
    for node in _find_comment_articles(elements):
        node.is_furniture = True
    for node in elements:
        node.is_furniture = node.parent.is_furniture or (
            node.is_furniture and not node.wraps_content(root)
        )


def extract_text_lines(markup: str) -> list[Line]:
    """Return one line per non-empty content block, with character references decoded and whitespace collapsed."""
    parser = _PageParser()
    parser.read(markup.removeprefix("\N{BYTE ORDER MARK}"))
    _resolve_boilerplate(parser)

    lines = []
    for block in parser.blocks:
        fragments = [
            (text, element) for text, element in block if not element.is_furniture
        ]
        if words := "".join(text for text, _ in fragments).split():
            visible = [
                (len(" ".join(text.split())), element)
                for text, element in fragments
                if not text.isspace()
            ]
            non_link_sizes = [
                size for size, element in visible if "a" not in element.within
            ]
            lines.append(
                Line(
                    " ".join(words),
                    len(visible) - len(non_link_sizes),
                    sum(non_link_sizes),
                    visible[0][1],
                )
            )
            lines[-1].element.box.lines += 1
    return lines
