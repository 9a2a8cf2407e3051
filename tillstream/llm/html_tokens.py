"""Parse arbitrary, possibly malformed HTML into properly nested block elements and text."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape

import xxhash

from tillstream.llm import wrappers
from tillstream.llm.wrappers import TEXT, Node

_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Elements that start a new text block. Other tags are treated as inline.
_BLOCK_TAGS = _HEADINGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table td th tr ul""".split()
)

# Tags that end a text block without adding a node to the tree.
_BREAK_TAGS = {"br", "hr", "html", "head", "body", "thead", "tbody", "tfoot"}

# Inline elements that have no end tag.
_VOID_TAGS = {
    "area",
    "base",
    "col",
    "embed",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}

# Elements whose content is never rendered as text, mapped to a regex for their end tag.
_HIDDEN_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![\w-])|\Z", re.IGNORECASE)
    for tag in (
        "script",
        "style",
        "title",
        "textarea",
        "noscript",
        "iframe",
        "template",
        "svg",
        "select",
    )
}

# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(_HEADINGS, _HEADINGS)

# Tags, and keywords in a class, id or role, that mark boilerplate around the main content.
_BOILERPLATE_TAGS = {
    "aside",
    "button",
    "dialog",
    "footer",
    "form",
    "header",
    "label",
    "menu",
    "nav",
}
_BOILERPLATE_WORDS = set(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion footer gdpr header masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

# More deeply nested elements are flattened into their ancestor at this depth.
_MAX_DEPTH = 60

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def parse_page(html: str) -> tuple[Node, list[str]]:
    """Parse a page into a wrapper tree and the text blocks its slots index. Elements with no text are dropped."""
    builder, position = _PageBuilder(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.text(html[position : markup.start()])
        closing, tag, attributes = markup.groups()
        position, tag = markup.end(), tag and tag.lower()
        if closing:
            builder.end(tag)
        elif tag in _HIDDEN_TAG_END_PATTERNS and not attributes.endswith("/"):
            position = _HIDDEN_TAG_END_PATTERNS[tag].search(html, position).start()
            if tag == "title":
                builder.title = xxhash.xxh3_64_intdigest(
                    html[markup.end() : position].encode()
                )
        elif tag:
            builder.start(tag, attributes)
    builder.text(html[position:])
    return builder.finish(), builder.blocks


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's first class, id or role with digits removed, and whether it is boilerplate or hidden."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}"
    # Ignore auto-generated names such as "x7ad3k", which could match a keyword by accident.
    words = _NAME_WORD.findall(
        re.sub(r"(?<![^\W_])[A-Za-z]*+\d++[A-Za-z][^\W_]*+", "", names)
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(map(str.lower, words))
    )
    return re.sub(r"\d+", "", "".join(names.split()[:1])), is_boilerplate


class _PageBuilder:
    """Builds a page's wrapper tree from tag and text events, inferring the end tags that HTML makes optional."""

    def __init__(self) -> None:
        self.blocks: list[str] = []
        self.title = 0
        self._open = [Node("body")]
        self._too_deep: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = False
        self._muted_by: str | None = None

    def text(self, fragment: str) -> None:
        if not self._muted_by:
            self._pieces.append(fragment := unescape(fragment))
            self._linked += len(fragment) * self._in_link

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            if len(self._open) < _MAX_DEPTH:
                self._open.append(Node(tag, *_classify_element(tag, attributes)))
            else:
                self._too_deep[tag] += 1
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif (
            tag not in _VOID_TAGS
            and not self._muted_by
            and _classify_element(tag, attributes)[1]
        ):
            self._muted_by = None if attributes.endswith("/") else tag

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag == self._muted_by:
            self._muted_by = None
        elif tag in _BLOCK_TAGS:
            self._end_block()
            if self._too_deep.get(tag):
                self._too_deep[tag] -= 1
            elif self._open[-1].tag == tag or any(
                element.tag == tag for element in self._open
            ):
                while self._close() != tag:
                    continue

    def finish(self) -> Node:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        return self._open[0]

    def _end_block(self) -> None:
        self._muted_by = None
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            slot = Node(
                TEXT,
                characters=len(text),
                linked=min(self._linked, len(text)),
                blocks=[len(self.blocks)],
            )
            slot.digest, slot.title = (
                xxhash.xxh3_64_intdigest(text.encode()),
                self.title,
            )
            self.blocks.append(text)
            wrappers.append(self._open[-1].children, slot)
        # Reset the link state after a non-empty block so an unclosed <a> doesn't mark all later text as link text.
        self._pieces, self._linked, self._in_link = [], 0, self._in_link and not text

    def _close(self) -> str:
        element = self._open.pop()
        if element.children:
            wrappers.append(self._open[-1].children, element)
        return element.tag
