"""Parse HTML, including malformed markup, into text blocks with their root-to-leaf tag paths."""

import codecs
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple


def _to_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, based on the HTML standard.
HEADING_TAGS = _to_name_set("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADING_TAGS | _to_name_set(
    "p blockquote pre ul ol li dl dt dd figure figcaption hgroup table caption thead tbody tfoot tr td th"
)
BOILERPLATE_TAGS = _to_name_set("nav menu header footer aside form dialog search")
BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | _to_name_set(
        "html body main article section div center address details summary fieldset hr"
    )
)
VOID_TAGS = _to_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
IGNORED_TAGS = _to_name_set(
    "script style title noscript template svg iframe object canvas audio video button select textarea label"
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
IMPLIED_END_TAGS = {
    "li": _to_name_set("li"),
    **dict.fromkeys(("dt", "dd"), _to_name_set("dt dd")),
    **dict.fromkeys(("td", "th"), _to_name_set("td th")),
    "tr": _to_name_set("td th tr"),
    **dict.fromkeys(("tbody", "tfoot"), _to_name_set("td th tr thead tbody")),
}

# ARIA roles, and keywords at the start or end of a class or id, that mark an element as boilerplate.
BOILERPLATE_ROLES = _to_name_set(
    "navigation menu menubar banner contentinfo complementary search form dialog alertdialog alert"
)
BOILERPLATE_KEYWORDS = _to_name_set(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu
    breadcrumb breadcrumbs pagination header masthead footer sidebar widget related cookie cookies consent notice
    popup modal newsletter subscribe signup login share social comment comments reply replies"""
)
# Boilerplate tags that may still contain an article or its headline.
WEAK_BOILERPLATE_TAGS = _to_name_set("form header")
# A class containing one of these words describes a layout or topic rather than a page section.
QUALIFIERS = _to_name_set("has with without no is category tag")
# Boilerplate keywords that sites also use to name page-level wrappers, e.g. "sidebar-layout" or "comments-open".
LAYOUT_KEYWORDS = _to_name_set(
    "ad ads nav navbar navigation menu footer sidebar widget share social comments"
)

# Python codec names of legacy web encodings, and the supersets that browsers substitute for some of them.
LEGACY_ENCODING = re.compile(
    r"cp(125[0-8]|866|874|932)|iso8859-[0-9]+|koi8-[ru]|euc_(jp|kr)|shift_jis|gb.+|big5.*"
)
ENCODING_SUPERSETS = {
    "iso8859-1": "cp1252",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
}

_DECLARED_CHARSET = re.compile(
    rb"""<meta\b[^<>]*?charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class TagPath:
    """A path of block elements from the root, each identified by its tag and classes. Paths form a tree.

    Attributes:
        elements: Number of elements on the page with this path.
        landmark: Path of the innermost element on this path that is marked as an article or main content.
        furniture: Tag, role or keyword that marks an element on this path as boilerplate, if any.
        names: Class names and id of the first element with this path.
    """

    tag: str = ""
    parent: "TagPath | None" = None
    elements: int = 0
    landmark: "TagPath | None" = None
    furniture: str | None = None
    names: tuple[str, ...] = ()
    children: dict[tuple, "TagPath"] = field(default_factory=dict)


class Block(NamedTuple):
    path: TagPath
    text: str
    link_length: int


class _OpenElement(NamedTuple):
    tag: str
    path: TagPath
    block_depth: int
    in_link: bool
    unread: bool


def decode_page(page: bytes) -> str:
    """Decode a page as UTF-8, falling back to the encoding in its BOM or meta tag. Invalid bytes become U+FFFD."""
    try:
        return page.decode()
    except UnicodeDecodeError:
        return page.decode(_get_declared_encoding(page), errors="replace")


def _get_declared_encoding(page: bytes) -> str:
    if page.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return "utf-16"
    charset_match = _DECLARED_CHARSET.search(page)
    try:
        encoding = (
            codecs.lookup(charset_match[1].decode()).name if charset_match else "utf-8"
        )
    except LookupError:
        return "utf-8"
    return (
        ENCODING_SUPERSETS.get(encoding, encoding)
        if LEGACY_ENCODING.fullmatch(encoding)
        else "utf-8"
    )


def parse_blocks(html: str) -> tuple[list[TagPath], list[Block]]:
    """Return a page's tag paths (parents before children) and its visible text blocks in document order.

    An element named like boilerplate is treated as a layout wrapper if it contains the headline and most of the prose.
    """
    html = _OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff"))
    paths, blocks = _parse_html(html, frozenset())
    if wrapper_names := _find_headline_wrapper_names(blocks):
        reparsed_paths, reparsed_blocks = _parse_html(html, wrapper_names)
        if _prose_length(reparsed_blocks) > 2 * _prose_length(blocks):
            return reparsed_paths, reparsed_blocks
    return paths, blocks


def _parse_html(
    html: str, wrapper_names: frozenset[str]
) -> tuple[list[TagPath], list[Block]]:
    parser = _BlockParser(wrapper_names)
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.paths, parser.blocks


def _find_headline_wrapper_names(blocks: list[Block]) -> frozenset[str]:
    """Return the class and id names of likely layout wrappers around h1 headlines.

    The result is empty if the page already has a headline outside its boilerplate.
    """
    headline_paths = {block.path for block in blocks if block.path.tag == "h1"}
    if any(path.furniture is None or is_headline(path) for path in headline_paths):
        return frozenset()
    enclosing_paths = set()
    for path in headline_paths:
        while path and path not in enclosing_paths:
            enclosing_paths.add(path)
            path = path.parent
    words = {
        name: set(_split_name(name)) for path in enclosing_paths for name in path.names
    }
    return frozenset(
        name
        for name in words
        if words[name] & LAYOUT_KEYWORDS and words[name] - BOILERPLATE_KEYWORDS
    )


def is_headline(path: TagPath) -> bool:
    """Return whether `path` is a heading of an article or main content landmark, including one in its header."""
    return (
        path.landmark is not None
        and path.tag in HEADING_TAGS
        and path.furniture in (None, "header")
    )


def _prose_length(blocks: list[Block]) -> int:
    return sum(
        len(text) - link_length
        for path, text, link_length in blocks
        if not path.furniture and path.tag not in HEADING_TAGS
    )


class _BlockParser(HTMLParser):
    def __init__(self, wrapper_names: frozenset[str]) -> None:
        super().__init__()
        self._wrappers = wrapper_names
        self.paths, self.blocks = [TagPath()], []
        self._stack = [_OpenElement("", self.paths[0], 0, False, False)]
        self._open = Counter()
        self._parts, self._link_length = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                current := self._stack[-1]
            ).path.tag == "p" or current.path.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_to(current.block_depth)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a" and self._stack[-1].tag == "a":
            self.handle_endtag(tag)
        if tag in VOID_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        _, path, block_depth, in_link, skip_text = self._stack[-1]
        boilerplate_marker = _find_boilerplate_marker(tag, attributes, self._wrappers)
        if tag in BLOCK_TAGS:
            path = self._descend(path, tag, attributes, boilerplate_marker)
            block_depth = len(self._stack)
        skip_text = (
            skip_text
            or tag in IGNORED_TAGS
            or _is_hidden(attributes)
            or (boilerplate_marker is not None and tag not in BLOCK_TAGS)
        )
        self._stack.append(
            _OpenElement(
                tag,
                path,
                block_depth,
                in_link or (tag == "a" and "href" in attributes),
                skip_text,
            )
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self._open[tag]:
            self._close_to(
                next(
                    depth
                    for depth in reversed(range(len(self._stack)))
                    if self._stack[depth].tag == tag
                )
            )

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unread:
            self._parts.append(data)
            self._link_length += len(data.strip()) if self._stack[-1].in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![` as the start of a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(self._stack[-1].path, text, min(self._link_length, len(text)))
                )
            self._parts, self._link_length = [], 0

    def _close_to(self, depth: int) -> None:
        if depth <= self._stack[-1].block_depth:
            self.end_block()
        while len(self._stack) > depth:
            self._open[self._stack.pop().tag] -= 1

    def _descend(
        self,
        parent: TagPath,
        tag: str,
        attributes: dict[str, str],
        boilerplate_marker: str | None,
    ) -> TagPath:
        is_main = tag == "main" or attributes.get("role") == "main"
        is_article = (
            is_main or tag == "article" or attributes.get("itemprop") == "articleBody"
        )
        child_key = (
            tag,
            is_article,
            boilerplate_marker,
            *_NAME_WORD.findall(attributes.get("class", "")),
        )
        if child_key not in parent.children:
            # Some sites wrap the whole page in a form, or name a wrapper after the sidebar it contains.
            ignore_parent_marker = is_main or (
                is_article and parent.furniture == "form"
            )
            if not ignore_parent_marker:
                boilerplate_marker = max(
                    boilerplate_marker,
                    parent.furniture,
                    key=lambda marker: (
                        bool(marker),
                        marker not in WEAK_BOILERPLATE_TAGS,
                    ),
                )
            path = parent.children[child_key] = TagPath(
                tag,
                parent,
                furniture=boilerplate_marker,
                names=_get_class_and_id_names(attributes),
            )
            path.landmark = path if is_article else parent.landmark
            self.paths.append(path)
        parent.children[child_key].elements += 1
        return parent.children[child_key]


def _find_boilerplate_marker(
    tag: str, attributes: dict[str, str], wrapper_names: frozenset[str]
) -> str | None:
    """Return the tag, role or keyword that marks an element as boilerplate, if any, ignoring `wrapper_names`."""
    if tag in BOILERPLATE_TAGS:
        return tag
    if not attributes or tag in ("html", "body", "main"):
        return None
    if attributes.get("role") in BOILERPLATE_ROLES:
        return attributes["role"]
    for name in _get_class_and_id_names(attributes):
        words = [] if name in wrapper_names else _split_name(name)
        if QUALIFIERS.isdisjoint(words) and (
            markers := BOILERPLATE_KEYWORDS.intersection(words[:1] + words[-1:])
        ):
            return min(markers)
    return None


def _get_class_and_id_names(attributes: dict[str, str]) -> tuple[str, ...]:
    return tuple(f"{attributes.get('class', '')} {attributes.get('id', '')}".split())


def _split_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "").lower()
    )
