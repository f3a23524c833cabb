"""Parse a web page into a flat list of text pieces, with its elements as hashed ranges of that list.

Malformed markup is handled roughly as a browser would handle it, in one pass and without recursion.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Container, Iterable
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Block elements start a new block of text; void elements have no content.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that a start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and words in class, id or role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# Classes that describe an article's topic or features rather than its role.
_TOPIC_CLASS = re.compile(r"(?<!\S)(?:category|tag|has|with|no)[-_]\S*+")
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Containers divide a page into sections; prose blocks count as body text regardless of their class.
_CONTAINER_TAGS = frozenset("body center div form header main section".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption figure li p pre th".split()
)
# Weight of a paragraph relative to other text of the same length when choosing the block for the story fingerprint.
_PARAGRAPH_WEIGHT = 10

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1\s*+>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|id|role|style|hidden)\b", re.IGNORECASE)
_SELF_CLOSING = ("/", " /", '"/', "'/")
_OVERLONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_FURNITURE = "furniture"
_HEADER = "header"
_ARTICLE = "article"
_MAIN = "main"
_LINKS = "links"
# The root DOM path, which contains a page's outermost blocks.
WHOLE_PAGE = 0


class Element(NamedTuple):
    """An element spanning the pieces from ``start`` to ``end``, with ``size`` characters of text.

    ``digest`` is a hash of the tags and text in its subtree. ``place`` is a hash of its DOM path: the tags and classes
    of the blocks leading to it. ``layout`` is the path hash of its page section: its own if a class marks it as a
    section, otherwise that of the nearest enclosing named section or container. Inside an article both are None.
    """

    tag: str
    role: str | None
    start: int
    end: int
    size: int
    digest: int
    place: int | None
    layout: int | None


class _OpenElement(NamedTuple):
    """An element that has not been closed yet, with the parser's counters at its start tag."""

    tag: str
    role: str | None
    place: int | None
    layout: int | None
    inner_layout: int | None
    n_pieces: int
    n_contents: int
    size: int
    link_size: int


class Page:
    """A parsed HTML page. ``pieces`` holds the text between tags, with None at block boundaries."""

    def __init__(self, source: str):
        self.pieces: list[str | None] = []
        self.elements: list[Element] = []
        self._open: list[_OpenElement] = []
        self._open_blocks = [-1]
        self._open_by_tag: dict[str, list[int]] = defaultdict(list)
        self._content: list[str] = []
        self._size = self._link_size = 0
        self._last_landmark = -1
        parts = _MARKUP.split(source)
        for text, slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._add_text(text)
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(parts[-1])
        self._close_down_to(0)

    def subtrees(self) -> list[tuple[int | None, int | None, int | None, int]]:
        """Return ``(digest, place, layout, size)`` for each distinct block element that contains text.

        Each of their DOM paths, and ``WHOLE_PAGE``, also gets an entry without a digest.
        """
        blocks = [
            element
            for element in self.elements
            if element.tag in _BLOCK_TAGS and element.size
        ]
        subtrees = [
            (block.digest, block.place, block.layout, block.size) for block in blocks
        ]
        paths = [
            (None, block.place, block.layout, 0)
            for block in blocks
            if block.place is not None
        ]
        return list(
            dict.fromkeys([*subtrees, *paths, (None, WHOLE_PAGE, WHOLE_PAGE, 0)])
        )

    def fingerprints(self) -> tuple[int, int]:
        """Return the content hash and story hash used to detect duplicate pages.

        The content hash covers the main text, or only its paragraphs if they make up most of it. The story hash covers
        the highest-weighted block, which duplicates share even if they differ in an ad, a date or a counter.
        """
        pieces = self._main_pieces(())
        texts = _extract_block_texts(pieces)
        paragraphs = [
            text
            for p in self.elements
            if p.tag == "p"
            for text in _extract_block_texts(pieces[p.start : p.end])
        ]
        content = (
            paragraphs
            if 2 * sum(map(len, paragraphs)) > sum(map(len, texts))
            else texts
        )
        weights = dict.fromkeys(paragraphs, _PARAGRAPH_WEIGHT)
        top_block = max(
            texts, key=lambda text: len(text) * weights.get(text, 1), default=""
        )
        return hash_text("\0".join(content)), hash_text(top_block)

    def main_text(self, template: Container[int] = ()) -> str:
        """Extract the main text, dropping boilerplate and blocks whose digest or DOM path is in ``template``.

        If the page marks main regions, only those and their enclosing articles are used. Otherwise, headers and
        link-heavy blocks outside articles are dropped too. The result is narrowed to a single article only if that
        article contains all of the main content.
        """
        return "\n\n".join(_extract_block_texts(self._main_pieces(template)))

    def _main_pieces(self, template: Container[int]) -> list[str | None]:
        blocks = [element for element in self.elements if element.tag in _BLOCK_TAGS]
        boilerplate = (
            [block for block in blocks if _matches_template(template, block)]
            if template
            else []
        )
        boilerplate += [
            element for element in self.elements if element.role == _FURNITURE
        ]
        pieces = _blank_elements(self.pieces, boilerplate)
        regions = list(
            _get_text_sizes(
                pieces,
                [element for element in blocks if element.role in (_ARTICLE, _MAIN)],
            )
        )
        if main_regions := [element for element in regions if element.role == _MAIN]:
            pieces = _keep_blocks(
                pieces, _get_text_sizes(_keep_blocks(pieces, main_regions), regions)
            )
        else:
            fallback = _blank_elements(
                pieces,
                [
                    element
                    for element in self.elements
                    if element.role in (_HEADER, _LINKS)
                ],
            )
            pieces = _keep_blocks(pieces, regions, fallback)
        article = _find_main_article(pieces, blocks) if regions else None
        return _keep_blocks(pieces, [article]) if article else pieces

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_NUMBER.sub(r"&#\1", text))
        if text := text.replace("\0", ""):
            self.pieces.append(text)
        if text := text.strip():
            self._content.append(text)
            self._size += len(text)
            self._link_size += len(text) if self._open_by_tag["a"] else 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while (
                self._open_blocks[-1] >= 0
                and self._open[self._open_blocks[-1]].tag in tags_to_close
            ):
                self._close_down_to(self._open_blocks[-1])
        if tag in _VOID_TAGS or (not is_block and attributes[-2:] in _SELF_CLOSING):
            self.pieces += [None] if is_block else [" "] if tag == "br" else []
            return
        self._open_by_tag[tag].append(len(self._open))
        # In source code, a class such as "comment" is only syntax highlighting.
        is_highlight = tag == "span" and (
            self._open_by_tag["pre"] or self._open_by_tag["code"]
        )
        role, classes = _parse_role_and_classes(tag, "" if is_highlight else attributes)
        position = (
            self._position(tag, classes)
            if is_block and role != _ARTICLE
            else (None, None, None)
        )
        counters = len(self.pieces), len(self._content), self._size, self._link_size
        self._open.append(_OpenElement(tag, role, *position, *counters))
        self._content.append(tag)
        if is_block:
            self._open_blocks.append(len(self._open) - 1)
            self.pieces.append(None)

    def _position(
        self, tag: str, classes: str
    ) -> tuple[int | None, int | None, int | None]:
        """Return the path hash and layout of a block starting here, and the layout its children inherit."""
        parent_path = layout = WHOLE_PAGE
        if self._open_blocks[-1] >= 0:
            parent = self._open[self._open_blocks[-1]]
            parent_path = parent.place
            layout = parent.inner_layout
        if parent_path is None:
            return None, None, None
        path = hash_text(f"{parent_path} {tag} {classes}")
        if classes and tag not in _PROSE_TAGS:
            return path, path, path
        return path, layout, path if tag in _CONTAINER_TAGS else layout

    def _end(self, tag: str) -> None:
        """Handle an end tag, ignoring unmatched tags and inline tags that would close a block."""
        depths = self._open_by_tag[tag]
        if depths and (tag in _BLOCK_TAGS or depths[-1] > self._open_blocks[-1]):
            self._close_down_to(depths[-1])

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            (
                tag,
                role,
                path,
                layout,
                _,
                start,
                content_start,
                size_before,
                link_size_before,
            ) = self._open.pop()
            self._open_by_tag[tag].pop()
            size = self._size - size_before
            if tag in _BLOCK_TAGS:
                self._open_blocks.pop()
                self.pieces.append(None)
                if not role and self._link_size - link_size_before > 0.8 * size:
                    role = _LINKS
            # A layout wrapper may have a class like "with-sidebar". Keep it if it contains the main region or title.
            if role == _FURNITURE and (tag == "form" or tag not in _BOILERPLATE_TAGS):
                role = None if self._last_landmark > start else role
            if role == _MAIN or tag == "h1":
                self._last_landmark = start
            digest = hash_text("\0".join(self._content[content_start:]))
            self._content[content_start:] = [str(digest)]
            self.elements.append(
                Element(tag, role, start, len(self.pieces), size, digest, path, layout)
            )


def hash_text(text: str) -> int:
    """Hash text to a value that fits Spark's signed 64-bit integers."""
    return xxh64_intdigest(text.encode()) - 2**63


def _matches_template(template: Container[int], block: Element) -> bool:
    """Check whether the template contains the block's digest, its path hash, or their XOR (one subtree at one path)."""
    if block.digest in template:
        return True
    return block.place is not None and (
        block.place in template or block.digest ^ block.place in template
    )


def _extract_block_texts(pieces: list[str | None]) -> list[str]:
    """Return the text of each non-empty block, with whitespace collapsed to single spaces."""
    blocks = "".join([piece or "\0" for piece in pieces]).split("\0")
    return list(filter(None, [" ".join(block.split()) for block in blocks]))


def _find_main_article(
    pieces: list[str | None], blocks: list[Element]
) -> Element | None:
    """Return the article that contains all of the main content, or None.

    It must hold most of the text, or else the title, all prose and more text than is found outside articles. The title
    must not appear only outside it. Other articles count as main content too, unless they are bare text and this one
    has paragraphs.
    """
    sizes = _get_text_sizes(pieces, blocks)
    articles = _get_outermost_elements(
        block for block in sizes if block.role == _ARTICLE
    )
    if not articles:
        return None
    article = max(articles, key=sizes.get)
    others = [other for other in articles if other is not article]
    prose = [block for block in sizes if block.tag in _PROSE_TAGS]
    tags_inside = {
        block.tag for block in prose if article.start <= block.start < article.end
    }
    tags_outside = {
        block.tag for block in prose if not article.start <= block.start < article.end
    }
    nested_blocks = [
        block for block in sizes if block.role != _ARTICLE and block.place is None
    ]
    if "h1" in tags_outside - tags_inside or (
        others
        and (
            "p" not in tags_inside
            or _get_text_sizes(_keep_blocks(pieces, others), nested_blocks)
        )
    ):
        return None
    total = sum(len(piece.strip()) for piece in pieces if piece)
    has_all_prose = (
        {"h1", "p"} <= tags_inside
        and not tags_outside
        and sizes[article] > total - sum(map(sizes.get, articles))
    )
    return article if 2 * sizes[article] > total or has_all_prose else None


def _parse_role_and_classes(tag: str, attributes: str) -> tuple[str | None, str]:
    """Infer an element's role from its tag and attributes, and return it with the element's classes.

    Attributes of html, body and main are ignored because they describe the whole page. A heading's id is ignored
    because it only repeats the heading text.
    """
    role = (
        _FURNITURE
        if tag in _BOILERPLATE_TAGS
        else tag if tag in (_ARTICLE, _MAIN, _HEADER) else None
    )
    if (
        not attributes
        or tag in ("html", "body", "main")
        or not _RELEVANT_ATTRIBUTE.search(attributes)
    ):
        return role, ""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = f"{values.get('class', '')} {values.get('role', '')} {'' if tag in _HEADING_TAGS else values.get('id', '')}"
    words = re.findall(
        "[a-z0-9]+", _TOPIC_CLASS.sub("", names) if tag == _ARTICLE else names
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    if is_hidden or not _BOILERPLATE_WORDS.isdisjoint(words):
        role = _FURNITURE
    elif not role and tag in _BLOCK_TAGS and values.get("role") in (_ARTICLE, _MAIN):
        role = values["role"]
    elif not role and _HEADER in words:
        role = _HEADER
    return role, values.get("class", "")


def _blank_elements(
    pieces: list[str | None], elements: list[Element]
) -> list[str | None]:
    """Replace block elements with empty strings, which still separate blocks, and inline elements with spaces."""
    pieces = list(pieces)
    for tag, _, start, end, *_ in _get_outermost_elements(elements):
        pieces[start:end] = ["" if tag in _BLOCK_TAGS else " "] * (end - start)
    return pieces


def _keep_blocks(
    pieces: list[str | None],
    blocks: Iterable[Element],
    fallback: Iterable[str | None] = (),
) -> list[str | None]:
    """Keep the pieces inside ``blocks`` and fill the rest from ``fallback``, or with empty strings by default."""
    result = list(fallback) or [""] * len(pieces)
    for block in _get_outermost_elements(blocks):
        result[block.start : block.end] = pieces[block.start : block.end]
    return result


def _get_text_sizes(
    pieces: list[str | None], elements: list[Element]
) -> dict[Element, int]:
    """Map each element to the length of its remaining text in ``pieces``, omitting empty elements."""
    offsets = [0, *accumulate(len(piece.strip()) if piece else 0 for piece in pieces)]
    return {
        element: size
        for element in elements
        if (size := offsets[element.end] - offsets[element.start])
    }


def _get_outermost_elements(elements: Iterable[Element]) -> list[Element]:
    """Return the elements that are not nested in any of the others, in document order."""
    outermost = []
    for element in sorted(elements, key=lambda element: (element.start, -element.end)):
        if not outermost or element.start >= outermost[-1].end:
            outermost.append(element)
    return outermost
