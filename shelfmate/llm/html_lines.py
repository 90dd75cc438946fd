"""Convert standard library HTML parser events into lines of text without building a DOM tree.

Pages are often minified, so lines are split at block elements, as a browser would render them.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser

# HTML tags grouped by role.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
FURNITURE = set("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = set("article body center div html main section td".split()) | FURNITURE
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = set(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol "
    "p pre summary table tbody tfoot th thead tr ul".split()
)
BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | TEXT_BLOCK_TAGS
# Tags whose class, id and role are checked for boilerplate signals. Headings are excluded because
# their names are usually derived from their text.
NAME_CHECKED_TAGS = BLOCK_TAGS - HEADING_TAGS - {"body", "html", "main"}
# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# A block nested in one of these tags does not implicitly close the elements outside it.
SCOPE_TAGS = ("button", "noscript", "object", "template")
# Words in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer disqus footer gdpr header login masthead menu menubar modal nav navbar "
    "navigation newsletter notice notices pager pagination popup promo recommended related replies "
    "reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget widgets".split()
)
# Words that, on their own, indicate article content as often as boilerplate.
AMBIGUOUS_WORDS = set("alert discussion search".split())
# Words that describe position or structure. Any other word in a name may refer to the topic.
LAYOUT_WORDS = set(
    "area article articles author bar block body bottom box button buttons container content entry "
    "form global inline inner item items js left link links list main mobile page panel post posts "
    "primary reader right secondary section side site slot sticky stories text thread top unit "
    "user wrap wrapper".split()
)
# Names containing these words (e.g. "has-sidebar") describe layout or topic, not boilerplate.
MODIFIER_WORDS = set("category has no tag with without".split())
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# A decimal character reference with thousands of digits exceeds Python's int conversion limit.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
COMMENT_PATTERN = re.compile(r"<!--(?:-?>|.*?--(?:!|\s*)>)", re.DOTALL)
MARKUP_START_PATTERN = re.compile(r"<[a-zA-Z/!?]")
# Like script and style, these elements contain raw text in which "<" does not start markup.
RAW_TEXT_TAG_PATTERN = re.compile(
    r"<(?:/(?=[a-z]+\s*>))?(iframe|textarea|title)[\s>]", re.IGNORECASE
)


class BoilerplateSignal(IntEnum):
    """How strongly an element's tag, class, id or role indicates boilerplate."""

    NONE, DOUBT, FURNITURE = range(3)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the range of lines it spans.

    ``block`` and ``container`` are its nearest block and container ancestors. ``n_parts`` counts
    its own lines plus its direct child blocks that contain text.
    """

    tag: str
    names: str = ""
    block: "Element | None" = None
    container: "Element | None" = None
    unseen: bool = False
    cue: BoilerplateSignal = BoilerplateSignal.NONE
    first: int = 0
    end: int = 0
    n_parts: int = 0

    @property
    def lines(self) -> slice:
        return slice(self.first, self.end)


@dataclass(slots=True)
class Line:
    """A block of text. ``n_tags`` counts the tags inside it and since the previous line."""

    text: str
    n_tags: int
    link_share: float
    element: Element


class TolerantParser(HTMLParser):
    """An ``HTMLParser`` patched to avoid errors and hangs on markup that browsers accept."""

    def read(self, html: str) -> None:
        last_tags = {
            match[1].lower(): match[0] for match in RAW_TEXT_TAG_PATTERN.finditer(html)
        }
        closed_tags = (
            name for name, last_tag in last_tags.items() if last_tag.startswith("</")
        )
        self.CDATA_CONTENT_ELEMENTS = ("script", "style", *closed_tags)
        self.feed(OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html))
        # As in a browser, an unterminated tag or comment consumes the rest of the page. Calling
        # close() would rescan the remaining input from every "<", which can take hours.
        if not MARKUP_START_PATTERN.match(self.rawdata):
            self.close()

    def parse_comment(self, i: int, report: int = 1) -> int:
        match = COMMENT_PATTERN.match(self.rawdata, i)
        return match.end() if match else -1

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)


class LineParser(TolerantParser):
    """Parse a page into ``lines`` and collect the block elements that contain text in ``blocks``."""

    def __init__(self, html: str):
        super().__init__()
        self.lines: list[Line] = []
        self.blocks: list[Element] = []
        self._open = [Element("html")]
        self._by_tag: dict[str, list[Element]] = defaultdict(list)
        self._parts: list[str] = []
        self._n_tags = self._n_chars = self._n_linked = 0
        self._after_break = False
        self.read(html)
        while self._open:
            self._pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            while (
                tag in IMPLICITLY_CLOSED_BY.get(self._block().tag, ())
                and not self._in_scope()
            ):
                self._close(self._block())
        parent = self._open[-1]
        element = (
            parent if tag in VOID_TAGS else self._element(tag, dict(attrs), parent)
        )
        if not element.unseen and (
            tag in BLOCK_TAGS or (tag == "br" and self._after_break)
        ):
            self._end_line()
        self._n_tags += 1
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag not in VOID_TAGS:
            element.first = len(self.lines)
            self._open.append(element)
            self._by_tag[tag].append(element)

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if self._by_tag[tag]:
            element = self._by_tag[tag].pop()
            # Closing an inline element, as in <b><p></b>, leaves its nested blocks open.
            if tag in BLOCK_TAGS or element.unseen or element.block is self._block():
                self._close(element)
        elif tag == "p" and not self._open[-1].unseen:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            if n_chars := len(data.strip()):
                self._after_break = False
                self._n_chars += n_chars
                self._n_linked += n_chars if self._by_tag["a"] else 0

    def _element(
        self, tag: str, attrs: dict[str, str | None], parent: Element
    ) -> Element:
        names = " ".join(filter(None, map(attrs.get, ("class", "id", "role"))))
        # Per the HTML standard, a nested article represents a comment on the outer article.
        if tag in FURNITURE or (tag == "article" and self._by_tag[tag]):
            signal = BoilerplateSignal.FURNITURE
        else:
            signal = (
                max(map(_classify_name, names.split()), default=BoilerplateSignal.NONE)
                if tag in NAME_CHECKED_TAGS
                else BoilerplateSignal.NONE
            )
        is_hidden = "hidden" in attrs or bool(
            HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
        )
        skip_text = parent.unseen or is_hidden or tag in NON_CONTENT_TAGS
        container = parent if parent.tag in CONTAINER_TAGS else parent.container
        return Element(tag, names, self._block(), container, skip_text, signal)

    def _block(self) -> Element:
        innermost = self._open[-1]
        return innermost if innermost.tag in BLOCK_TAGS else innermost.block

    def _in_scope(self) -> bool:
        scope_elements = (
            self._by_tag[tag][-1] for tag in SCOPE_TAGS if self._by_tag[tag]
        )
        return any(element.block is self._block() for element in scope_elements)

    def _close(self, element: Element) -> None:
        while self._pop() is not element:
            pass

    def _pop(self) -> Element:
        element = self._open[-1]
        if element.tag in BLOCK_TAGS and not element.unseen:
            self._end_line()
            element.end = len(self.lines)
            if element.end > element.first:
                self.blocks.append(element)
                (element.block or element).n_parts += 1
        if element in self._by_tag[element.tag][-1:]:
            self._by_tag[element.tag].pop()
        return self._open.pop()

    def _end_line(self) -> None:
        if self._n_chars:
            text = " ".join("".join(self._parts).split())
            link_density = self._n_linked / self._n_chars
            self.lines.append(Line(text, self._n_tags, link_density, self._block()))
            self._block().n_parts += 1
            self._n_tags = self._n_chars = self._n_linked = 0
        self._parts.clear()


def _classify_name(name: str) -> BoilerplateSignal:
    """Return the boilerplate signal of a class, id or role name.

    Distinguishes boilerplate names (``cookie-bar``) from topical ones (``chocolate-chip-cookies``).
    """
    words = {word.lower() for word in NAME_TOKEN_PATTERN.findall(name)}
    if words & MODIFIER_WORDS or not (
        words & BOILERPLATE_WORDS or words & AMBIGUOUS_WORDS
    ):
        return BoilerplateSignal.NONE
    is_topical = (
        words <= AMBIGUOUS_WORDS
        or words - BOILERPLATE_WORDS - AMBIGUOUS_WORDS - LAYOUT_WORDS
    )
    return BoilerplateSignal.DOUBT if is_topical else BoilerplateSignal.FURNITURE
