"""Single-pass, linear-time parsing of possibly malformed HTML into text blocks and their containers."""

import html
import re
from collections import Counter

# Elements whose content is raw text or is not rendered.
_NON_RENDERED_TAGS = "script|style|title|textarea|noscript|template|iframe"
_TOKEN_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({_NON_RENDERED_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)
    | ([^<]+|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Matches page-specific numbers, as in ``post-17`` or ``p2048``, but not short suffixes, as in ``col1`` and ``col2``.
_NUMBER_PATTERN = re.compile(r"(?<![a-z\d])\d+|\d{3,}")

# HTML tags, grouped by how the parser treats them.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set("body main article section div td".split())
_BOILERPLATE_TAGS = set(
    "nav header footer aside form menu dialog button select label svg object video audio".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address aside blockquote caption center dd details dialog dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li menu nav ol p pre summary table th tr ul".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"tr", "td", "th"}, "a": {"a"}}

# Tokens in class names, ids and roles that indicate boilerplate.
_BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus foot footer header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing side sidebar "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Names containing these tokens describe the element's state or topic, as in ``has-sidebar`` or ``comments-open``.
_QUALIFIERS = set("has no with without open closed enabled category tag".split())
# Boilerplate matching both of these may wrap the whole page, as in ``content-sidebar-wrap`` or ``widget Blog``.
_LAYOUT_NAMES = {"side", "sidebar", "widget"}
_WRAPPER_NAME_PATTERN = re.compile(
    "wrap|layout|content|container|blog|post|article", re.IGNORECASE
)

# A page wrapper needs a headline, this many non-link characters, and this multiple of the non-boilerplate text.
_LEAST_FRAMED, _FRAMED_RATIO = 200, 4

_MAX_PATH_DEPTH = 6


class Element:
    """An HTML element, with references to the nearest ancestors (or itself) that are relevant to extraction.

    These are its ``container``, its ``section`` (container or list) and its ``furniture`` (boilerplate such as a menu
    or an ad), if any. ``landmarks`` records whether it is inside the page's ``main`` region or an ``article``.
    ``may_frame`` flags boilerplate elements that some sites use to wrap the whole page.
    """

    __slots__ = (
        "tag",
        "parent",
        "path",
        "container",
        "section",
        "furniture",
        "in_link",
        "landmarks",
        "may_frame",
    )

    def __init__(
        self, tag: str = "", raw_attrs: str = "", parent: "Element | None" = None
    ):
        self.tag = tag
        self.parent = parent
        self.may_frame = False
        if parent is None:
            self.container = self.section = self
            self.path = ()
            self.furniture = None
            self.in_link = False
            self.landmarks = frozenset()
            return
        attrs = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        role = "main" if attrs.get("role") == "main" else tag
        self.path = parent.path
        self.container = parent.container
        self.section = (
            self if tag in _CONTAINER_TAGS or tag in ("ul", "ol") else parent.section
        )
        self.furniture = (
            None
            if role == "main"
            else self if self._is_furniture(attrs) else parent.furniture
        )
        if self.furniture is self and (
            parent.furniture is None or parent.furniture.may_frame
        ):
            self.may_frame = self._may_frame(attrs)
        self.in_link = parent.in_link or tag == "a" and "href" in attrs
        self.landmarks = (
            parent.landmarks | {role}
            if role in ("main", "article")
            else parent.landmarks
        )
        if tag in _CONTAINER_TAGS:
            names = attrs.get("class") or attrs.get("id", "")
            classes = sorted(set(_NUMBER_PATTERN.sub("#", names.lower()).split()))
            self.path, self.container = (*parent.path, ".".join([tag, *classes]))[
                -_MAX_PATH_DEPTH:
            ], self

    def _is_furniture(self, attrs: dict[str, str]) -> bool:
        # A header inside an article or the main region contains the headline, so it is not boilerplate.
        exempt_names = {"header"} if self.parent.landmarks else set()
        if self.tag in _BOILERPLATE_TAGS and self.tag not in exempt_names:
            return True
        if not attrs or self.tag in ("html", "body"):
            return False
        return _is_hidden(attrs) or bool(_find_boilerplate_names(attrs) - exempt_names)

    def _may_frame(self, attrs: dict[str, str]) -> bool:
        if _is_hidden(attrs) or not _find_boilerplate_names(attrs) <= _LAYOUT_NAMES:
            return False
        return (
            self.tag == "form"
            or self.tag in _CONTAINER_TAGS
            and bool(_WRAPPER_NAME_PATTERN.search(_join_name_attributes(attrs)))
        )


def _join_name_attributes(attrs: dict[str, str]) -> str:
    return f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}"


def _find_boilerplate_names(attrs: dict[str, str]) -> set[str]:
    matches = set()
    for name in _join_name_attributes(attrs).split():
        parts = [part.lower() for part in _NAME_PART_PATTERN.findall(name)]
        if _QUALIFIERS.isdisjoint(parts):
            matches |= _BOILERPLATE_NAMES.intersection(parts)
    return matches


def _is_hidden(attrs: dict[str, str]) -> bool:
    return (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )


class ParsedPage:
    """A page parsed into ``containers`` (parents first) and ``blocks`` of (element, text, link character count)."""

    def __init__(self, markup: str):
        self.containers = [Element()]
        self.blocks: list[tuple[Element, str, int]] = []
        self._open = self._block = self.containers[0]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        for _, closing, tag, raw_attrs, text in _TOKEN_PATTERN.findall(markup):
            if text:
                self._add_text(text)
            elif closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs)
        self._break_block()
        if wrapper := self._frame():
            for element in (*self.containers, *(block[0] for block in self.blocks)):
                element.furniture = (
                    None if element.furniture is wrapper else element.furniture
                )

    def _frame(self) -> Element | None:
        """Find the form or layout wrapper, if any, that looks like boilerplate but holds the headline and main text."""
        headline_boilerplate = [
            element.furniture for element, _, _ in self.blocks if element.tag == "h1"
        ]
        if None in headline_boilerplate or not (
            candidates := [node for node in headline_boilerplate if node.may_frame]
        ):
            return None
        non_link_chars = Counter()
        for element, text, link_chars in self.blocks:
            if element.furniture is None and element.landmarks:
                return None
            non_link_chars[element.furniture] += len(text) - link_chars
        wrapper = max(candidates, key=non_link_chars.__getitem__)
        return (
            wrapper
            if non_link_chars[wrapper]
            >= max(_LEAST_FRAMED, _FRAMED_RATIO * non_link_chars[None])
            else None
        )

    def _add_text(self, text: str) -> None:
        if self._open.furniture is self._block.furniture:
            self._pieces.append(html.unescape(text))
            self._linked += len(self._pieces[-1]) if self._open.in_link else 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS and self._open_tags["p"]:
            self._end("p")
        while self._open.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._end(self._open.tag)
        if tag == "br":
            self._pieces.append(" ")
        elif tag not in _VOID_TAGS and not (tag == "svg" and raw_attrs.endswith("/")):
            self._open = Element(tag, raw_attrs, self._open)
            self._open_tags[tag] += 1
            if tag in _CONTAINER_TAGS:
                self.containers.append(self._open)
        if tag in _BLOCK_TAGS:
            self._break_block()

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag and its descendants. An unmatched end tag closes nothing."""
        ends_block, closed_tag = tag in _BLOCK_TAGS, None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag, self._open = self._open.tag, self._open.parent
            self._open_tags[closed_tag] -= 1
            ends_block = ends_block or closed_tag in _BLOCK_TAGS
        if ends_block:
            self._break_block()

    def _break_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append((self._block, text, min(self._linked, len(text))))
            self._pieces, self._linked = [], 0
        self._block = self._open
