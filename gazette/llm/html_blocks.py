"""Parse an HTML page into text blocks, each annotated with the context of its enclosing elements."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from enum import IntEnum
from typing import NamedTuple

# HTML tag names, grouped by their role in text extraction.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
_CONTROL_TAGS = frozenset(
    "audio button canvas label noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())

# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar""".split()
)

# Words that accompany boilerplate keywords in names such as "related-posts", but only describe layout or position.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box btn button buttons col column container content entry form global
    icons inline inner item items js layout left links list main message outer page panel post posts primary reader
    right row secondary section side site slot stories text thread top unit user widget wrap wrapper""".split()
)

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>iframe|noembed|noframes|script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES}
        (?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as has-sidebar or tag-cookies describe the article and do not indicate boilerplate.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class BoilerplateLikelihood(IntEnum):
    """How strongly an element's markup indicates boilerplate. A name like ``related-work`` is only a partial match."""

    NONE = 0
    SLIGHT = 1
    CLEAR = 2


@dataclass(eq=False)
class Suspect:
    """A candidate boilerplate element, linked to its nearest enclosing candidate."""

    outer: "Suspect | None"
    suspicion: BoilerplateLikelihood


class ElementContext(NamedTuple):
    """Context that text inherits from open elements. ``article`` is the 1-based index of the innermost article."""

    name: str = ""
    block: str = ""
    depth: int = 0
    in_link: bool = False
    is_hidden: bool = False
    in_main: bool = False
    article: int = 0
    suspect: Suspect | None = None


class TextBlock(NamedTuple):
    """A block of text. ``shared_depth`` counts the ancestors it shares with the previous block."""

    text: str
    link_density: float
    place: ElementContext
    shared_depth: int


@dataclass
class ParsedPage:
    blocks: list[TextBlock] = field(default_factory=list)
    suspects: list[Suspect] = field(default_factory=list)


def parse_page(markup: str) -> ParsedPage:
    """Parse HTML in one pass, even if malformed or deeply nested. Skip scripts, styles, controls and hidden text."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(markup):
        if position < match.start():
            parser.add_text(markup[position : match.start()])
        position = match.end()
        if match["end"]:
            parser.close(match["name"].lower())
        elif match["name"]:
            parser.open(match["name"].lower(), match["attributes"])
    parser.add_text(markup[position:])
    parser.end_block()
    return parser.page


class _PageParser:
    def __init__(self):
        self.page = ParsedPage()
        self._stack = [ElementContext()]
        self._n_articles = 0
        # Maps each tag name to the depths of its open elements.
        self._open: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._place: ElementContext | None = None
        self._link_chars = self._lowest_depth = self._shared_depth = 0

    def add_text(self, text: str) -> None:
        context = self._stack[-1]
        if context.is_hidden:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        self._parts.append(text)
        if context.in_link:
            self._link_chars += len(" ".join(text.split()))
        if self._place is None and text.strip():
            self._place, self._shared_depth, self._lowest_depth = (
                context,
                self._lowest_depth,
                context.depth,
            )

    def end_block(self) -> None:
        if self._place:
            text = " ".join("".join(self._parts).split())
            self.page.blocks.append(
                TextBlock(
                    text, self._link_chars / len(text), self._place, self._shared_depth
                )
            )
        self._parts, self._place, self._link_chars = [], None, 0

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and tag in (
            self._stack[-1].name,
            self._stack[-1].block,
        ):
            self.close(tag)
        if tag == "br":
            self._parts.append(" ")
        if tag not in _VOID_TAGS and not (
            raw_attributes.endswith("/") and raw_attributes[-2:-1] in "\"' "
        ):
            self._stack.append(self._place_inside(tag, raw_attributes))
            self._open[tag].append(self._stack[-1].depth)

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        elif self._stack[-1].name != tag and not self._is_open_in_block(tag):
            return
        while self._open[tag]:
            closed_tag = self._stack.pop().name
            self._open[closed_tag].pop()
            if closed_tag == tag:
                break
        self._lowest_depth = min(self._lowest_depth, self._stack[-1].depth)

    def _is_open_in_block(self, tag: str) -> bool:
        """Check whether an inline end tag applies. Only links and controls may close across block boundaries."""
        return (
            tag == "a"
            or tag in _CONTROL_TAGS
            or self._open[tag][-1:] == [self._stack[-1].depth]
        )

    def _place_inside(self, tag: str, raw_attributes: str) -> ElementContext:
        parent = self._stack[-1]
        attributes = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        is_block = tag in _BLOCK_TAGS
        is_page_container = tag in ("html", "body", "main")
        is_hidden = (
            "hidden" in attributes
            or "style" in attributes
            and bool(_INVISIBLE_STYLE.search(attributes["style"]))
        )
        candidate = parent.suspect
        likelihood = (
            BoilerplateLikelihood.NONE
            if is_page_container
            else _classify_element(tag, attributes, parent)
        )
        if likelihood and is_block:
            self.page.suspects.append(candidate := Suspect(parent.suspect, likelihood))
        # Inline boilerplate stays in its block and counts toward the block's link density.
        is_link = (
            tag == "a"
            and "href" in attributes
            or likelihood is BoilerplateLikelihood.CLEAR
            and not is_block
        )
        self._n_articles += tag == "article"
        return ElementContext(
            name=tag,
            block=tag if is_block else parent.block,
            depth=parent.depth + (is_block and tag not in ("html", "body")),
            in_link=parent.in_link or is_link,
            is_hidden=parent.is_hidden
            or tag in _CONTROL_TAGS
            or is_hidden
            and not is_page_container,
            in_main=parent.in_main or "main" in (tag, attributes.get("role")),
            article=self._n_articles if tag == "article" else parent.article,
            suspect=candidate,
        )


def _classify_element(
    tag: str, attributes: dict[str, str], parent: ElementContext
) -> BoilerplateLikelihood:
    """Classify an element's boilerplate likelihood from its tag, class, role and id.

    Ignores heading ids, which repeat the heading text, and classes in code blocks, which are syntax highlighting.
    """
    is_page_level = not (parent.article or parent.in_main)
    if tag in _BOILERPLATE_TAGS or tag == "header" and is_page_level:
        return BoilerplateLikelihood.CLEAR
    if not attributes or parent.block == "pre":
        return BoilerplateLikelihood.NONE
    classes = _MODIFIER_CLASS.sub("", attributes.get("class", "")).split()
    likelihood = BoilerplateLikelihood.NONE
    for identifier in (
        *classes,
        attributes.get("role", ""),
        "" if tag in HEADING_TAGS else attributes.get("id", ""),
    ):
        words = [word.lower() for word in _NAME_PARTS.findall(identifier)]
        if n_keywords := sum(
            word in _BOILERPLATE_WORDS or word == "header" and is_page_level
            for word in words
        ):
            if 2 * (n_keywords + sum(word in _LAYOUT_WORDS for word in words)) > len(
                words
            ):
                return BoilerplateLikelihood.CLEAR
            likelihood = BoilerplateLikelihood.SLIGHT
    return likelihood
