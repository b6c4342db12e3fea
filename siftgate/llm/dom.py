"""A lenient HTML parser that builds the minimal DOM tree needed for density scoring."""

import re
from dataclasses import dataclass, field
from html import unescape

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
PARAGRAPH_TAGS = frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary".split()
)
GROUP_TAGS = frozenset(
    "blockquote dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
SECTION_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav section td th".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | GROUP_TAGS | SECTION_TAGS | {"br", "hr"}

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to (open elements it implicitly closes, containers that limit the search scope).
_IMPLIED_END_TAGS = {
    **dict.fromkeys(BLOCK_TAGS - {"br"}, (("p", *_HEADING_TAGS), ())),
    "a": (("a",), tuple(BLOCK_TAGS)),
    "li": (("p", "li"), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("p", "dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("td", "th", "tr"), ("table",)),
}
_MARKUP_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


@dataclass
class Page:
    """A parsed page's elements and text runs in document order. Parents precede children, and the body is index 0."""

    tags: list[str] = field(default_factory=lambda: ["body"])
    attributes: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    # Text runs as (parent element index, block index, text).
    runs: list[tuple[int, int, str]] = field(default_factory=list)


def parse(html: str) -> Page:
    """Parse HTML in linear time, inferring missing end tags as browsers do and ignoring unmatched ones."""
    page, stack, open_by_tag = Page(), [0], {}
    position = block = 0

    def find_innermost(tags: tuple[str, ...]) -> int:
        return max(
            (nodes[-1] for tag in tags if (nodes := open_by_tag.get(tag))), default=0
        )

    def close_element(node: int) -> None:
        while node and stack[-1] >= node:
            open_by_tag[page.tags[stack.pop()]].pop()

    while position < len(html):
        markup = _MARKUP_RE.search(html, position)
        if text := html[position : markup.start() if markup else None]:
            page.runs.append((stack[-1], block, unescape(text)))
        if not markup:
            break
        position, (is_end, tag, attributes) = markup.end(), markup.groups()
        if not tag or (tag := tag.lower()) in ("html", "head", "body"):
            continue
        block += tag in BLOCK_TAGS
        if is_end:
            node = find_innermost(
                tuple(_HEADING_TAGS) if tag in _HEADING_TAGS else (tag,)
            )
            # A misnested inline end tag, such as </font>, must not close a section opened inside that element.
            if (
                node == stack[-1]
                or tag in BLOCK_TAGS
                or page.attributes[node]
                or node > find_innermost(tuple(SECTION_TAGS))
            ):
                close_element(node)
        elif tag in RAW_TEXT_TAGS:
            if not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        else:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
            while (node := find_innermost(tags_to_close)) and node > find_innermost(
                scope_tags
            ):
                close_element(node)
            page.tags.append(tag)
            page.attributes.append(attributes)
            page.parents.append(stack[-1])
            if tag not in VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
                stack.append(len(page.tags) - 1)
                open_by_tag.setdefault(tag, []).append(stack[-1])
    return page
