"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, adjusted for its proportion of links. Its density sum is the total
density of its children, and the element with the highest sum is the main content node. The threshold is the lowest
density on the path from the body to that node. The traversal then visits the elements that meet the threshold and
selects the subtree with the highest density sum in each.

Density cannot distinguish a long comment or notice from an article, so elements marked up as boilerplate get zero
density. For the same reason, a subtree outside the main content node is selected only if it is in the same `<main>`,
has similar markup, has enough text relative to that node, or is the headline.
"""

import math
import re
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftgate.llm.corpus import sanitize_text_column
from siftgate.llm.dom import GROUP_TAGS, PARAGRAPH_TAGS, SECTION_TAGS, Page, parse

# Tags, and keywords in class names, ids and roles, that identify the boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sidebar social sponsor
    sponsored subscribe widget""".split()
)

_NAME_ATTRIBUTE_RE = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A modifier class such as "has-sidebar" describes an element's layout, not its role.
_MODIFIER_CLASS_RE = re.compile(r"\b(?:has|no|with|without|tag|category)[-_][\w-]+")
_HIDDEN_RE = re.compile(
    r"""^(?:"[^"]*"|'[^']*'|[^"'])*?\shidden\b|display:\s*none|aria-hidden=["']?true""",
    re.IGNORECASE,
)
_CONTENT_TAGS = ("article", "main")
_MIN_CONTENT_FRACTION = 0.3


def extract_main_text(
    pages_df: DataFrame, *, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add each page's main text as `output_col`, replacing any column of that name. Rows are processed independently.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines;
    `<br>` ends a block. A null or empty page, or one without content, yields an empty string. Ties on density sum
    are resolved in favour of the first subtree.
    """

    @F.arrow_udf("string")
    def extract_text_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py()) for html in pages),
            pa.string(),
            size=len(pages),
        )

    return pages_df.withColumn(
        output_col, extract_text_udf(sanitize_text_column(html_col))
    )


def extract_page_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = parse(html)
    contains_h1 = _propagate_to_ancestors(page, [tag == "h1" for tag in page.tags])
    is_boilerplate = _mark_boilerplate(page, contains_h1)
    selected = _select_content_nodes(
        page, _compute_node_stats(page, is_boilerplate), contains_h1
    )
    runs = (run for run in page.runs if selected[run[0]] and not is_boilerplate[run[0]])
    blocks = (
        "".join(text for _, _, text in block).split()
        for _, block in groupby(runs, key=lambda run: run[1])
    )
    return "\n".join(" ".join(words) for words in blocks if words)


@dataclass
class NodeStats:
    """Character counts, tag counts and the derived text densities for a subtree."""

    chars: int = 0
    link_chars: int = 0
    own_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def composite_density(node: NodeStats, body: NodeStats) -> float:
    """Return characters per tag, scaled by a log factor that penalises links. Zero denominators are treated as one."""
    if not node.chars:
        return 0.0
    num_tags = max(node.tags, 1)
    link_weight = node.chars / max(node.chars - node.link_chars, 1) * node.link_chars
    log_base = math.log(
        link_weight + max(body.link_chars, 1) / body.chars * node.chars + math.e
    )
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * num_tags / max(node.link_tags, 1)
    )
    return node.chars / num_tags * math.log(inverse_link_ratio, log_base)


def _propagate_to_ancestors(page: Page, flags: list[bool]) -> list[bool]:
    """Propagate each element's flag to all of its ancestors, in place."""
    for node in reversed(range(1, len(flags))):
        flags[page.parents[node]] |= flags[node]
    return flags


def _mark_boilerplate(page: Page, contains_h1: list[bool]) -> list[bool]:
    """Return a mask of the elements marked up as boilerplate and their descendants."""
    num_nodes = len(page.tags)
    tag_h1_pairs = zip(page.tags, contains_h1)
    wraps_content = _propagate_to_ancestors(
        page,
        [
            tag == "main" or (tag == "article" and has_h1)
            for tag, has_h1 in tag_h1_pairs
        ],
    )
    is_boilerplate = [False] * num_nodes
    in_article = [False] * num_nodes
    for node in range(1, num_nodes):
        tag, attributes, parent = (
            page.tags[node],
            page.attributes[node],
            page.parents[node],
        )
        in_article[node] = in_article[parent] or tag in _CONTENT_TAGS
        is_marked = tag in BOILERPLATE_TAGS or bool(
            attributes and _has_boilerplate_attributes(attributes)
        )
        is_protected = wraps_content[node] or (in_article[node] and contains_h1[node])
        is_boilerplate[node] = is_boilerplate[parent] or (
            is_marked and not is_protected
        )
    return is_boilerplate


def _has_boilerplate_attributes(attributes: str) -> bool:
    words = _NAME_WORD_RE.findall(
        _MODIFIER_CLASS_RE.sub("", " ".join(_NAME_ATTRIBUTE_RE.findall(attributes)))
    )
    return not BOILERPLATE_KEYWORDS.isdisjoint(map(str.lower, words)) or bool(
        _HIDDEN_RE.search(attributes)
    )


def _compute_node_stats(page: Page, is_boilerplate: list[bool]) -> list[NodeStats]:
    stats = [NodeStats() for _ in page.tags]
    in_link = [False] * len(page.tags)
    for node, tag in enumerate(page.tags):
        in_link[node] = (
            is_boilerplate[node]
            or in_link[page.parents[node]]
            or (tag == "a" and "=" in page.attributes[node])
        )
    for node, _, text in page.runs:
        num_chars = len(text.strip())
        stats[node].chars += num_chars
        stats[node].link_chars += num_chars * in_link[node]
        stats[node].own_chars += num_chars * (not in_link[node])
    for index in reversed(range(1, len(stats))):
        node = stats[index]
        parent = stats[page.parents[index]]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + 1
        parent.link_tags += node.link_tags + in_link[index]
    for index, node in enumerate(stats):
        if not is_boilerplate[index]:
            node.density = composite_density(node, stats[0])
            if index:
                stats[page.parents[index]].density_sum += node.density
            # Treat text directly inside a section as an additional child.
            if page.tags[index] in SECTION_TAGS:
                node.density_sum += composite_density(
                    NodeStats(chars=node.own_chars), stats[0]
                )
    return stats


def _find_similar_sections(
    page: Page, stats: list[NodeStats], main_node: int
) -> list[bool]:
    """Return a mask of the elements that have the same tag path as `main_node` and contain paragraphs if it does."""
    path_ids = [0] * len(stats)
    path_lookup = {}
    has_paragraphs = [False] * len(stats)
    for node in range(1, len(stats)):
        tag, parent = page.tags[node], page.parents[node]
        path_ids[node] = path_lookup.setdefault((path_ids[parent], tag), node)
        has_paragraphs[parent] |= (
            tag in PARAGRAPH_TAGS or tag in GROUP_TAGS
        ) and stats[node].density > 0
    return [
        path_id == path_ids[main_node] and flag >= has_paragraphs[main_node]
        for path_id, flag in zip(path_ids, has_paragraphs)
    ]


def _select_content_nodes(
    page: Page, stats: list[NodeStats], contains_h1: list[bool]
) -> list[bool]:
    num_nodes, parents = len(stats), page.parents
    # A paragraph or list is selected together with its enclosing section.
    section = [0] * num_nodes
    densest = list(range(num_nodes))
    for node in range(1, num_nodes):
        section[node] = (
            node if page.tags[node] in SECTION_TAGS else section[parents[node]]
        )
    for node in reversed(range(1, num_nodes)):
        if (
            stats[densest[node]].density_sum
            >= stats[densest[parents[node]]].density_sum
            and stats[densest[node]].density_sum
        ):
            densest[parents[node]] = densest[node]

    semantic_nodes = [
        node
        for node, tag in enumerate(page.tags)
        if tag in _CONTENT_TAGS and stats[node].density
    ]
    candidates = (
        densest[node]
        for node in semantic_nodes
        if contains_h1[node] and page.tags[node] == "article"
    )
    path = [
        main_node := section[
            max(
                candidates, key=lambda node: stats[node].density_sum, default=densest[0]
            )
        ]
    ]
    while path[-1]:
        path.append(parents[path[-1]])
    threshold = min(stats[node].density for node in path)
    path_nodes = set(path)
    root = max(path_nodes.intersection(semantic_nodes), default=0)
    is_similar = _find_similar_sections(page, stats, main_node)

    reachable = [False] * num_nodes
    selected = [False] * num_nodes
    reachable[root] = selected[root if page.tags[root] == "article" else main_node] = (
        True
    )
    for node in range(root + 1, num_nodes):
        reachable[node] = (
            reachable[parents[node]]
            and stats[node].density >= threshold
            and stats[node].density > 0
        )
        if reachable[node] and node not in path_nodes:
            subtree = (
                node if section[densest[node]] in path_nodes else section[densest[node]]
            )
            is_main_sibling = (
                parents[subtree] == parents[main_node] != 0
                and page.tags[subtree] not in SECTION_TAGS
            )
            is_content = (
                page.tags[root] in _CONTENT_TAGS
                or is_main_sibling
                or is_similar[subtree]
            )
            if (
                is_content
                or stats[subtree].chars
                >= _MIN_CONTENT_FRACTION * stats[main_node].chars
            ):
                selected[subtree] = True
    if not contains_h1[main_node]:
        headlines = (
            node
            for node in reversed(range(root, main_node))
            if page.tags[node] == "h1" and stats[node].density
        )
        selected[next(headlines, main_node)] = True
    for node in range(1, num_nodes):
        is_link_list = (
            2 * stats[node].link_chars > stats[node].chars
            and stats[node].density < threshold
        )
        selected[node] |= selected[parents[node]] and not (
            is_link_list and page.tags[node] in SECTION_TAGS | GROUP_TAGS
        )
    return selected
