"""Per-node features for classifying the nodes of a page as main content or boilerplate."""

import re

from ballotgrid.llm.page_tree import PROSE_TAGS, Node

# Prior log-odds of (content, mixed) versus boilerplate for each feature, before training.
PRIOR_ODDS = {
    "element": (0, -1),
    "holds_core": (-2, 5),
    "element_in_core": (2, 0),
    "element_beside_core": (-1, 0),
    "furniture": (-5, -5),
    "link_list": (-5, -5),
    "text": (0, -30),
    "text_in_core": (2, 0),
    "text_beside_core": (-1.5, 0),
    "in_article": (2, 0),
    "in_furniture": (-10, 0),
    "in_link_list": (-6, 0),
    "short": (-0.5, 0),
    "long": (1, 0),
    "sentence": (0.5, 0),
    "linked": (-1.5, 0),
    "headline": (5, 0),
    "copyright": (-1.5, 0),
}

# Tags, and keywords in class names, ids and roles, that mark an element as boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog discussion disqus foot footer gdpr login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply
    respond responses search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as `has-sidebar` or `tag-social` describe an element's topic or neighbours, not its role.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag|no)[-_]\S*|(?<![A-Za-z])(?:has|with)[-_]\S*"
)
# Fraction of a container's weight propagated to its parent, so the container closest to the text scores highest.
_DECAY = 0.7


class PageOutline:
    """The structure of a page: boilerplate ("furniture"), link lists and the main content container ("core").

    If `use_markup` is false, semantic tags such as `nav` and `article` and all class, id and role names are
    ignored, as if the page consisted of generic blocks.
    """

    def __init__(self, nodes: list[Node], use_markup: bool = True):
        self._nodes = nodes
        self._roles = [
            _infer_role(node.tag, node.names) if use_markup else "" for node in nodes
        ]
        self._chars = self._subtree_sums([len(node.text) for node in nodes])
        self._link_chars = self._subtree_sums([node.link_chars for node in nodes])
        self._headlines = self._subtree_sums([node.tag == "h1" for node in nodes])
        block_counts = self._subtree_sums([bool(node.text) for node in nodes])

        self._in_article = self._inherited(
            [role in ("article", "content") for role in self._roles]
        )
        self._furniture = self._find_furniture()
        self._in_furniture = self._inherited(self._furniture)
        self._core = self._find_core()
        self._holding_core = set(self._ancestors(self._core))
        self._in_core = self._inherited(
            [index == self._core for index in range(len(nodes))]
        )
        self._link_list = [
            count > 1 and link_chars > 0.8 * chars and index not in self._holding_core
            for index, (count, link_chars, chars) in enumerate(
                zip(block_counts, self._link_chars, self._chars)
            )
        ]
        self._in_link_list = self._inherited(self._link_list)

    def declared_text(self) -> list[str] | None:
        """Return the article's text blocks if semantic tags identify the article, otherwise None."""
        if self._roles[self._core] != "article":
            return None
        return [
            node.text
            for index, node in enumerate(self._nodes)
            if node.text
            and self._in_core[index]
            and not (self._in_furniture[index] or self._in_link_list[index])
        ]

    def features(self, index: int) -> list[str]:
        """Return the names of the `PRIOR_ODDS` features that apply to a node."""
        node = self._nodes[index]
        in_boilerplate = self._in_furniture[index]
        in_core = self._in_core[index] and not in_boilerplate
        if node.tag:
            contains_core = index in self._holding_core and index != self._core
            flags = {
                "element": True,
                "holds_core": contains_core,
                "element_in_core": in_core,
                "element_beside_core": not (in_core or contains_core),
                "furniture": self._furniture[index],
                "link_list": self._link_list[index],
            }
        else:
            mostly_links = 2 * node.link_chars > len(node.text)
            flags = {
                "text": True,
                "text_in_core": in_core,
                "text_beside_core": not in_core,
                "in_article": in_core and self._in_article[index],
                "in_furniture": in_boilerplate,
                "in_link_list": self._in_link_list[index],
                "short": len(node.text) < 25,
                "long": len(node.text) > 150,
                "sentence": node.text[-1] in ".!?。",
                "linked": mostly_links,
                "headline": self._nodes[node.parent].tag == "h1"
                and (in_core or not (mostly_links or self._headlines[self._core])),
                "copyright": "©" in node.text,
            }
        return [name for name, is_set in flags.items() if is_set]

    def _find_furniture(self) -> list[bool]:
        """Flag elements marked as boilerplate, except page wrappers and article headers that contain an `h1`."""
        page_non_link_chars = self._chars[0] - self._link_chars[0]
        is_boilerplate = []
        for index, role in enumerate(self._roles):
            wraps_page = (
                self._chars[index] - self._link_chars[index] > 0.6 * page_non_link_chars
            )
            may_be_content = self._in_article[index] if role == "header" else wraps_page
            is_boilerplate.append(
                role in ("furniture", "header")
                and not (may_be_content and self._headlines[index])
            )
        return is_boilerplate

    def _find_core(self) -> int:
        """Return the index of the container with the most depth-weighted body text, or of its enclosing article."""
        nodes = self._nodes
        weights = [
            0 if excluded else len(node.text) - node.link_chars
            for node, excluded in zip(nodes, self._in_furniture)
        ]
        for index in range(len(nodes) - 1, 0, -1):
            node = nodes[index]
            weights[node.parent] += weights[index] * (
                1 if node.text or node.tag in PROSE_TAGS else _DECAY
            )

        in_article_tag = self._inherited([role == "article" for role in self._roles])
        containers = [
            index
            for index, node in enumerate(nodes)
            if node.tag and node.tag not in PROSE_TAGS
        ]

        def score_container(index: int) -> tuple[bool, float]:
            has_headline = index > 0 and self._headlines[index] > 0
            non_link_ratio = 1 - self._link_chars[index] / max(self._chars[index], 1)
            n_signals = (
                has_headline + in_article_tag[index] + (self._roles[index] == "content")
            )
            return (
                has_headline and in_article_tag[index] and weights[index] > 0,
                weights[index] * non_link_ratio * 2**n_signals,
            )

        best_container = max(containers, key=score_container)
        return next(
            (
                index
                for index in self._ancestors(best_container)
                if self._roles[index] == "article"
            ),
            best_container,
        )

    def _ancestors(self, index: int) -> list[int]:
        """Return the indices of a node and its ancestors, ending at the root."""
        path = [index]
        while path[-1] > 0:
            path.append(self._nodes[path[-1]].parent)
        return path

    def _subtree_sums(self, values: list[int]) -> list[int]:
        for index in range(len(values) - 1, 0, -1):
            values[self._nodes[index].parent] += values[index]
        return values

    def _inherited(self, flags: list[bool]) -> list[bool]:
        """Return whether each node or any of its ancestors is flagged."""
        flags = list(flags)
        for index in range(1, len(flags)):
            flags[index] = flags[index] or flags[self._nodes[index].parent]
        return flags


def _infer_role(tag: str, names: str) -> str:
    """Infer an element's role from its markup: "furniture" (boilerplate), "header", "article", "content" or ""."""
    words = (
        {
            word.lower()
            for word in _NAME_TOKEN_PATTERN.findall(
                _MODIFIER_NAME_PATTERN.sub("", names)
            )
        }
        if names
        else set()
    )
    if not words.isdisjoint(_BOILERPLATE_WORDS):
        return "furniture"
    if tag == "header" or "header" in words:
        return "header"
    if tag in _BOILERPLATE_TAGS:
        return "furniture"
    if tag in ("article", "main"):
        return "article"
    return "" if words.isdisjoint(_ARTICLE_WORDS) else "content"
