"""Extract features for each DOM node from a page's markup and text distribution."""

import itertools
import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np

from assaylens.llm.dom import HEADING_TAGS, INLINE, TEXT, Node, parse_page
from assaylens.llm.page_names import (
    find_boilerplate_words,
    has_boilerplate_name,
    has_content_name,
)
from assaylens.llm.tree_crf import Forest

# Elements that usually contain boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_TABLE_TAGS = frozenset("caption tbody td tfoot th thead tr".split())
# Elements that make up body text. Any other element is a container.
_PARAGRAPH_TAGS = frozenset("blockquote p pre".split())
_LIST_AND_FIGURE_TAGS = frozenset("dd dl dt figcaption figure li ol ul".split())
_TEXT_TAGS = _PARAGRAPH_TAGS | HEADING_TAGS | _LIST_AND_FIGURE_TAGS | {TEXT, INLINE}

# Matches the text between links in a sentence: words or end punctuation, but no label or separator.
_CONNECTING_TEXT_PATTERN = re.compile(
    r"(?=[^:|·»›]*\Z).*(?:[^\W\d]|[.!?。])", re.DOTALL
)
_NOTICE_PATTERN = re.compile(
    r"©|(copyright|all rights|we use cookies|advertisement|sponsored)\b", re.I
)
_SENTENCE_PATTERN = re.compile(r"[.!?。]|.{80}")
# Scales a container's score once for each container with sentences between it and the headline.
_DISTANCE_DECAY = 0.1


class NodeFeatures(NamedTuple):
    """Features of one node. Those prefixed with `in_` also apply to an element's descendants."""

    always: float
    is_text: float
    # Tag and attribute features. A boilerplate class or id has separate features inside and outside
    # the core, as does a vague name, which mixes a boilerplate keyword with other words.
    in_clutter_tag: float
    in_class_outside: float
    in_class_within: float
    in_id_outside: float
    in_id_within: float
    in_vague_outside: float
    in_vague_within: float
    in_article: float
    beside_landmark: float
    in_named_content: float
    # Text distribution features. The core is the subtree spanning the headline and the body text
    # container. Within it, an inset is a div that interrupts the body text (counted twice if
    # nested), and an annex is a container of a different type from the body's.
    above_core: float
    in_core: float
    far_from_core: float
    in_inset: float
    in_annex: float
    in_link_list: float
    # Text node features. Stray text sits directly in a div that doesn't match the body container.
    link_share: float
    linking_sentence: float
    length: float
    paragraph: float
    stray: float
    headline: float
    notice: float


class PageStructure:
    """A page's parsed `nodes` and the structure inferred from them."""

    def __init__(self, html: str):
        self.nodes = nodes = parse_page(
            html, lambda names: bool(find_boilerplate_words(names))
        )
        self._tags = [node.tag for node in nodes]
        self._prose = self._totals([len(n.text) - n.link_chars for n in nodes])
        self._hints = self._find_hints()
        has_hint = [hint in ("tag", "class", "id") for hint in self._hints]
        self._in_link_list = self._inherited(self._link_lists())
        # The headline and landmark fall back to the root if the page has none.
        self._headline = self._find_headline(self._inherited(has_hint))
        self._titled = self._above(self._headline)
        self._is_clutter = self._clutter(has_hint)
        self._in_clutter = self._inherited(self._is_clutter)
        self._article = self._marked("article")
        self._landmark = self._article or self._marked("main") or 0
        self._containers = self._find_containers()
        self._body = self._find_body()

    def _totals(self, values: list) -> list:
        """Sum `values` over each node's subtree."""
        totals = list(values)
        for idx in range(len(totals) - 1, 0, -1):
            totals[self.nodes[idx].parent] += totals[idx]
        return totals

    def _inherited(self, flags: list[bool]) -> list[bool]:
        """Propagate each flag to all descendants."""
        flags = list(flags)
        for idx, node in enumerate(self.nodes):
            flags[idx] = flags[idx] or flags[node.parent]
        return flags

    def _below(self, root: int | None) -> list[bool]:
        return self._inherited([idx == root for idx in range(len(self.nodes))])

    def _above(self, idx: int | None) -> set[int]:
        ancestors = set()
        while idx:
            ancestors.add(idx := self.nodes[idx].parent)
        return ancestors

    def _prose_outside(self, flags: list[bool]) -> list[int]:
        return [
            0 if flag else len(n.text) - n.link_chars
            for n, flag in zip(self.nodes, flags)
        ]

    def _find_hints(self) -> list[str | None]:
        """Return each element's boilerplate hint: "tag", "class", "id", "vague" or None."""
        in_heading = self._inherited([tag in HEADING_TAGS for tag in self._tags])
        non_heading_chars = self._totals(
            [len(n.text) * (not h) for n, h in zip(self.nodes, in_heading)]
        )

        def get_hint(idx: int, node: Node) -> str | None:
            words = find_boilerplate_words(
                f"{node.names} {node.ident}"
            ) | _BOILERPLATE_TAGS & {node.tag}
            if not (words and idx):
                return None
            # Tables and sections have headers too, and a heading's id is derived from its text.
            is_table_or_heading = node.tag in _TABLE_TAGS or not non_heading_chars[idx]
            signals = {
                "vague": is_table_or_heading and words <= {"header", "footer"},
                "tag": node.tag in _BOILERPLATE_TAGS,
                "class": has_boilerplate_name(node.names),
                "id": has_boilerplate_name(node.ident) and not in_heading[idx],
            }
            return next((name for name, matched in signals.items() if matched), "vague")

        return [get_hint(idx, node) for idx, node in enumerate(self.nodes)]

    def _is_linking_sentence(self, node: Node) -> bool:
        in_paragraph = self._tags[node.parent] in _PARAGRAPH_TAGS
        return (
            in_paragraph
            and node.n_links > 0
            and bool(_CONNECTING_TEXT_PATTERN.match(node.unlinked))
        )

    def _find_headline(self, in_hinted: list[bool]) -> int:
        """Return the best h1 or title-matching heading, favouring one followed by prose."""
        leaves = [idx for idx, node in enumerate(self.nodes) if node.text]
        scores = {}
        for idx, next_idx in itertools.pairwise([*leaves, 0]):
            node = self.nodes[idx]
            if (parent_tag := self._tags[node.parent]) in HEADING_TAGS:
                in_title = node.text in self.nodes[0].names
                is_unlinked_h1 = parent_tag == "h1" and not node.link_chars
                precedes_prose = not (
                    self._in_link_list[next_idx] or in_hinted[next_idx]
                )
                if in_title or is_unlinked_h1:
                    score = (
                        2 * in_title
                        + is_unlinked_h1
                        + 3 * precedes_prose
                        + (not in_hinted[idx])
                    )
                    scores[idx] = score, len(node.text)
        return max(scores, key=scores.get, default=0)

    def _link_lists(self) -> list[bool]:
        link_counts = self._totals(
            [n.n_links * (not self._is_linking_sentence(n)) for n in self.nodes]
        )
        link_chars = self._totals([n.link_chars for n in self.nodes])
        h1_counts = self._totals([tag == "h1" for tag in self._tags])
        return [
            idx > 0
            and link_counts[idx] > 1
            and link_chars[idx] > 2 * prose_chars
            and not h1_counts[idx]
            for idx, prose_chars in enumerate(self._prose)
        ]

    def _clutter(self, has_hint: list[bool]) -> list[bool]:
        """Flag the elements marked as boilerplate, excluding those that clearly wrap the article.

        A wrapper contains an article indicator and most of the prose outside definite boilerplate.
        """
        main_counts = self._totals([tag == "main" for tag in self._tags])
        is_article = [tag == "article" for tag in self._tags]
        article_counts = self._totals(is_article)
        in_article = self._inherited(is_article)
        is_marked, is_definite = [], []
        for idx, node in enumerate(self.nodes):
            # Per the HTML standard, an article nested in another article is a comment on it.
            is_nested = in_article[node.parent]
            has_headline = idx in self._titled
            is_candidate = has_hint[idx] or (is_nested and is_article[idx])
            is_marked.append(
                is_candidate and not (main_counts[idx] or (has_headline and is_nested))
            )
            wraps_article = (
                article_counts[idx] - is_article[idx] == article_counts[0] == 1
            )
            wraps_page = node.tag == "form" and self._prose[idx] == self._prose[0]
            is_definite.append(
                is_marked[-1] and not (has_headline or wraps_article or wraps_page)
            )
        prose_chars = self._totals(self._prose_outside(self._inherited(is_definite)))
        return [
            flag and 2 * n_chars <= prose_chars[0]
            for flag, n_chars in zip(is_marked, prose_chars)
        ]

    def _marked(self, tag: str) -> int | None:
        """Find the `tag` element with the headline or, if there is no headline, the most prose.

        In the latter case, the element must contain over a third of the non-boilerplate prose.
        """
        prose_chars = self._totals(self._prose_outside(self._in_clutter))
        candidates = [
            idx
            for idx, node_tag in enumerate(self._tags)
            if node_tag == tag and prose_chars[idx]
        ]
        if self._headline and not self._in_clutter[self._headline]:
            return max(self._titled.intersection(candidates), default=None)
        large_candidates = [
            idx for idx in candidates if 3 * prose_chars[idx] > prose_chars[0]
        ]
        return max(large_candidates, key=prose_chars.__getitem__, default=None)

    def _find_containers(self) -> list[int]:
        """Return each node's nearest container, which may be the node itself."""
        containers = [0]
        for idx, node in enumerate(self.nodes[1:], 1):
            containers.append(
                containers[node.parent] if node.tag in _TEXT_TAGS else idx
            )
        return containers

    def _find_body(self) -> int:
        """Return the body text container, scored by prose length and proximity to the headline."""
        start = 0 if self._in_clutter[self._headline] else self._headline
        in_landmark = self._below(self._landmark)
        scores = Counter()
        weights = {}
        seen_containers = set()
        for idx, prose_chars in enumerate(self._prose_outside(self._in_clutter)):
            node = self.nodes[idx]
            container = self._containers[idx]
            if (
                prose_chars
                and idx > start
                and in_landmark[idx]
                and not self._in_link_list[idx]
            ):
                weight = weights.setdefault(
                    container, _DISTANCE_DECAY ** len(seen_containers)
                )
                scores[container] += weight * prose_chars
                if start and _SENTENCE_PATTERN.search(node.text):
                    seen_containers.add(container)
        return max(scores, key=scores.get, default=self._containers[start])

    def _body_like(self) -> list[bool]:
        """Flag the elements with the same path of tags and names as the body container."""
        path_ids, path_to_id = [0], {}
        for node in self.nodes[1:]:
            path = (
                path_ids[node.parent],
                node.tag,
                node.names,
                node.tag == "section" or node.ident,
            )
            path_ids.append(path_to_id.setdefault(path, len(path_to_id) + 1))
        return [path_id == path_ids[self._body] for path_id in path_ids]

    def _core(self, body_like: list[bool]) -> int:
        """Return the article element, or else the node spanning the headline and all body text."""
        body = self.nodes[self._body]
        has_headline = self._headline and not self._in_clutter[self._headline]
        may_be_split = body.tag == "section" or (body.names and not has_headline)
        text_root = body.parent if may_be_split and sum(body_like) > 1 else self._body
        return self._article or (
            max(self._titled & {text_root, *self._above(text_root)})
            if has_headline
            else text_root
        )

    def _boxes_within(self, flags: list[bool]) -> list[bool]:
        return self._inherited([n.tag == "div" and flags[n.parent] for n in self.nodes])

    def _hints_around(
        self, core: int, in_core: list[bool]
    ) -> list[frozenset[tuple[str, bool]]]:
        """Collect the (hint, in_core) pairs of each node and its ancestors, ignoring wrappers."""
        wrappers = {core, *self._above(core), *self._titled}
        node_hints = [frozenset()]
        for idx, node in enumerate(self.nodes[1:], 1):
            hint = self._hints[idx]
            inherited = node_hints[node.parent]
            if self._is_clutter[idx] or (hint == "vague" and idx not in wrappers):
                inherited |= {(hint or "tag", in_core[idx])}
            node_hints.append(inherited)
        return node_hints

    def features(self) -> list[NodeFeatures]:
        """Return one feature row per node."""
        body_like = self._body_like()
        core = self._core(body_like)
        in_body = self._inherited(body_like)
        in_core = self._below(core)
        near_core = self._below(self.nodes[core].parent)
        in_article = self._below(self._article)
        in_landmark = self._below(self._landmark)
        core_ancestors = self._above(core)
        landmark_ancestors = self._above(self._landmark)
        contains_body = self._totals(body_like)
        in_inset = self._boxes_within(in_body)
        in_nested_inset = self._boxes_within(in_inset)
        named_content = [
            n.depth > 0 and has_content_name(f"{n.names} {n.ident}") for n in self.nodes
        ]
        named_content, hints = self._inherited(named_content), self._hints_around(
            core, in_core
        )

        def build_node_features(idx: int, node: Node) -> NodeFeatures:
            is_text = node.tag == TEXT
            parent_tag = self._tags[node.parent]
            container = self._containers[idx]
            is_main_content = (
                in_body[idx] or contains_body[container] or container in self._titled
            )
            return NodeFeatures(
                always=True,
                is_text=is_text,
                in_clutter_tag=("tag", False) in hints[idx]
                or ("tag", True) in hints[idx],
                in_class_outside=("class", False) in hints[idx],
                in_class_within=("class", True) in hints[idx],
                in_id_outside=("id", False) in hints[idx],
                in_id_within=("id", True) in hints[idx],
                in_vague_outside=("vague", False) in hints[idx],
                in_vague_within=("vague", True) in hints[idx],
                in_article=in_article[idx],
                beside_landmark=not (in_landmark[idx] or idx in landmark_ancestors),
                in_named_content=named_content[idx],
                above_core=idx in core_ancestors,
                in_core=in_core[idx],
                far_from_core=not (near_core[idx] or idx in core_ancestors),
                in_inset=in_inset[idx] + in_nested_inset[idx],
                in_annex=in_core[idx] and not is_main_content,
                in_link_list=self._in_link_list[idx],
                link_share=node.link_chars / (len(node.text) or 1),
                linking_sentence=self._is_linking_sentence(node),
                length=min(math.log1p(len(node.text) / 40), 3),
                paragraph=is_text and parent_tag in _PARAGRAPH_TAGS,
                stray=is_text and parent_tag == "div" and not body_like[container],
                headline=is_text and idx == self._headline,
                notice=bool(_NOTICE_PATTERN.match(node.text)),
            )

        return [build_node_features(idx, node) for idx, node in enumerate(self.nodes)]

    def forest(self) -> Forest:
        """Return the page's `features` as a single-tree `Forest`."""
        depths, parents = np.array([(node.depth, node.parent) for node in self.nodes]).T
        return Forest(np.array(self.features(), float), depths, parents)
