"""Main text extraction from web pages using a conditional random field (CRF) over the DOM tree.

Each node has one of three states: frame (a container of both the article and other elements),
content, or clutter (boilerplate). The state depends on the node's features and on the states of its
parent and children. A text node is extracted if its marginal probability of content exceeds 0.5.

Null or empty pages produce empty text. Long, deeply nested or malformed pages are parsed in full.
Text with a marginal of exactly 0.5 is excluded. Identical pages produce identical text, regardless
of the other column names. Without labelled pages, the model falls back to its prior.
"""

import difflib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from assaylens.llm.dom import BLOCK_SEPARATOR, INLINE, Node, joined_text
from assaylens.llm.page_features import NodeFeatures, PageStructure
from assaylens.llm.texts import per_text, sanitize_text
from assaylens.llm.training import sample_distinct_by_hash, limit_to_byte_budget
from assaylens.llm.tree_crf import Forest, TreeCRF

FRAME, CONTENT, CLUTTER = range(3)

# Prior weights used before any training, as log potentials for (frame, content, clutter).
_PRIOR_CRF = TreeCRF(
    node_weights=np.array(
        NodeFeatures(
            always=(-1, -1, 0),
            is_text=(-8, 0, 0),
            in_clutter_tag=(-4, -12, 0),
            in_class_outside=(-4, -12, 0),
            in_class_within=(-4, -12, 0),
            in_id_outside=(-4, -12, 0),
            in_id_within=(0, 0, 0),
            in_vague_outside=(0, 0, 0),
            in_vague_within=(0, 0, 0),
            in_article=(0, 3, 0),
            beside_landmark=(-2, -4, 0),
            in_named_content=(0, 0.5, 0),
            above_core=(6, 0, 0),
            in_core=(0, 3, 0),
            far_from_core=(0, -2, 0),
            in_inset=(0, -3, 0),
            in_annex=(0, -5, 0),
            in_link_list=(-2, -8, 0),
            link_share=(0, -2, 0),
            linking_sentence=(0, 0, 0),
            length=(0, 0.3, 0),
            paragraph=(0, 1, 0),
            stray=(0, -5, 0),
            headline=(0, 4, 0),
            notice=(0, -3, 0),
        ),
        float,
    ),
    edge_weights=np.array([(-1, -0.5, -0.5), (-4, 0, -1.5), (-4, -4, 0)], float),
)


def _label_nodes(nodes: list[Node], main_text: str) -> np.ndarray:
    """Derive the training state of each node from `main_text`.

    Nodes containing its blocks are content, up to and including their lowest common ancestor
    element. Elements above that are frame, and all other nodes are clutter.
    """
    leaves = [i for i, node in enumerate(nodes) if node.text]
    label_blocks = main_text.split(BLOCK_SEPARATOR)
    label_set = set(label_blocks)
    blocks = []
    match_counts = np.zeros(len(nodes), int)
    for _, indices in itertools.groupby(leaves, lambda i: nodes[i].block):
        # A block that is missing from the label may still match without its inline elements.
        blocks.append(list(indices))
        if joined_text(nodes[i] for i in blocks[-1]) not in label_set:
            blocks[-1] = [i for i in blocks[-1] if nodes[nodes[i].parent].tag != INLINE]
    texts = [joined_text(nodes[i] for i in block) for block in blocks]
    for start, _, size in difflib.SequenceMatcher(
        None, texts, label_blocks
    ).get_matching_blocks():
        match_counts[list(itertools.chain(*blocks[start : start + size]))] = 1
    for i in range(len(nodes) - 1, 0, -1):
        match_counts[nodes[i].parent] += match_counts[i]

    states = np.where(match_counts > 0, CONTENT, CLUTTER)
    common_ancestors = np.setdiff1d(
        np.flatnonzero(match_counts == max(match_counts[0], 1)), leaves
    )
    states[common_ancestors[:-1]] = FRAME
    return states


@dataclass(frozen=True)
class ContentModel:
    """Separates a page's main text from boilerplate. Uses the prior weights unless fitted."""

    crf: TreeCRF = _PRIOR_CRF

    @classmethod
    def fit(
        cls,
        pages_df: DataFrame,
        max_pages: int = 400,
        max_bytes: int = 8 << 20,
        trust: float = 8.0,
        html_col: str = "html",
        label_col: str = "main_text",
    ) -> "ContentModel":
        """Fit the model on pages labelled with their main text, in the output format of `extract`.

        Training uses a deterministic sample of complete labelled pages, capped at `max_pages` pages
        and `max_bytes` of HTML. Duplicate pages count once, with their maximum label. `trust` is
        the precision of the prior. If no labels are available, use `generate_synthetic_pages`.
        """

        def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for page in (page for batch in batches for page in batch.to_pylist()):
                structure = PageStructure(page["html"])
                tree = structure.forest()
                states = _label_nodes(structure.nodes, page["label"])
                row = {
                    "draw": np.int64(page["draw"]),
                    **tree._asdict(),
                    "states": states,
                }
                yield pa.record_batch(
                    {name: [value.tolist()] for name, value in row.items()}
                )

        labelled_df = pages_df.select(
            sanitize_text(html_col).alias("html"), col(label_col).alias("label")
        )
        sample_df = sample_distinct_by_hash(labelled_df.dropna(), "html", max_pages)
        train_df = limit_to_byte_budget(sample_df, "html", max_bytes)
        tree_schema = (
            "features array<array<double>>, depths array<long>, parents array<long>"
        )
        features_df = train_df.mapInArrow(
            featurize, f"draw long, {tree_schema}, states array<long>"
        )
        table = features_df.toArrow().sort_by("draw")
        if not len(table):
            return cls()
        _, *tree_columns, states = (column.to_numpy() for column in table.columns)
        forest = Forest.joined(
            [
                Forest(np.stack(features), *topology)
                for features, *topology in zip(*tree_columns)
            ]
        )
        return cls(_PRIOR_CRF.refined(forest, np.concatenate(states), trust))

    def extract(self, html: Column | str) -> Column:
        """Extract the main text blocks of a full page in document order, separated by blank lines.

        Returns an empty string if the page is null or has no main text.
        """

        def extract_batch(pages: pa.Array) -> pa.Array:
            structures = [PageStructure(page) for page in pages.to_pylist()]
            forest = Forest.joined([structure.forest() for structure in structures])
            is_content = iter(
                (self.crf.marginals(forest)[0][:, CONTENT] > 0.5).tolist()
            )
            leaves = [
                [n for n in page.nodes if next(is_content) and n.text]
                for page in structures
            ]
            return pa.array(map(joined_text, leaves), pa.string())

        return per_text(extract_batch, html, "string")
