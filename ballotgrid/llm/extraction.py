"""Main text extraction from web pages using a graphical model over the DOM tree.

Each node is classified as boilerplate, content or mixed. Node features score each state, and edge
weights favour children with the same state as their parent. As a result, a short line inside an
article is kept, while a long paragraph in the comments section is dropped.
"""

from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from ballotgrid.llm.batches import rebatch_by_text_size, with_columns
from ballotgrid.llm.expressions import text_or_empty
from ballotgrid.llm.frames import PassthroughColumns, extend_schema
from ballotgrid.llm.page_features import PRIOR_ODDS, PageOutline
from ballotgrid.llm.page_tree import Node, parse_page
from ballotgrid.llm.tree_model import Forest, TreeModel

BOILERPLATE, CONTENT, MIXED = range(3)
BLOCK_SEPARATOR = "\n\n"

PRIOR_MODEL = TreeModel(
    node_weights=np.array([(0, *odds) for odds in PRIOR_ODDS.values()], float),
    edge_weights=np.array([[0, -4, -4], [-3, 0, -3], [-0.5, -0.5, -0.5]], float),
)


def extract_main_text(
    pages: DataFrame, model: TreeModel, min_marginal: float = 0.5
) -> DataFrame:
    """Replace `html` with `text`, keeping the blocks whose content probability exceeds `min_marginal`.

    Blocks stay in document order and are separated by a blank line. Within a block, character references
    are decoded and whitespace, including line break elements, is collapsed to one space. `confidence` is
    the length-weighted mean probability of the keep/drop decisions.

    Null, empty and textless pages produce empty text and a null confidence. Long, deeply nested and
    malformed pages are parsed in full. Rows are processed independently, so duplicate rows get the same
    result, other columns may be null, and empty input returns no rows.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, "html"):
            trees = [parse_page(html) for html in batch["html"].to_pylist()]
            marginals = iter(
                model.infer(_build_forest((nodes, True) for nodes in trees))[0][
                    :, CONTENT
                ].tolist()
            )
            texts, confidences = [], []
            for nodes in trees:
                blocks = [
                    (node.text, marginal)
                    for node, marginal in zip(nodes, marginals)
                    if node.text
                ]
                texts.append(
                    BLOCK_SEPARATOR.join(
                        text for text, marginal in blocks if marginal > min_marginal
                    )
                )
                weighted_sum = sum(
                    len(text) * (p if p > min_marginal else 1 - p) for text, p in blocks
                )
                confidences.append(
                    weighted_sum / sum(len(text) for text, _ in blocks)
                    if blocks
                    else None
                )
            yield with_columns(
                batch.drop_columns("html"),
                text=pa.array(texts, pa.string()),
                confidence=pa.array(confidences, pa.float64()),
            )

    passthrough = PassthroughColumns(pages, "html")
    df = passthrough.rows.withColumn("html", text_or_empty("html"))
    extracted_df = df.mapInArrow(
        extract_batches,
        extend_schema(df.drop("html"), "text string, confidence double"),
    )
    return passthrough.restore(
        extracted_df.withColumn("html", lit(None)), "text", "confidence"
    ).drop("html")


def train_content_model(
    pages: DataFrame,
    label_col: str | None = None,
    max_pages: int = 400,
    max_page_bytes: int = 200_000,
) -> TreeModel:
    """Fit the content model on pages with known main text.

    `label_col` names the column holding that text, with blocks separated by blank lines. If omitted, labels
    are derived from pages with an `<article>` or `<main>` element. Each page is also included without this
    markup so that the model does not depend on it. The training sample is the `max_pages` distinct labelled
    pages with the lowest hashes among those of at most `max_page_bytes`. Returns `PRIOR_MODEL` if there are none.
    """
    has_label = (
        col(label_col).isNotNull()
        if label_col
        else text_or_empty("html").rlike(r"(?i)<(article|main)\b")
    )
    labelled_df = pages.where(
        has_label & (octet_length(text_or_empty("html")) <= max_page_bytes)
    )
    labelled_df = labelled_df.select(
        text_or_empty("html").alias("html"), col(label_col) if label_col else lit(None)
    )
    labelled_df = labelled_df.toDF("html", "main_text").withColumn(
        "page", xxhash64("html", "main_text")
    )
    sample_keys_df = (
        labelled_df.select("page").distinct().orderBy("page").limit(max_pages)
    )
    sample_rows = (
        labelled_df.join(broadcast(sample_keys_df), "page")
        .dropDuplicates(["page"])
        .collect()
    )

    examples, state_masks = [], []
    for _, html, main_text in sorted(sample_rows):
        nodes = parse_page(html)
        blocks = (
            main_text.split(BLOCK_SEPARATOR)
            if label_col
            else PageOutline(nodes).declared_text()
        )
        if blocks is not None:
            examples += [(nodes, True), (nodes, False)]
            state_masks += [_allowed_states(nodes, blocks)] * 2
    return (
        PRIOR_MODEL.fitted(
            _build_forest(examples), np.concatenate(state_masks), steadiness=10
        )
        if examples
        else PRIOR_MODEL
    )


def _build_forest(examples: Iterable[tuple[list[Node], bool]]) -> Forest:
    """Build a forest with node features from one (nodes, use_markup) pair per tree."""
    feature_index = {name: i for i, name in enumerate(PRIOR_ODDS)}
    parents, depths, flat_indices = [], [], []
    for nodes, use_markup in examples:
        offset, outline = len(parents), PageOutline(nodes, use_markup)
        for i, node in enumerate(nodes):
            parents.append(offset + node.parent)
            depths.append(node.depth)
            flat_indices += [
                (offset + i) * len(feature_index) + feature_index[name]
                for name in outline.features(i)
            ]
    features = np.zeros((len(parents), len(feature_index)))
    features.flat[flat_indices] = 1
    return Forest(np.array(parents), np.array(depths), features)


def _allowed_states(nodes: list[Node], main_blocks: list[str]) -> np.ndarray:
    """Return a mask of the states allowed for each node.

    Text leaves are content if they align with a main text block, otherwise boilerplate. Elements are unconstrained.
    """
    leaf_indices = [i for i, node in enumerate(nodes) if node.text]
    alignment = SequenceMatcher(
        None, [nodes[i].text for i in leaf_indices], main_blocks, autojunk=False
    )
    states = np.full(len(leaf_indices), BOILERPLATE)
    for start, _, count in alignment.get_matching_blocks():
        states[start : start + count] = CONTENT
    state_mask = np.ones((len(nodes), 3), bool)
    state_mask[leaf_indices] = np.eye(3, dtype=bool)[states]
    return state_mask
