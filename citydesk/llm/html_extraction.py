"""Extract the main text of web pages, using a minimum cut to remove boilerplate.

Each text block is a graph node. A linear classifier predicts its log-odds of being content, which
set its source or sink capacity. Adjacent and sibling blocks are connected by smoothness edges that
cost more to cut the closer the blocks are in the DOM tree. This keeps short or link-heavy lines
inside an article and drops isolated prose outside it. An element's name is just one signal, which
its position, text and neighbours can outweigh.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode

from citydesk.llm.columns import sanitize_text
from citydesk.llm.html_blocks import Block, segment
from citydesk.llm.html_features import Features, block_features
from citydesk.llm.min_cut import source_side

# Scale factor for converting log-odds to integer capacities.
_RESOLUTION = 100

_FITTING_STEPS = 500


@dataclass(frozen=True)
class BlockModel:
    """The block classifier's feature weights and the penalties for cutting between two blocks.

    The default weights were fitted by `fit_block_model` on synthetic pages in many layouts, some
    with misleading element names. Refit the model if labelled pages are available for a crawl.
    """

    weights: Features = Features(
        bias=-4.2,
        in_furniture_tag=-9.0,
        container_name=-10.4,
        paragraph_name=-10.1,
        under_comments_heading=-11.3,
        in_main_container=9.7,
        is_headline=8.8,
        length=0.3,
        ends_sentence=0.4,
        link_share=-7.2,
    )
    parting_neighbours: float = 1.2
    parting_siblings: float = 0.3


def _smoothness_edges(
    blocks: list[Block], model: BlockModel
) -> Iterator[tuple[int, int, float]]:
    """Yield edges to the previous block (decaying with tree distance) and the previous sibling."""
    last_sibling = {}
    for i, block in enumerate(blocks):
        if i:
            tree_distance = blocks[i - 1].depth + block.depth - 2 * block.shared_depth
            yield i - 1, i, model.parting_neighbours / max(tree_distance - 1, 1) ** 2
        sibling_key = (block.element.parent, block.element.tag)
        if sibling_key in last_sibling:
            yield last_sibling[sibling_key], i, model.parting_siblings
        last_sibling[sibling_key] = i


def extract_page_text(html: str, model: BlockModel = BlockModel()) -> str:
    """Return a page's content blocks in document order, separated by blank lines."""
    blocks, elements = segment(html)
    log_odds = (
        sum(map(mul, model.weights, features))
        for features in block_features(blocks, elements)
    )
    terminal_capacities = [round(logit * _RESOLUTION) for logit in log_odds]
    edges = (
        (a, b, round(cost * _RESOLUTION))
        for a, b, cost in _smoothness_edges(blocks, model)
    )
    is_content = source_side(terminal_capacities, edges)
    inset_is_content = iter(is_content[len(blocks) :])
    texts = (
        x.text if not x.inset_hint or next(inset_is_content) else x.bare_text
        for x in blocks
    )
    return "\n\n".join(text for text, keep in zip(texts, is_content) if keep and text)


def extract_main_text(
    pages: DataFrame, html_column: str = "html", model: BlockModel = BlockModel()
) -> DataFrame:
    """Add `text`: each page's article without menus, notices, adverts, forms, comments or markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Pages are processed in full, in one pass without a shuffle.

    All rows are returned, including duplicates. Null, empty or all-boilerplate pages produce an
    empty string. Blocks tied between content and boilerplate are dropped, and malformed markup is
    parsed leniently. Empty input produces empty output. An existing `text` column is replaced.
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), model) for html in html_batch], pa.string()
        )

    return pages.withColumn("text", extract_text_udf(sanitize_text(html_column)))


def build_training_examples(html: str, text: str) -> Iterator[tuple[float, ...]]:
    """Yield the label and rounded features of each block and inset, with `text` as ground truth."""
    (blocks, elements), content = segment(html), set(text.split("\n\n"))
    labels = [not content.isdisjoint((block.text, block.bare_text)) for block in blocks]
    labels += [block.text in content for block in blocks if block.inset_hint]
    for label, features in zip(labels, block_features(blocks, elements)):
        yield tuple(round(float(value), 1) for value in (label, *features))


def fit_logistic_regression(
    example_counts: Mapping[tuple[float, ...], int], prior: BlockModel
) -> BlockModel:
    """Fit a count-weighted logistic regression with a unit Gaussian prior around `prior.weights`."""
    rows = [(n, *values) for values, n in sorted(example_counts.items())]
    matrix = np.array(rows).reshape(-1, 2 + len(prior.weights))
    counts = matrix[:, 0]
    labels = matrix[:, 1]
    features = matrix[:, 2:]
    # A fixed upper bound on the Hessian guarantees descent (Böhning and Lindsay, 1988).
    hessian_bound = (features.T * counts) @ features / 4 + np.eye(features.shape[1])
    weights = np.array(prior.weights)
    for _ in range(_FITTING_STEPS):
        errors = counts * ((1 + np.tanh(features @ weights / 2)) / 2 - labels)
        weights -= np.linalg.solve(
            hessian_bound, features.T @ errors + weights - prior.weights
        )
    return replace(prior, weights=Features(*weights.tolist()))


def fit_block_model(
    pages: DataFrame,
    html_column: str = "html",
    text_column: str = "text",
    prior: BlockModel = BlockModel(),
) -> BlockModel:
    """Train the classifier on all `pages`, using `text_column` as the ground-truth main text.

    Empty input leaves the `prior` weights unchanged. Features are rounded to one decimal place and
    counted, which bounds the data collected to the driver regardless of the number of pages. Null
    HTML or text is treated as empty, and pages are not deduplicated.
    """

    @arrow_udf("array<array<double>>")
    def build_examples_udf(html_batch: pa.Array, text_batch: pa.Array) -> pa.Array:
        examples = [
            list(build_training_examples(html.as_py(), text.as_py()))
            for html, text in zip(html_batch, text_batch)
        ]
        return pa.array(examples, pa.list_(pa.list_(pa.float64())))

    example = explode(
        build_examples_udf(sanitize_text(html_column), sanitize_text(text_column))
    ).alias("example")
    example_counts = pages.select(example).groupBy("example").count().collect()
    return fit_logistic_regression(
        {tuple(values): n for values, n in example_counts}, prior
    )
