"""Extract article text from web pages with a recurrent block labeller.

The model (``block_labeller``) is trained on a bounded sample and then shipped to the executors, so
extraction runs in a single pass without a shuffle. Every block is classified by the model alone.

Edge cases: null, empty or text-free HTML yields an empty string. Unclosed and unmatched tags are
tolerated, and pages are parsed in full regardless of length or nesting depth. Rows are processed
independently, regardless of id or duplicates. Empty input yields an empty result. Other columns
pass through; an existing column with the output column's name is overwritten.
"""

from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from panelspark.llm import block_labeller
from panelspark.llm.arrays import bounds_to_segment_ids
from panelspark.llm.html_blocks import Block
from panelspark.llm.page_examples import (
    ARTICLE_NAMES,
    INDICATOR_GROUPS,
    INDICATOR_NAMES,
    LayoutGenerator,
    marked_as_article,
    page_blocks,
)
from panelspark.llm.sizing import bounded_sample
from panelspark.llm.words import make_text_udf, text_or_empty

Extractor = Callable[[Column | str], Column]
_COMMON_NAMES = 96
_PLACEHOLDER_TEXT = "This sentence stands in for text where the sample has none."


def with_main_text(
    pages: DataFrame,
    extractor: Extractor | None = None,
    *,
    html_column: str = "html",
    output_column: str = "text",
) -> DataFrame:
    """Add a column of space-joined article blocks, training on ``pages`` if given no extractor."""
    extractor = extractor or train_extractor(pages, html_column=html_column)
    return pages.withColumn(output_column, extractor(html_column))


def train_extractor(
    pages: DataFrame,
    *,
    sample_bytes: int = 2 << 20,
    n_layouts: int = 1500,
    steps: int = 600,
    seed: int = 0,
    separator: str = " ",
    html_column: str = "html",
) -> Extractor:
    """Train a model and return a UDF that maps HTML to article blocks joined by ``separator``.

    At most ``sample_bytes`` of pages are sampled. Training uses the sampled pages that have article
    markup, plus ``n_layouts`` synthetic pages built from the sample's paragraphs (see
    ``page_examples``).
    """
    html_df = pages.select(make_valid_utf8(text_or_empty(html_column)).alias("html"))
    sample = bounded_sample(html_df, "html", sample_bytes)["html"].to_pylist()
    return make_text_udf(
        _fit_batch_extractor(sample, n_layouts, steps, seed, separator), "string"
    )


def _fit_batch_extractor(
    sample: Sequence[str], n_layouts: int, steps: int, seed: int, separator: str
) -> Callable[[pa.Array], pa.Array]:
    """Train on the sampled pages and return a function that extracts text from an Arrow batch."""
    examples = _build_training_examples(
        [page_blocks(page) for page in sample], n_layouts, seed
    )
    name_groups = _select_name_groups(examples)

    features, bounds = block_labeller.featurize_blocks(examples, name_groups)
    random_values = np.random.default_rng(seed).random(len(examples))[
        bounds_to_segment_ids(bounds)
    ]
    for dropout_rate, masked_names in ((0.25, INDICATOR_NAMES), (0.4, ARTICLE_NAMES)):
        features[
            np.ix_(
                random_values < dropout_rate,
                [names <= masked_names for names in name_groups],
            )
        ] = 0
    labels = np.array([marked_as_article(block) for page in examples for block in page])
    weights = block_labeller.train(features, bounds, labels, steps, seed)
    known_names = frozenset().union(*name_groups)

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        parsed_pages = [
            page_blocks(page, known_names) for page in html_batch.to_pylist()
        ]
        if not any(parsed_pages):
            return pa.repeat("", len(parsed_pages))
        predictions = iter(
            block_labeller.label(
                weights, *block_labeller.featurize_blocks(parsed_pages, name_groups)
            )
        )
        articles = (
            [block.text for block in page if next(predictions)] for page in parsed_pages
        )
        return pa.array([separator.join(blocks) for blocks in articles])

    return extract_batch


def _build_training_examples(
    sample: Sequence[list[Block]], n_layouts: int, seed: int
) -> list[list[Block]]:
    labelled_pages = [page for page in sample if any(map(marked_as_article, page))]
    link_free_blocks = (block for page in sample for block in page if not block.linked)
    paragraphs = [
        block.text
        for block in link_free_blocks
        if marked_as_article(block) or len(block.text) > 80
    ]
    layout_generator = LayoutGenerator(paragraphs or [_PLACEHOLDER_TEXT], seed)
    return labelled_pages + [
        page_blocks(layout_generator.page()) for _ in range(n_layouts)
    ]


def _select_name_groups(examples: Sequence[list[Block]]) -> list[frozenset[str]]:
    """Select the groups of names to encode as binary features.

    The most frequent names each get their own feature. Indicator names are grouped because they
    are too rare individually.
    """
    names_by_page = (
        set().union(*(block.element.path for block in page)) for page in examples
    )
    counts = Counter(
        name for names in names_by_page for name in sorted(names - INDICATOR_NAMES)
    )
    common_groups = [frozenset([name]) for name, _ in counts.most_common(_COMMON_NAMES)]
    return [*INDICATOR_GROUPS, *common_groups]
