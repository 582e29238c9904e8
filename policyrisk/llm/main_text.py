"""Main text extraction: split web pages into flat blocks and classify each with a decision tree."""

from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from policyrisk.llm.decision_tree import DecisionTree
from policyrisk.llm.html_blocks import Page
from policyrisk.llm.html_features import FEATURES, extract_block_features
from policyrisk.llm.texts import map_texts, null_to_empty

TRAINING_PAGES = 1000


def fit_block_classifier(
    labelled_df: DataFrame,
    training_pages: int = TRAINING_PAGES,
    max_depth: int = 12,
    min_leaf: int = 8,
) -> DecisionTree:
    """Train a block classifier on up to ``training_pages`` ``(html, main_text)`` rows, sampled by lowest hash.

    A block is labelled as main text if it matches a line of ``main_text``. Nulls are treated as empty
    strings. A tree trained on no blocks keeps every block.
    """
    pages = labelled_df.select(
        null_to_empty("html").alias("html"),
        null_to_empty("main_text").alias("main_text"),
    )
    features = [np.empty((0, len(FEATURES)))]
    labels = []
    for html, main_text in (
        pages.orderBy(xxhash64("html", "main_text")).limit(training_pages).collect()
    ):
        (texts, page_features), main_lines = _blocks(html), set(main_text.split("\n"))
        features.append(page_features)
        labels += [text in main_lines for text in texts]
    return DecisionTree(
        np.concatenate(features), np.array(labels, bool), max_depth, min_leaf
    )


def extract_main_text(
    pages: DataFrame, classifier: DecisionTree, html: Column | str = "html"
) -> DataFrame:
    """Add or replace the ``text`` column with the main text blocks, one per line in page order.

    Pages are never truncated, and malformed markup is parsed roughly as in a browser. Null pages and
    pages without main text yield an empty string. All rows are preserved, and no shuffle is needed.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        texts, features = zip(*map(_blocks, html_batch.to_pylist()))
        predictions = iter(classifier.predict(np.concatenate(features)).tolist())
        main_blocks = (
            compress(block_texts, list(islice(predictions, len(block_texts))))
            for block_texts in texts
        )
        return pa.array(
            ["\n".join(block_texts) for block_texts in main_blocks], pa.string()
        )

    return pages.withColumn("text", map_texts(html, extract_batch, "string"))


def _blocks(html: str) -> tuple[list[str], np.ndarray]:
    """Return only a page's block texts and features, so a task holds one parsed page in memory at a time."""
    page = Page(html)
    return [block.text for block in page.blocks], extract_block_features(page)
