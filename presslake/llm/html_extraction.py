"""Extract the main text of web pages using a minimum cut over their text blocks.

A classifier scores each block with the log-odds of being content. Positive scores become source
capacities and negative scores become sink capacities. Adjacent blocks and sibling blocks are
connected by smoothness edges. The minimum cut is then the lowest-cost labelling of the whole page:
a short line inside an article is kept, while an isolated sentence between menus is dropped.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from presslake.llm.batches import slice_batches
from presslake.llm.html_blocks import HEADING_TAGS, Block, Zone, parse_blocks
from presslake.llm.min_cut import min_cut_source_side
from presslake.llm.workers import map_batches

# Prior weights, in feature order: intercept, log text length, link density, ends with sentence
# punctuation, is a heading, is a paragraph, and the parent element's share of the page's text.
PRIOR_WEIGHTS = (-4.5, 0.6, -4.0, 0.7, 1.5, 1.0, 3.0)
PRIOR_STRENGTH = 5.0
NEWTON_STEPS = 12

# Scores are in log-odds. The feature score is clipped so it cannot override unambiguous markup.
MAX_SHAPE_ODDS = 3.0
BOILERPLATE_ODDS = -12.0
OUTSIDE_ODDS = -4.0
INSIDE_ODDS = 5.0
LINK_ODDS = -4.0
HEADLINE_ODDS = 2.5
ADJACENT_TIE, SIBLING_TIE = 0.5, 1.0
CAPACITY_UNITS = 100

# Share of the candidate text that a marked zone must exceed to be treated as the main content.
MIN_ZONE_SHARE, MIN_HEADLINED_SHARE = 0.2, 0.4


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression on block features, with a markup-based score added to the log-odds."""

    weights: tuple[float, ...] = PRIOR_WEIGHTS

    def log_odds(self, blocks: Sequence[Block]) -> list[float]:
        logits = np.clip(
            _extract_features(blocks) @ self.weights, -MAX_SHAPE_ODDS, MAX_SHAPE_ODDS
        )
        return (logits + _markup_odds(blocks)).tolist()


def train_block_classifier(
    pages: DataFrame, sample_pages: int = 500, max_blocks: int = 50_000
) -> BlockClassifier:
    """Train a block classifier using unambiguous markup as weak labels.

    The model generalizes to pages without semantic markup. About ``sample_pages`` pages are
    sampled by hash, and at most ``max_blocks`` of their blocks are collected to the driver. With
    no training examples, the weights equal ``PRIOR_WEIGHTS``.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            examples = [
                row
                for html in batch["html"].to_pylist()
                for row in _extract_training_examples(html)
            ]
            yield pa.record_batch(
                {"example": pa.array(examples, pa.list_(pa.float64()))}
            )

    is_sampled = pmod(xxhash64("html"), lit(max(pages.count(), 1))) < sample_pages
    example_rows = (
        pages.select(col("html").cast("string"))
        .filter(is_sampled)
        .distinct()
        .transform(map_batches, label_batches, "example array<double>")
        .orderBy(xxhash64("example"))
        .limit(max_blocks)
        .collect()
    )
    examples = np.array([row.example for row in example_rows]).reshape(
        -1, len(PRIOR_WEIGHTS) + 1
    )
    return BlockClassifier(_fit(examples[:, :-1], examples[:, -1]))


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier | None = None
) -> DataFrame:
    """Extract main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    The text contains the blocks labelled as content, one per line. If ``classifier`` is omitted,
    one is trained on ``pages``. Each row is processed independently and in full, so duplicate rows
    and null ids are preserved. Null or empty HTML and pages without content yield empty text.
    Other columns are ignored.
    """
    classifier = classifier or train_block_classifier(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            texts = [main_text(html, classifier) for html in batch["html"].to_pylist()]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    typed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        col("html").cast("string"),
    )
    extracted = map_batches(
        typed_pages, extract, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str | None, classifier: BlockClassifier) -> str:
    """Extract the main text of a single page."""
    blocks = parse_blocks(html)
    terminal_capacities = [
        round(odds * CAPACITY_UNITS) for odds in classifier.log_odds(blocks)
    ]
    content_mask = min_cut_source_side(terminal_capacities, _smoothness_edges(blocks))
    return "\n".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges between adjacent blocks and between sibling blocks.

    Boilerplate blocks get no edges, so an advert cannot cause nearby content to be dropped.
    """
    prev_idx, last_child = None, {}
    for idx, block in enumerate(blocks):
        if block.zone < Zone.UNMARKED:
            continue
        if prev_idx == idx - 1:
            yield prev_idx, idx, round(ADJACENT_TIE * CAPACITY_UNITS)
        if block.parent in last_child:
            yield last_child[block.parent], idx, round(SIBLING_TIE * CAPACITY_UNITS)
        prev_idx = last_child[block.parent] = idx


def _non_link_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _extract_features(blocks: Sequence[Block]) -> np.ndarray:
    chars_by_parent = Counter()
    for block in blocks:
        chars_by_parent[block.parent] += _non_link_chars(block)
    total_chars = max(chars_by_parent.total(), 1)
    features = [
        (
            1.0,
            math.log(len(block.text)),
            block.link_share,
            block.text[-1] in '.!?…。”"',
            block.tag in HEADING_TAGS,
            block.tag == "p",
            chars_by_parent[block.parent] / total_chars,
        )
        for block in blocks
    ]
    return np.array(features).reshape(len(blocks), len(PRIOR_WEIGHTS))


def _markup_odds(blocks: Sequence[Block]) -> list[float]:
    """Return each block's log-odds of being content, based on its markup.

    The content is the most specific marked zone with enough text, or the headline's section.
    """
    candidates = [block for block in blocks if block.zone >= Zone.UNMARKED]
    total_chars = sum(map(_non_link_chars, candidates))

    def exceeds_share(min_share: float, subset: Iterable[Block]) -> bool:
        return sum(map(_non_link_chars, subset)) > min_share * total_chars

    content_zone = Zone.UNMARKED
    for zone in (Zone.MAIN, Zone.ARTICLE):
        if exceeds_share(
            MIN_ZONE_SHARE, (block for block in candidates if block.zone >= zone)
        ):
            content_zone = zone
    use_headline = content_zone != Zone.ARTICLE and exceeds_share(
        MIN_HEADLINED_SHARE, (block for block in candidates if block.headlined)
    )

    def score_block(block: Block) -> float:
        if block.zone < Zone.UNMARKED:
            return BOILERPLATE_ODDS
        if use_headline and not block.headlined:
            return -HEADLINE_ODDS
        if block.zone >= content_zone > Zone.UNMARKED:
            return INSIDE_ODDS + LINK_ODDS * block.link_share
        if use_headline:
            return HEADLINE_ODDS
        return 0.0 if content_zone == Zone.UNMARKED else OUTSIDE_ODDS

    return [score_block(block) for block in blocks]


def _extract_training_examples(html: str | None) -> list[list[float]]:
    """Return the features and label (1 for content, else 0) of each block with unambiguous markup.

    Pages that mark only boilerplate are skipped, as all-negative examples would bias the model.
    """
    blocks = parse_blocks(html)
    odds = np.array(_markup_odds(blocks))
    is_confident = (abs(odds) > MAX_SHAPE_ODDS) & (odds > MAX_SHAPE_ODDS).any()
    return np.column_stack([_extract_features(blocks), odds > 0])[is_confident].tolist()


def _fit(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit logistic regression by Newton's method, with a Gaussian prior at ``PRIOR_WEIGHTS``."""
    weights = np.zeros(len(PRIOR_WEIGHTS))
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probs - labels) + PRIOR_STRENGTH * (
            weights - PRIOR_WEIGHTS
        )
        hessian = (features.T * probs * (1 - probs)) @ features
        weights -= np.linalg.solve(
            hessian + PRIOR_STRENGTH * np.eye(len(weights)), gradient
        )
    return tuple(weights.round(6).tolist())
