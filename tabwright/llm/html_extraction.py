"""Main text extraction from web pages by maximum-scoring subsequence (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones, using weights learned from labelled pages. A
single scan then finds the contiguous region with the highest sum.

A word or tag is weighted by its kind and its zone. On a page that declares an article, the zones
are ``inside`` and ``outside`` that article. On any other page they are ``dense``, the element whose
blocks contain the most non-link text, and ``sparse``, everything else.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.html_blocks import HEADINGS, Element, PageItem, Page, parse_page
from tabwright.llm.tasks import decode_utf8, map_rows, apply_text_udf, encode_utf8

# Prior probabilities that a token is content, and the prior's strength as a token pseudo-count.
CONTENT_PRIORS = {"inside": 0.99, "outside": 0.01, "dense": 0.9, "sparse": 0.05}
TITLE_PRIOR = 0.7
PRIOR_TOKENS = 20
MIN_PROBABILITY = 0.01
LONG_BLOCK_WORDS = 20

Feature = tuple[str, str, str]


def _is_link_heavy(item: PageItem) -> bool:
    return 2 * item.link_words > item.words and item.element.name not in HEADINGS


def _find_declared_article(page: Page) -> Element | None:
    declared = [
        element
        for element in page.elements
        if element.is_main and not element.furniture
    ]
    non_empty = [element for element in declared if element.words]
    return max(non_empty, key=lambda e: (e.name == "article", e.words), default=None)


def _find_densest_element(page: Page) -> Element:
    scores = defaultdict(int)
    for item in page.items:
        if item.text and not item.element.furniture:
            element = item.element
            n_words = item.words - item.link_words
            is_paragraph = element.name == "p" or element.end - element.start == 1
            container = element.parent if is_paragraph and element.parent else element
            scores[container] += n_words
            if container.parent:
                scores[container.parent] += n_words / 2
    return max(scores, key=scores.get, default=page.elements[0])


def _iter_segments(
    page: Page, views: Iterable[Element | None], split_points: Iterable[int] = ()
) -> Iterator[tuple[int, tuple[str, ...], list[PageItem]]]:
    """Split the page at ``split_points`` and zone boundaries, yielding ``(start, zones, items)``.

    A view is either the declared article or None, which treats the page as having none. Each view
    assigns one zone to each segment.
    """
    zone_specs = []
    bounds = {0, len(page.items), *split_points}
    for article in views:
        main = article or _find_densest_element(page)
        zone_specs.append(
            (main, "inside", "outside") if article else (main, "dense", "sparse")
        )
        bounds.update((main.start, main.end))
    for start, end in pairwise(sorted(bounds)):
        zones = [
            inner if main.start <= start < main.end else outer
            for main, inner, outer in zone_specs
        ]
        yield start, tuple(zones), page.items[start:end]


def _iter_token_counts(
    items: Iterable[PageItem],
) -> Iterator[tuple[str, int, str, int]]:
    """Yield ``(word_kind, n_words, tag_kind, n_tags)`` for each item."""
    for item in items:
        name = item.element.name
        if not item.text:
            yield name, 0, name, 1
        elif _is_link_heavy(item):
            yield "link", item.words, "link", item.inline_tags
        else:
            kind = "long" if item.words >= LONG_BLOCK_WORDS else name
            yield kind, item.words, "inline", item.inline_tags


def _remove_boilerplate(items: Iterable[PageItem]) -> list[PageItem]:
    return [item for item in items if not item.element.furniture]


class FeatureWeights(dict):
    """Feature weights, computed lazily from ``(content count, total count)`` pairs.

    With p as the smoothed content probability, a word has weight -log(1 - p) and a tag log(p).
    These are the two terms of the log odds, so labels affect the magnitudes but never the signs.
    """

    def __init__(self, counts: Mapping[Feature, tuple[int, int]] | None = None):
        super().__init__()
        self.counts = dict(counts or {})

    def __missing__(self, feature: Feature) -> float:
        zone, token, kind = feature
        prior = (
            TITLE_PRIOR if (zone, kind) == ("sparse", "h1") else CONTENT_PRIORS[zone]
        )
        content_count, total_count = self.counts.get(feature, (0, 0))
        probability = (content_count + PRIOR_TOKENS * prior) / (
            total_count + PRIOR_TOKENS
        )
        probability = min(max(probability, MIN_PROBABILITY), 1 - MIN_PROBABILITY)
        self[feature] = (
            -math.log1p(-probability) if token == "word" else math.log(probability)
        )
        return self[feature]


def find_best_region(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm); empty if no score is positive."""
    best_sum = 0.0
    region = slice(0, 0)
    running_sum = 0.0
    start = 0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_sum, region = running_sum, slice(start, end)
        elif running_sum <= 0:
            running_sum, start = 0.0, end
    return region


def extract_page_text(html: str, weights: FeatureWeights) -> str:
    """Extract the main text of a single page."""
    page = parse_page(html)
    texts, scores = [], []
    for _, (zone,), items in _iter_segments(page, [_find_declared_article(page)]):
        candidates = _remove_boilerplate(items)
        texts += [item.text for item in candidates]
        for word_kind, n_words, tag_kind, n_tags in _iter_token_counts(candidates):
            score = weights[zone, "tag", tag_kind] * n_tags
            if n_words:
                score += weights[zone, "word", word_kind] * n_words
            scores.append(score)
    return "\n".join(filter(None, texts[find_best_region(scores)]))


def _find_labelled_region(
    page: Page, article: Element | None, content: str | None
) -> range:
    """Return the range of item indices from the first labelled content block to the last."""
    if content is not None:
        lines = {" ".join(line.split()) for line in content.splitlines()}
        indices = range(len(page.items))
    else:
        lines, indices = None, range(article.start, article.end) if article else ()

    def is_content(index: int) -> bool:
        item = page.items[index]
        if not item.text or item.element.furniture:
            return False
        return not _is_link_heavy(item) if lines is None else item.text in lines

    if (first := next(filter(is_content, indices), None)) is None:
        return range(0)
    return range(first, next(filter(is_content, reversed(indices))) + 1)


def _count_features(pages: Iterator[tuple[bytes, str | None]]) -> Iterator[tuple]:
    # Count each token once, keyed by all its zones. Expand to per-zone counts after the last page.
    counts = defaultdict(lambda: defaultdict(int))
    for html, content in pages:
        page = parse_page(decode_utf8(html))
        article = _find_declared_article(page)
        if not (region := _find_labelled_region(page, article, content)):
            continue
        # The None view ignores the declared article, to also train weights for pages without one.
        for start, zones, items in _iter_segments(
            page, {article, None}, (region.start, region.stop)
        ):
            is_content = start in region
            words = counts[zones, "word", is_content]
            tags = counts[zones, "tag", is_content]
            items_to_count = _remove_boilerplate(items) if is_content else items
            for word_kind, n_words, tag_kind, n_tags in _iter_token_counts(
                items_to_count
            ):
                tags[tag_kind] += n_tags
                if n_words:
                    words[word_kind] += n_words
    content_counts = Counter()
    total_counts = Counter()
    for (zones, token, is_content), kind_counts in counts.items():
        for zone, (kind, n) in product(zones, kind_counts.items()):
            total_counts[zone, token, kind] += n
            content_counts[zone, token, kind] += n * is_content
    return (
        (*feature, content_counts[feature], n) for feature, n in total_counts.items()
    )


def fit_weights(
    pages: DataFrame, html: str = "html", content: str | None = None
) -> FeatureWeights:
    """Fit feature weights on all labelled pages in a single pass.

    The ``content`` column holds a page's ground-truth main text, one block per line. A page without
    it is labelled from its markup if it declares an article, and is skipped otherwise. With no
    labels, the prior weights are returned. There are only a few hundred features, regardless of
    table size.
    """
    label = F.col(content) if content else F.lit(None)
    labelled = pages.select(
        encode_utf8(html).alias("html"), label.cast("string").alias("content")
    )
    schema = "zone string, token string, kind string, in_content bigint, in_all bigint"
    counts = map_rows(labelled, _count_features, schema)
    totals = counts.groupBy("zone", "token", "kind").sum("in_content", "in_all")
    return FeatureWeights({row[:3]: row[3:] for row in totals.collect()})


def main_text(html: Column | str, weights: FeatureWeights) -> Column:
    """Return a column with the main text of each full HTML page, one line per block.

    Character references are decoded and whitespace is collapsed to single spaces. Elements marked
    as boilerplate (menus, ads, forms, comment sections, etc.) are skipped, even inside the article.
    Null, empty and textless pages produce an empty string, and ties between regions go to the
    first. Rows are processed independently, so duplicates and other columns have no effect and no
    shuffle is needed.
    """
    return apply_text_udf(lambda page: extract_page_text(page, weights), html, "string")
