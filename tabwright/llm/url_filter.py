"""Classify URLs with explicit rules and a tree of path templates, using only DataFrame operations.

Each host's paths form a tree with one level per segment. Variable segments become wildcards,
sibling branches with similar label distributions are merged, and each resulting template is scored
by the smoothed bad-page rate of its labelled URLs. All levels are processed at once, so there is no
limit on path depth or on the number of URLs per host.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.joins import salted_join
from tabwright.llm.normalize import ascii_lower
from tabwright.sources.storage import pinned

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_WORD_WITH_DIGIT = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")
_PATH_KEYS = ("host", "shape_id")


class Rule(NamedTuple):
    """An allow or block rule matching a host, its subdomains and the path prefix ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring the template tree.

    A segment becomes a wildcard if fewer than ``min_urls`` of the host's URLs have it at that
    depth. A branch is kept separate if its bad-page rate is at least ``min_z`` standard errors
    from its siblings'. ``smoothing`` is the prior's weight as a pseudo-count of labels. A template
    is rejected if its smoothed rate is at least ``reject_at``.
    """

    min_urls: int = 3
    min_z: float = 1.96
    smoothing: float = 4.0
    reject_at: float = 0.6


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path; both empty if null or missing ``://``."""
    text = F.coalesce(url, F.lit(""))
    host, path = (F.regexp_extract(text, _HOST_AND_PATH, group) for group in (1, 2))
    return ascii_lower(host), path


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return ``(name, verdict)`` of the longest matching rule, or null. Ties go to the first."""
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _sum_counts(df: DataFrame, keys: Sequence[str], prefix: str = "") -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS)
    )


def _with_sibling_counts(
    df: DataFrame, parent_keys: Sequence[str], child_key: str
) -> DataFrame:
    """Add ``other_*`` columns summing the counts of all other rows with the same parent keys."""
    joined = salted_join(
        df, _sum_counts(df, parent_keys, "other_"), parent_keys, by=[child_key]
    )
    return joined.withColumns(
        {f"other_{n}": F.col(f"other_{n}") - F.col(n) for n in _COUNT_COLUMNS}
    )


def _explode_path_segments(urls: DataFrame) -> DataFrame:
    """Return one row per segment of each distinct path shape, with that shape's counts."""
    counts = F.count("*"), F.count("is_bad"), F.count_if("is_bad")
    shapes = urls.groupBy(*_PATH_KEYS, "shape").agg(
        *(n.alias(name) for n, name in zip(counts, _COUNT_COLUMNS))
    )
    segments = F.posexplode(F.split("shape", "/")).alias("depth", "segment")
    return pinned(shapes, "url-shapes").select(*_PATH_KEYS, *_COUNT_COLUMNS, segments)


def _with_parent_nodes(segments: DataFrame) -> DataFrame:
    """Add each segment's ``parent`` node ID, a cumulative hash of the preceding segments."""
    window = (
        Window.partitionBy(*_PATH_KEYS)
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    parent = F.bit_xor(F.xxhash64("depth", "segment")).over(window)
    return pinned(
        segments.withColumn("parent", F.coalesce(parent, F.lit(0))), "url-steps"
    )


def _build_templates(segments: DataFrame) -> DataFrame:
    """Concatenate each path's segments in depth order to form its ``template``."""
    ordered = F.sort_array(F.collect_list(F.struct("depth", "segment")))
    template = F.array_join(ordered["segment"], "/").alias("template")
    return pinned(
        segments.groupBy(*_PATH_KEYS, *_COUNT_COLUMNS).agg(template), "url-paths"
    )


def _mask_other_segments(segments: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace every segment that is not in ``nodes`` with a wildcard."""
    literal_nodes = pinned(nodes.withColumn("is_literal", F.lit(True)), "url-nodes")
    flagged = salted_join(
        segments, literal_nodes, nodes.columns, by=["shape_id"], how="left"
    )
    segment = F.when(F.col("is_literal"), F.col("segment")).otherwise(WILDCARD)
    return flagged.withColumn("segment", segment).drop("is_literal")


def _find_common_segments(segments: DataFrame, settings: TreeSettings) -> DataFrame:
    node_keys = ("host", "depth", "segment")
    is_root = F.col("depth") == 0
    is_common = F.col("n_urls") >= settings.min_urls
    return (
        _sum_counts(segments, node_keys).filter(is_root | is_common).select(*node_keys)
    )


def _find_distinct_branches(segments: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return branches that have no siblings or differ from them in a two-proportion z-test."""
    node_keys = ("host", "parent", "segment")
    branches = _with_sibling_counts(
        _sum_counts(segments, node_keys), node_keys[:2], "segment"
    )
    n, n_bad = F.col("n_labelled"), F.col("n_bad")
    other_n = F.col("other_n_labelled")
    other_n_bad = F.col("other_n_bad")
    rate_diff = F.try_divide(n_bad, n) - F.try_divide(other_n_bad, other_n)
    pooled_rate = F.try_divide(n_bad + other_n_bad, n + other_n)
    variance = pooled_rate * (1 - pooled_rate)
    z = F.try_divide(
        F.abs(rate_diff),
        F.sqrt(F.try_divide(variance, n) + F.try_divide(variance, other_n)),
    )
    return branches.filter((F.col("other_n_urls") == 0) | (z >= settings.min_z)).select(
        *node_keys
    )


def _with_purity(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return each path's template and its bad-page rate, smoothed toward the rest of the host."""

    def smoothed_rate(prefix: str, prior: Column | float) -> Column:
        n_bad = F.col(f"{prefix}n_bad")
        n = F.col(f"{prefix}n_labelled")
        return (n_bad + settings.smoothing * prior) / (n + settings.smoothing)

    global_rate = (
        _sum_counts(paths, []).select(smoothed_rate("", 0.0)).first()[0] or 0.0
    )
    templates = _with_sibling_counts(
        _sum_counts(paths, ["host", "template"]), ["host"], "template"
    )
    purity = smoothed_rate("", smoothed_rate("other_", global_rate)).alias("purity")
    scored = pinned(templates.select("host", "template", purity), "url-templates")
    path_templates = paths.select(*_PATH_KEYS, "template")
    return salted_join(path_templates, scored, ["host", "template"], by=["shape_id"])


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
    key: str = "page_id",
    url: str = "url",
    is_bad: str = "is_bad",
) -> DataFrame:
    """Classify each row's URL, returning ``key``, host, path, rule, verdict, template and purity.

    ``is_bad`` is a boolean label, null where unknown. ``purity`` is the template's smoothed
    bad-page rate. The longest matching rule sets the verdict. If no rule matches, the verdict is
    "block" for a rejected template and "allow" otherwise, including when there are no labels.

    URLs that are null or lack ``://`` are grouped under an empty host and path. Keys may be null
    or duplicated, and duplicate rows are each counted and returned. Other columns are ignored.
    Empty input produces empty output.
    """
    host, path = parse_host_and_path(F.col(url))
    shape = F.regexp_replace(path, _WORD_WITH_DIGIT, WILDCARD)
    parsed = pages.select(
        F.col(key).alias("key"),
        host.alias("host"),
        path.alias("path"),
        shape.alias("shape"),
        F.unhex(F.md5(shape)).alias("shape_id"),
        F.col(is_bad).cast("boolean").alias("is_bad"),
    )
    urls = pinned(parsed, "urls")
    segments = _explode_path_segments(urls)
    tree = _with_parent_nodes(
        _mask_other_segments(segments, _find_common_segments(segments, settings))
    )
    paths = _build_templates(
        _mask_other_segments(tree, _find_distinct_branches(tree, settings))
    )

    scored = salted_join(
        urls, _with_purity(paths, settings), _PATH_KEYS, by=["key", "path"]
    )
    rule = match_longest_rule(F.col("host"), F.col("path"), rules)
    template_verdict = F.when(F.col("purity") >= settings.reject_at, BLOCK).otherwise(
        ALLOW
    )
    return scored.select(
        F.col("key").alias(key),
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], template_verdict).alias("verdict"),
        "template",
        "purity",
    )
