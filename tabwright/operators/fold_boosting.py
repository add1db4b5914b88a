"""Gradient-boosted trees for many hyperparameter settings and folds, trained in shared passes.

A standalone fit runs one Spark job per level of every tree. Here one job computes that level for
all fits with the same depth and tree count: tasks aggregate residuals by node and candidate split,
a shuffle sums the statistics per fit, and only the best splits are collected. Using a few large
tasks also benefits a single fit on a very large dataset; see `fit_gbt_on_all_rows`.

Candidate splits come from MLlib, and loss, gain and leaf values match ``GBTClassifier``. The trees
also match, except when two splits have equal gain: in MLlib rounding error breaks the tie, whereas
this module picks the first.
"""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabwright.operators.boosted_model import build_gbt_model
from tabwright.operators.features import FEATURES
from tabwright.runtime import run_together
from tabwright.schema import LABEL
from tabwright.shipping import ship_package

if TYPE_CHECKING:
    from tabwright.operators.models import TrainingSet

# Depth is capped because each task holds statistics for every possible node in a level.
MAX_SHARED_DEPTH = 8
# Recompute scores from the input blocks after this many trees to keep the RDD lineage short.
TREES_PER_LINEAGE = 32

_TUNABLE_PARAMS = {"maxDepth", "maxBins", "maxIter", "stepSize", "seed"}
_NO_FOLD = -1


class Tree(NamedTuple):
    """A regression tree stored as per-level feature indices and thresholds, plus leaf values.

    Node n has left child 2n and right child 2n + 1. Values above the threshold go right.
    """

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray | None = None

    def nodes(self, columns: np.ndarray) -> np.ndarray:
        """Return the index of the node each row reaches, given an (n_features, n_rows) matrix."""
        n_rows = columns.shape[1]
        row_ids = np.arange(n_rows)
        node_ids = np.zeros(n_rows, np.intp)
        for slots, thresholds in self.levels:
            go_right = columns.take(
                (slots * n_rows).take(node_ids) + row_ids
            ) > thresholds.take(node_ids)
            node_ids = 2 * node_ids + go_right
        return node_ids

    def scores(self, columns: np.ndarray) -> np.ndarray:
        return self.leaves.take(self.nodes(columns))


class _Bins(NamedTuple):
    """Bins defined by the split thresholds of all fits, indexed consecutively across features."""

    edges: np.ndarray
    starts: np.ndarray

    @classmethod
    def between(cls, thresholds: Iterable[Sequence[Sequence[float]]]) -> _Bins:
        edges = [
            np.unique(np.concatenate([*splits, [np.inf]]))
            for splits in zip(*thresholds)
        ]
        return cls(np.concatenate(edges), np.cumsum([0, *map(len, edges)]))

    def of(self, columns: Iterable[Sequence[float]]) -> list[np.ndarray]:
        spans = zip(self.starts, self.starts[1:], columns)
        return [
            start + self.edges[start:end].searchsorted(values)
            for start, end, values in spans
        ]

    def slots(self, bin_ids: np.ndarray) -> np.ndarray:
        return self.starts.searchsorted(bin_ids, "right") - 1

    def candidates(self, thresholds: Sequence[Sequence[float]]) -> np.ndarray:
        return np.concatenate([*self.of([[np.inf]]), *self.of(thresholds)])

    def on_values(self, tree: Tree) -> Tree:
        return tree._replace(
            levels=[(slots, self.edges[bin_ids]) for slots, bin_ids in tree.levels]
        )


class _FitState(NamedTuple):
    """Settings for one fit. ``candidates`` are the bins to split after; the first means no split."""

    held_out: int
    step_size: float
    candidates: np.ndarray


class _RowBlock(NamedTuple):
    """Rows from one fold: labels as -1 or 1, bin indices by feature and row, raw scores by fit."""

    fold: int
    signs: np.ndarray
    binned: np.ndarray
    scores: dict[int, np.ndarray]


def _get_slots_by_type(rows: DataFrame, kind: str) -> set[int]:
    attributes = rows.schema[FEATURES].metadata.get("ml_attr", {}).get("attrs", {})
    return {attribute["idx"] for attribute in attributes.get(kind, [])}


def can_share_passes(estimator: Estimator, rows: DataFrame) -> bool:
    """Return whether `fit_gbt_folds` fully supports fitting ``estimator`` on ``rows``."""
    return (
        isinstance(estimator, GBTClassifier)
        and {param.name for param in estimator.params if estimator.isSet(param)}
        <= _TUNABLE_PARAMS
        and 1 <= estimator.getMaxDepth() <= MAX_SHARED_DEPTH
        and estimator.getMaxIter() >= 1
        and 0 < estimator.getStepSize() <= 1
        and not _get_slots_by_type(rows, "nominal")
    )


def _find_split_thresholds(
    shared: TrainingSet, held_out: int, max_bins: int, seed: int
) -> list[list[float]]:
    """Return the candidate split thresholds per feature, which MLlib exposes only in the JVM."""
    jvm = shared.rows.sparkSession._jvm
    binary_slots = _get_slots_by_type(shared.rows, "binary")

    def get_scala_object(name: str):
        return getattr(getattr(jvm, f"org.apache.spark.{name}$"), "MODULE$")

    strategy = get_scala_object("mllib.tree.configuration.Strategy").defaultStrategy(
        "Regression"
    )
    strategy.setMaxBins(max_bins)
    strategy.setCategoricalFeaturesInfo(dict.fromkeys(binary_slots, 2))
    strategy.assertValid()
    estimator = jvm.org.apache.spark.ml.classification.GBTClassifier()
    n_classes = jvm.scala.Some(2)
    extract_instances = get_scala_object("ml.util.DatasetUtils").extractInstances
    # Counting works with any partitioning, but the sample used for splits is drawn per partition.
    count_rdd, sampling_rdd = (
        extract_instances(estimator, df.filter(df.fold != held_out)._jdf, n_classes)
        for df in (shared.coalesced, shared.rows)
    )
    metadata = get_scala_object("ml.tree.impl.DecisionTreeMetadata").buildMetadata(
        count_rdd, strategy
    )
    splits_by_slot = get_scala_object("ml.tree.impl.RandomForest").findSplits(
        sampling_rdd, metadata, seed
    )
    return [
        [0.5] if slot in binary_slots else [split.threshold() for split in splits]
        for slot, splits in enumerate(splits_by_slot)
    ]


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.ascontiguousarray(
        batch[FEATURES].flatten().to_numpy().reshape(len(batch), -1).T
    )


def _build_row_blocks(shared: TrainingSet, bins: _Bins) -> RDD:
    """Build an RDD of `_RowBlock`, in a few large partitions because each is scanned many times."""
    bin_dtype = np.min_scalar_type(len(bins.edges))

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            folds = batch["fold"].to_numpy()
            binned = np.array(bins.of(_to_feature_matrix(batch)), bin_dtype)
            signs = (2 * batch[LABEL].to_numpy() - 1).astype(np.int8)
            for fold in np.unique(folds).tolist():
                fold_mask = folds == fold
                arrays = (
                    [fold],
                    [signs[fold_mask].tobytes()],
                    [binned[:, fold_mask].tobytes()],
                )
                yield pa.record_batch(list(arrays), ["fold", "signs", "binned"])

    def deserialize_block(row: Row) -> _RowBlock:
        signs = np.frombuffer(row.signs, np.int8)
        return _RowBlock(
            row.fold,
            signs,
            np.frombuffer(row.binned, bin_dtype).reshape(-1, len(signs)),
            {},
        )

    features_df = shared.coalesced.select(
        "fold", LABEL, vector_to_array(FEATURES).alias(FEATURES)
    )
    sorted_df = features_df.dropna(subset="fold").sortWithinPartitions("fold")
    return sorted_df.mapInArrow(
        serialize_blocks, "fold long, signs binary, binned binary"
    ).rdd.map(deserialize_block)


def _update_scores(
    fits: Mapping[int, _FitState], trees: Mapping[int, list[Tree]], block: _RowBlock
) -> _RowBlock:
    scores = {
        fit_id: sum(
            (tree.scores(block.binned) for tree in trees[fit_id]),
            block.scores.get(fit_id, 0.0),
        )
        for fit_id, fit in fits.items()
        if fit.held_out != block.fold
    }
    return block._replace(scores=scores)


def _compute_residuals(signs: np.ndarray, scores: np.ndarray | None) -> np.ndarray:
    """Return the labels for the first tree, or the negative log-loss gradient for later trees."""
    return (
        signs if scores is None else 4.0 * signs / (1.0 + np.exp(2.0 * signs * scores))
    )


def _compute_split_stats(
    bins: _Bins,
    fits: Mapping[int, _FitState],
    growing: Mapping[int, Tree],
    blocks: Iterable[_RowBlock],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each fit's per-node statistics: node totals, then right-child totals per candidate.

    Totals are complex, so one addition updates both the residual sum (real) and count (imaginary).
    """
    n_nodes = 1 << max(len(tree.levels) for tree in growing.values())
    histograms = {
        fit_id: np.zeros(len(bins.edges) * n_nodes, complex) for fit_id in fits
    }
    for block in blocks:
        histogram_indices = []
        for slot, bin_ids in enumerate(block.binned):
            # A feature's lowest bin never goes right, so it can be skipped; for one-hot features it
            # holds most rows. The first feature is counted in full to get the node totals.
            above_lowest_bin = bin_ids > bins.starts[slot]
            row_ids = (
                np.flatnonzero(above_lowest_bin)
                if slot and above_lowest_bin.mean() < 0.4
                else slice(None)
            )
            histogram_indices.append(
                (row_ids, bin_ids[row_ids].astype(np.intp) * n_nodes)
            )
        for fit_id, fit in fits.items():
            if fit.held_out != block.fold:
                node_ids = growing[fit_id].nodes(block.binned)
                row_stats = (
                    _compute_residuals(block.signs, block.scores.get(fit_id)) + 1j
                )
                for row_ids, bin_offsets in histogram_indices:
                    np.add.at(
                        histograms[fit_id],
                        bin_offsets + node_ids[row_ids],
                        row_stats[row_ids],
                    )
    for fit_id, fit in fits.items():
        prefix_sums = histograms[fit_id].reshape(-1, n_nodes).cumsum(axis=0)
        slot_end_sums = prefix_sums[bins.starts[1:] - 1]
        right_stats = (
            slot_end_sums[bins.slots(fit.candidates)] - prefix_sums[fit.candidates]
        )
        yield fit_id, np.vstack([slot_end_sums[0], right_stats])


def _find_best_splits(totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's candidate with the largest variance reduction, and its child means."""
    parent_stats, right_stats = totals[0], totals[1:]
    child_stats = np.stack([parent_stats - right_stats, right_stats], axis=-1)
    means = child_stats.real / np.maximum(child_stats.imag, 1)
    split_weights = (
        child_stats.imag.prod(axis=-1) / np.maximum(parent_stats.imag, 1) ** 2
    )
    gains = split_weights * (means[..., 0] - means[..., 1]) ** 2
    # Rounding error depends on task completion order, so treat near-equal gains as ties.
    best = np.isclose(gains, gains.max(axis=0), rtol=1e-9, atol=1e-16).argmax(axis=0)
    return best, means[best, np.arange(len(best))].ravel()


def _grow_trees(
    blocks: RDD, bins: _Bins, fits: Mapping[int, _FitState], depth: int
) -> dict[int, Tree]:
    """Grow the next tree for every fit, one Spark job per level. Leaves hold mean residuals."""
    trees = dict.fromkeys(fits, Tree([]))
    n_reducers = min(len(fits), math.ceil(blocks.getNumPartitions() / 4))
    for _ in range(depth):
        split_stats = blocks.mapPartitions(
            partial(_compute_split_stats, bins, fits, trees)
        )
        best_splits = split_stats.reduceByKey(operator.add, n_reducers).mapValues(
            _find_best_splits
        )
        for fit_id, (best, means) in best_splits.collect():
            split_bins = fits[fit_id].candidates[best]
            trees[fit_id] = Tree(
                [*trees[fit_id].levels, (bins.slots(split_bins), split_bins)], means
            )
    return trees


def _fit_boosted_trees(
    blocks: RDD, bins: _Bins, fits: Mapping[int, _FitState], depth: int, n_trees: int
) -> dict[int, list[Tree]]:
    """Train ensembles with the same depth and tree count, using bin indices as thresholds."""
    trees = {
        fit_id: [tree]
        for fit_id, tree in _grow_trees(blocks, bins, fits, depth).items()
    }
    cached_rdds = []
    try:
        for iteration in range(n_trees - 1):
            source_rdd, start = (
                (cached_rdds[-1], iteration)
                if iteration % TREES_PER_LINEAGE
                else (blocks, 0)
            )
            unscored_trees = {fit_id: trees[fit_id][start:] for fit_id in fits}
            scored_rdd = source_rdd.map(partial(_update_scores, fits, unscored_trees))
            cached_rdds.append(scored_rdd.persist(StorageLevel.MEMORY_AND_DISK))
            for fit_id, (levels, means) in _grow_trees(
                scored_rdd, bins, fits, depth
            ).items():
                trees[fit_id].append(Tree(levels, fits[fit_id].step_size * means))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for scored_rdd in cached_rdds:
            scored_rdd.unpersist()
    return trees


def fit_gbt_folds(
    shared: TrainingSet, trials: Sequence[tuple[GBTClassifier, int]], parallelism: int
) -> list[list[Tree]]:
    """Train one ensemble per (estimator, held-out fold) pair on the remaining folds.

    Every estimator must pass `can_share_passes`. Up to ``parallelism`` jobs run concurrently.
    """
    spark = shared.rows.sparkSession
    ship_package()
    bin_configs = [
        (fold, estimator.getMaxBins(), estimator.getSeed())
        for estimator, fold in trials
    ]
    threshold_jobs = {
        config: partial(_find_split_thresholds, shared, *config)
        for config in bin_configs
    }
    thresholds = dict(
        zip(threshold_jobs, run_together(spark, threshold_jobs.values(), parallelism))
    )
    bins = _Bins.between(thresholds.values())
    fits_by_size = defaultdict(dict)
    for fit_id, (estimator, fold) in enumerate(trials):
        candidates = bins.candidates(thresholds[bin_configs[fit_id]])
        size = estimator.getMaxDepth(), estimator.getMaxIter()
        fits_by_size[size][fit_id] = _FitState(
            fold, estimator.getStepSize(), candidates
        )
    blocks = _build_row_blocks(shared, bins).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        blocks.count()
        fit_jobs = [
            partial(_fit_boosted_trees, blocks, bins, fits, *size)
            for size, fits in fits_by_size.items()
        ]
        results = run_together(spark, fit_jobs, parallelism)
    finally:
        blocks.unpersist()
    ensembles = {
        fit_id: trees for result in results for fit_id, trees in result.items()
    }
    return [
        list(map(bins.on_values, ensembles[fit_id])) for fit_id in range(len(trials))
    ]


def _compute_leaf_stats(trees: Sequence[Tree], block: _RowBlock) -> np.ndarray:
    """Return the count, sum and sum of squares of the training residuals per tree and leaf."""
    leaf_stats, scores = [], None
    for tree in trees:
        leaf_ids, residuals = tree.nodes(block.binned), _compute_residuals(
            block.signs, scores
        )
        power_sums = [
            np.bincount(leaf_ids, residuals**power, len(tree.leaves))
            for power in range(3)
        ]
        leaf_stats.append(np.column_stack(power_sums))
        scores = tree.leaves.take(leaf_ids) + (0.0 if scores is None else scores)
    return np.array(leaf_stats)


def fit_gbt_on_all_rows(
    shared: TrainingSet, estimator: GBTClassifier
) -> GBTClassificationModel:
    """Fit a GBT model on the full training set. ``estimator`` must pass `can_share_passes`."""
    ship_package()
    single_fold = shared._replace(rows=shared.rows.withColumn("fold", F.lit(0)))
    thresholds = _find_split_thresholds(
        single_fold, _NO_FOLD, estimator.getMaxBins(), estimator.getSeed()
    )
    bins = _Bins.between([thresholds])
    fits = {
        0: _FitState(_NO_FOLD, estimator.getStepSize(), bins.candidates(thresholds))
    }
    blocks = _build_row_blocks(single_fold, bins).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        trees = _fit_boosted_trees(
            blocks, bins, fits, estimator.getMaxDepth(), estimator.getMaxIter()
        )[0]
        leaf_stats = blocks.map(partial(_compute_leaf_stats, trees)).treeReduce(
            operator.add
        )
    finally:
        blocks.unpersist()
    splits = [bins.on_values(tree).levels for tree in trees]
    return build_gbt_model(estimator, splits, leaf_stats, len(thresholds))


def predict_ensembles(
    ensembles: Mapping[str, Sequence[Tree]], df: DataFrame
) -> DataFrame:
    """Return the label and class-1 ``probability`` for each ``model`` and row of ``df``."""
    ship_package()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features = _to_feature_matrix(batch)
            for name, trees in ensembles.items():
                raw_score = sum(tree.scores(features) for tree in trees)
                probability = 1.0 / (1.0 + np.exp(-2.0 * raw_score))
                arrays = [batch[LABEL], pa.repeat(name, len(batch)), probability]
                yield pa.record_batch(arrays, [LABEL, "model", "probability"])

    features_df = df.select(
        df[LABEL].cast("int"), vector_to_array(FEATURES).alias(FEATURES)
    )
    return features_df.mapInArrow(
        score_batches, f"{LABEL} int, model string, probability double"
    )
