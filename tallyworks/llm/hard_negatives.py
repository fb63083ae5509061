"""Mine contrastive training triplets: an anchor, a similar row with the same label, and a hard negative with another.

Vectors are quantised to integers, so scores are exact and independent of summation order. Anchors and candidates are
each hash-partitioned by id into blocks of bounded size. A task takes one block of each, multiplies them tile by tile
with Strassen's algorithm, and emits only small top-k heaps, which Spark then merges. One search finds the positives,
and a second finds the negatives in a score window below each positive.

The search is exact, so it costs O(anchors * rows). No rows are broadcast or collected, and frequent labels or vectors
do not cause partition skew.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import concat_ranges, release_memory, stream_groups
from tallyworks.llm.heaps import HIGHEST, LOWEST, WindowHeaps, merge_heaps
from tallyworks.llm.strassen import strassen_product
from tallyworks.operators.rows import first_row_per_key
from tallyworks.sources.tables import checkpoint

_HEAP_ENTRY = ["anchor_id", "positive_id", "positive_score", "score", "vec_id"]
_TASKS_PER_CORE = 64


@dataclass(frozen=True)
class MiningConfig:
    """Positives per anchor, negatives per positive, and the negative score window in percent of the positive's score.

    Each component x is quantised to ``floor(scale * x)``. The block and tile settings bound task memory and do not
    affect results.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256

    anchor_block_bytes: int = 16 << 20
    candidate_block_bytes: int = 48 << 20
    tile_anchors: int = 128
    tile_candidates: int = 512
    tile_components: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.low_percent <= self.high_percent <= 100
        ):
            raise ValueError(f"Out of range: {self}")


class _Block:
    """Rows sorted by label, whose vectors are sliced into tiles on demand."""

    def __init__(self, batch: pa.RecordBatch):
        self.rows = batch.sort_by("label")
        self.ids, self.labels = (
            self.rows["vec_id"].to_numpy(),
            self.rows["label"].to_numpy(),
        )
        self.components, self.offsets = (
            self.rows["vector"].values.to_numpy(),
            self.rows["vector"].offsets.to_numpy(),
        )
        self.lengths = np.diff(self.offsets)

    def tile(self, rows: slice, start: int, width: int) -> np.ndarray:
        """Return ``width`` components from ``start`` for the given rows, zero-padding shorter vectors."""
        lengths = np.clip(self.lengths[rows] - start, 0, width)
        tile = np.zeros((len(lengths), width), np.int64)
        tile[np.arange(width) < lengths[:, None]] = self.components[
            concat_ranges(self.offsets[rows] + start, lengths)
        ]
        return tile


def _tile_slices(start: int, stop: int, size: int) -> list[slice]:
    return [
        slice(offset, min(offset + size, stop)) for offset in range(start, stop, size)
    ]


def _compute_scores(
    anchors: _Block,
    these: slice,
    candidates: _Block,
    candidate_slice: slice,
    config: MiningConfig,
) -> np.ndarray:
    scores = np.zeros(
        (these.stop - these.start, candidate_slice.stop - candidate_slice.start),
        np.int64,
    )
    for dim_slice in _tile_slices(
        0,
        min(anchors.lengths[these].max(), candidates.lengths[candidate_slice].max()),
        config.tile_components,
    ):
        dim_span = dim_slice.start, dim_slice.stop - dim_slice.start
        scores += strassen_product(
            anchors.tile(these, *dim_span),
            candidates.tile(candidate_slice, *dim_span).T,
        )
    return scores


def _build_positive_heaps(
    anchors: _Block, these: slice, candidates: _Block, config: MiningConfig
) -> list:
    """Find the top positives for the anchor slice ``these``, scoring only candidates within its label range."""
    ids = anchors.ids[these]
    labels = anchors.labels[these]
    heaps = WindowHeaps(
        np.full(len(ids), LOWEST), np.full(len(ids), HIGHEST), config.positives
    )
    for candidate_slice in _tile_slices(
        *np.searchsorted(candidates.labels, [labels[0], labels[-1] + 1]),
        config.tile_candidates,
    ):
        eligible = (labels[:, None] == candidates.labels[candidate_slice]) & (
            ids[:, None] != candidates.ids[candidate_slice]
        )
        heaps.merge(
            _compute_scores(anchors, these, candidates, candidate_slice, config),
            candidates.ids[candidate_slice],
            eligible,
        )
    anchor_idx, scores, positive_ids = heaps.entries()
    return [ids[anchor_idx], positive_ids, scores, scores, positive_ids]


def _build_window_heaps(
    anchors: _Block, these: slice, candidates: _Block, config: MiningConfig
) -> list:
    positives = anchors.rows["positives"][these]
    anchor_idx = pc.list_parent_indices(positives).to_numpy()
    positive_ids, positive_scores = (
        field.to_numpy() for field in positives.flatten().flatten()
    )
    low = np.array(
        [-(-score * config.low_percent // 100) for score in positive_scores.tolist()],
        np.int64,
    )
    high = np.array(
        [score * config.high_percent // 100 for score in positive_scores.tolist()],
        np.int64,
    )

    heaps = WindowHeaps(low, high, config.negatives)
    labels = anchors.labels[these][anchor_idx]
    for candidate_slice in _tile_slices(0, len(candidates.ids), config.tile_candidates):
        eligible = labels[:, None] != candidates.labels[candidate_slice]
        heaps.merge(
            _compute_scores(anchors, these, candidates, candidate_slice, config)[
                anchor_idx
            ],
            candidates.ids[candidate_slice],
            eligible,
        )
    window, score, negative_ids = heaps.entries()
    return [
        anchors.ids[these][anchor_idx[window]],
        positive_ids[window],
        positive_scores[window],
        score,
        negative_ids,
    ]


def _search_cells(
    fill: Callable, config: MiningConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cell_batches in stream_groups(batches, "cell"):
        rows = pa.concat_batches(list(cell_batches))
        rows = rows.drop_columns("label").append_column(
            "label", rows["label"].dictionary_encode().indices
        )
        anchors = _Block(rows.filter(rows["is_anchor"]))
        candidates = _Block(rows.filter(pc.invert(rows["is_anchor"])))
        for anchor_slice in _tile_slices(0, len(anchors.ids), config.tile_anchors):
            yield pa.record_batch(
                fill(anchors, anchor_slice, candidates, config), _HEAP_ENTRY
            )
    release_memory()


@dataclass(frozen=True)
class _Grid:
    """A blocked cross join, with one cell for each pair of anchor block and candidate block."""

    anchor_blocks: int
    candidate_blocks: int
    config: MiningConfig

    @classmethod
    def over(cls, df: DataFrame, config: MiningConfig) -> "_Grid":
        """Build the smallest grid that respects the block size limits and has at least one cell per core."""
        size = 8 * F.size("vector").cast("long") + 64
        norm = F.sqrt(
            F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        )
        anchor_size, anchor_norm = (
            F.when(F.col("is_anchor"), metric) for metric in (size, norm)
        )
        aggregates = F.sum(anchor_size), F.sum(size), F.max(anchor_norm) * F.max(norm)
        anchor_bytes, total_bytes, score_bound = df.agg(
            *map(F.zeroifnull, aggregates)
        ).first()
        if score_bound >= HIGHEST:
            raise OverflowError(
                f"Scores may not fit in 64 bits at a scale of {config.scale}. Choose a smaller one."
            )
        anchor_blocks = max(math.ceil(anchor_bytes / config.anchor_block_bytes), 1)
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        candidate_blocks = math.ceil(
            max(total_bytes / config.candidate_block_bytes, n_cores / anchor_blocks)
        )
        return cls(anchor_blocks, candidate_blocks, config)

    def search(
        self, anchors: DataFrame, candidates: DataFrame, fill: Callable
    ) -> DataFrame:
        """Run the heap builder ``fill`` on every cell and return the resulting heap entries."""

        def assign_cells(
            df: DataFrame,
            block_col: str,
            n_blocks: int,
            replica_col: str,
            n_replicas: int,
        ) -> DataFrame:
            bucketed = df.withColumn(
                block_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))
            )
            return bucketed.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )

        row_axis = ("line", self.anchor_blocks)
        col_axis = ("column", self.candidate_blocks)
        replicated_candidates = assign_cells(
            candidates.withColumn("is_anchor", F.lit(False)), *col_axis, *row_axis
        )
        combined = assign_cells(anchors, *row_axis, *col_axis).unionByName(
            replicated_candidates, allowMissingColumns=True
        )
        cells = combined.withColumn(
            "cell", F.col("line") * self.candidate_blocks + F.col("column")
        ).drop("line", "column")

        n_cores = anchors.sparkSession.sparkContext.defaultParallelism
        n_partitions = min(
            self.anchor_blocks * self.candidate_blocks, _TASKS_PER_CORE * n_cores
        )
        partitioned = cells.repartitionById(
            n_partitions, (F.col("cell") % n_partitions).cast("int")
        ).sortWithinPartitions("cell")
        schema = ", ".join(f"{name} long" for name in _HEAP_ENTRY)
        return partitioned.mapInArrow(partial(_search_cells, fill, self.config), schema)


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    quantised = embeddings.filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite
    ).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        "label",
        F.transform(components, lambda x: F.floor(scale * x)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    return first_row_per_key(
        quantised, ["vec_id"], ["label", "vector", F.desc("is_anchor")]
    )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets from labelled embeddings.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    A row's score is its inner product with the anchor. Rows are ranked by descending score, then ascending ``vec_id``.
    Positives are the top other rows with the anchor's ``label``. Each positive's negatives are the top rows with a
    different label that score within the configured percentages of its score, inclusive. A positive that scores below
    0 therefore has no negatives.

    Rows are dropped if their id, label or ``embedding`` is null, or if a component is null or not finite. Rows are
    deduplicated by id, keeping the smallest label and then vector. Shorter vectors are zero-padded, other columns are
    ignored, and empty input gives empty output. Raises ``OverflowError`` if scores could exceed 64 bits.
    """
    vectors = checkpoint(_prepare_embeddings(embeddings, is_anchor, config.scale))
    anchors = vectors.filter("is_anchor")
    grid = _Grid.over(vectors, config)

    positives = merge_heaps(
        grid.search(anchors, vectors, _build_positive_heaps),
        ["anchor_id"],
        config.positives,
    )
    positive_list = F.collect_list(F.struct("positive_id", "positive_score")).alias(
        "positives"
    )
    anchors_with_positives = anchors.join(
        positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(positive_list),
        "vec_id",
    )
    negatives = merge_heaps(
        grid.search(anchors_with_positives, vectors, _build_window_heaps),
        ["anchor_id", "positive_id"],
        config.negatives,
    )
    return negatives.selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
