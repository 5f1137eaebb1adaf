"""Named training matrices defined as views over one table, which is cached as an RDD of NumPy blocks.

A model search fits hundreds of models on different folds, encodings and feature subsets of the same rows.
Each row is stored once, and a matrix is a transformation that tasks apply to the stored blocks. A single
Spark aggregation then computes a statistic for many matrices, so their models are updated in the same pass.

This is the only use of the RDD API: cached blocks are passed to NumPy directly, whereas a cached DataFrame
would be converted to Arrow again on every pass.
"""

import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import batched
from operator import add
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tallywell.functions.sql import array_of, project, quote
from tallywell.operators.vectors import as_list_array, as_matrix
from tallywell.session import MAX_CONCURRENT_JOBS, run_concurrently, get_shared_folder

BLOCK_ROWS = 10_000
BLOCKS_PER_BATCH = 2
MAX_PARTITION_BYTES = 128 * 2**20
MERGE_FAN_IN = 16

type Name = Hashable


class Block(NamedTuple):
    """A block of rows from one matrix. ``copies`` holds frequency weights; ``margins`` is used by boosting."""

    key: np.ndarray
    label: np.ndarray
    copies: np.ndarray
    x: np.ndarray
    held_out: bool = False
    margins: np.ndarray | None = None

    @classmethod
    def of(cls, rows: pa.Table) -> "Block":
        """Build a block from the ``key``, ``label``, ``copies`` and ``vector`` columns."""
        row_arrays = (rows[name].to_numpy() for name in ("key", "label", "copies"))
        return cls(*row_arrays, np.asfortranarray(as_matrix(rows["vector"])))

    def rows(self, chosen: np.ndarray) -> "Block":
        """Return the rows at the given indices."""
        x = self.x.T.take(chosen, axis=1).T
        return Block(
            self.key[chosen], self.label[chosen], self.copies[chosen], x, self.held_out
        )

    def columns(self, chosen: Sequence[int]) -> "Block":
        return self._replace(x=self.x[:, chosen])

    def hashes(self, *seeds: int) -> np.ndarray:
        """Return a 64-bit hash per row that depends only on the row key and the seeds (SplitMix64)."""
        mixed = (
            self.key.view(np.uint64) + np.uint64(hash(seeds) % 2**64)
        ) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        return mixed ^ (mixed >> np.uint64(31))

    def uniform(self, *seeds: int) -> np.ndarray:
        """Map the row ``hashes`` to uniform values in [0, 1)."""
        return (self.hashes(*seeds) >> np.uint64(11)).view(np.int64) * 2.0**-53


@dataclass(frozen=True, eq=False)
class View:
    """A transformation that derives a matrix's blocks from its parent's, or from the stored blocks if it has none.

    If ``splits`` is set, ``step(held_out, block)`` produces both the training and held-out splits from the
    input's training split. A view whose step applies another view sets ``wraps`` and inherits that view's lineage.
    """

    step: Callable[..., Block | None]
    parent: "View | None" = None
    splits: bool = False
    wraps: "View | None" = None

    @property
    def lineage(self) -> list["View"]:
        upstream = self.parent or self.wraps
        return [*upstream.lineage, self] if upstream else [self]

    def blocks(self, stored: list, held_out: bool, cache: dict) -> list[Block]:
        """Compute one split's blocks in a task. Related views share ``cache``: one result per depth and split."""
        cache_key = len(self.lineage), held_out
        if cache_key not in cache or cache[cache_key][0] is not self:
            inputs = (
                self.parent.blocks(stored, held_out and not self.splits, cache)
                if self.parent
                else stored
            )
            outputs = map(
                partial(self.step, held_out) if self.splits else self.step, inputs
            )
            cache[cache_key] = self, [
                block._replace(held_out=held_out)
                for block in outputs
                if block and len(block.key)
            ]
        return cache[cache_key][1]


@dataclass(frozen=True)
class Matrices:
    """An RDD of blocks and the named views over it. ``classes`` is 0 for regression.

    If the RDD has too few partitions to saturate the cluster, the matrices are assigned round-robin to
    ``lanes``, groups whose Spark jobs run concurrently.
    """

    spark: SparkSession
    stored: RDD
    views: Mapping[Name, View]
    classes: int
    lanes: int = 1

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        stored: RDD,
        extractors: Mapping[Name, Callable],
        num_classes: int,
    ) -> "Matrices":
        """Create matrices that read each split from the stored elements with ``extractor(held_out, element)``."""
        num_lanes = spark.sparkContext.defaultParallelism // max(
            stored.getNumPartitions(), 1
        )
        views = {
            name: View(extractor, splits=True) for name, extractor in extractors.items()
        }
        return cls(
            spark,
            stored,
            views,
            num_classes,
            min(max(num_lanes, 1), MAX_CONCURRENT_JOBS),
        )

    @classmethod
    def from_frame(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        key_col: str,
        num_classes: int,
        concurrent_fits: int = 1,
        copies: str = "1",
        block_rows: int = BLOCK_ROWS,
    ) -> "Matrices":
        """Build a single matrix, named 0, from a DataFrame with a ``label`` column and finite features.

        It is partitioned for fitting ``concurrent_fits`` models at a time. Block assignment and row order are
        pseudorandom and depend only on the keys, not on the cluster.
        """
        num_rows = df.count()
        num_blocks = max(math.ceil(num_rows / block_rows), 1)
        columns = {
            "block_no": f"int(pmod(xxhash64({quote(key_col)}), {num_blocks}))",
            "place": f"xxhash64({quote(key_col)}, 1)",
            "key": f"bigint({quote(key_col)})",
            "label": "tinyint(label)" if num_classes else "double(label)",
            "copies": f"bigint({copies})",
            "vector": array_of(feature_cols),
        }
        stored = build_block_rdd(
            project(df, derived=columns),
            _build_finite_block,
            num_blocks,
            8 * len(feature_cols) * num_rows,
            concurrent_fits,
        )
        return cls.over(df.sparkSession, stored, {0: _get_training_block}, num_classes)

    def derive(
        self, transforms: Mapping[Name, tuple[Name, Callable[[Block], Block]]]
    ) -> "Matrices":
        """Derive lazily evaluated matrices, each defined by its parent's name and a block transformation."""
        return self._offspring(transforms, splits=False)

    def split(
        self, splitters: Mapping[Name, tuple[Name, Callable[[bool, Block], Block]]]
    ) -> "Matrices":
        """Like ``derive``, but each function selects the held-out or training rows from a parent's training block."""
        return self._offspring(splitters, splits=True)

    def select(self, columns: Mapping[Name, Sequence[int]]) -> "Matrices":
        """Return the named matrices, each restricted to the given columns."""
        return self.derive(
            {
                name: (name, partial(Block.columns, chosen=indices))
                for name, indices in columns.items()
            }
        )

    def with_stored_columns(
        self, column_fns: Mapping[Name, Callable[[np.ndarray], np.ndarray]]
    ) -> "Matrices":
        """Return all matrices, appending a column computed from the existing features to each named one.

        Unlike a derived column, it is stored with the blocks, so it is not recomputed once they are cached.
        """
        views = {name: self.views[name] for name in self._related_together(column_fns)}
        extended_views = {
            name: View(
                partial(_read_with_extra_feature, name, view), splits=True, wraps=view
            )
            for name, view in self.views.items()
        }
        return replace(
            self,
            stored=self.stored.map(partial(_Annotated.of, views, column_fns)),
            views=extended_views,
        )

    def renamed(self, old_names: Mapping[Name, Name]) -> "Matrices":
        """Rename matrices using a new-to-old name mapping. A matrix may have several aliases."""
        return replace(
            self,
            views={name: self.views[old_name] for name, old_name in old_names.items()},
        )

    @contextmanager
    def cached(self) -> Iterator["Matrices"]:
        """Cache the blocks for the duration of the context, with a checkpoint to recover from executor loss."""
        try:
            yield self.persist(checkpoint=True)
        finally:
            self.stored.unpersist()

    def persist(self, checkpoint: bool = False) -> "Matrices":
        self.stored.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if checkpoint:
            get_shared_folder(self.spark)
            self.stored.checkpoint()
            self.stored.count()
        return self

    def materialised(self, names: Iterable[Name]) -> "Matrices":
        """Materialise each named matrix's training split as separate blocks, for learners with per-row state."""
        read = self._reader(names := list(names), [False])
        stored = self.stored.mapPartitions(
            lambda part: ((name, b) for name, blocks in read(part) for b in blocks)
        )
        return replace(
            self,
            stored=stored,
            views={
                name: View(partial(_get_named_block, name), splits=True)
                for name in names
            },
        )

    def in_lanes[T, R](
        self,
        items: Mapping[Name, T],
        func: Callable[["Matrices", dict[Name, T]], dict[Name, R]],
    ) -> dict[Name, R]:
        """Distribute the named matrices across lanes, run ``func`` on each lane concurrently and merge the results."""
        names = self._related_together(items)
        if (num_lanes := min(self.lanes, len(names))) <= 1:
            return func(self, {name: items[name] for name in names}) if names else {}
        lane_matrices = replace(self, lanes=self.lanes // num_lanes)
        batches = (
            {name: items[name] for name in names[lane::num_lanes]}
            for lane in range(num_lanes)
        )
        results = reduce(
            dict.__or__,
            run_concurrently(
                self.spark, (partial(func, lane_matrices, batch) for batch in batches)
            ),
        )
        return {name: results[name] for name in items if name in results}

    def aggregate[State](
        self,
        states: Mapping[Name, State],
        measure: Callable[[State, Block], Any],
        finish: Callable[[State, Any], Any] = lambda state, total: total,
        merge: Callable[[Any, Any], Any] = add,
        held_out: bool = False,
    ) -> dict[Name, Any]:
        """Aggregate each named, non-empty matrix in one pass and return ``finish(state, total)`` for each.

        ``measure`` computes a statistic per block, and ``merge`` combines these into the total. The statistic's
        size must not depend on the row count. Held-out rows are included only if ``held_out`` is set.
        """

        def aggregate_lane(
            lane: Matrices, states: dict[Name, State]
        ) -> dict[Name, Any]:
            read = lane._reader(states, sorted({False, held_out}))
            partition_fn = partial(_aggregate_partition, states, read, measure, merge)

            def finalise_entry(entry: tuple[Name, Any]) -> tuple[Name, Any]:
                return entry[0], finish(states[entry[0]], entry[1])

            partials = lane.stored.mapPartitions(partition_fn)
            num_partitions = lane.stored.getNumPartitions()
            if num_partitions <= 1:
                return dict(partials.map(finalise_entry).collect())
            if len(states) > 1:
                return _reduce_by_name(lane.stored, states, partition_fn, merge, finish)
            combine = partial(_merge_entries, merge)
            depth = math.ceil(math.log(num_partitions, MERGE_FAN_IN))
            total = partials.treeAggregate(None, combine, combine, depth)
            return dict([finalise_entry(total)] if total else [])

        return self.in_lanes(states, aggregate_lane)

    def iterate[State](
        self,
        states: Mapping[Name, State],
        measure: Callable[[State, Block], Any],
        update: Callable[[State, Any], State],
        merge: Callable[[Any, Any], Any] = add,
        passes: float = math.inf,
    ) -> dict[Name, State]:
        """Repeat ``aggregate`` until every state is ``finished``, for at most ``passes`` iterations.

        A single partition has no partial aggregates to exchange, so in that case each lane iterates within one job.
        """

        def iterate_in_single_job(
            lane: Matrices, states: dict[Name, State]
        ) -> dict[Name, State]:
            read = lane._reader(states, [False], whole=True)

            def iterate_partition(part: Iterable) -> Iterator[tuple[Name, State]]:
                for name, blocks in read(part):
                    state, iteration = states[name], 0
                    while iteration < passes and not state.finished:
                        state = update(
                            state, reduce(merge, map(partial(measure, state), blocks))
                        )
                        iteration = iteration + 1
                    yield name, state

            return dict(lane.stored.mapPartitions(iterate_partition).collect())

        if self.stored.getNumPartitions() <= 1:
            return self.in_lanes(states, iterate_in_single_job)
        states, iteration = dict(states), 0
        while iteration < passes and (
            unfinished := [name for name, state in states.items() if not state.finished]
        ):
            active_states = {name: states.pop(name) for name in unfinished}
            states, iteration = (
                states | self.aggregate(active_states, measure, update, merge),
                iteration + 1,
            )
        return states

    def to_frame(self, names: Sequence[Name], held_out: bool) -> DataFrame:
        """Return one split as columns ``group`` (index in ``names``), ``id``, ``label``, ``copies`` and ``vector``."""
        group_ids = {name: group_id for group_id, name in enumerate(names)}
        read = self._reader(names, [held_out])

        def serialise_blocks(part: Iterable) -> Iterator[tuple[int, bytes]]:
            return (
                (group_ids[name], pickle.dumps(block))
                for name, blocks in read(part)
                for block in blocks
            )

        def deserialise_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                block = pickle.loads(entry["block"])
                yield pa.record_batch(
                    {
                        "group": np.full(len(block.key), entry["group"], np.int32),
                        "id": block.key,
                        "label": block.label.astype(np.int32),
                        "copies": block.copies,
                        "vector": as_list_array(block.x.astype(float)),
                    }
                )

        serialised_df = self.spark.createDataFrame(
            self.stored.mapPartitions(serialise_blocks), "group int, block binary"
        )
        return serialised_df.mapInArrow(
            deserialise_blocks,
            "group int, id bigint, label int, copies bigint, vector array<double>",
        )

    def _offspring(
        self, transforms: Mapping[Name, tuple[Name, Callable]], splits: bool
    ) -> "Matrices":
        valid_transforms = (
            (name, parent, step)
            for name, (parent, step) in transforms.items()
            if parent in self.views
        )
        return replace(
            self,
            views={
                name: View(step, self.views[parent], splits)
                for name, parent, step in valid_transforms
            },
        )

    def _related_together(self, names: Iterable[Name]) -> list[Name]:
        """Sort names by lineage so that views with a common ancestor are adjacent. Unknown names are dropped."""
        view_order: dict[View, int] = {}
        known_names = (name for name in names if name in self.views)
        return sorted(
            known_names,
            key=lambda name: [
                view_order.setdefault(view, len(view_order))
                for view in self.views[name].lineage
            ],
        )

    def _reader(
        self, names: Iterable[Name], held_out_flags: Sequence[bool], whole: bool = False
    ) -> Callable[[Iterable], Iterator[tuple]]:
        """Return a partition reader that yields ``(name, blocks)``, loading small batches unless ``whole`` is set."""
        return partial(
            _read_partition,
            {name: self.views[name] for name in self._related_together(names)},
            held_out_flags,
            whole,
        )


def build_block_rdd[T](
    rows: DataFrame,
    build_block: Callable[[pa.Table], T],
    num_blocks: int,
    total_bytes: int,
    concurrent_fits: int,
) -> RDD[T]:
    """Build an RDD with one element per ``block_no`` below ``num_blocks``, by applying ``build_block`` to its rows.

    Uses enough partitions to keep each within the memory limit, or more if ``concurrent_fits`` would leave cores idle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(
            math.ceil(total_bytes / MAX_PARTITION_BYTES),
            num_cores // max(concurrent_fits, 1),
            1,
        ),
        num_blocks,
    )
    grouped = rows.repartitionById(num_partitions, "block_no").groupBy("block_no")
    serialised_df = grouped.applyInArrow(
        lambda table: pa.table({"block": [pickle.dumps(build_block(table))]}),
        "block binary",
    )
    return serialised_df.rdd.map(lambda row: pickle.loads(row.block))


def add_each(a: tuple, b: tuple) -> tuple:
    """Merge two tuples of partial aggregates by element-wise addition."""
    return tuple(map(add, a, b))


def _read_partition(
    views: Mapping[Name, View],
    held_out_flags: Sequence[bool],
    whole: bool,
    part: Iterable,
) -> Iterator[tuple[Name, list[Block]]]:
    for stored in map(list, [part] if whole else batched(part, BLOCKS_PER_BATCH)):
        cache = {}
        for name, view in views.items():
            if blocks := [
                block
                for held_out in held_out_flags
                for block in view.blocks(stored, held_out, cache)
            ]:
                yield name, blocks


class _Annotated(NamedTuple):
    """A stored element with extra ``columns`` keyed by matrix and split. ``latest`` is its task-local view cache."""

    element: Any
    columns: dict[tuple[Name, bool], np.ndarray]
    latest: dict

    @classmethod
    def of(
        cls,
        views: Mapping[Name, View],
        column_fns: Mapping[Name, Callable],
        element: Any,
    ) -> "_Annotated":
        columns = {
            (name, block.held_out): column_fns[name](block.x).astype(block.x.dtype)
            for name, blocks in _read_partition(views, [False, True], True, [element])
            for block in blocks
        }
        return cls(element, columns, {})


def _read_with_extra_feature(
    name: Name, view: View, held_out: bool, stored: _Annotated
) -> Block | None:
    block = next(iter(view.blocks([stored.element], held_out, stored.latest)), None)
    column = stored.columns.get((name, held_out))
    return (
        block if column is None else block._replace(x=np.vstack([block.x.T, column]).T)
    )


def _aggregate_partition(
    states: Mapping, read: Callable, measure: Callable, merge: Callable, part: Iterable
) -> Iterator[tuple]:
    totals = {}
    for name, blocks in read(part):
        for block_stats in map(partial(measure, states[name]), blocks):
            totals[name] = (
                merge(totals[name], block_stats) if name in totals else block_stats
            )
    return ((name, totals.pop(name)) for name in states if name in totals)


def _reduce_by_name(
    stored: RDD,
    states: Mapping,
    partition_fn: Callable,
    merge: Callable,
    finish: Callable,
) -> dict:
    """Aggregate with ``reduceByKey``, releasing broadcasts and shuffle files eagerly as a search creates thousands.

    Each task deserialises its own copy of the states, so a retry never sees state modified by an earlier attempt.
    """
    serialised_states = {
        name: cloudpickle.dumps(state) for name, state in states.items()
    }
    broadcast_fn = stored.context.broadcast(cloudpickle.dumps(partition_fn))
    broadcast_states = stored.context.broadcast(serialised_states)
    partials = stored.mapPartitions(lambda part: pickle.loads(broadcast_fn.value)(part))
    totals = partials.reduceByKey(merge, min(stored.getNumPartitions(), len(states)))
    results_rdd = totals.map(
        lambda entry: (
            entry[0],
            finish(pickle.loads(broadcast_states.value[entry[0]]), entry[1]),
        )
    )
    results = dict(results_rdd.collect())
    # Cleanup stops at a cached RDD. If the blocks are uncached, it would also delete a shuffle other passes still read.
    if stored.is_cached:
        results_rdd.cleanShuffleDependencies()
    broadcast_fn.destroy()
    broadcast_states.destroy()
    return results


def _merge_entries(merge: Callable, a: tuple | None, b: tuple | None) -> tuple | None:
    return (a[0], merge(a[1], b[1])) if a and b else a or b


def _build_finite_block(rows: pa.Table) -> Block:
    block = Block.of(rows.sort_by("place"))
    if not np.isfinite(block.x).all():
        raise ValueError(
            "Training rows must have finite features; cleaning.screen shows where they don't."
        )
    return block


def _get_training_block(held_out: bool, block: Block) -> Block | None:
    return None if held_out else block


def _get_named_block(
    name: Name, held_out: bool, entry: tuple[Name, Block]
) -> Block | None:
    return entry[1] if entry[0] == name and not held_out else None
