"""Recurrences: stateful scans that process each group in order, carrying state between rows.

Spark shuffles and sorts the rows and streams them through NumPy in Arrow batches. A task holds a
batch and the state of its last group, so it never has to buffer a whole group.

A hot group is split into slices that different tasks scan. Each slice must start from the end
state of the previous one. These states are first estimated from the last rows of each slice. All
slices are then scanned in parallel, each from its predecessor's latest end state, until the end
states converge. This fixed point is the result of a sequential scan. It takes one pass per slice
at worst, and a single pass if the influence of earlier state decays, as in an LSTM.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.operators.arrays import to_state_matrix, to_vectors
from cartcast.operators.ordering import SLICE, Ordering
from cartcast.runtime import materialize

# Optional input column with the initial state of the row's group. Null means all zeros.
START_STATE = "start_state"
# A step over a single group costs far more than a window function row, so slices are shorter.
STEP_COST = 10
# Number of trailing rows used to estimate a slice's end state.
WARMUP_ROWS = 1_000
# Absolute tolerance for comparing states, to allow for floating-point error.
STATE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Recurrence:
    """A stateful computation over the ordered rows of a group.

    Attributes:
        inputs: the columns that ``advance`` reads.
        state_size: the length of the state vector.
        advance: takes a batch of concatenated groups, their lengths and their start states.
            Returns an output vector per row and an end state per group.
        max_bytes: the maximum batch size passed to ``advance``, unless a single row is larger.
    """

    inputs: Sequence[str]
    state_size: int
    advance: Callable[
        [pa.RecordBatch, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
    ]
    max_bytes: int = 128 * 1024**2


def scan(
    rows: DataFrame,
    ordering: Ordering,
    recurrence: Recurrence,
    keep: Sequence[str] = (),
    last_only: bool = False,
) -> DataFrame:
    """Apply the recurrence to each group, returning all of its rows or only the last.

    The result has the group columns, the ``keep`` columns, the row's 1-based ``step`` and its
    ``output``. ``state`` holds the end state on the last row of a group and is null elsewhere.
    """
    keep_cols = list(dict.fromkeys([*ordering.partition, *keep]))
    required = {*keep_cols, *recurrence.inputs, START_STATE}
    arranged = ordering.arrange(rows).drop(
        *(name for name in rows.columns if name not in required)
    )
    scan_fn = partial(
        _scan_groups, recurrence=recurrence, key=ordering.partition, kept=keep_cols
    )
    if not ordering.has_hot_groups:
        return scan_fn(arranged, last_only)

    arranged = materialize(arranged)
    unsplit_results = scan_fn(
        arranged.where(F.isnull(SLICE)), last_only, key=list(ordering.group)
    )
    hot_results = _scan_slices(
        arranged.where(F.isnotnull(SLICE)), ordering, scan_fn, last_only
    )
    return unsplit_results.unionByName(hot_results).drop(SLICE)


def _scan_slices(
    arranged: DataFrame,
    ordering: Ordering,
    scan_fn: Callable[..., DataFrame],
    last_only: bool,
) -> DataFrame:
    """Scan the slices of hot groups until each starts from the previous slice's end state.

    Every broadcast here has one row per slice, and the ordering bounds the number of slices. A
    broadcast join also preserves the row order of ``arranged``.
    """
    key = ordering.partition
    slice_window = Window.partitionBy(*ordering.group).orderBy(SLICE)
    group_start = F.col(START_STATE) if START_STATE in arranged.columns else F.lit(None)
    state_changed = F.expr(
        f"""array_contains(
        zip_with(state, assumed, (a, b) -> a != b AND abs(a - b) > {STATE_TOLERANCE}), true)"""
    )

    end_states = materialize(scan_fn(arranged, last_only=True, tail=WARMUP_ROWS))
    while True:
        start_states = end_states.select(
            *key, F.lag("state").over(slice_window).alias("handed_on")
        )
        seeded = arranged.join(F.broadcast(start_states), key, "left")
        seeded = seeded.withColumn(
            START_STATE, F.coalesce("handed_on", group_start)
        ).drop("handed_on")
        scanned = materialize(scan_fn(seeded, last_only))
        previous_states = end_states.selectExpr(*key, "state AS assumed")
        end_states = scanned.where("state IS NOT NULL")
        if (
            end_states.join(F.broadcast(previous_states), key)
            .where(state_changed)
            .isEmpty()
        ):
            break

    slice_offsets = end_states.select(
        *key,
        (F.sum("step").over(slice_window) - F.col("step")).alias("steps_before"),
        F.isnull(F.lead("step").over(slice_window)).alias("is_final"),
    )
    results = scanned.join(F.broadcast(slice_offsets), key).withColumns(
        {
            "step": F.col("steps_before") + F.col("step"),
            "state": F.when(F.col("is_final"), F.col("state")),
        }
    )
    return (results.where("is_final") if last_only else results).drop(
        "steps_before", "is_final"
    )


def _scan_groups(
    arranged: DataFrame,
    last_only: bool,
    *,
    recurrence: Recurrence,
    key: list[str],
    kept: list[str],
    tail: int | None = None,
) -> DataFrame:
    """Apply the recurrence to each run of consecutive rows with the same key.

    If ``tail`` is set, process only the last ``tail`` rows of each run within a batch.
    """

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry_state, carry_steps = None, 0
        for batch, is_last in _flag_group_ends(
            _split_batches(batches, recurrence.max_bytes), key
        ):
            run_ids = np.cumsum(is_last) - is_last
            lengths = np.bincount(run_ids)
            offsets = np.cumsum(lengths) - lengths
            positions = np.arange(len(batch)) - offsets[run_ids]
            steps = positions + 1 + np.where(run_ids == 0, carry_steps, 0)
            start_states = _get_start_states(batch, offsets, recurrence.state_size)
            if carry_steps:
                start_states[0] = carry_state
            if tail:
                tail_mask = lengths[run_ids] - positions <= tail
                batch = batch.filter(tail_mask)
                lengths = np.minimum(lengths, tail)
                run_ids = run_ids[tail_mask]
                is_last = is_last[tail_mask]
                steps = steps[tail_mask]

            outputs, states = recurrence.advance(batch, lengths, start_states)
            carry_state = states[-1]
            carry_steps = 0 if is_last[-1] else steps[-1]
            results = (
                batch.select(kept)
                .append_column("step", pa.array(steps, pa.int64()))
                .append_column("output", to_vectors(outputs))
                .append_column(
                    "state", to_vectors(states).take(pa.array(run_ids, mask=~is_last))
                )
            )
            yield results.filter(is_last) if last_only else results

    if START_STATE in arranged.columns:
        # Spark takes quadratic time to convert a batch of null arrays, but not of empty ones.
        arranged = arranged.withColumn(START_STATE, F.coalesce(START_STATE, F.array()))
    result_fields = "step BIGINT, output ARRAY<DOUBLE>, state ARRAY<DOUBLE>"
    schema = f"{arranged.selectExpr(*kept).schema.toDDL()}, {result_fields}"
    return arranged.mapInArrow(scan_partition, schema)


def _split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.nbytes > max_bytes and (midpoint := len(batch) // 2):
            yield from _split_batches([batch[:midpoint], batch[midpoint:]], max_bytes)
        else:
            yield batch


def _flag_group_ends(
    batches: Iterable[pa.RecordBatch], key: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each batch with a mask of rows after which the key changes or the partition ends."""
    for batch, next_batch in pairwise(chain(batches, [None])):
        is_last = np.zeros(len(batch), dtype=bool)
        for name in key:
            column = batch[name]
            is_last[:-1] |= pc.not_equal(column[:-1], column[1:]).to_numpy(
                zero_copy_only=False
            )
            is_last[-1] |= next_batch is None or next_batch[name][0] != column[-1]
        yield batch, is_last


def _get_start_states(
    batch: pa.RecordBatch, offsets: np.ndarray, size: int
) -> np.ndarray:
    if START_STATE in batch.column_names:
        return to_state_matrix(batch[START_STATE].take(offsets), size)
    return np.zeros((len(offsets), size))
