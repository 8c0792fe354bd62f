"""Exponential moving averages (EMAs) over the full history of a series, using built-in window functions.

The EMA at a row weights the value ``i`` rows back by ``decay ** i`` and divides by the sum of the weights. Nulls
count towards ``i`` but contribute nothing, so the EMA is forward-filled over them.

Scaling every weight by the same factor leaves the EMA unchanged, which turns the recurrence into two
cumulative sums with growing weights. To avoid overflow, the sums restart in each chunk, and each chunk adds
the decayed sums of all earlier chunks.

When a series is split, each block also needs the state from earlier blocks: their weighted total, total weight
and latest EMA. The block-local sums are staged once, the states are derived by aggregating that narrow
table, and the main plan only looks them up, so it still needs just one scan and one shuffle.

Rows with a state column are too wide for that chain of windows and sorts. Resuming from a state therefore
evaluates the recurrence on each block as an array, propagating state between blocks in the same way.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    lag,
    last,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow.functions.numeric import sum_columns
from barflow.operators.blocks import BLOCK_COLUMN, IS_OWNED_COLUMN, UNSPLIT_BLOCK
from barflow.operators.frames import record
from barflow.operators.series import Series
from barflow.workspace import stage

MACD_COLUMNS = ("ema_12", "ema_26", "macd", "macd_signal", "macd_histogram")
# Per EMA: the weighted total and total weight, both decayed to the next row, and the latest EMA value.
STATE_TYPE = "array<array<double>>"

Spans = Mapping[str, float]

# Within a chunk, weights grow by at least this factor and at most its fourth power.
_CHUNK_GROWTH = 1e30
_STEP = "_step"
_START = "_start"
_CARRY = "_carry"
_PARTS = ("total", "weight")


def with_ema(series: Series, column: str, spans: Spans) -> Series:
    """Add EMAs of ``column``; ``spans`` maps each output column name to its span."""
    local_sums = _with_block_sums(
        _with_block_row_numbers(series, lit(None)), column, spans
    )
    block_states = (
        _propagate_block_states(
            _get_final_block_sums(_stage_block_sums(local_sums, spans), spans), spans
        )
        if series.is_cut
        else None
    )
    return _select_columns(
        _with_exponential_means(local_sums, spans, block_states),
        [*series.rows.columns, *spans],
    )


def with_macd(
    series: Series,
    column: str = "close",
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    state: str | None = None,
) -> Series:
    """Add ``ema_<fast>``, ``ema_<slow>``, their difference ``macd``, ``macd_signal`` and ``macd_histogram``.

    To resume an earlier computation, set ``state`` to the name of a ``STATE_TYPE`` column. It holds each series'
    initial state, or null, and is overwritten with the state after each row.
    """
    ema_spans = {f"ema_{fast}": fast, f"ema_{slow}": slow}
    signal_spans = {"macd_signal": signal}
    macd_line = {"macd": col(f"ema_{fast}") - col(f"ema_{slow}")}
    histogram = {"macd_histogram": col("macd") - col("macd_signal")}
    output_columns = [
        *series.rows.columns,
        *ema_spans,
        *macd_line,
        *signal_spans,
        *histogram,
    ]
    if state:
        ema_columns = {
            name: col(state)[index][2]
            for index, name in enumerate(ema_spans | signal_spans)
        }
        resumed = _with_macd_states(
            series, column, ema_spans | signal_spans, state
        ).with_columns(ema_columns)
        return _select_columns(
            resumed.with_columns(macd_line).with_columns(histogram), output_columns
        )

    def with_macd_line(local_sums: Series, block_states: DataFrame | None) -> Series:
        return _with_exponential_means(
            local_sums, ema_spans, block_states
        ).with_columns({**macd_line, _START: lit(None).cast(STATE_TYPE)})

    local_sums, ema_states, signal_states = (
        _with_block_sums(_with_block_row_numbers(series, lit(None)), column, ema_spans),
        None,
        None,
    )
    if series.is_cut:
        blocks = _stage_block_sums(local_sums, ema_spans)
        ema_states = _propagate_block_states(
            _get_final_block_sums(blocks, ema_spans), ema_spans
        )
        signal_states = _propagate_block_states(
            _compute_decayed_sums(
                with_macd_line(blocks, ema_states), "macd", signal_spans
            ),
            signal_spans,
        )
    local_sums = _with_block_sums(
        with_macd_line(local_sums, ema_states), "macd", signal_spans, has_gaps=False
    )
    return _select_columns(
        _with_exponential_means(local_sums, signal_spans, signal_states).with_columns(
            histogram
        ),
        output_columns,
    )


def _with_macd_states(series: Series, column: str, spans: Spans, state: str) -> Series:
    """Overwrite each series' initial state in the ``state`` column with the state after each row."""
    block_keys = [*series.plan.keys, BLOCK_COLUMN]
    scan_block = _make_macd_scan(column, series.plan.order, spans)

    def summarize_block(block: pa.Table) -> pa.Table:
        sums = {
            name: pa.array([value], pa.float64())
            for name, value in scan_block(block)[1].items()
        }
        return pa.table(
            {name: block[name][:1] for name in (*block_keys, _START)} | sums
        )

    def compute_row_states(block: pa.Table) -> pa.Table:
        states = pa.array(scan_block(block)[0].ravel(), from_pandas=True)
        for size in (3, len(spans)):
            states = pa.ListArray.from_arrays(
                np.arange(0, len(states) + 1, size, dtype=np.int32), states
            )
        return block.set_column(block.column_names.index(_START), _START, states)

    def apply_per_block(
        df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType
    ) -> DataFrame:
        # Timestamps arrive in the session time zone, but must be returned in UTC.
        arrow_schema = to_arrow_schema(schema.toNullable())
        return df.groupBy(*block_keys).applyInArrow(
            lambda block: func(block).cast(arrow_schema), schema.toNullable()
        )

    def with_initial_state(blocks: Series, block_states: DataFrame | None) -> DataFrame:
        if block_states is None:
            return blocks.rows
        initial_state = coalesce(col(_CARRY)["states"], _START)
        return (
            blocks.with_block_facts(block_states, _CARRY)
            .rows.withColumn(_START, initial_state)
            .drop(_CARRY)
        )

    series, block_states = (
        series.with_columns({_START: col(state).cast(STATE_TYPE)}).drop(state),
        None,
    )
    if series.is_cut:
        split_df = series.without_overlap().rows.where(
            col(BLOCK_COLUMN) != UNSPLIT_BLOCK
        )
        blocks = replace(
            series,
            rows=stage(
                split_df.select(
                    *block_keys, *series.plan.order, IS_OWNED_COLUMN, column, _START
                ),
                "cut-series",
            ),
        )
        fields = [
            "length",
            *[f"{name}_{part}" for name in spans for part in ("step", *_PARTS)],
        ]
        schema = (
            blocks.rows.select(*block_keys, _START)
            .withColumns(dict.fromkeys(fields, lit(0.0)))
            .schema
        )
        # Pass 1 resolves each block's initial fast and slow EMA states; pass 2 uses them to resolve the signal state.
        for _ in range(2):
            sums = apply_per_block(
                with_initial_state(blocks, block_states), summarize_block, schema
            )
            summary = struct(col("length").cast("long").alias("length"), *fields[1:])
            block_states = _propagate_block_states(
                sums.select(*block_keys, _START, summary.alias(_CARRY)), spans
            )
    df = with_initial_state(series, block_states)
    return replace(
        series,
        rows=apply_per_block(df, compute_row_states, df.schema).withColumnRenamed(
            _START, state
        ),
    )


def _make_macd_scan(
    column: str, order: Sequence[str], spans: Spans
) -> Callable[[pa.Table], tuple[np.ndarray, dict]]:
    """Build a function that returns a block's per-row states and its local sums at the last non-null value."""
    decays = {name: _decay(span) for name, span in spans.items()}

    def scan_block(block: pa.Table) -> tuple[np.ndarray, dict]:
        row_indices = pc.sort_indices(
            block, [(name, "ascending") for name in order], null_placement="at_start"
        ).to_numpy()
        row_indices = row_indices[block[IS_OWNED_COLUMN].to_numpy()[row_indices]]
        values = block[column].to_numpy().astype(float)[row_indices]
        initial_states = np.array(
            block[_START][0].as_py() or [(0, 0, None)] * len(decays), float
        )
        states = np.full((len(block), len(decays), 3), np.nan)
        summary = {"length": len(row_indices)}
        for index, (name, decay) in enumerate(decays.items()):
            if index == len(decays) - 1:
                values = states[row_indices, 0, 2] - states[row_indices, index - 1, 2]
            is_valid = ~np.isnan(values)
            sums = np.column_stack([np.where(is_valid, values, 0), is_valid])
            stride = 1
            # Prefix scan: each iteration doubles the number of rows the sums cover.
            while stride < len(row_indices) and (decay_factor := decay**stride):
                sums[stride:] += decay_factor * sums[:-stride]
                stride *= 2
            valid_steps = np.flatnonzero(is_valid)
            final_sums = (
                (float(valid_steps[-1]), *sums[valid_steps[-1]])
                if len(valid_steps)
                else (None, None, None)
            )
            summary |= {
                f"{name}_{part}": value
                for part, value in zip(("step", *_PARTS), final_sums)
            }
            sums += (
                decay ** np.arange(len(row_indices))[:, None]
                * initial_states[index, :2]
            )
            means = np.append(
                initial_states[index, 2], sums[valid_steps, 0] / sums[valid_steps, 1]
            )
            states[row_indices, index] = np.column_stack(
                [sums * decay, means[np.cumsum(is_valid)]]
            )
        return states, summary

    return scan_block


def _decay(span: float) -> float:
    if span <= 1:
        raise ValueError(f"a span must exceed 1, not {span}")
    return 1 - 2 / (span + 1)


def _chunk_rows(span: float) -> int:
    """Return the chunk size, rounded up to a power of 4 so that similar spans share chunks and a single sort."""
    min_rows = -math.log(_CHUNK_GROWTH) / math.log(_decay(span))
    return 4 ** max(1, math.ceil(math.log(min_rows, 4)))


def _select_columns(series: Series, columns: list[str]) -> Series:
    return replace(series, rows=series.rows.select(*dict.fromkeys(columns)))


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _with_block_row_numbers(series: Series, initial_state: Column) -> Series:
    """Number each block's owned rows. Overlap rows are kept for later windows but excluded from the EMAs."""
    step = count_if(IS_OWNED_COLUMN).over(_cumulative_window(series.window, 0)) - 1
    return series.with_columns({_STEP: step, _START: initial_state.cast(STATE_TYPE)})


def _with_block_sums(
    series: Series, column: str, spans: Spans, *, has_gaps: bool = True
) -> Series:
    """Add a struct per span with the ``step`` of the latest non-null value and the block-local sums at that step."""
    value = when(col(IS_OWNED_COLUMN), col(column))
    chunk_ids = {}
    running_sums = {}
    chunk_end_sums = {}
    block_sums = {}
    forward_filled = {}
    for name, span in spans.items():
        decay, chunk_size = _decay(span), _chunk_rows(span)
        chunk_col = f"_chunk_{chunk_size}"
        offset = col(_STEP) % chunk_size
        if chunk_col not in series.rows.columns:
            chunk_ids[chunk_col] = floor(col(_STEP) / chunk_size)
        chunk_window = Window.partitionBy(
            *series.plan.keys, BLOCK_COLUMN, chunk_col
        ).orderBy(_STEP)
        block_window = series.block.orderBy(chunk_col, _STEP)
        # Decay factors after one, two or more chunks, stopping when a double underflows to zero.
        decay_factors = list(
            itertools.takewhile(
                bool,
                (
                    decay ** (chunk_size * num_chunks)
                    for num_chunks in itertools.count(1)
                ),
            )
        )

        weight = when(value.isNotNull(), F.pow(1 / decay, offset))
        parts = {}
        for part, term in zip(_PARTS, (weight * value, weight)):
            running_col, carry_col = f"_{name}_{part}", f"_{name}_{part}_handed"
            running_sums[running_col] = F.sum(coalesce(term, lit(0.0))).over(
                _cumulative_window(chunk_window, 0)
            )
            decayed_sums = (
                lag(running_col, chunk_lag * chunk_size, 0.0).over(block_window)
                * factor
                for chunk_lag, factor in enumerate(decay_factors)
            )
            chunk_end_sums[carry_col] = when(
                col(IS_OWNED_COLUMN) & (offset == chunk_size - 1),
                sum_columns(decayed_sums),
            )
            parts[part] = (
                col(running_col)
                + zeroifnull(
                    last(carry_col, True).over(_cumulative_window(block_window, -1))
                )
            ) / weight
        block_sums[name] = when(value.isNotNull(), record(step=col(_STEP), **parts))
        if has_gaps:
            forward_filled[name] = last(name, True).over(
                _cumulative_window(block_window, 0)
            )
    for columns in (
        chunk_ids,
        running_sums,
        chunk_end_sums,
        block_sums,
        forward_filled,
    ):
        series = series.with_columns(columns)
    return series.drop(*running_sums, *chunk_end_sums)


def _with_exponential_means(
    local_sums: Series, spans: Spans, block_states: DataFrame | None
) -> Series:
    """Combine the block-local sums with the block's initial state, replacing them with the resulting EMAs."""
    if block_states is not None:
        local_sums = local_sums.with_block_facts(block_states, _CARRY)
        state_columns = {
            _START: coalesce(col(_CARRY)["states"], _START),
            "_length": col(_CARRY)["length"],
        }
        local_sums = local_sums.with_columns(state_columns).drop(_CARRY)
    ema_columns = {}
    for index, (name, span) in enumerate(spans.items()):
        sums, initial_state = col(name), get(_START, index)
        step = zeroifnull(sums["step"])
        total, weight = (
            zeroifnull(sums[part])
            + zeroifnull(initial_state[part_index] * F.pow(_decay(span), step))
            for part_index, part in enumerate(_PARTS)
        )
        ema_columns[name] = when(sums.isNotNull(), total / weight).otherwise(
            initial_state[2]
        )
    return local_sums.with_columns(ema_columns)


def _stage_block_sums(local_sums: Series, spans: Spans) -> Series:
    owned_df = local_sums.rows.where(
        col(IS_OWNED_COLUMN) & (col(BLOCK_COLUMN) != UNSPLIT_BLOCK)
    )
    return replace(
        local_sums,
        rows=stage(
            owned_df.select(*local_sums.plan.keys, BLOCK_COLUMN, _STEP, _START, *spans),
            "block-sums",
        ),
    )


def _get_final_block_sums(blocks: Series, spans: Spans) -> DataFrame:
    """Return the sums at the last row of each block."""
    fields = {
        f"{name}_{part}": max_by(col(name)[part], _STEP)
        for name in spans
        for part in ("step", *_PARTS)
    }
    return _aggregate_blocks(blocks, fields)


def _compute_decayed_sums(blocks: Series, column: str, spans: Spans) -> DataFrame:
    """Compute the sums of :func:`_get_final_block_sums` directly from ``column``. Only leading nulls are allowed."""
    valid_step = when(col(column).isNotNull(), col(_STEP))
    fields = {}
    for name, span in spans.items():
        weight = F.pow(_decay(span), col("_length") - 1 - valid_step)
        sums = {
            "step": F.max(valid_step),
            "total": F.sum(weight * col(column)),
            "weight": F.sum(weight),
        }
        fields |= {f"{name}_{part}": aggregate for part, aggregate in sums.items()}
    return _aggregate_blocks(blocks, fields)


def _aggregate_blocks(blocks: Series, fields: Mapping[str, Column]) -> DataFrame:
    summary = record(length=count("*"), **fields)
    return blocks.rows.groupBy(*blocks.plan.keys, BLOCK_COLUMN, _START).agg(
        summary.alias(_CARRY)
    )


def _propagate_block_states(summaries: DataFrame, spans: Spans) -> DataFrame:
    """Return each block's ``length`` and initial ``states``, accumulated from the preceding blocks."""
    keys = summaries.drop(BLOCK_COLUMN, _START, _CARRY).columns
    decays = {name: _decay(span) for name, span in spans.items()}

    def compute_initial_states(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values(BLOCK_COLUMN)
        initial_state = blocks[_START].iloc[0]
        block_states = [
            {"length": summary["length"], "states": []} for summary in blocks[_CARRY]
        ]
        for index, (name, decay) in enumerate(decays.items()):
            total, weight, mean = (
                (0.0, 0.0, None) if initial_state is None else initial_state[index]
            )
            for block_state, summary in zip(block_states, blocks[_CARRY]):
                block_state["states"].append(
                    [total, weight, None if pd.isna(mean) else mean]
                )
                step = 0
                if pd.notna(summary[f"{name}_step"]):
                    step = summary[f"{name}_step"]
                    total = total * decay**step + summary[f"{name}_total"]
                    weight = weight * decay**step + summary[f"{name}_weight"]
                    mean = total / weight
                decay_factor = decay ** (summary["length"] - step)
                total = total * decay_factor
                weight = weight * decay_factor
        return blocks[[*keys, BLOCK_COLUMN]].assign(**{_CARRY: block_states})

    state_placeholder = (
        lit(None).cast(f"struct<length: bigint, states: {STATE_TYPE}>").alias(_CARRY)
    )
    schema = summaries.select(*keys, BLOCK_COLUMN, state_placeholder).schema
    return stage(
        summaries.groupBy(*keys).applyInPandas(compute_initial_states, schema),
        "handed-over",
    )
