"""Per-key event gap statistics and sessionisation.

Events are pre-aggregated into short time buckets, and only the buckets are sorted per key. The
work for a skewed key therefore scales with its time span rather than its event count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from samplekit.functions.dates import MICROS_PER_HOUR, micros_between
from samplekit.functions.sql import named_columns


def gap_statistics(
    events: DataFrame, key: str, time_col: str, short_hours: int
) -> DataFrame:
    """Compute statistics on the gaps between each key's consecutive events.

    Returns ``last_time``, ``mean_gap_hours``, ``max_gap_hours`` and ``n_short``, the number of gaps
    under ``short_hours``. Simultaneous events have a gap of 0; a key with one event has null gaps.
    """
    if short_hours < 1:
        raise ValueError("short gaps are measured in whole hours, at least one")
    previous_time = (
        f"lag({time_col}) OVER (PARTITION BY {key}, _hour ORDER BY {time_col})"
    )
    hourly_stats = (
        events.groupBy(key, time_col)
        .agg(*named_columns(_events="count(*)"))
        .selectExpr("*", f"{_stretch(time_col, 1)} AS _hour")
        .selectExpr(
            "*", f"coalesce({micros_between(previous_time, time_col)}, 0) AS _gap"
        )
        .groupBy(key, "_hour")
        .agg(
            *named_columns(
                **_time_bounds(time_col),
                _events="sum(_events)",
                _widest_inside="max(_gap)",
            )
        )
    )
    previous_end = f"lag(ended) OVER (PARTITION BY {key} ORDER BY _hour)"
    n_gaps = "(sum(_events) - 1)"
    elapsed_hours = (
        f"{micros_between('min(started)', 'max(ended)')} / {MICROS_PER_HOUR}"
    )
    max_gap_hours = f"max(greatest(_widest_inside, _gap)) / {MICROS_PER_HOUR}"
    statistics = named_columns(
        last_time="max(ended)",
        mean_gap_hours=f"try_divide({elapsed_hours}, {n_gaps})",
        max_gap_hours=f"if({n_gaps} > 0, {max_gap_hours}, NULL)",
        # Gaps within an hourly bucket are always under short_hours.
        n_short=f"sum(_events - 1) + count_if(_gap < {short_hours * MICROS_PER_HOUR})",
    )
    return (
        hourly_stats.selectExpr(
            "*", f"{micros_between(previous_end, 'started')} AS _gap"
        )
        .groupBy(key)
        .agg(*statistics)
    )


def partial_session_aggregates(
    events: DataFrame,
    key: str,
    time_col: str,
    max_gap_hours: int,
    measures: Mapping[str, str],
    detail: Sequence[str] = (),
) -> DataFrame:
    """Number each key's sessions from 1, starting a new one after a gap over ``max_gap_hours``.

    Returns partial aggregates for the caller to combine by ``session_no``. Each has the ``detail``
    columns, ``started``, ``ended`` and the ``measures``, and covers a time bucket that is too short
    to span two sessions.
    """
    partial_aggs = (
        events.selectExpr("*", f"{_stretch(time_col, max_gap_hours)} AS _stretch")
        .groupBy(key, "_stretch", *detail)
        .agg(*named_columns(**_time_bounds(time_col), **measures))
    )
    key_window = f"PARTITION BY {key} ORDER BY started"
    latest_end = f"max(ended) OVER ({key_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_same_session = (
        f"{micros_between(latest_end, 'started')} <= {max_gap_hours * MICROS_PER_HOUR}"
    )
    return (
        partial_aggs.selectExpr("*", f"if({is_same_session}, 0, 1) AS _opens")
        .selectExpr("*", f"sum(_opens) OVER ({key_window}) AS session_no")
        .drop("_stretch", "_opens")
    )


def _stretch(time_col: str, bucket_hours: int) -> str:
    return f"floor(unix_seconds({time_col}) / {3600 * bucket_hours})"


def _time_bounds(time_col: str) -> dict[str, str]:
    return {"started": f"min({time_col})", "ended": f"max({time_col})"}
