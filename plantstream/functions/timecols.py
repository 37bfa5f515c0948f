"""Column expressions for event times, tumbling buckets and sliding windows.

Times are handled as whole microseconds since the epoch (``unix_micros``), so
millisecond event times and microsecond arrival times share one code path.
Buckets and windows are aligned to the epoch: a bucket of length ``b`` starts
at a multiple of ``b``; a window of length ``size`` starts at every multiple of
``slide`` and covers ``[start, start + size)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def floor_to(us: Column, step_us: int) -> Column:
    """Largest multiple of ``step_us`` not above ``us`` (floor, also for negatives)."""
    return us - F.pmod(us, F.lit(step_us))


def ts_from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def check_window(size_ms: int, slide_ms: int) -> int:
    """Number of windows holding one instant; the size must be a multiple of the slide."""
    if size_ms <= 0 or slide_ms <= 0 or size_ms % slide_ms:
        raise ValueError(f"window {size_ms} ms must be a positive multiple of slide {slide_ms} ms")
    return size_ms // slide_ms
