"""The alarm list after every run of the stream equals a plain walk over all readings so far."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from plantstream.streaming import alarms, jobs

SCHEMA = "tag string, timestamp long, ts timestamp, value double"


def walked(readings, ranges) -> set:
    """Alarms of ``(tag, timestamp, value)`` rows, by going through each tag's timestamps in order."""
    seen = defaultdict(dict)
    for tag, stamp, value in readings:
        if tag in ranges:
            low, high = ranges[tag]
            beyond = [low - value] if low is not None and value < low else []
            beyond += [value - high] if high is not None and value > high else []
            seen[tag].setdefault(stamp, []).extend(beyond)
    found = set()
    for tag, stamps in seen.items():
        raised, most = None, None
        for stamp in sorted(stamps):
            if stamps[stamp]:
                raised, most = (stamp, max(stamps[stamp])) if raised is None else (raised, max(most, *stamps[stamp]))
            elif raised is not None:
                found.add((tag, raised, stamp, most))
                raised = None
        if raised is not None:
            found.add((tag, raised, None, most))
    return found


def test_alarms_grow_split_and_join(spark, scratch):
    # Made-up readings in random order, so that most come late; some are sent twice.
    draw = random.Random(4)
    rows = [(draw.choice("abcd"), draw.randrange(-60, 240), draw.uniform(-2, 2)) for _ in range(600)]
    rows += rows[:50]
    ranges = [("a", -1.0, 1.0), ("b", None, 0.5), ("c", math.nan, math.nan), ("e", 0.0, 1.0)]
    known = {tag: tuple(None if bound is None or math.isnan(bound) else bound for bound in bounds) for tag, *bounds in ranges}
    table = spark.createDataFrame(ranges, "tag_name string, range_low double, range_high double")
    folder, job = f"{scratch}/readings", f"{scratch}/job"
    assert alarms.alarm_list(spark, job).isEmpty()

    def run():
        stream = jobs.file_stream(spark, folder, SCHEMA, files_per_trigger=1)
        jobs.run_to_end(alarms.start_alarm_job(stream, table, job, span_ms=50, trigger={"availableNow": True}))
        found = [tuple(row) for row in alarms.alarm_list(spark, job).collect()]
        assert len(found) == len(set(found))
        return set(found)

    for upto in (10, 60, 300, 650):
        done = {10: 0, 60: 10, 300: 60, 650: 300}[upto]
        part = [(tag, stamp, None, value) for tag, stamp, value in rows[done:upto]]
        spark.createDataFrame(part, SCHEMA).repartition(2).write.mode("append").parquet(folder)
        assert run() == walked(rows[:upto], known)
    # Starting again without new readings changes nothing.
    assert run() == walked(rows, known)
