"""Default durations, topics and names used across the jobs.

These are the plant stream job's settings; every function that uses one takes
it as a keyword argument, so callers can change any of them.
"""

# Durations in milliseconds.
BATCH_MS = 500                  # baseline batch of the deviation counts
SERIES_WINDOW_MS = 60_000       # raw, normalized and standardized series
SERIES_SLIDE_MS = 1_000
STATS_WINDOW_MS = 120_000       # deviation counts and summary statistics
STATS_SLIDE_MS = 2_000
LONG_STATS_WINDOW_MS = 1_800_000  # alternative window of the summary statistics
EVENT_LATENESS_MS = 6 * 3_600_000  # allowed lateness of event-time windows over the history

# The live stream job: how often it runs, and how long after its end a window is published.
TRIGGER_MS = 500
GRACE_MS = 5_000

# Topic names: the input topic and the five output topics.
SENSOR_TOPIC = "sensor-topic"
RAW_SERIES_TOPIC = "grouped-by-tag-topic"
NORMALIZED_SERIES_TOPIC = "normalized-by-tag-topic"
STANDARDIZED_SERIES_TOPIC = "standardized-by-tag-topic"
SUMMARY_STATS_TOPIC = "summary-stats-topic"
DEVIATION_TOPIC = "deviation-topic"

# Producer settings of the Kafka sink.
KAFKA_BOOTSTRAP = "localhost:9092"
KAFKA_ACKS = "all"

# The five outputs in their usual order; the summary statistics are off by default.
LIVE_OUTPUTS = ("raw", "normalized", "standardized", "deviations")
ALL_OUTPUTS = LIVE_OUTPUTS + ("summary",)
OUTPUT_TOPICS = {
    "raw": RAW_SERIES_TOPIC,
    "normalized": NORMALIZED_SERIES_TOPIC,
    "standardized": STANDARDIZED_SERIES_TOPIC,
    "deviations": DEVIATION_TOPIC,
    "summary": SUMMARY_STATS_TOPIC,
}
