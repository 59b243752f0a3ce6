"""Fixed facts of the trace layout and of the invocation model."""

MINUTES_PER_DAY = 1440
TRACE_DAYS = 14
MEMORY_DAYS = 12  # memory exports exist for days 1-12 only
TRACE_MINUTES = TRACE_DAYS * MINUTES_PER_DAY  # 20160

# Time windows of the "invoked again?" model, in 1-based global minutes.
# History is days 1-10, the horizon everything after; "recent" is days 8-10 and
# "early" days 1-3.  All four bounds fall on day boundaries.
HISTORY_END = 10 * MINUTES_PER_DAY  # 14400
RECENT_START = 7 * MINUTES_PER_DAY + 1  # 10081
EARLY_END = 3 * MINUTES_PER_DAY  # 4320
HISTORY_LAST_DAY = 10
RECENT_FIRST_DAY = 8
EARLY_LAST_DAY = 3

# Stored table names.
INVOCATIONS = "fn_invocations"
DURATIONS = "fn_durations"
MEMORY = "app_memory"
SCORE_REQUESTS = "score_requests"
TRACE_TABLES = (INVOCATIONS, DURATIONS, MEMORY)

# Names of the daily exports of the trace tables, lower-cased.
EXPORT_FAMILIES = {
    INVOCATIONS: "invocations_per_function_md",
    DURATIONS: "function_durations_percentiles",
    MEMORY: "app_memory_percentiles",
}
EXPECTED_DAYS = {INVOCATIONS: TRACE_DAYS, DURATIONS: TRACE_DAYS, MEMORY: MEMORY_DAYS}

# Feature order of the model: training, scoring and importances all use it.
FEATURES = (
    "total_invocations",
    "active_minutes",
    "days_active",
    "max_invocations",
    "recent_invocations",
    "early_invocations",
    "trend_ratio",
    "avg_inv_per_min",
    "activity_density",
)

# Boosting settings of the classifier.
LEARNING_RATE = 0.05
MAX_LEAVES = 63
MIN_ROWS_PER_LEAF = 20
FEATURE_FRACTION = 0.8
ROW_FRACTION = 0.8
ROWS_SAMPLED_FOR = 5  # rounds that use the same sample of rows
TRAIN_CHUNKS = 5
ROUNDS_PER_CHUNK = 100
EARLY_STOPPING_ROUNDS = 50
MAX_TREES = TRAIN_CHUNKS * ROUNDS_PER_CHUNK
SPLIT_SEED = 42
VALIDATION_FRACTION_DENOMINATOR = 5  # one fifth of each class is held out
DECISION_THRESHOLD = 0.5
