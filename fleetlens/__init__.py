"""fleetlens: Spark-native analytics for serverless-function workload traces.

The library works on a 14-day trace of a function platform, stored as three daily
tables (per-minute invocation counts, execution-time statistics and allocated
memory) plus the raw request log of an invocation-prediction service.  It loads
CSV exports into partitioned Parquet, reshapes the 1,440-column minute matrices
into a sparse series, answers dashboard and fleet questions, derives per-function
activity features, trains and applies a boosted-tree "will this function be
invoked again?" classifier, and keeps the same results current with Structured
Streaming.

Subpackages:

* ``sources``    - reading the trace tables in stored order, CSV ingest, catalog.
* ``functions``  - column expressions: minute arrays, global minutes, short ids,
                   request-body validation.
* ``operators``  - reusable DataFrame operators: reshape, ranking, activity
                   statistics, sketches, data quality.
* ``plans``      - the end-to-end jobs, one function per question.
* ``ml``         - split, weights, boosting, metrics, model store and scoring.
* ``streaming``  - incremental versions of the reshape, statistics and scoring.
"""

__version__ = "0.1.0"
