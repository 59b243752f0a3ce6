"""Judge URLs by block and allow rules for hosts and paths, as a sorted sweep.

Host labels are reversed (``www.example.com`` becomes ``com example www``), so a
host and all its subdomains are neighbours in sorted order, and a rule is an
interval.  URLs and rules are sorted together; going through them, a stack
holds the rules whose intervals are open, the most specific on top.
"""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.trace import read_table

# Verdict, host and path.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
DEFAULT = "allow"
SAMPLE_PER_RANGE = 50

_END = "\x01"  # closes each label and sorts before all that may stand in one
_LAST = "\U0010ffff"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path; both empty for NULL and URLs without ``://``."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, pattern, 2)


def sort_key(host: Column) -> Column:
    """Labels from last to first, each closed by a separator."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), _END), F.lit(_END))


def _sweep(batches):
    """Give each URL the longest open rule whose path it starts with; rows come
    sorted by range, place and kind, rules before URLs."""
    current, stack = None, []  # of (key, {path: (rule, verdict)})
    for batch in batches:
        ids, hosts, paths, rules, verdicts = [], [], [], [], []
        columns = ("range", "place", "page_id", "host", "path", "verdict")
        for part, place, page, host, path, verdict in zip(*(batch.column(c).to_pylist() for c in columns)):
            if part != current:
                current, stack = part, []
            while stack and not place.startswith(stack[-1][0]):
                stack.pop()
            if verdict is not None:
                if not stack or stack[-1][0] != place:
                    stack.append((place, {}))
                stack[-1][1][path] = (host + path, verdict)
                continue
            found = (None, None)
            for _, own in reversed(stack):
                fitting = [p for p in {path[:n] for n in {len(p) for p in own}} if p in own]
                if fitting:
                    found = own[max(fitting, key=len)]
                    break
            ids.append(page), hosts.append(host), paths.append(path), rules.append(found[0]), verdicts.append(found[1])
        kinds = [batch.schema.field("page_id").type, *[pa.string()] * 4]
        arrays = [pa.array(x, kind) for x, kind in zip((ids, hosts, paths, rules, verdicts), kinds)]
        yield pa.RecordBatch.from_arrays(arrays, ["page_id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    ``pages`` needs ``page_id`` and ``url``; ``rules`` needs ``verdict``,
    ``host`` and ``path``.  A rule fits its host and all subdomains if the URL's
    path starts with the rule's; of several the one with the longest host wins,
    then the longest path.  Where none fits, ``rule`` is NULL and ``verdict`` is
    ``default``.  NULL and broken URLs have an empty host and path.  Rows are
    dealt out by ranges of host, path and id, so a large host takes many tasks,
    and each rule goes to every range that its interval touches.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    spread = F.hex(F.xxhash64("page_id"))
    urls = urls.withColumn("place", F.concat_ws("\x00", sort_key(F.col("host")), "path", spread))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = urls.count()
    every = max(1, size // (ranges * SAMPLE_PER_RANGE))
    sample = sorted(r.place for r in urls.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).select("place").collect())
    cuts = sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []

    def range_of(places: pa.Array) -> pa.Array:
        return pa.array([bisect_right(cuts, place) for place in places.to_pylist()], pa.int32())

    number = F.arrow_udf(range_of, "int")
    urls = urls.select(number("place").alias("range"), "place", "page_id", "host", "path", F.lit(None).cast("string").alias("verdict"))
    rules = rules.select(sort_key(F.col("host")).alias("place"), "host", "path", "verdict")
    touched = F.explode(F.sequence(number("place"), number(F.concat("place", F.lit(_LAST)))))
    rules = rules.select(touched.alias("range"), "place", F.lit(None).cast(pages.schema["page_id"].dataType).alias("page_id"), "host", "path", "verdict")
    together = urls.union(rules).repartition(ranges, "range").sortWithinPartitions("range", "place", F.col("verdict").isNull())
    kind = pages.schema["page_id"].dataType.simpleString()
    judged = together.mapInArrow(_sweep, f"page_id {kind}, host string, path string, rule string, verdict string")
    return judged.fillna({"verdict": default})


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored page under the rules in ``RULES``."""
    rules = spark.createDataFrame(list(RULES), "verdict string, host string, path string")
    return judge_urls(read_table(spark, tables, "pages"), rules)
