"""Scan texts for secrets: credentials by pattern, unknown ones by entropy.

Everything is DataFrame functions.  Patterns find assigned passwords, access
keys and long hexadecimal strings.  Beside them, every long unbroken string
with letters and digits is a candidate: a window slides over its characters,
counts per character are kept up to date as one enters and one leaves, and
the string is reported if the Shannon entropy of some window reaches the limit
of its character class.  Parts of well-known harmless forms are left out, and so
are those that a pattern has found; what is left is judged by its own windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.trace import read_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIN_ASSIGNED = 6

# A candidate has a digit and a letter and is bounded by other characters.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
HEX_DIGITS = "0123456789abcdef"
ALL_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Bits per character that a window must reach: of hexadecimal digits, of all characters.
MIN_ENTROPY = {"hex": 2.8, "mixed": 3.7}
# Hexadecimal digits of either case, letters and numbers among them, that stand alone or are joined to other parts.
HEX_PART = r"(?i)(?<![a-z0-9])(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{20,}(?![a-z0-9])"

# Harmless parts of a candidate: UUIDs, dates with or without a time, integrity digests of their full length at most.
HARMLESS = (
    r"(?<![A-Za-z0-9])([0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2,6}Z?)?"
    r"|sha1-([0-9a-fA-F]{40}|[A-Za-z0-9+/_-]{1,27}=*)"
    r"|sha256-([0-9a-fA-F]{64}|[A-Za-z0-9+/_-]{1,43}=*)"
    r"|sha384-([0-9a-fA-F]{96}|[A-Za-z0-9+/_-]{1,64})"
    r"|sha512-([0-9a-fA-F]{128}|[A-Za-z0-9+/_-]{1,86}=*))(?![A-Za-z0-9])"
)
# Harmless as a whole: paths and slugs made of plain words and short numbers.  The
# possessive group keeps no place to go back to, so paths may be of any length.
PLAIN = r"^[/_=-]*([A-Za-z]+|[0-9]{1,4})([/_=-]+([A-Za-z]+|[0-9]{1,4}))*+[/_=-]*$"

_SPANS = "array<struct<start:int,end:int,match:string>>"


def spans(text: Column, pattern: str) -> Column:
    """``start``, ``end`` (exclusive, in characters) and ``match`` of each match of ``pattern``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    placed = F.aggregate(
        F.arrays_zip(found.alias("match"), F.transform(F.split(text, pattern, -1), F.length).alias("gap")),
        F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("done")),
        lambda state, part: F.struct(
            (state["at"] + part["gap"] + F.coalesce(F.length(part["match"]), F.lit(0))).alias("at"),
            F.when(part["match"].isNull(), state["done"])
            .otherwise(
                F.concat(
                    state["done"],
                    F.array(
                        F.struct(
                            (state["at"] + part["gap"]).alias("start"),
                            (state["at"] + part["gap"] + F.length(part["match"])).alias("end"),
                            part["match"].alias("match"),
                        )
                    ),
                )
            )
            .alias("done"),
        ),
        lambda state: state["done"],
    )
    return F.when(F.regexp_like(text, F.lit(pattern)), placed).otherwise(F.array().cast(_SPANS))


def peak_entropy(string: Column, alphabet: str, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters.

    Sum n log2 n over the character counts n changes only for the character
    that enters and the one that leaves.
    """

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    places = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(alphabet), c))
    # Each character beside the one that leaves the window as it enters, -1 for none.
    before = F.slice(F.concat(F.array_repeat(F.lit(-1), window), places), F.lit(1), F.length(string))
    moves = F.arrays_zip(places.alias("entering"), before.alias("leaving"))
    state = F.struct(
        F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"),
        F.lit(0).alias("seen"),
        F.lit(0.0).alias("total"),
        F.lit(float(window) * 99).alias("least"),
    )

    def step(s: Column, move: Column) -> Column:
        entering, leaving = move["entering"], move["leaving"]
        new, old = F.get(s["counts"], entering), F.get(s["counts"], leaving)
        total = s["total"] + weight(new + 1) - weight(new)
        total = F.when(leaving == entering, s["total"]).when(leaving < 0, total).otherwise(total + weight(old - 1) - weight(old))
        counts = F.transform(
            s["counts"], lambda n, at: n + F.when(at == entering, 1).otherwise(0) - F.when(at == leaving, 1).otherwise(0)
        )
        least = F.when(s["seen"] >= window - 1, F.least(s["least"], total)).otherwise(s["least"])
        return F.struct(counts.alias("counts"), (s["seen"] + 1).alias("seen"), total.alias("total"), least.alias("least"))

    return F.aggregate(moves, state, step, lambda s: F.lit(F.log2(F.lit(float(window)))) - s["least"] / window)


def _random_looking(match: Column) -> Column:
    hexadecimal = F.regexp_extract_all(match, F.lit(HEX_PART), F.lit(0))
    return F.exists(hexadecimal, lambda part: peak_entropy(F.lower(part), HEX_DIGITS) >= MIN_ENTROPY["hex"]) | (
        peak_entropy(match, ALL_CHARACTERS) >= MIN_ENTROPY["mixed"]
    )


def _rest(candidate: Column, known: Column) -> Column:
    """The parts of ``candidate`` that lie outside all ``known`` spans and are candidates themselves."""

    def span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    harmless = F.transform(
        spans(candidate["match"], HARMLESS), lambda s: span(candidate["start"] + s["start"], candidate["start"] + s["end"])
    )
    inside = F.filter(known, lambda s: (s["start"] < candidate["end"]) & (candidate["start"] < s["end"]))
    cuts = F.concat(F.transform(inside, lambda s: span(s["start"], s["end"])), harmless, F.array(span(candidate["end"], candidate["end"])))

    def part(start: Column, end: Column) -> Column:
        return F.struct(
            start.alias("start"), end.alias("end"), F.substring(candidate["match"], start - candidate["start"] + 1, end - start).alias("match")
        )

    parts = F.aggregate(
        F.array_sort(cuts),
        F.struct(candidate["start"].alias("at"), F.array().cast(_SPANS).alias("done")),
        lambda state, cut: F.struct(
            F.greatest(state["at"], cut["end"]).alias("at"),
            F.when(cut["start"] > state["at"], F.concat(state["done"], F.array(part(state["at"], cut["start"]))))
            .otherwise(state["done"])
            .alias("done"),
        ),
        lambda state: state["done"],
    )
    return F.filter(parts, lambda p: p["match"].rlike(CANDIDATE))


def find_secrets(texts: DataFrame) -> DataFrame:
    """Add ``secrets`` to the rows of ``texts``, which are returned as the struct ``document``.

    ``secrets`` has, in order of place, ``kind`` (assign, access, hex, entropy),
    ``start`` and ``end`` (exclusive, in characters).  Pattern matches are all
    reported; an entropy match covers what they and harmless parts leave of a
    string.  NULL and empty texts have none.
    """
    text = F.coalesce(F.col("document.text"), F.lit(""))
    found = texts.select(F.struct("*").alias("document")).select(
        "document",
        spans(text, ASSIGN).alias("assign"),
        spans(text, ACCESS).alias("access"),
        spans(text, HEX).alias("hex"),
        spans(text, CANDIDATE).alias("candidates"),
    )
    long_enough = F.filter("assign", lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 2)) >= MIN_ASSIGNED)
    found = found.withColumn("assign", long_enough)

    def named(column: str, order: int) -> Column:
        return F.transform(
            column, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), F.lit(column).alias("kind"), s["end"].alias("end"))
        )

    found = found.withColumn("base", F.concat(named("assign", 0), named("access", 1), named("hex", 2)))
    rest = F.flatten(F.transform("candidates", lambda c: _rest(c, F.col("base"))))
    entropy = F.filter(rest, lambda c: ~c["match"].rlike(PLAIN) & _random_looking(c["match"]))
    found = found.withColumn("entropy", F.when(F.size("candidates") > 0, entropy).otherwise(F.col("candidates")))
    return found.select("document", F.array_sort(F.concat("base", named("entropy", 3))).alias("secrets"))


def secrets_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every stored document: counts by pattern, a digest of the
    pattern matches, and all places as ``kind:start:end``."""
    found = find_secrets(read_table(spark, tables, "documents").select("doc_id", "text"))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        F.col("document.doc_id").alias("doc_id"),
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
