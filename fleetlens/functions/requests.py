"""Validation of raw scoring-request bodies, as column expressions.

A feature passes when the body is a JSON object holding the feature's exact
(case-sensitive) name with a JSON number, or a string whose whole content is a
number in JSON number syntax.  NULL, missing, other strings, objects and arrays
fail; negative values pass; extra fields are ignored.  A number beyond the range
of a double, such as ``1e400``, passes as infinity.  The body is parsed once per
row for all nine features, inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.constants import FEATURES

# JSON number grammar: optional minus, integer part without leading zeros,
# optional fraction, optional exponent.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# What the parser makes of numbers that no double can hold.
OUT_OF_RANGE = ('"Infinity"', '"-Infinity"')


def is_json_object(body: Column) -> Column:
    """True when ``body`` is one well-formed JSON object.

    Four checks, all JVM-side: the text is wrapped in braces and white space,
    a strict parse (no single quotes, no NaN) reports no corrupt record, the top
    level has object keys, and in square brackets the text is an array of one."""
    strict = F.from_json(
        body,
        "_probe string, _corrupt string",
        {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": "_corrupt",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )
    single = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>")
    return F.coalesce(
        body.rlike(r"(?s)\A[ \t\r\n]*\{.*\}[ \t\r\n]*\z") & (F.size(single) == 1) & strict["_corrupt"].isNull() & F.json_object_keys(body).isNotNull(),
        F.lit(False),
    )


def with_feature_values(df: DataFrame, body: str = "body", keep: list[str] | None = None) -> DataFrame:
    """Keep ``keep`` and add ``valid``, ``failed_fields`` and the nine features
    as doubles (NULL where the feature failed)."""
    keep = keep if keep is not None else [c for c in df.columns if c != body]
    raw_names = [f"_raw_{f}" for f in FEATURES]
    parsed = df.select(
        *keep,
        F.col(body).alias("_body"),
        is_json_object(F.col(body)).alias("_is_object"),
        F.json_tuple(body, *FEATURES).alias(*raw_names),
    )
    # Strings may look like such numbers, so these few are read again as doubles.
    typed = F.from_json("_body", ", ".join(f"{f} double" for f in FEATURES), {"allowNonNumericNumbers": "false"})
    infinite = {f: F.when(F.col(raw).isin(*OUT_OF_RANGE), typed[f]) for f, raw in zip(FEATURES, raw_names)}
    passes: dict[str, Column] = {
        f: F.coalesce(F.col("_is_object") & (F.col(raw).rlike(JSON_NUMBER) | infinite[f].isNotNull()), F.lit(False))
        for f, raw in zip(FEATURES, raw_names)
    }
    failed = F.array_compact(F.array(*[F.when(~passes[f], F.lit(f)) for f in FEATURES]))
    values = [
        F.when(passes[f], F.coalesce(infinite[f], F.col(raw).try_cast("double"))).alias(f)
        for f, raw in zip(FEATURES, raw_names)
    ]
    return parsed.select(*keep, (F.size(failed) == 0).alias("valid"), failed.alias("failed_fields"), *values)
