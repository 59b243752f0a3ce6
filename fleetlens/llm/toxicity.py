"""Toxicity scores from gradient-boosted trees over dense text features.

The features are densities and peaks of lexicon words, how often those stand
near a second-person word, and rates of capitals, punctuation and obfuscated
spelling.  The lexicon is learned from labelled texts: words and word
beginnings that toxic texts use far more often than others, so it follows the
languages of the corpus.  The trees' output is calibrated by isotonic
regression on rows that the trees have not seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import bound_batches, stored
from fleetlens.llm.text import LOWER, slices, split_words, translated
from fleetlens.sources.trace import read_table

HELD_OUT_FOLDS = 5
MAX_LABELLED = 20_000
MAX_TERMS = 3_000
MIN_EVIDENCE = 20.0
TREES, DEPTH = 20, 3
NEAR_WORDS = 5

# Words that address a reader, in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine deinen deiner ihr euch euer "
    "tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros os vuestro"
).split()

# Beginnings of words by length in characters; 0 stands for the whole word.
BEGINNINGS = (0, 4, 6)

FEATURES = (
    "lexicon_density", "lexicon_peak", "lexicon_words", "strong_density", "near_second_person", "second_person_density",
    "capitals", "shouted_words", "punctuation", "exclamations", "obfuscated", "words",
)

_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
# Apart from letters, digits and non-ASCII characters everything separates words.
_LETTERS = bytes(LOWER[b] if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# 1 capital, 2 small letter or non-ASCII, 3 digit or sign that may replace a letter, 4 other punctuation, 0 rest.
_CLASS = np.array(
    [2 if b >= 128 or 97 <= b <= 122 else 1 if 65 <= b <= 90 else 3 if chr(b) in "0123456789@$*!#%&+" else 4 if b in _PUNCTUATION else 0 for b in range(256)],
    np.uint8,
)


def _terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    bounds, words = split_words(translated(texts, _LETTERS))
    return bounds, pc.utf8_lower(words)


def _beginning(words: pa.Array, length: int) -> pa.Array:
    """The first ``length`` characters with a mark, NULL for words that are no longer."""
    if not length:
        return words
    long = pc.greater(pc.utf8_length(words), length)
    return pc.if_else(long, pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, length), "*", ""), None)


def _distinct_terms(texts: pa.Array) -> pa.Array:
    """All words and beginnings of words in each text, once each."""
    out = []
    for part in slices(texts):
        bounds, words = _terms(part)
        columns = [_beginning(words, n) for n in BEGINNINGS]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            out.append(pc.unique(pa.concat_arrays([c.slice(a, b - a) for c in columns])).drop_null().to_pylist())
    return pa.array(out, pa.list_(pa.string()))


def learn_lexicon(labelled: DataFrame, max_terms: int = MAX_TERMS, min_evidence: float = MIN_EVIDENCE) -> dict[str, float]:
    """Terms with the clearest lean to toxic texts, and their log odds.

    ``min_evidence`` is the likelihood-ratio statistic that a term must reach
    against toxic and other texts using it alike; it keeps out chance finds.
    """
    sizes = labelled.agg(F.count("*"), F.sum("toxic")).first()
    total, toxic = sizes[0] or 0, sizes[1] or 0
    if not 0 < toxic < total:
        return {}
    share = toxic / total
    terms = F.explode(F.arrow_udf(_distinct_terms, "array<string>")("text")).alias("term")
    counts = labelled.select("toxic", terms).groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("t"))
    other = F.col("n") - F.col("t")

    def part(count: Column, expected: Column) -> Column:
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    evidence = 2 * (part(F.col("t"), F.col("n") * share) + part(other, F.col("n") * (1 - share)))
    odds = F.log((F.col("t") + 0.5) / (other + 0.5) * (1 - share) / share)
    best = (
        counts.where("t > 2").select("term", odds.alias("odds"), evidence.alias("evidence"))
        .where((F.col("odds") > 1) & (F.col("evidence") >= min_evidence))
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
    )
    return {r.term: r.odds for r in best.collect()}


def text_features(texts: pa.Array, lexicon: dict[str, float]) -> np.ndarray:
    """One row of ``FEATURES`` for each text; texts without words give zeros."""
    terms, odds = pa.array(list(lexicon), pa.string()), np.array([*lexicon.values(), 0.0])
    second = pa.array(SECOND_PERSON)
    rows = []
    for part in slices(texts):
        bounds, words = _terms(part)
        weight = np.zeros(len(words) + 1)
        for length in BEGINNINGS:
            place = pc.index_in(_beginning(words, length), value_set=terms).fill_null(-1).to_numpy(zero_copy_only=False)
            weight[:-1] = np.maximum(weight[:-1], odds[place])
        hit = weight > 0
        you = np.append(pc.is_in(words, value_set=second).to_numpy(zero_copy_only=False), False)
        seen = np.concatenate([[0], np.cumsum(you)])
        at, document = np.flatnonzero(hit), np.repeat(np.arange(len(part)), np.diff(bounds))
        low, high = bounds[:-1][document[at]], bounds[1:][document[at]]
        near = np.zeros(len(weight), bool)
        near[at] = seen[np.minimum(at + NEAR_WORDS + 1, high)] > seen[np.maximum(at - NEAR_WORDS, low)]

        def sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values)])[edges])

        peak = np.zeros(len(part))
        np.maximum.at(peak, document[at], weight[at])
        part = pa.concat_arrays([part])
        offsets = part.offsets.to_numpy() if hasattr(part, "offsets") else np.frombuffer(part.buffers()[1], np.int32)[: len(part) + 1]
        kinds = _CLASS[np.frombuffer(part.buffers()[2] or b"", np.uint8)]
        offsets = offsets.astype(np.int64)
        letter = (kinds == 1) | (kinds == 2)
        inner, shouted = np.zeros(len(kinds), bool), np.zeros(len(kinds), bool)
        inner[1:-1] = letter[:-2] & (kinds[1:-1] == 3) & letter[2:]
        shouted[2:] = (kinds[2:] == 1) & (kinds[1:-1] == 1) & (kinds[:-2] == 1)
        exclaimed = np.frombuffer(part.buffers()[2] or b"", np.uint8) == ord("!")
        count, letters = np.maximum(1, np.diff(bounds)), np.maximum(1, sums(letter, offsets))
        size = np.maximum(1, np.diff(offsets))
        rows.append(
            np.stack(
                [
                    sums(weight, bounds) / count, peak, sums(hit, bounds), sums(weight > 3, bounds) / count,
                    sums(near, bounds) / np.maximum(1, sums(hit, bounds)), sums(you, bounds) / count,
                    sums(kinds == 1, offsets) / letters, sums(shouted, offsets) / letters, sums(kinds >= 3, offsets) / size,
                    sums(exclaimed, offsets) / size, sums(inner, offsets) / count, np.log1p(np.diff(bounds)),
                ],
                axis=1,
            )
        )
    return np.concatenate([*rows, np.empty((0, len(FEATURES)))])


def _features(text: str, lexicon: dict[str, float]) -> Column:
    def rows(texts: pa.Array) -> pa.Array:
        values = text_features(texts, lexicon)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * len(FEATURES), pa.int32()), pa.array(values.ravel()))

    return array_to_vector(F.arrow_udf(rows, "array<double>")(text))


class ToxicityModel:
    """Lexicon, trees and calibration, fitted to labelled texts.

    ``labelled`` needs ``doc_id``, ``text`` and ``toxic`` (0 or 1).  With
    labels of one kind only, every text gets the share of toxic rows as score.
    """

    def __init__(self, labelled: DataFrame):
        bound_batches(labelled.sparkSession)
        fold = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
        rows = stored(labelled.select("text", F.col("toxic").cast("double").alias("toxic"), fold.alias("calibration")), "labelled-texts")
        counts = {r[0]: r[1:] for r in rows.groupBy("calibration").agg(F.count("*"), F.sum("toxic")).collect()}
        total, toxic = (sum(c[i] for c in counts.values()) for i in (0, 1))
        self.share = toxic / total if total else 0.0
        self.trees = self.calibration = None
        size, positive = counts.get(False, (0, 0))
        if not 0 < positive < size:
            return
        self.lexicon = learn_lexicon(rows.where("not calibration"))
        rows = stored(rows.select("toxic", "calibration", _features("text", self.lexicon).alias("features")).coalesce(4), "toxicity-features")
        self.trees = GBTClassifier(labelCol="toxic", maxIter=TREES, maxDepth=DEPTH, stepSize=0.2, minInstancesPerNode=5, seed=1).fit(
            rows.where("not calibration")
        )
        size, positive = counts.get(True, (0, 0))
        if 0 < positive < size:
            raw = self._probability(rows.where("calibration")).withColumnRenamed("toxic", "label")
            self.calibration = IsotonicRegression(featuresCol="probability").fit(raw.select("label", "probability"))

    def _probability(self, rows: DataFrame) -> DataFrame:
        scored = self.trees.transform(rows)
        return scored.withColumn("probability", vector_to_array("probability")[1])

    def score(self, documents: DataFrame) -> DataFrame:
        """``document`` (the row as a struct) and ``score`` for each row; NULL counts as empty."""
        rows = documents.select(F.struct("*").alias("document"))
        if self.trees is None:
            return rows.withColumn("score", F.lit(float(self.share)))
        rows = self._probability(rows.withColumn("features", _features("document.text", self.lexicon)))
        if self.calibration is None:
            return rows.select("document", F.col("probability").alias("score"))
        calibrated = self.calibration.transform(rows.select("document", "probability"))
        # Isotonic steps tie many scores; a small part of the trees' own output keeps their order.
        score = 0.98 * F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)) + 0.02 * F.col("probability")
        return calibrated.select("document", score.alias("score"))


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Rows that no model learns from: a fifth of all, by CRC-32 of the id."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit to at most about ``max_labelled`` labelled documents outside the held-out fold."""
    usable = labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_labelled / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return ToxicityModel(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` whose toxicity score is below one half."""
    scored = fit_toxicity(documents, labels).score(documents)
    return scored.where("score < 0.5").select("document.*")


def toxicity_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score and decision for every stored document."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = fit_toxicity(documents, read_table(spark, tables, "labels")).score(documents)
    doc_id = F.col("document.doc_id")
    return scored.select(
        doc_id.alias("doc_id"), held_out(doc_id).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
