"""Language of a text from all the evidence at hand, by Bayes' rule.

The evidence is the text itself (byte 4-grams), the language that the page or record
declares, and where it comes from. A host's usual languages are counted from its other
texts and smoothed towards those of its address suffix, which are smoothed towards those of
the whole corpus. An extra class with uniform 4-grams stands for text in none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.tables import in_small_batches, stored

UNKNOWN = "und"
GRAM_BITS = 16
# The classifier learns from about this many labelled texts of each language, drawn by hash.
TEXTS_PER_LANGUAGE = 2000
# Chance that a declared language is right, and the weight of the wider group in a host's prior.
DECLARED_RIGHT = 0.9
PRIOR_WEIGHT = 10.0
# Neighbouring 4-grams share three of four bytes, so each counts as a quarter of an observation.
GRAM_WEIGHT = 0.25
STEP = 1_000_000

_LETTER = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint8)


class Model(NamedTuple):
    """`scores[g]` holds the log-probability of 4-gram class g in each language, the unknown one last."""

    languages: list[str]
    scores: np.ndarray


def grams(text: str) -> Iterator[np.ndarray]:
    """Classes of the 4-grams of `text`, in steps; signs and digits count as blanks."""
    raw = _LETTER[np.frombuffer(f" {text}  ".encode(), np.uint8)]
    if (raw == 32).all():
        return
    for start in range(0, len(raw) - 3, STEP):
        part = raw[start:start + STEP + 3].astype(np.uint32)
        joined = part[:-3] | part[1:-2] << np.uint32(8) | part[2:-1] << np.uint32(16) | part[3:] << np.uint32(24)
        yield (joined * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """Learn from rows (text, language). Rows where either is null are left out."""
    known = in_small_batches(labelled).select("text", "language").where("text is not null and language is not null")
    counts = {r.language: r["count"] for r in labelled.where("language is not null").groupBy("language").count().collect()}
    languages = sorted(counts)
    share = F.lit(0.0)
    for language in languages:
        share = F.when(F.col("language") == language, texts_per_language / counts[language]).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(languages), 1 << GRAM_BITS), np.int64)
        for batch in batches:
            for text, language in zip(*(c.to_pylist() for c in batch.columns)):
                for part in grams(text):
                    found[languages.index(language)] += np.bincount(part, minlength=1 << GRAM_BITS)
        at, gram = np.nonzero(found)
        yield pa.record_batch([pa.array(at), pa.array(gram), pa.array(found[at, gram])], ["language", "gram", "n"])

    table = np.full((1 << GRAM_BITS, len(languages) + 1), 0.5)
    totals = drawn.mapInArrow(count, "language long, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    for row in totals.toLocalIterator():  # at most one row for each language and class
        table[row.gram, row.language] += row.n
    table[:, -1] = 1.0
    return Model([*languages, UNKNOWN], np.log(table / table.sum(axis=0)).astype(np.float32))


def _chances(scores: np.ndarray) -> np.ndarray:
    """Log scores as probabilities."""
    values = np.exp(scores - scores.max())
    return values / values.sum()


def text_scores(model: Model):
    """Column function: text to its log-likelihood in each language, and the same as probabilities.

    Null for texts without letters.
    """
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            sums = [model.scores[part].sum(axis=0, dtype=np.float64) for part in grams(text.as_py() or "")]
            scores = GRAM_WEIGHT * np.sum(sums, axis=0)
            out.append({"scores": scores, "chances": _chances(scores)} if sums else None)
        return pa.array(out, pa.struct([(name, pa.list_(pa.float64())) for name in ("scores", "chances")]))

    return F.arrow_udf(score, "struct<scores:array<double>,chances:array<double>>").asNondeterministic()


def fused(model: Model):
    """Column function: text scores, declared language and counted origin to the likeliest language."""
    def fuse(texts: pa.Array, declared: pa.Array, origins: pa.Array) -> pa.Array:
        out = []
        for text, said, origin in zip(texts.to_pylist(), declared.to_pylist(), origins.to_pylist()):
            if text is None:
                out.append(None)
                continue
            others = np.maximum(np.subtract(origin["host"], text["chances"]), 0)  # the text does not vouch for itself
            host = others + PRIOR_WEIGHT * np.array(origin["suffix"])
            belief = np.full(len(host), (1 - DECLARED_RIGHT) / max(1, len(host) - 1))
            if said in model.languages:
                belief[model.languages.index(said)] = DECLARED_RIGHT
            chances = _chances(text["scores"] + np.log(host) + (np.log(belief) if said in model.languages else 0))
            out.append({"language": model.languages[chances.argmax()], "confidence": chances.max()})
        return pa.array(out, pa.struct([("language", pa.string()), ("confidence", pa.float64())]))

    return F.arrow_udf(fuse, "struct<language:string,confidence:double>").asNondeterministic()


def identify(docs: DataFrame, model: Model, text: Column, declared: Column, host: Column, suffix: Column) -> DataFrame:
    """`docs` with `language` and `confidence`, the probability of that language.

    Any evidence may be null and then says nothing. A text without letters, an empty or a
    null one, has neither language nor confidence. Text in no known language is "und".
    """
    n = range(len(model.languages))
    scored = (docs.withColumns({"_declared": F.lower(F.substring(declared, 1, 2)), "_host": host, "_suffix": suffix})
              .withColumn("_text", text_scores(model)(text)))
    hosts = (scored.where("_text is not null").groupBy("_host", "_suffix")
             .agg(F.count("*").alias("n"), *[F.sum(F.col("_text.chances")[i]).alias(f"n{i}") for i in n]))
    hosts = stored(hosts, "hosts")  # used three times below
    # From here on there is one row per host.
    add = [F.sum(c).alias(c) for c in ("n", *(f"n{i}" for i in n))]
    overall = hosts.agg(*add).select(F.array(*[(F.col(f"n{i}") + 1) / (F.col("n") + len(n)) for i in n]).alias("_all"))
    smoothed = F.array(*[(F.col(f"n{i}") + PRIOR_WEIGHT * F.col("_all")[i]) / (F.col("n") + PRIOR_WEIGHT) for i in n])
    suffixes = hosts.groupBy("_suffix").agg(*add).join(F.broadcast(overall)).select(F.col("_suffix").alias("_s"), smoothed.alias("suffix"))
    origins = (hosts.join(suffixes, F.col("_suffix").eqNullSafe(F.col("_s")))
               .select(F.col("_host").alias("_h"), F.col("_suffix").alias("_hs"),
                       F.struct(F.array(*[f"n{i}" for i in n]).alias("host"), "suffix").alias("_origin")))
    joined = scored.join(origins, F.col("_host").eqNullSafe(F.col("_h")) & F.col("_suffix").eqNullSafe(F.col("_hs")), "left")
    return (joined.withColumn("_found", fused(model)("_text", "_declared", "_origin"))
            .withColumns({"language": F.col("_found.language"), "confidence": F.col("_found.confidence")})
            .drop("_declared", "_host", "_suffix", "_text", "_h", "_hs", "_origin", "_found"))
