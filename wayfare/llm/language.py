"""The language of texts, from all evidence at hand.

Four kinds of evidence are joined by Bayes' rule:

* the text: the likelihood of its letter trigrams under a model of each language;
* the declared language (of the markup or the record): how often texts of each
  language carry that declaration;
* the host: how its texts are spread over languages, smoothed by those of hosts
  with the same address suffix, which are smoothed by those of all texts.

The counts behind the last two are sums over all rows. Text that fits no known
language better than chance, or has no letters, is undetermined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.columns import unused_names
from wayfare.sources.store import new_folder

BUCKETS = 1 << 14
UNKNOWN = "und"
#: Neighbouring trigrams share letters, so each counts as this share of an observation.
TRIGRAM_WEIGHT = 1 / 3
#: Texts of the wider group that the priors of a host or suffix start from.
SMOOTHING = 20.0


def trigram_counts(text: str, part: int = 1 << 20) -> np.ndarray:
    """How often each bucket of letter trigrams occurs; all that is not a letter counts as one space.

    The text is read in parts of ``part`` characters, so that long ones need no more memory.
    """
    counts, last = np.zeros(BUCKETS, np.int64), np.array([32], np.uint32)
    for at in range(0, len(text), part):
        letters = np.frombuffer(text[at:at + part].lower().encode("utf-32-le", "surrogatepass"), np.uint32).copy()
        letters[(letters < 97) | ((letters > 122) & (letters < 170))] = 32
        letters = np.concatenate([last, letters, [32] if at + part >= len(text) else []]).astype(np.uint32)
        letters = letters[(letters != 32) | (np.concatenate([[0], letters[:-1]]) != 32)]
        if len(letters) > 2:
            mixed = (letters[:-2] * np.uint32(0x9E3779B1)) ^ (letters[1:-1] * np.uint32(0x85EBCA77)) ^ (letters[2:] * np.uint32(0xC2B2AE3D))
            counts += np.bincount((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(18), minlength=BUCKETS)
        last = letters[-2:]
    return counts


@dataclass(frozen=True)
class TextModel:
    """Log-likelihoods of each trigram bucket (rows) in each language (columns); the last is ``UNKNOWN``."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, text: str | None) -> np.ndarray:
        """The log-likelihood of a text in each language; without letters only ``UNKNOWN`` is possible."""
        counts = trigram_counts(text or "")
        found = np.flatnonzero(counts)
        if not len(found):
            return np.array([-1e6] * (len(self.languages) - 1) + [0.0])
        return counts[found].astype(np.float64) @ self.weights[found].astype(np.float64) * TRIGRAM_WEIGHT


#: The older three-letter codes of ISO 639-2 that differ from those in use today.
OLDER_CODES = {"alb": "sq", "arm": "hy", "baq": "eu", "bur": "my", "chi": "zh", "cze": "cs", "dut": "nl", "fre": "fr", "geo": "ka", "ger": "de",
               "gre": "el", "ice": "is", "mac": "mk", "mao": "mi", "may": "ms", "per": "fa", "rum": "ro", "slo": "sk", "tib": "bo", "wel": "cy"}


def language_codes(spark: SparkSession) -> dict[str, str]:
    """The two-letter code for each language's three-letter code, English name and own name, as Java knows them."""
    locale, codes = spark.sparkContext._jvm.java.util.Locale, dict(OLDER_CODES)
    for code in locale.getISOLanguages():
        of = locale.forLanguageTag(code)
        for name in (of.getISO3Language(), of.getDisplayLanguage(locale.ENGLISH), of.getDisplayLanguage(of)):
            codes.setdefault(name.lower(), str(code))
    return codes


def language_of(declared: Column, codes: dict[str, str]) -> Column:
    """The language in a declaration such as ``pt-BR``, ``por`` or ``Portuguese``: ``pt``.

    Codes of two or three letters that ``codes`` does not hold stand for themselves.
    Other words name no language and give an empty string, as does a missing declaration.
    """
    word = F.regexp_extract(F.lower(F.trim(declared)), r"^\p{L}+", 0)
    known = F.create_map(*[F.lit(x) for pair in codes.items() for x in pair])[word]
    return F.when(F.length(word) == 2, word).otherwise(F.coalesce(known, F.when(F.length(word) == 3, word), F.lit("")))


def fit(texts: DataFrame, text: Column, label: Column, most_texts: int = 5_000, least_texts: int = 5) -> TextModel:
    """Fit the text model to about ``most_texts`` different texts of each label, chosen by hash.

    Every label with ``least_texts`` different texts is a language, however rare it is.
    Among fewer than a thousand texts for each of these, one in a thousand is enough.
    """
    spark, at = texts.sparkSession, new_folder(texts.sparkSession, "labels")
    rows = texts.select(text.alias("text"), language_of(label, language_codes(spark)).alias("label")).where("text != '' and label != ''") \
        .withColumn("hash", F.xxhash64("text"))
    rows.select("label", "hash").distinct().groupBy("label").agg(F.count("*").alias("texts")).write.parquet(at)
    sizes = spark.read.parquet(at)
    least = min(least_texts, (sizes.agg(F.sum("texts")).first()[0] or 0) / 1000)
    sizes = sizes.where(F.col("texts") >= least)
    languages = sorted(r["label"] for r in sizes.collect())
    sample = rows.join(F.broadcast(sizes), "label").where(F.pmod("hash", F.lit(1 << 30)) * F.col("texts") < F.lit(most_texts << 30)) \
        .dropDuplicates(["label", "hash"]).select("text", "label")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, of in batch.groupby("label")["text"]:
                seen = sum(trigram_counts(t) for t in of)
                at = np.flatnonzero(seen)
                yield pd.DataFrame({"label": name, "bucket": at, "n": seen[at]})

    counts = sample.mapInPandas(count, "label string, bucket int, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n"))
    table = np.full((BUCKETS, len(languages) + 1), 0.5)
    for name, bucket, n in counts.collect():
        table[bucket, languages.index(name)] += n
    table[:, -1] = 1.0
    return TextModel([*languages, UNKNOWN], np.log(table / table.sum(axis=0)).astype(np.float32))


def suffix_of(host: Column) -> Column:
    """The last label of a host name, such as ``de``; empty for names without a dot."""
    return F.coalesce(F.regexp_extract(host, r"\.([a-z]+)$", 1), F.lit(""))


def with_language(rows: DataFrame, model: TextModel, text: Column, declared: Column, host: Column) -> DataFrame:
    """``rows`` with ``language`` and its posterior ``confidence``.

    Evidence that is null, or a declaration that is no known language, says nothing
    about a row. Rows without letters are ``UNKNOWN``, whatever is declared. Columns
    with the names of the new ones are replaced.
    """
    names, n = model.languages, len(model.languages)

    def score(texts: pd.Series, declared: pd.Series) -> pd.Series:
        return pd.Series([model.scores(t) + says.get(d, 0.0) for t, d in zip(texts, declared)])

    def best(texts: pd.Series) -> pd.Series:
        return pd.Series([int(model.scores(t).argmax()) for t in texts], dtype="int32")

    said = language_of(declared, language_codes(rows.sparkSession))
    said = F.when(said.isin(names), said)
    where = F.lower(host)
    at, of_host, priors, likely = unused_names(rows, "at", "host", "prior", "evidence")
    spark, folder = rows.sparkSession, new_folder(rows.sparkSession, "languages")
    rows.select(where.alias("host"), said.alias("declared"), F.pandas_udf(best, "int")(text).alias("of")) \
        .groupBy("host", "declared", "of").count().write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    spread = [F.coalesce(F.sum(F.when(F.col("of") == i, F.col("count"))), F.lit(0)).cast("double") for i in range(n)]

    def smoothed(of: Column, wider: Column) -> Column:
        total = F.aggregate(of, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(of, wider, lambda x, w: (x + SMOOTHING * w) / (total + SMOOTHING))

    everywhere = [x + 1 for x in counts.agg(*spread).first()]
    everywhere = [x / sum(everywhere) for x in everywhere]
    hosts = counts.where("host is not null").groupBy("host").agg(F.array(*spread).alias("own")).withColumn("suffix", suffix_of(F.col("host")))
    suffixes = hosts.groupBy("suffix").agg(F.array(*(F.sum(F.get("own", i)) for i in range(n))).alias("all")) \
        .select("suffix", smoothed(F.col("all"), F.array(*map(F.lit, everywhere))).alias("wider"))
    hosts.join(suffixes, "suffix").select(F.col("host").alias(of_host), smoothed(F.col("own"), F.col("wider")).alias(priors)) \
        .write.parquet(f"{folder}/hosts")

    # How often texts of each language declare each language.
    seen = {r["declared"]: list(r)[1:] for r in counts.where("declared is not null").groupBy("declared").agg(*spread).collect()}
    totals = [sum(x[i] for x in seen.values()) + len(seen) for i in range(n)]
    says = {name: np.array([math.log((x[i] + 1) / totals[i]) for i in range(n)]) for name, x in seen.items()}

    prior = F.coalesce(priors, F.array(*map(F.lit, everywhere)))
    evidence = F.zip_with(F.pandas_udf(score, "array<double>")(text, said), prior, lambda a, p: a + F.log(p))
    joined = rows.withColumn(at, where).join(spark.read.parquet(f"{folder}/hosts"), F.col(at) == F.col(of_host), "left")
    most = F.array_max(likely)
    return joined.withColumn(likely, evidence).select(
        *(c for c in rows.columns if c not in ("language", "confidence")), F.get(F.array(*map(F.lit, names)), (F.array_position(likely, most) - 1).cast("int")).alias("language"),
        (1 / F.aggregate(likely, F.lit(0.0), lambda a, x: a + F.exp(x - most))).alias("confidence"))
