"""Mixing a corpus to target shares of its domains.

Which domain a text belongs to is often unknown or mixed, so membership is soft: a word
model learned from labelled texts gives each document a probability for each domain. Each
document then gets a rate, the number of times it is used on average. The rates solve a
least-squares problem: with them, the expected tokens of each domain should match its
target. Projected gradient descent finds them; a round needs only one total per domain.

All work is done by Spark SQL functions.
"""

from __future__ import annotations

import math
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.work_tables import stored
from threadlens.sources.tables import read_table

#: Words are hashed to so many buckets; the model is this many numbers for each domain.
BUCKETS = 4_096
MAX_DOMAINS = 100
MAX_ROUNDS = 40
#: Target share of the tokens of each language.
LANGUAGE_SHARES = {"en": 0.50, "de": 0.17, "fr": 0.17, "es": 0.16}


def word_buckets(text: Column) -> Column:
    """The bucket of each white-space-separated word of a text; none for null."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    return F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int"))


def learn_domains(labelled: DataFrame, domains: list[str]) -> dict[str, list[float]]:
    """Log-probabilities of the word buckets of each domain, with the domain's own as last number.

    ``labelled`` has ``text, domain``; rows of other domains, or of none, are left out. So are
    domains that no row has: nothing could tell their texts from others.
    """
    if not 0 < len(domains) <= MAX_DOMAINS:
        raise ValueError(f"between 1 and {MAX_DOMAINS} domains are needed")
    known = labelled.where(F.col("domain").isin(domains)).select("domain", word_buckets(F.col("text")).alias("buckets"))
    # One row per domain and bucket, and one per domain under no bucket.
    counts = known.select("domain", F.explode(F.concat("buckets", F.array(F.lit(BUCKETS)))).alias("bucket")).groupBy("domain", "bucket").count()
    found = counts.collect()
    taught = {row["domain"] for row in found}
    if absent := [domain for domain in domains if domain not in taught]:
        warnings.warn(f"no labelled texts for {', '.join(absent)}: left out", stacklevel=2)
    table = {domain: [1.0] * (BUCKETS + 1) for domain in domains if domain in taught}
    for row in found:
        table[row["domain"]][row["bucket"]] += row["count"]
    texts = sum(counts[-1] for counts in table.values())
    return {
        domain: [math.log(n / sum(counts[:-1])) for n in counts[:-1]] + [math.log(counts[-1] / texts)] for domain, counts in table.items()
    }


def posteriors(buckets: Column, model: dict[str, list[float]]) -> Column:
    """Probability of each domain of the model, in its order; none if it knows no domain.

    The words of a text depend on one another, so n of them count as the square root of n.
    """
    if not model:
        return F.array().cast("array<double>")

    def evidence(weights: list[float]) -> Column:
        table = F.split(F.lit(",".join(f"{w:.5f}" for w in weights[:-1])), ",").cast("array<double>")
        total = F.aggregate(buckets, F.lit(0.0), lambda seen, bucket: seen + F.get(table, bucket))
        return total / F.sqrt(F.greatest(F.size(buckets), F.lit(1))) + weights[-1]

    def shares(logs: Column) -> Column:
        odds = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
        return F.transform(odds, lambda x: x / F.aggregate(odds, F.lit(0.0), lambda a, b: a + b))

    # As an argument of a lambda function the evidence is worked out once, not at each use.
    logs = F.array(*[evidence(weights) for weights in model.values()])
    return F.get(F.transform(F.array(logs), shares), F.lit(0))


def memberships(documents: DataFrame, model: dict[str, list[float]]) -> DataFrame:
    """Add ``n_tokens`` (words) and ``domains`` (probabilities) to every row."""
    held = documents.withColumn("__buckets", word_buckets(F.col("text")))
    logs = held.withColumn("n_tokens", F.size("__buckets").cast("long")).withColumn("domains", posteriors(F.col("__buckets"), model))
    return logs.drop("__buckets")


def fit_rates(members: DataFrame, shares: list[float], least_rate: float = 0.0, rounds: int = MAX_ROUNDS) -> Column:
    """The rate of a row, as an expression over its ``domains``.

    The target total is the smallest for which no domain with a share has to shrink.
    Domains without tokens can't be matched and are left out of account; without any domain
    all rates are 1. If the rounds end before the targets are met, a warning says by how much.
    """
    if not shares:
        return F.lit(1.0)

    def totals(rate: Column) -> list[float]:
        sums = [F.sum(F.col("n_tokens") * rate * F.get("domains", F.lit(k))) for k in range(len(shares))]
        return [x or 0.0 for x in members.agg(*sums).first()]

    rate = F.lit(1.0)
    have = now = totals(rate)
    total = max((x / share for x, share in zip(have, shares) if share > 0), default=0.0)
    targets = [total * share for share in shares]
    # Squared errors count relative to the tokens that a domain has. A full step along the
    # gradient is then never too long, and nearly exact where memberships are clear.
    for _ in range(rounds):
        gaps = [(target - x) / held if held else 0.0 for target, x, held in zip(targets, now, have)]
        if max(map(abs, gaps), default=0) < 1e-3:
            break
        push = sum((F.get("domains", F.lit(k)) * gap for k, gap in enumerate(gaps)), F.lit(0.0))
        rate = F.greatest(F.lit(float(least_rate)), rate + push)
        now, before = totals(rate), now
        if all(math.isclose(x, y, rel_tol=1e-4) for x, y in zip(now, before)):
            break  # as near as the least rate allows
    gap = max((abs(x / target - 1) for target, x in zip(targets, now) if target), default=0)
    if gap > 0.01:
        warnings.warn(f"a domain's tokens miss their target by {gap:.0%}", stacklevel=2)
    return rate


def shares_of(model: dict[str, list[float]], shares: dict[str, float]) -> list[float]:
    """Target shares of the model's domains; those of domains it lacks go to the others in proportion."""
    total = sum(shares[domain] for domain in model)
    return [shares[domain] / total if total else 1 / len(model) for domain in model]


def copies(rate: Column, key: Column) -> Column:
    """A whole number of uses whose mean is the rate: a hash of the row decides the rounding."""
    return F.floor(rate + F.pmod(key, F.lit(1 << 20)) / (1 << 20)).cast("int")


def language_model(documents: DataFrame, shares: dict[str, float]) -> dict[str, list[float]]:
    """Domains are languages; rows that have a language tag teach them."""
    return learn_domains(documents.select("text", F.col("lang").alias("domain")), list(shares))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_tokens, domains, rate, copies`` of all ``documents`` for the standard shares.

    ``domains`` maps each language that some document is tagged with to its probability. Texts without words, null ones too,
    have no tokens to mix and get the rate of their most likely membership. Repeated rows
    are rated each; a corpus without documents gives no rows.
    """
    documents = read_table(spark, data_dir, "documents")
    model = language_model(documents, LANGUAGE_SHARES)
    members = memberships(documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key")), model)
    members = stored(members.drop("text"), "memberships")
    rate = fit_rates(members, shares_of(model, LANGUAGE_SHARES))
    named = F.map_from_arrays(F.array(*map(F.lit, model)).cast("array<string>"), "domains").alias("domains")
    return members.select("doc_id", "n_tokens", named, rate.alias("rate"), copies(rate, F.col("key")).alias("copies"))


def mix_documents(documents: DataFrame, shares: dict[str, float], least_rate: float = 1.0) -> DataFrame:
    """The corpus itself, mixed: each row as often as its rate says, with its columns unchanged.

    With the standard ``least_rate`` every document stays and scarce domains are repeated.
    """
    model = language_model(documents, shares)
    fitted = stored(memberships(documents.select("text"), model).select("n_tokens", "domains"), "memberships")
    rate = fit_rates(fitted, shares_of(model, shares), least_rate)
    row = F.struct(*documents.columns)
    rated = memberships(documents.select("text", row.alias("row"), F.xxhash64("doc_id", "text").alias("key")), model)
    return rated.select("row", F.explode(F.array_repeat(F.lit(0), copies(rate, F.col("key"))))).select("row.*")
