"""Mix documents to target shares of domains that they belong to only in part.

A naive Bayes classifier learnt from labelled documents gives each document a
probability for every domain.  It counts the few letters whose frequency differs
most between domains, which Spark's built-in functions do without Python.

Each document then gets a rate, the expected number of its copies in the mix.
The expected tokens of a domain are the sum over documents of rate * tokens *
probability, and the rates are the non-negative least-squares fit of these totals
to the targets, found by projected gradient steps from a rate of one.  A step adds to
each rate the document's probabilities times what the domains lack, and sets negative
rates to zero.  It is one aggregate over a narrow table; only its sums reach the driver.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curato.llm.storage import hashed_sample, stored

# Documents of each domain that letter frequencies are learnt from.
SAMPLE_DOCUMENTS = 300
LETTERS = 16
# Letters of a text that count as independent evidence; more would make every membership all or nothing.
EVIDENCE = 200
TOLERANCE, WORTH_A_WARNING = 1e-5, 1e-3
# Steps between two tables of rates.  Few steps suffice; the bound only ends the search when targets can't be met.
STEPS_AT_ONCE, MOST_STEPS = 10, 100

log = logging.getLogger(__name__)


def _letter_rates(labelled: DataFrame, text_column: str, domains: list[str]) -> dict[str, list[float]]:
    """Share of each telling letter in the letters of every domain."""
    letters = labelled.select("domain", F.explode(F.split(F.lower(text_column), "")).alias("letter")) \
        .where(F.col("letter").rlike(r"^\p{L}$")) \
        .groupBy("letter").pivot("domain", domains).count().na.fill(0)
    # One row for each letter of the domains' alphabets.
    counts = {r["letter"]: np.array(r[1:], dtype=float) for r in letters.collect()}
    if not counts:
        return {}
    totals = sum(counts.values()) + 1
    rates = {letter: (n + 0.5) / (totals + 0.5 * len(counts)) for letter, n in counts.items()}
    telling = sorted(rates, key=lambda x: (-float(rates[x] @ np.log(rates[x] / rates[x].mean())), x))[:LETTERS]
    return {letter: rates[letter].tolist() for letter in telling}


def _memberships(docs: DataFrame, id_column: str, text_column: str, rates: dict[str, list[float]],
                 n_domains: int) -> DataFrame:
    """Tokens of each document and its probability for each domain (``p0``, ``p1``, ...)."""
    texts = docs.select(F.col(id_column).alias("id"), F.lower(F.coalesce(text_column, F.lit(""))).alias("text"))
    size = F.octet_length("text")
    counted = texts.select(
        "id", F.regexp_count("text", F.lit(r"\S+")).cast("double").alias("tokens"),
        F.length("text").cast("double").alias("letters"),
        *[((size - F.octet_length(F.replace("text", F.lit(letter), F.lit("")))) / len(letter.encode())).alias(f"c{i}")
          for i, letter in enumerate(rates)])
    weight = F.least(F.lit(1.0), EVIDENCE / F.greatest("letters", F.lit(1.0)))
    evidence = counted.select("id", "tokens", *[
        (weight * sum((F.col(f"c{i}") * float(np.log(rate[d])) - F.col("letters") * rate[d]
                       for i, rate in enumerate(rates.values())), F.lit(0.0))).alias(f"e{d}")
        for d in range(n_domains)])
    highest = F.array_max(F.array(*[f"e{d}" for d in range(n_domains)]))
    odds = evidence.select("id", "tokens", *[F.exp(F.col(f"e{d}") - highest).alias(f"o{d}") for d in range(n_domains)])
    total = sum(F.col(f"o{d}") for d in range(n_domains))
    return odds.select("id", "tokens", *[(F.col(f"o{d}") / total).alias(f"p{d}") for d in range(n_domains)])


def _fit_rates(members: DataFrame, shares: np.ndarray, total_tokens: float | None) -> DataFrame:
    """``members`` with the ``rate`` at which expected totals match the targets, or come closest.

    Squared differences count in proportion to the targets.  Steps start a little ahead
    of the last rates, in the direction in which these moved, as long as that helps.
    """
    names = [f"p{d}" for d in range(len(shares))]

    def sums(df: DataFrame, *columns: Column) -> np.ndarray:
        return np.array([v or 0.0 for v in df.agg(*map(F.sum, columns)).first()], dtype=float)

    shared = sums(members, *[F.col("tokens") * F.col(a) * F.col(b) for a in names for b in names]).reshape(len(names), -1)
    expected = shared.sum(axis=1)
    goal = shares * (expected.sum() if total_tokens is None else total_tokens)
    least = TOLERANCE * goal.sum()
    weight = 1 / np.maximum(goal, max(0.01 * goal.sum(), 1e-9))
    # The longest step that never overshoots.
    length = 1 / max(np.linalg.eigvalsh(shared * np.sqrt(np.outer(weight, weight)))[-1], 1e-9)
    rates, ahead, pace, missed = members.withColumns({"rate": F.lit(1.0), "ahead": F.lit(1.0)}), expected, 1.0, np.inf
    for step in range(1, MOST_STEPS + 1):
        if np.abs(goal - expected).max() <= least:
            return rates.drop("ahead")
        change = length * weight * (goal - ahead)
        rates = rates.withColumn("next", F.greatest(F.lit(0.0), sum(
            (F.col(p) * float(c) for p, c in zip(names, change)), F.col("ahead"))))
        reached = sums(rates, *[F.col("tokens") * F.col("next") * F.col(p) for p in names])
        before, missed = missed, float(weight @ (goal - reached) ** 2)
        faster = (1 + np.sqrt(1 + 4 * pace ** 2)) / 2
        push, pace = ((pace - 1) / faster, faster) if missed < before else (0.0, 1.0)
        rates = rates.withColumn("ahead", F.col("next") + push * (F.col("next") - F.col("rate"))) \
            .drop("rate").withColumnRenamed("next", "rate")
        ahead, expected = reached + push * (reached - expected), reached
        if step % STEPS_AT_ONCE == 0:
            rates = stored(rates, "rates")
    if np.abs(goal - expected).max() > WORTH_A_WARNING * goal.sum():
        log.warning("targets aren't met: wanted %s tokens, expect %s", goal.round().tolist(), expected.round().tolist())
    return rates.drop("ahead")


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_column: str = "doc_id",
                   text_column: str = "text", domain_column: str = "domain",
                   total_tokens: float | None = None) -> DataFrame:
    """How often each document enters a mix in which domains have the ``targets`` shares of tokens.

    ``labelled`` has texts with their domain; about ``SAMPLE_DOCUMENTS`` of each
    domain are used.  Domains without labelled texts are left out and the other
    shares scaled up.  The mix has ``total_tokens``, or as many as ``docs``.
    Targets that can't be met are logged, and the rates come as close as they can.
    Null and empty texts have no tokens and belong to all domains alike.
    Repeated rows stay and are treated alike; other columns are ignored.
    Returns the id, ``tokens``, ``membership`` (probability by domain), ``rate``
    and ``copies``: the rate rounded up or down by a hash of the id, so that
    copies have the rates' totals on average.
    """
    known = labelled.where(F.col(domain_column).isin(list(targets)) & F.col(text_column).isNotNull()) \
        .select(id_column, text_column, F.col(domain_column).alias("domain"))
    sample = hashed_sample(known, SAMPLE_DOCUMENTS, id_column, by=F.col("domain"))
    present = {r["domain"] for r in sample.select("domain").distinct().collect()}
    domains = [d for d in sorted(targets) if d in present] or sorted(targets)
    shares = np.array([targets[d] for d in domains], dtype=float)
    rates = _letter_rates(sample, text_column, domains)
    members = stored(_memberships(docs, id_column, text_column, rates, len(domains)), "memberships")
    rates = _fit_rates(members, shares / shares.sum(), total_tokens)
    draw = F.pmod(F.xxhash64(F.lit("copies"), "id"), F.lit(1 << 30)) / float(1 << 30)
    return rates.select(
        F.col("id").alias(id_column), F.col("tokens").cast("long").alias("tokens"),
        F.create_map(*[x for d, name in enumerate(domains) for x in (F.lit(name), F.col(f"p{d}"))]).alias("membership"),
        "rate", F.floor(F.col("rate") + draw).cast("long").alias("copies"))
