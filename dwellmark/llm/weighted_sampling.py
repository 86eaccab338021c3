"""Document fingerprints by consistent weighted sampling (Ioffe, 2010). Built-in functions only.

A text is a bag of words, each weighted by its count. Two texts agree in any one sample of their signatures with a
probability equal to their generalised Jaccard similarity: the sum of the smaller counts over the sum of the larger.

For each sample, a word of weight ``S`` draws ``r`` and ``c`` from Gamma(2, 1) and ``beta`` from the unit interval, all
from its hash. With ``t = floor(ln S / r + beta)``, it bids ``c / exp(r * (t - beta + 1))``, and the lowest bid wins.
Here ``r = -ln(u * v)`` and ``beta = -ln(u) / r`` for uniform ``u`` and ``v``, which have just these distributions. The
bid is then ``c * v * (u * v) ** t``, and ``t`` is 0 whenever ``S * v < 1``: for most words, no further logarithm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellmark.functions.columns import ColumnLike, row_hash
from dwellmark.llm.rows import stashed_column_names, restore_columns, stash_columns
from dwellmark.llm.text import words

# The winning bid is exponential, with the text's total weight as its rate. It exceeds this many times its mean less
# often (1e-10) than two 32-bit samples agree by chance, so a bid that is surely higher need not be worked out.
HOPELESS_BID = 23.0
# 2**64 over the golden ratio: its multiples give each sample a salt of its own.
_SALT_STEP = 0x9E3779B97F4A7C15


def with_signatures(texts: DataFrame, samples: int = 64, seed: int = 0) -> DataFrame:
    """Replace ``text`` by ``signature``, an array of ``samples`` integers; a column of that name is replaced too.

    Equal bags of words have equal signatures. Null and empty texts share one signature, which matches no other text's.
    Every row comes back, repeated ones included, and an empty table gives an empty result. Each text, however long, is
    reduced in full in the task that reads it, so only its signature and the other columns are shuffled.
    """
    others = texts.drop("text")
    carried = list(stashed_column_names(others))
    terms = F.sort_array(
        F.transform(words("text"), lambda word: F.xxhash64(F.lit(seed), word))
    )
    bags = stash_columns(texts, "text", identity=row_hash(texts), terms=terms)
    winners = [
        F.expr(f"min({_sample_priority_sql(sample)}) AS bid_{sample}")
        for sample in range(samples)
    ]
    reduced = (
        _compute_term_weights(bags)
        .groupBy("identity", *carried)
        .agg(F.expr("count_if(is_first) AS rows"), *winners)
    )
    # A bid depends only on the word and its t, so it stands for the pair that was sampled.
    signature = F.array(*[F.hash(f"bid_{sample}") for sample in range(samples)])
    repeated = reduced.select(
        *carried, signature.alias("signature"), F.expr("explode(sequence(1, rows))")
    )
    return restore_columns(repeated, others, "signature")


def estimate_jaccard_similarity(left: ColumnLike, right: ColumnLike) -> Column:
    """The share of samples in which two signatures agree, which estimates the generalised Jaccard similarity."""
    return F.size(
        F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda agrees: agrees)
    ) / F.size(left)


def signature_to_hex(signature: ColumnLike) -> Column:
    """The signature as eight hex digits per sample."""
    digits = F.transform(
        signature, lambda sample: F.lpad(F.hex(sample.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))


def _compute_term_weights(bags: DataFrame) -> DataFrame:
    """One row per run of the sorted ``terms``: its ``term``, ``weight`` and the ``reach`` of its bids.

    A text without words keeps one row, with a null term.
    """
    ends = "filter(transform(terms, (term, i) -> if(term <=> get(terms, i + 1), 0, i + 1)), end -> end > 0)"
    runs = "transform(ends, (end, i) -> struct(terms[end - 1] AS term, end - coalesce(get(ends, i - 1), 0) AS weight))"
    counted = bags.withColumn("ends", F.expr(ends)).selectExpr(
        "*", f"{runs} AS runs", "size(terms) AS total"
    )
    each_run = (
        counted.drop("terms", "ends")
        .selectExpr("*", "posexplode_outer(runs) AS (place, run)")
        .drop("runs")
    )
    reach = f"{HOPELESS_BID}D * run.weight / total AS reach"
    return each_run.selectExpr(
        "*", "run.term", "run.weight", reach, "coalesce(place, 0) = 0 AS is_first"
    )


def _sample_priority_sql(sample: int) -> str:
    """SQL for a term's bid in one sample; null if it is hopeless."""
    hashed = f"xxhash64(term ^ {(sample * _SALT_STEP) % 2**63}L)"
    v = _uniform_sql(hashed, 0, 28)
    u = _uniform_sql(f"xxhash64({hashed})", 0, 52)
    # c is minus the logarithm of this product, and so at least one minus it. No bid is below c * v * u / weight.
    product = f"{_uniform_sql(hashed, 28, 18)} * {_uniform_sql(hashed, 46, 18)}"
    t = f"floor(ln(weight / {u}) / -ln({u} * {v}))"
    return f"""
        CASE WHEN weight * {v} < 1 THEN if((1 - {product}) * {v} * weight < reach, -ln({product}) * {v}, NULL)
             WHEN (1 - {product}) * {v} * {u} < reach THEN -ln({product}) * {v} * pow({u} * {v}, {t}) END"""


def _uniform_sql(hashed: str, first_bit: int, bits: int) -> str:
    """SQL for a number between 0 and 1, never equal to either, from some bits of a hash."""
    return f"(((shiftrightunsigned({hashed}, {first_bit}) & {2**bits - 1}L) + 0.5D) * {2.0**-bits!r}D)"
