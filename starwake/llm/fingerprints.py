"""Weighted MinHash via improved consistent weighted sampling (Ioffe, 2010), using only DataFrame functions.

For each sample, a term is hashed to derive r and c from Gamma(2, 1) and b from U(0, 1). Its weight w is quantized
to the step t = floor(ln w / r + b), giving the draw a = c / exp(r (t - b + 1)). The sample is the (term, step) pair
with the minimum draw. Two documents match on a sample with probability equal to their generalized Jaccard
similarity, sum(min(w, w')) / sum(max(w, w')). A draw depends only on the term and step, so the minimum draw
itself identifies the sample.

Terms are counted within each row and reduced to one minimum per sample before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64

# The minimum draw is exponentially distributed with the total weight as its rate, so it exceeds
# threshold / total weight with probability exp(-23), which is less likely than a hash collision between two samples.
_PRUNING_THRESHOLD = 23.0


def damped(count: Column) -> Column:
    """Apply sublinear term frequency scaling so that frequent words don't dominate a fingerprint."""
    return 1 + F.log(count)


def text_signatures(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    samples: int = SAMPLES,
    weight_fn: Callable[[Column], Column] = damped,
) -> DataFrame:
    """Return one row per key with the `signature` of its full `text`, an array of `samples` integers.

    Terms are lowercased, whitespace-delimited words. `weight_fn` must map a term count to a weight of at least 1.
    Null, empty and blank texts share one signature. Rows with equal keys, including null keys, form one document
    that uses each term's maximum weight, so duplicate rows don't affect the result.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"), "")
    hashes = F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))
    terms = F.col("terms")
    ends = F.col("ends")
    end = F.col("end")
    run_ends = F.array_compact(
        F.transform(
            terms, lambda term, i: F.when(~term.eqNullSafe(F.get(terms, i + 1)), i)
        )
    )
    count = end - F.coalesce(F.get(ends, F.col("run") - 1), F.lit(-1))
    weighted_terms = (
        docs.select(*keys, hashes)
        .toDF(*_key_aliases(keys), "terms")
        .withColumn("ends", run_ends)
        .select("*", F.posexplode_outer(ends).alias("run", "end"))
        .withColumns(
            {
                "term": F.get(terms, end),
                "weight": weight_fn(count),
                "floor": F.size(ends),
            }
        )
    )
    return _compute_signatures(weighted_terms, keys, samples)


def weighted_signatures(
    df: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = SAMPLES
) -> DataFrame:
    """Like `text_signatures`, but read the term-to-weight map `weights`. Only positive, finite weights are used."""
    valid_weights = F.map_filter(
        "weights", lambda _, weight: (weight > 0) & (weight < float("inf"))
    )
    total_weight = F.aggregate(
        F.map_values("weights"), F.lit(0.0), lambda acc, weight: acc + weight
    )
    weighted_terms = (
        df.select(*keys, valid_weights)
        .toDF(*_key_aliases(keys), "weights")
        .withColumn("floor", total_weight)
        .select("*", F.explode_outer("weights").alias("term", "weight"))
        .withColumn("term", F.xxhash64("term"))
    )
    return _compute_signatures(weighted_terms, keys, samples)


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples, an unbiased estimate of generalized Jaccard similarity."""
    return F.size(
        F.array_remove(F.zip_with(left, right, lambda x, y: x == y), False)
    ) / F.size(left)


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as eight lowercase hexadecimal digits per sample."""
    digits = F.transform(
        signature,
        lambda sample: F.right(F.hex(sample.cast("bigint") + 2**33), F.lit(8)),
    )
    return F.lower(F.array_join(digits, ""))


def _key_aliases(keys: Sequence[str]) -> list[str]:
    """Return key column aliases that can't collide with the intermediate columns."""
    return [f"key_{index}" for index in range(len(keys))]


def _compute_signatures(
    weighted_terms: DataFrame, keys: Sequence[str], samples: int
) -> DataFrame:
    """Compute signatures from the keys, `term`, `weight` and `floor` (a lower bound on total document weight)."""
    if samples < 1:
        raise ValueError(f"a signature needs at least one sample, not {samples}")
    lower_bound, draw = _lower_bound_and_sample()
    draws = (
        weighted_terms.withColumn(
            "reach", F.try_divide(F.lit(_PRUNING_THRESHOLD), "floor")
        )
        .withColumn("sample", F.explode(F.sequence(F.lit(0), F.lit(samples - 1))))
        .where(F.isnull("weight") | (lower_bound < F.col("reach")))
        .withColumn("draw", draw)
    )
    min_draws_sql = ", ".join(
        f"min(draw) filter (where sample = {sample})" for sample in range(samples)
    )
    signature = F.expr(f"transform(array({min_draws_sql}), lowest -> hash(lowest))")
    return draws.groupBy(*_key_aliases(keys)).agg(signature).toDF(*keys, "signature")


def _lower_bound_and_sample() -> tuple[Column, Column]:
    """Return a lower bound on a term's draw for one sample, and the draw itself.

    Uniform variates u and v give r = -ln(uv) and b = ln u / ln(uv), which are independent. The product q of two
    more gives c = -ln q, which is at least 2 (1 - q) / (1 + q). The draw is then c v (uv)^t. The bound avoids
    computing logarithms and prunes all but a few dozen of a document's terms.
    """

    def hash_to_uniforms(stream: int) -> list[Column]:
        bits = F.xxhash64(2 * F.col("sample") + stream, "term")
        return [
            (half + 0.5) * 2.0**-32
            for half in (F.shiftrightunsigned(bits, 32), bits.bitwiseAND(2**32 - 1))
        ]

    (u, v), q, weight = hash_to_uniforms(0), mul(*hash_to_uniforms(1)), F.col("weight")
    uv, is_first_step = u * v, weight * v < 1
    step = F.floor(F.log(u / weight) / F.log(uv))
    fast_path_power = F.when(
        (u <= weight) & (weight * v * uv < 1), F.when(is_first_step, 1.0).otherwise(uv)
    )
    lower_bound = (
        2 * (1 - q) / (1 + q) * F.when(is_first_step, v).otherwise(uv / weight)
    )
    return lower_bound, -F.log(q) * v * fast_path_power.otherwise(F.pow(uv, step))
