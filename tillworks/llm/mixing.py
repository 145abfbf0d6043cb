"""Mix sources to target weights by Poisson resampling, using only DataFrame expressions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import explode_buckets, hash_bucket, hash_uniform
from tillworks.llm.columns import null_to_empty, other_columns
from tillworks.operators.joins import join_summary
from tillworks.parallelism import num_shuffle_partitions
from tillworks.workspace import materialize, scratch_scope

# Larger means are sampled as a sum of several draws. Up to this mean, the tail probability beyond
# the CDF table is below double precision.
MAX_POISSON_MEAN = 16
_CDF_TABLE_SIZE = 64


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size``, ``target_share`` and required sampling ``rate`` of each ``source``.

    A document's size is its character count plus one, and the mix is ``epochs`` times the corpus
    size. Shares follow ``weights``, normalised over the sources present; missing weights default
    to zero. Without weights, shares follow ``size ** (1 / temperature)``, which favours small
    sources. Documents with a null source are treated as one source, keyed by ``None``.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "temperature must be positive, weights and epochs finite and not negative"
        )
    weight = (
        F.pow("size", 1 / temperature) if weights is None else _lookup_weight(weights)
    )
    size = F.sum(F.length(null_to_empty("text")) + 1)
    with scratch_scope(docs.sparkSession) as persist:
        sizes = materialize(docs.groupBy("source").agg(size.alias("size")))
        totals = sizes.agg(
            F.sum("size").alias("all_sizes"), F.sum(weight).alias("all_weights")
        )
        share = F.coalesce(F.try_divide(weight, "all_weights"), F.lit(0.0))
        rate = share * epochs * F.col("all_sizes") / F.col("size")
        return persist(
            join_summary(sizes, totals).select(
                "source", "size", share.alias("target_share"), rate.alias("rate")
            )
        )


def poisson_resample(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Emit a Poisson-distributed number of copies per document, with its source's ``rate`` as mean.

    The result is globally shuffled by sorting on the added ``shuffle_key``; the added ``replica``
    distinguishes copies of a row. Both depend only on the seed, id and text, so the mix is
    deterministic across retries and partitionings. Rows with the same id and text share draws.

    There may be too many sources to broadcast their rates, so large ones are salted for the join.
    Skew is detected from ``size`` in ``rates``; without that column, sizes are assumed equal.
    """
    num_draws = F.ceil(F.col("rate") / MAX_POISSON_MEAN)
    skewed_sources = _find_skewed_sources(rates)
    cdfs = materialize(
        _with_salt_counts(
            rates.select("source", "rate").filter(F.col("rate") > 0), skewed_sources
        )
        .withColumn("salt", explode_buckets(F.col("salts")))
        .select(
            "source",
            "salt",
            _poisson_cdf(F.col("rate") / num_draws).alias("distribution"),
            explode_buckets(num_draws).alias("part"),
        )
    )
    keyed_docs = docs.select(
        F.struct(*other_columns(docs, "replica", "shuffle_key")).alias("row"),
        F.xxhash64("doc_id", "text").alias("identity"),
        "source",
    )
    keyed_docs = _with_salt_counts(keyed_docs, skewed_sources).withColumn(
        "salt", hash_bucket(F.col("salts"), "identity")
    )
    uniform_draw = hash_uniform(seed, "identity", "part")
    num_copies = F.size(
        F.filter("distribution", lambda cdf_value: cdf_value <= uniform_draw)
    )
    replica = F.col("part").cast("long") * _CDF_TABLE_SIZE + F.col("pos")
    shuffle_key = F.xxhash64("identity", replica, F.lit(seed))
    return (
        keyed_docs.join(
            cdfs, [keyed_docs[key].eqNullSafe(cdfs[key]) for key in ("source", "salt")]
        )
        .select(
            "row",
            "identity",
            "part",
            F.posexplode(F.array_repeat(F.lit(True), num_copies)),
        )
        .select("row.*", replica.alias("replica"), shuffle_key.alias("shuffle_key"))
        .orderBy("shuffle_key")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample to the target weights using ``compute_sampling_rates`` and ``poisson_resample``."""
    return poisson_resample(
        docs, compute_sampling_rates(docs, weights, temperature, epochs), seed
    )


def _find_skewed_sources(rates: DataFrame) -> DataFrame:
    """Return the salt count (``salts``) of each source larger than an average shuffle partition.

    There are always fewer such sources than shuffle partitions.
    """
    size = F.col("size") if "size" in rates.columns else F.lit(1)
    sizes = rates.select(_source_hash(), size.alias("size"))
    with_total = join_summary(sizes, sizes.agg(F.sum("size").alias("all_sizes")))
    num_salts = F.ceil(
        F.try_divide("size", "all_sizes") * num_shuffle_partitions(rates.sparkSession)
    )
    skewed_sources = (
        with_total.filter(num_salts > 1)
        .groupBy("source_hash")
        .agg(F.max(num_salts).alias("salts"))
    )
    return materialize(skewed_sources)


def _with_salt_counts(df: DataFrame, skewed_sources: DataFrame) -> DataFrame:
    hashed = df.select("*", _source_hash())
    return hashed.join(F.broadcast(skewed_sources), "source_hash", "left").fillna(
        {"salts": 1}
    )


def _source_hash() -> Column:
    return F.xxhash64(F.col("source").cast("string")).alias("source_hash")


def _lookup_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    lookup = F.create_map(
        *(F.lit(item) for pair in named_weights.items() for item in pair)
    )
    source_weight = F.try_element_at(
        lookup.cast("map<string, double>"), F.col("source").cast("string")
    )
    null_source_weight = F.when(F.col("source").isNull(), float(weights.get(None, 0)))
    return F.coalesce(null_source_weight, source_weight, F.lit(0.0))


def _poisson_cdf(mean: Column) -> Column:
    """Return the Poisson CDF as an array of P(X <= k) for k = 0, 1, 2, ..."""

    def add_pmf_term(acc: Column, count: Column) -> Column:
        return acc + F.exp(count * F.log(mean) - mean - F.get(log_factorials, count))

    log_factorials = F.lit([math.lgamma(count + 1) for count in range(_CDF_TABLE_SIZE)])
    return F.transform(
        F.sequence(F.lit(0), F.lit(_CDF_TABLE_SIZE - 1)),
        lambda k: F.aggregate(F.sequence(F.lit(0), k), F.lit(0.0), add_pmf_term),
    )
