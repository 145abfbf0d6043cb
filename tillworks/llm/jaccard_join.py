"""N-gram Jaccard self-join: MinHash LSH generates candidates, verified on full n-gram sets.

Document pairs are never materialized as rows:

1. Identical texts are deduplicated into one node with a copy count.
2. Nodes are shuffled on their band hashes. Buckets are grouped by their minimum node (``home``) and
   each group is verified together, so a text is shuffled to a few groups rather than once per band.
3. In a large group, texts close to a common centre form a core whose internal pairs skip
   verification. When link counts are needed, a core is a guaranteed clique. When only clusters are
   needed, it is a star: all texts linked to a central one.
4. Groups are split into tiles of bounded size. Each tile returns link counts and a spanning forest.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import hash_bucket
from tillworks.llm.columns import chunked_udf, null_to_empty, other_columns
from tillworks.llm.components import connected_components
from tillworks.llm.kernels import minhash
from tillworks.llm.scratch import working_tables
from tillworks.operators.ranking import with_row_index, top_k
from tillworks.parallelism import num_shuffle_partitions
from tillworks.workspace import materialize

# A node's bands within one bucket group are stored as a bitmask in a long.
_MAX_BANDS = 63
# Any centre gives a correct result, so a small sample of a group is enough to choose a good one.
_TEXTS_PER_CENTRE = 15
# For block sizing, a text gets one unit of weight per this many shingles, rounded up.
_SHINGLES_PER_TEXT = 1000


@dataclass(frozen=True)
class JoinSettings:
    """Texts are linked if their ``shingle_words``-gram Jaccard similarity reaches ``threshold``.

    A pair exactly at the threshold becomes a candidate with probability at least ``recall``, rising
    with similarity. ``block_texts`` sets the tile size and the group size cutoff for finding cores.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 1 - 1e-8
    most_hashes: int = 256
    block_texts: int = 256

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        if min(self.shingle_words, self.block_texts) < 1:
            raise ValueError("shingle_words and block_texts must be positive")

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator()

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, rows per band) that meets the target recall."""
        for rows in range(self.most_hashes, 0, -1):
            for bands in range(1, min(self.most_hashes // rows, _MAX_BANDS) + 1):
                if 1 - math.pow(1 - self.threshold**rows, bands) >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.most_hashes} hashes cannot reach this recall at this threshold"
        )


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` per input row.

    ``n_links`` counts the other documents that meet the threshold, including exact duplicates. A
    cluster is a connected component of links, and ``class_id`` is its minimum id. A text shorter
    than a shingle counts as one shingle. Texts without words have no links. Rows with a null id
    have no links and a null ``class_id``. Rows with the same id and text count as one document.
    """
    return _assign_clusters(docs, settings, minhash.CliqueCores).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one full row for the first document of each cluster (see ``cluster_near_duplicates``).

    Rows with a null id belong to no cluster and are deduplicated by exact text.
    """
    duplicates = _assign_clusters(docs, settings, minhash.StarCores).filter(
        ~F.col("is_first")
    )
    keyed_docs = docs.select(
        F.struct(*other_columns(docs)).alias("row"), *_document_keys()
    )
    distinct_docs = top_k(keyed_docs, 1, ["digest"], within=["doc_id", "digest"])
    return distinct_docs.join(duplicates, ["doc_id", "digest"], "left_anti").select(
        "row.*"
    )


def _document_keys() -> list[Column]:
    digest = F.unhex(F.sha2(null_to_empty("text"), 256))
    return [F.col("doc_id").alias("doc_id"), digest.alias("digest")]


def _assign_clusters(
    docs: DataFrame, settings: JoinSettings, core_cls: type[minhash.CliqueCores]
) -> DataFrame:
    """Assign each row a cluster and ``is_first`` flag. ``n_links`` is only valid for cliques."""
    core_strategy = core_cls(settings.shingle_words, settings.exact_threshold)
    minhash_udf = chunked_udf(
        partial(minhash.sign, settings.shingle_words, *settings.banding()),
        "size long, bands array<long>",
    )
    with working_tables(docs.sparkSession) as persist_result:
        signatures = materialize(
            docs.select(
                *_document_keys(), F.inline(F.array(minhash_udf(null_to_empty("text"))))
            )
        )
        nodes = _distinct_texts(signatures)
        members = _home_bucket_members(nodes)
        candidates = _join_texts(nodes.join(members, "node", "left_semi"), docs)
        cores = _find_cores(members, candidates, core_strategy, settings.block_texts)
        matches = _verify_candidates(members, candidates, cores, settings).unionByName(
            cores
        )
        return persist_result(_propagate_to_documents(signatures, nodes, matches))


def _distinct_texts(signatures: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct text that has words, ordered by minimum ``doc_id``."""
    texts = (
        signatures.filter(F.col("doc_id").isNotNull() & (F.col("size") > 0))
        .groupBy("digest", "size", "bands")
        .agg(
            F.min("doc_id").alias("doc_id"), F.count_distinct("doc_id").alias("copies")
        )
    )
    return with_row_index(texts, ["doc_id", "digest"]).withColumnRenamed(
        "row_index", "node"
    )


def _home_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each ``home`` group's nodes, with a bitmask of their colliding bands in that group."""
    entries = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(F.min("node").alias("home"), F.count("*").alias("entries"))
        .filter(F.col("entries") > 1)
    )
    return materialize(
        entries.join(shared_buckets, "bucket")
        .groupBy("home", "node")
        .agg(F.bit_or(F.expr("shiftleft(1L, band)")).alias("home_bands"))
    )


def _join_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    texts = docs.select(*_document_keys(), null_to_empty("text").alias("text"))
    return materialize(
        nodes.join(texts, ["doc_id", "digest"]).drop("doc_id", "digest").distinct()
    )


def _find_cores(
    members: DataFrame,
    candidates: DataFrame,
    strategy: minhash.CliqueCores,
    size_threshold: int,
) -> DataFrame:
    """Return core nodes with their core's minimum node and other-document count (``links``)."""
    centre_udf = chunked_udf(strategy.centres, "binary")
    in_core_udf = chunked_udf(strategy.admit, "boolean")
    large_groups = (
        members.groupBy("home").count().filter(F.col("count") > size_threshold)
    )
    group_texts = materialize(
        members.join(materialize(large_groups), "home")
        .groupBy("node")
        .agg(F.min("home").alias("crowd"))
        .join(candidates.select("node", "copies", "text"), "node")
    )
    centres = materialize(
        top_k(group_texts, _TEXTS_PER_CENTRE, [F.xxhash64("node")], within=["crowd"])
        .groupBy("crowd")
        .agg(centre_udf(F.sort_array(F.collect_list("text"))).alias("centre"))
    )
    core_nodes = materialize(
        group_texts.join(centres, "crowd")
        .filter(in_core_udf("text", "centre"))
        .drop("text", "centre")
    )
    totals = core_nodes.groupBy("crowd").agg(
        F.min("node").alias("least"), F.sum("copies").alias("total")
    )
    links = F.col("total") - F.col("copies")
    return materialize(
        core_nodes.join(materialize(totals), "crowd").select(
            "node", links.alias("links"), "least"
        )
    )


def _verify_candidates(
    members: DataFrame, candidates: DataFrame, cores: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Verify candidates per tile, returning each node's link count and minimum connected node."""
    weight = F.least(
        F.ceil(F.col("size") / _SHINGLES_PER_TEXT), F.lit(settings.block_texts)
    )
    weighted_members = materialize(
        candidates.join(cores, "node", "left")
        .select(
            "node", F.coalesce("least", "node").alias("core"), weight.alias("weight")
        )
        .join(members, "node")
    )
    shingle_words = settings.shingle_words
    threshold = settings.exact_threshold
    tile_keys = ["home", "left", "right"]
    return materialize(
        _assign_blocks(weighted_members, settings.block_texts)
        .join(candidates.drop("size"), "node")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumns(
            {
                "left": F.least("block", "partner"),
                "right": F.greatest("block", "partner"),
            }
        )
        .repartition(num_shuffle_partitions(members.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: minhash.verify_tile(shingle_words, threshold, tile),
            "node long, links long, least long",
        )
    )


def _assign_blocks(members: DataFrame, block_texts: int) -> DataFrame:
    """Add each member's ``block`` in its group and number of blocks to compare (``partners``).

    A node outside any core is a singleton core. Nodes outside a group's largest core go in its
    ``rim_blocks``, which are numbered first and compared with all blocks. The largest core's blocks
    are compared only with those.
    """
    largest = F.max(F.struct("weight", "core"))
    total = F.sum("weight")
    saves_tiles = (largest["weight"] > block_texts) | (largest["weight"] == total)
    core_weight = F.when(saves_tiles, largest["weight"]).otherwise(0)
    layouts = materialize(
        members.groupBy("home", "core")
        .agg(total.alias("weight"))
        .groupBy("home")
        .agg(
            F.when(saves_tiles, largest["core"]).alias("main"),
            F.ceil(core_weight / block_texts).alias("core_blocks"),
            F.ceil((total - core_weight) / block_texts).alias("rim_blocks"),
        )
    )
    in_core = F.col("core") == F.col("main")
    core_blocks = F.col("core_blocks")
    other_blocks = F.col("rim_blocks")
    block = F.when(in_core, other_blocks + hash_bucket(core_blocks, "node")).otherwise(
        hash_bucket(other_blocks, "node")
    )
    partners = F.when(in_core, other_blocks).otherwise(other_blocks + core_blocks)
    return (
        members.join(layouts, "home")
        .select(
            *members.drop("weight").columns,
            block.alias("block"),
            partners.alias("partners"),
        )
        .filter(F.col("partners") > 0)
    )


def _propagate_to_documents(
    signatures: DataFrame, nodes: DataFrame, matches: DataFrame
) -> DataFrame:
    """Join node-level link counts and connected components back to the documents."""
    roots = connected_components(matches.select("node", "least"))
    cluster_ids = nodes.select(
        F.col("node").alias("root"), F.col("doc_id").alias("class_id")
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    text_clusters = materialize(
        nodes.join(link_counts, "node", "left")
        .join(roots.join(cluster_ids, "root"), "node", "left")
        .select(
            F.col("digest").alias("text_digest"),
            F.coalesce("class_id", "doc_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.col("root").isNull().alias("is_root"),
        )
        .filter(F.col("n_links") > 0)
    )
    join_key = F.when(F.col("doc_id").isNotNull(), F.col("digest"))
    is_first = F.col("is_root") & (F.col("doc_id") == F.col("class_id"))
    return signatures.join(
        text_clusters, join_key == F.col("text_digest"), "left"
    ).select(
        "doc_id",
        "digest",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(is_first, F.lit(True)).alias("is_first"),
    )
