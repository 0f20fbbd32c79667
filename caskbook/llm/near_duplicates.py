"""Cluster near-duplicate documents by the similarity of their bags (multisets) of word shingles.

1. Compute a BagMinHash signature for each text. Texts with identical bags collapse into one node.
2. Assign nodes that share a signature band to the same LSH bucket. Boilerplate can fill a bucket with texts below the
   threshold, so prune those with too many exclusive shingles to match any other member.
3. Connect bucket members with similar full signatures into candidate groups.
4. Shuffle each candidate's text to its group and link the candidates by the exact overlap of their bags.

Both comparisons return only spanning edges, and the clusters are their connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskbook.llm.arrays import splitmix64, text_slices
from caskbook.llm.bag_minhash import (
    build_shingle_multisets,
    minhash_signatures,
    weighted_jaccard,
)
from caskbook.llm.frames import (
    DOCUMENT_KEY,
    PassthroughFrame,
    StagingTables,
    select_valid_documents,
    join_document_results,
)
from caskbook.llm.linking import build_spanning_edges
from caskbook.operators.components import label_components
from caskbook.operators.joins import lookup_join, with_join_hint
from caskbook.sources.scratch import MaterializedTable

# How many standard deviations a candidate pair's signature agreement may fall below that expected at the threshold.
_TOLERATED_DEVIATIONS = 4

# Approximate number of bucket members whose shingles are counted together.
_SHINGLE_COUNT_GROUP_SIZE = 64

_SIGNATURE_SCHEMA = "doc_id long, variant int, fingerprint binary, shingles long, buckets array<long>, sketch binary"


@dataclass(frozen=True)
class SimilarityCriteria:
    """When two texts are near duplicates. With these bands about one pair in 10,000 at the very threshold is missed."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 6

    @property
    def signature_size(self) -> int:
        return self.bands * self.band_width

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        return (
            weighted_jaccard(build_shingle_multisets(texts, self.shingle_words))
            >= self.threshold
        )

    def of_sketches(self, sketches: pa.Array) -> np.ndarray:
        """Return a boolean matrix of the pairs that may reach the threshold, using one byte per signature component."""
        expected_matches = self.threshold * self.signature_size
        min_matches = expected_matches - _TOLERATED_DEVIATIONS * math.sqrt(
            expected_matches * (1 - self.threshold)
        )
        matrix = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
            len(sketches), -1
        )
        blocks = (
            matrix[start : start + 32, None] == matrix
            for start in range(0, len(matrix), 32)
        )
        return np.concatenate(
            [matches.sum(axis=2, dtype=np.uint16) >= min_matches for matches in blocks]
        )


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityCriteria | None = None
) -> DataFrame:
    """Add ``class_id`` (the smallest id in the document's cluster), ``class_size`` (in rows) and ``is_duplicate``.

    Two texts are linked if the weighted Jaccard similarity of their shingle counts reaches the threshold, and each
    connected component is a cluster. Text is lowercased and split into words on ASCII whitespace; a text shorter than
    one shingle counts as a single shingle. Every document in a cluster except the first is a duplicate. A row with no
    id or no words forms a singleton cluster.
    """
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    return passthrough.finish(
        join_document_results(
            passthrough.rows,
            _find_duplicate_clusters(docs, likeness or SimilarityCriteria()),
        ),
        class_id=F.coalesce("class_id", "doc_id"),
        class_size=F.coalesce("class_size", F.lit(1)),
        is_duplicate=F.coalesce("is_duplicate", F.lit(False)),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityCriteria | None = None
) -> DataFrame:
    """Keep one unchanged row, that of the first document, from each :func:`find_near_duplicates` cluster."""
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    clusters = _find_duplicate_clusters(docs, likeness or SimilarityCriteria())
    representatives = join_document_results(passthrough.rows, clusters).filter(
        "is_duplicate IS NOT TRUE"
    )
    if clusters.metrics["repeated"]:
        row_number = F.row_number().over(
            Window.partitionBy(*DOCUMENT_KEY).orderBy("copies")
        )
        deduplicated = (
            representatives.filter("copies > 1")
            .withColumn("copies", row_number)
            .filter("copies = 1")
        )
        representatives = representatives.filter(
            "(copies > 1) IS NOT TRUE"
        ).unionByName(deduplicated)
    return passthrough.finish(representatives)


def _find_duplicate_clusters(
    docs: DataFrame, likeness: SimilarityCriteria
) -> MaterializedTable:
    """Return one row per document in a multi-row cluster, with ``copies`` counting that document's input rows."""
    texts = select_valid_documents(docs)
    with StagingTables(docs.sparkSession) as staging:
        signatures = staging.save(
            texts.mapInArrow(
                lambda batches: _compute_signatures(batches, likeness),
                _SIGNATURE_SCHEMA,
            )
        ).rows
        bags = signatures.groupBy("fingerprint").agg(
            F.min(F.struct(*DOCUMENT_KEY, "shingles", "buckets", "sketch")).alias(
                "first"
            ),
            F.count("*").alias("rows"),
        )
        nodes = bags.select(
            F.monotonically_increasing_id().alias("node"),
            "fingerprint",
            "rows",
            "first.*",
        )
        clustered = _cluster_fingerprints(
            staging.save(nodes).rows, texts, likeness, staging
        )

        df = signatures.select("fingerprint", *DOCUMENT_KEY)
        df = lookup_join(
            df, clustered.rows, "fingerprint", size=clustered.size, spread="doc_id"
        ).filter("size > 1")
        by_document = df.groupBy(
            *DOCUMENT_KEY,
            F.col("first.doc_id").alias("class_id"),
            F.col("size").alias("class_size"),
            (F.struct(*DOCUMENT_KEY) != F.col("first")).alias("is_duplicate"),
        )
        copy_counts = by_document.agg(F.count("*").alias("copies"))
        return StagingTables(docs.sparkSession).save(
            copy_counts, repeated=F.count_if(F.col("copies") > 1)
        )


def _cluster_fingerprints(
    nodes: DataFrame,
    texts: DataFrame,
    likeness: SimilarityCriteria,
    staging: StagingTables,
) -> MaterializedTable:
    """Return each ``fingerprint`` in a multi-row cluster, with the cluster's ``first`` document and ``size``."""
    candidates = _find_candidate_groups(nodes, texts, likeness, staging)
    members = _with_text(candidates.rows, candidates.size, texts)
    members = members.select(
        "group", "node", "centrality", F.col("text").alias("payload")
    )
    stars, bridges = build_spanning_edges(members, likeness.of_texts, staging)

    # Each node belongs to only one candidate group, so the star edges have already contracted most of the graph.
    leaders = with_join_hint(
        stars.rows.select(F.col("a").alias("node"), "b"), stars.size
    )
    node_leaders = candidates.rows.join(leaders, "node", "left").select(
        "node", F.coalesce("b", "node").alias("leader")
    )
    components = staging.save(
        label_components(node_leaders, "leader", bridges, spread="node").drop("leader")
    )

    labelled = nodes.join(
        with_join_hint(components.rows, components.size), "node", "left"
    )
    labelled = labelled.select(
        "node",
        "fingerprint",
        "rows",
        *DOCUMENT_KEY,
        F.expr("nvl(component, node) AS component"),
    )
    clusters = labelled.groupBy("component").agg(
        F.min(F.struct(*DOCUMENT_KEY)).alias("first"), F.sum("rows").alias("size")
    )
    clusters = staging.save(clusters.filter("size > 1"))
    clustered = lookup_join(
        labelled, clusters.rows, "component", size=clusters.size, spread="node"
    ).filter("size > 1")
    return staging.save(clustered.select("fingerprint", "first", "size"))


def _find_candidate_groups(
    nodes: DataFrame,
    texts: DataFrame,
    likeness: SimilarityCriteria,
    staging: StagingTables,
) -> MaterializedTable:
    """Return the nodes that share a bucket with a similar signature, with their connected component as ``group``."""
    collisions, num_nodes, _ = staging.save(_find_bucket_collisions(nodes, staging))
    exclusive_counts = _count_exclusive_shingles(
        _texts_by_bucket(collisions, num_nodes, texts), likeness.shingle_words
    )

    num_shingles = F.col("shingles")
    threshold = likeness.threshold
    min_overlap = (
        (num_shingles + F.greatest("fewest", threshold * num_shingles))
        * threshold
        / (1 + threshold)
    )
    can_match = num_shingles - F.coalesce("own", F.lit(0)) >= F.floor(min_overlap)
    members = (
        collisions.join(exclusive_counts, "node", "left")
        .select("*", F.inline("buckets"))
        .filter(can_match)
    )
    members = members.selectExpr(
        "bucket AS group", "node", "centrality", "sketch AS payload"
    )
    stars, bridges = build_spanning_edges(members, likeness.of_sketches, staging)

    edges = stars.rows.union(bridges)
    linked = collisions.join(
        edges.select(F.explode(F.array("a", "b")).alias("node")).distinct(),
        "node",
        "left_semi",
    )
    labelled = label_components(
        linked.select("node", *DOCUMENT_KEY, "centrality"), "node", edges, spread="node"
    )
    return staging.save(labelled.withColumnRenamed("component", "group"))


def _find_bucket_collisions(nodes: DataFrame, staging: StagingTables) -> DataFrame:
    """Return colliding nodes and their shared ``buckets``, each with its ``size`` and minimum shingle count ``fewest``.

    A node's ``centrality`` is the total size of its buckets, which is highest for the text that others are variants of.
    """
    entries = nodes.select("node", "shingles", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("shingles").alias("fewest"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
    )
    # Near duplicates collide in many bands, so deduplicate buckets with identical members.
    distinct_buckets = (
        buckets.filter("size > 1")
        .groupBy("members", "size", "fewest")
        .agg(F.min("bucket").alias("bucket"))
    )
    shared = staging.save(distinct_buckets.drop("members"))
    entries = lookup_join(
        entries, shared.rows, "bucket", size=shared.size, spread="node"
    ).filter("size > 1")
    collisions = entries.groupBy("node").agg(
        F.collect_list(F.struct("bucket", "size", "fewest")).alias("buckets"),
        F.sum("size").alias("centrality"),
    )
    return nodes.select("node", *DOCUMENT_KEY, "shingles", "sketch").join(
        collisions, "node"
    )


def _texts_by_bucket(
    collisions: DataFrame, num_nodes: int, texts: DataFrame
) -> DataFrame:
    """Partition the texts by each node's largest bucket, salting large buckets into parts of bounded size."""
    largest = F.expr(
        "array_max(transform(buckets, entry -> struct(entry.size AS size, entry.bucket AS bucket)))"
    )
    salt = F.pmod(
        F.xxhash64("node"), F.ceil(largest["size"] / _SHINGLE_COUNT_GROUP_SIZE)
    )
    salted = collisions.select(
        "node", *DOCUMENT_KEY, F.xxhash64(largest["bucket"], salt).alias("part")
    )
    return (
        _with_text(salted, num_nodes, texts)
        .repartition("part")
        .sortWithinPartitions("part")
    )


def _count_exclusive_shingles(nodes: DataFrame, shingle_words: int) -> DataFrame:
    """For each ``node``, count the shingles that occur in no other node, as column ``own``."""
    by_shingle = _preaggregate_shingles(nodes, shingle_words).groupBy("unit")
    exclusive = by_shingle.agg(
        F.min("node").alias("node"), F.sum("holders").alias("holders")
    ).filter("holders = 1")
    return exclusive.groupBy("node").agg(F.count("*").alias("own"))


def _preaggregate_shingles(nodes: DataFrame, shingle_words: int) -> DataFrame:
    """Emit each ``unit`` once per batch, with the number of texts containing it (``holders``) and one such ``node``.

    This map-side aggregation shuffles a common shingle once per batch, however many of its texts contain it.
    """

    def count_units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            bag_ids, units = build_shingle_multisets(
                batch["text"], shingle_words
            ).units()
            distinct, first_idx, counts = np.unique(
                units.view(np.int64), return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {
                    "node": batch["node"].take(bag_ids[first_idx]),
                    "unit": distinct,
                    "holders": counts,
                }
            )

    return nodes.select("node", "text").mapInArrow(
        count_units, "node long, unit long, holders long"
    )


def _with_text(nodes: DataFrame, num_nodes: int, texts: DataFrame) -> DataFrame:
    return texts.join(with_join_hint(nodes, num_nodes), DOCUMENT_KEY).dropDuplicates(
        ["node"]
    )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], likeness: SimilarityCriteria
) -> Iterator[pa.RecordBatch]:
    """Compute each text's 128-bit bag fingerprint, one LSH bucket per band, and one byte per signature component.

    Texts with no words are skipped.
    """
    for batch in text_slices(batches):
        bags = build_shingle_multisets(batch["text"], likeness.shingle_words)
        signature = minhash_signatures(bags, likeness.signature_size)
        buckets = (
            splitmix64(signature, np.arange(likeness.signature_size))
            .reshape(-1, likeness.band_width)
            .sum(axis=1)
        )
        fingerprint = np.zeros((2, bags.count), np.uint64)
        for half, sums in enumerate(fingerprint):
            np.add.at(sums, bags.bag, splitmix64(bags.element, 2 * bags.weight + half))
        columns = {
            **{name: batch[name] for name in DOCUMENT_KEY},
            "fingerprint": [row.tobytes() for row in fingerprint.T],
            "shingles": bags.sizes(),
            "buckets": pa.ListArray.from_arrays(
                np.arange(bags.count + 1) * likeness.bands, buckets.view(np.int64)
            ),
            "sketch": [row.tobytes() for row in signature.astype(np.uint8)],
        }
        yield pa.record_batch(columns).filter(columns["shingles"] > 0)
