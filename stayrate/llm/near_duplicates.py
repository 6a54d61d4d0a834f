"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Each signature is split into chunks, and each chunk yields one join key per allowed mismatch
   position. Any two signatures within the scheme's radius share a key.
3. Documents that share a key go into the candidate *bucket* of their smallest id, the *leader*.
   Every candidate pair therefore shares a bucket, without the pairs being materialized.
4. Buckets are hash-partitioned into blocks of bounded size, where pairs are verified on their full
   shingle sets.
5. If a bucket spans several blocks, members still outside its largest connected component are
   compared against all of its blocks, so that no cross-block edge is missed.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayrate.llm.components import connected_components
from stayrate.llm.corpus import DOCUMENT_KEY, select_keyed_texts, materialize, text_hash
from stayrate.llm.minhash import SKETCH_SCHEMA, MinHashScheme
from stayrate.llm.tasks import map_groups, make_text_udf

MAX_BLOCK_MEMBERS = 1_024
SHINGLES_PER_MEMBER = 1_024

_SETS_PER_TASK = 8_000
_EDGE_SCHEMA = "node long, root long"


def find_duplicate_groups(
    docs: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    max_block_members: int = MAX_BLOCK_MEMBERS,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``kept`` and the text ``version`` per document.

    Texts are split on ASCII whitespace, with A-Z lowercased. Two documents are connected if the
    Jaccard similarity of their shingle sets is at least the scheme's threshold. ``component_id`` is
    the smallest id in the connected component, and that document is marked ``kept``. Results do
    not depend on ``max_block_members``, towards which a text counts once per
    ``SHINGLES_PER_MEMBER`` shingles.

    A null or blank text has no shingles and no edges; long texts are not truncated. Rows with a
    null id are dropped. Rows that share an id are deduplicated to the text with the highest version.
    """
    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    sketch_udf = make_text_udf(docs.sparkSession, scheme.sketch, SKETCH_SCHEMA)
    sketches = (
        texts.select(
            "doc_id",
            F.struct("version", sketch_udf("text").alias("sketch")).alias("row"),
        )
        .groupBy("doc_id")
        .agg(F.max("row").alias("row"))
        .select("doc_id", "row.version", "row.sketch.*")
    )
    sketches = materialize(sketches, "sketches")
    representative = F.min(F.struct(*DOCUMENT_KEY, "n_shingles", "signature")).alias(
        "first"
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0").groupBy("digest").agg(representative)
    )
    distinct_sets = materialize(
        distinct_sets.select("digest", "first.*"), "distinct-sets"
    )

    roots = _find_edges(distinct_sets.drop("digest"), texts, scheme, max_block_members)
    components = (
        distinct_sets.select("digest", F.col("doc_id").alias("node"))
        .join(roots, "node", "left")
        .select("digest", F.coalesce("root", "node").alias("root"))
    )
    component_id = F.coalesce("root", "doc_id")
    return sketches.join(
        materialize(components, "components"), "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (F.col("doc_id") == component_id).alias("kept"),
        "version",
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``find_duplicate_groups``."""
    kept_keys = find_duplicate_groups(docs, scheme).filter("kept").select(DOCUMENT_KEY)
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", text_hash().alias("version")
    )
    return (
        rows.join(kept_keys, DOCUMENT_KEY, "left_semi")
        .dropDuplicates(DOCUMENT_KEY)
        .select("row.*")
    )


def _build_candidate_buckets(sketches: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return ``leader`` and ``doc_id`` for each document that shares a key, including leaders."""
    chunk = F.explode(F.sequence(F.lit(0), F.lit(scheme.chunks - 1))).alias("chunk")
    # Each signature explodes into about 100 keys, so size partitions by key count, not input size.
    num_partitions = max(
        sketches.sparkSession.sparkContext.defaultParallelism,
        sketches.count() // _SETS_PER_TASK,
    )
    signatures = sketches.select("doc_id", "signature").repartition(
        num_partitions, "doc_id"
    )
    keys = signatures.select("*", chunk).select(
        "doc_id",
        F.explode(scheme.chunk_keys(F.col("signature"), F.col("chunk"))).alias("key"),
    )
    leaders = (
        keys.groupBy("key")
        .agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
        .filter("leader < last")
        .drop("last")
    )
    return materialize(
        keys.join(materialize(leaders, "leaders"), "key").drop("key"), "key-holders"
    ).distinct()


def _split_buckets(
    members: DataFrame, split_col: str, max_block_members: int
) -> DataFrame:
    """Hash buckets into bounded splits, adding index ``split_col`` and count ``n_<split_col>``."""
    weight = F.sum(F.greatest(F.col("n_shingles") / SHINGLES_PER_MEMBER, F.lit(1)))
    num_splits = F.col(f"n_{split_col}")
    split_counts = members.groupBy("leader").agg(
        F.ceil(weight / max_block_members).alias(f"n_{split_col}")
    )
    return (
        members.join(
            materialize(split_counts.filter(num_splits > 1), "large-neighbourhoods"),
            "leader",
            "left",
        )
        .fillna({f"n_{split_col}": 1})
        .withColumn(split_col, F.pmod(F.xxhash64("leader", "doc_id"), num_splits))
    )


def _find_edges(
    sketches: DataFrame, texts: DataFrame, scheme: MinHashScheme, max_block_members: int
) -> DataFrame:
    """Return ``node`` and ``root`` for each document connected to one with a smaller id."""
    members = materialize(
        _build_candidate_buckets(sketches, scheme).join(sketches, "doc_id"),
        "neighbourhoods",
    )
    members = materialize(_split_buckets(members, "block", max_block_members), "blocks")
    members = materialize(members.join(texts, DOCUMENT_KEY), "candidates")
    block_edges = map_groups(
        members,
        ["leader", "block"],
        partial(_find_block_edges, scheme=scheme),
        _EDGE_SCHEMA,
    )
    roots = connected_components(materialize(block_edges, "links"))

    split_members = members.filter("n_block > 1")
    if split_members.isEmpty():
        return roots
    unmerged = _split_buckets(
        _find_unmerged_candidates(split_members, roots, scheme),
        "band",
        max_block_members,
    )
    bands = materialize(unmerged.select("leader", "n_band").distinct(), "bands")
    columns = ["leader", "band", "block", "doc_id", "signature", "text"]
    probes = unmerged.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("n_block") - 1))
    )
    targets = split_members.join(bands, "leader").withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.col("n_band") - 1))
    )
    tiles = probes.select(*columns, F.lit(True).alias("is_probe")).union(
        targets.select(*columns, F.lit(False))
    )
    tile_edges = map_groups(
        tiles, columns[:3], partial(_find_tile_edges, scheme=scheme), _EDGE_SCHEMA
    )
    return connected_components(
        materialize(tile_edges.union(roots).distinct(), "links")
    )


def _find_unmerged_candidates(
    members: DataFrame, roots: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return members outside their bucket's largest component that could still have a match.

    Shingles unique to one member put an upper bound on its similarity to any other. This prunes
    the many documents that only share a template or a passage.
    """
    assigned = members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    assigned = assigned.withColumn("root", F.coalesce("root", "doc_id"))
    component_sizes = assigned.groupBy("leader", "root").count()
    largest = component_sizes.groupBy("leader").agg(
        F.max(F.struct("count", "root"))["root"].alias("root")
    )

    shingles_udf = make_text_udf(
        members.sparkSession,
        partial(_shingle_lists, scheme=scheme),
        "shingles array<long>",
    )
    unmatchable = (
        members.dropDuplicates(["doc_id"])
        .select("doc_id", "n_shingles", shingles_udf("text").alias("set"))
        .select("doc_id", "n_shingles", F.explode("set.shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *[F.min(c).alias(c) for c in ("doc_id", "n_shingles")],
        )
        .filter("holders = 1")
        .groupBy("doc_id", "n_shingles")
        .count()
        .filter(F.col("count") / F.col("n_shingles") > 1 - scheme.similarity + 1e-9)
    )
    unmerged = assigned.join(
        materialize(largest, "largest-components"), ["leader", "root"], "left_anti"
    )
    return materialize(unmerged.join(unmatchable, "doc_id", "left_anti"), "outsiders")


def _shingle_lists(texts: pa.Array, scheme: MinHashScheme) -> list[list]:
    return [[scheme.shingle_set(text).view("int64") for text in texts.to_pylist()]]


def _find_block_edges(
    blocks: Iterator[list[dict]], scheme: MinHashScheme
) -> Iterator[tuple]:
    for members in blocks:
        yield from scheme.spanning_links(members)


def _find_tile_edges(
    tiles: Iterator[list[dict]], scheme: MinHashScheme
) -> Iterator[tuple]:
    for members in tiles:
        members.sort(key=lambda member: not member["is_probe"])
        yield from scheme.spanning_links(
            members, sum(member["is_probe"] for member in members)
        )
