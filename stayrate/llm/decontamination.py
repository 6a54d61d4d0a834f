"""Benchmark contamination detection using SimHash over item-sized sliding windows.

Each item is assigned the largest of ``WINDOW_SIZES`` that fits it at any offset from a document's
windows, and all its windows of that size are indexed. Documents are fingerprinted at each size in
use, with a stride of a few words. A multi-index join finds all fingerprint pairs within a Hamming
radius, so a verbatim item always matches, at distance 0, and an edited item matches if any window
stays within the radius. A single edit can push every window outside the radius, but leaves half of
the item intact, so half-sized windows unique to an item are also indexed, for matching at distance
0. The document span aligned with the full item is then verified by exact comparison.

Everything runs as DataFrame expressions. Documents are fingerprinted map-side and joined to a
size-bounded broadcast index, so only matching windows are shuffled.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrate.functions.columns import with_pushdown_barrier
from stayrate.llm import simhash
from stayrate.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    materialize,
    text_or_empty,
)
from stayrate.llm.expressions import (
    bind,
    normalized_words,
    shingles,
    total,
    window_starts,
)

WINDOW_SIZES = (3, 7, 11, 15, 19, 23, 31, 39, 47, 55, 63)
MAX_STRIDE = 4
MIN_HALF_SIZE = 7

_SHORT_WORD_BYTES = 3


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching a passage to a benchmark item.

    Similarity is the fraction of the item's shingles found in the passage, weighted by inverse
    frequency across items so that shared question templates contribute little. An index with more
    than ``broadcast_keys`` rows (40 bytes each) is broadcast and searched in multiple passes.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 7
    broadcast_keys: int = 4_000_000


def detect_contamination(
    docs: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` and the best ``item_id`` and ``similarity`` per row.

    Matching ignores case and punctuation, and ties go to the smallest item id. Null and empty
    texts are clean, and long texts are never truncated. Rows with a null id are excluded; rows
    with the same id get the same result. See ``find_item_matches`` for item edge cases.
    """
    best_match = F.min(F.struct(-F.col("similarity"), "item_id"))
    match_summary_df = (
        find_item_matches(docs, benchmark_df, config)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            best_match["item_id"].alias("item_id"),
            F.max("similarity").alias("similarity"),
        )
    )
    return (
        select_keyed_texts(docs)
        .select("doc_id")
        .join(match_summary_df, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "item_id",
            "similarity",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that ``detect_contamination`` reports as clean, keeping all columns."""
    matched_ids_df = materialize(
        find_item_matches(docs, benchmark_df, config).select("doc_id"), "contaminated"
    )
    return docs.filter("doc_id is not null").join(matched_ids_df, "doc_id", "left_anti")


def find_item_matches(
    docs: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best ``similarity`` and its 1-based ``first_word`` per ``doc_id`` and ``item_id``.

    Items shorter than one shingle or than four words never match. Items with the same id,
    including null, are all searched for and reported as a single item.
    """
    items_df = benchmark_df.select(
        "item_id",
        with_pushdown_barrier(normalized_words(text_or_empty())).alias("words"),
    )
    items_df = items_df.filter(
        F.size("words") >= max(config.shingle_words, WINDOW_SIZES[0] + 1)
    )
    items_df = materialize(
        items_df.distinct().withColumn("item", F.xxhash64("item_id", "words")), "items"
    )
    texts_df = select_keyed_texts(docs)

    candidates_df = materialize(
        _find_candidates(texts_df, items_df, config), "candidate-passages"
    )
    padding = F.ceil(F.col("length") * (1 - config.similarity)).cast("int")
    begin = F.greatest(F.col("first_word") - padding, F.lit(1))
    passage = F.slice(
        "words", begin, F.col("first_word") + F.col("length") + padding - begin
    )
    passages_df = (
        texts_df.join(candidates_df, DOCUMENT_KEY)
        .select("doc_id", "places", normalized_words(F.col("text")).alias("words"))
        .select("doc_id", "words", F.inline("places"))
        .select("doc_id", "item", begin.alias("begin"), passage.alias("passage"))
    )
    passage_shingles = with_pushdown_barrier(
        shingles(F.col("passage"), config.shingle_words)
    )
    first_shared = F.get(F.array_intersect("present", F.map_keys("weights")), 0)
    scored_df = (
        passages_df.join(_weighted_shingles(items_df, config.shingle_words), "item")
        .withColumn("present", passage_shingles)
        .withColumn(
            "similarity",
            with_pushdown_barrier(_weighted_containment(F.array_distinct("present"))),
        )
        .withColumn(
            "first_word", F.col("begin") + F.array_position("present", first_shared) - 1
        )
    )
    best_match = F.min(F.struct(-F.col("similarity"), "first_word"))
    return (
        scored_df.filter(F.col("similarity") >= config.similarity)
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("similarity").alias("similarity"),
            best_match["first_word"].alias("first_word"),
        )
    )


def _feature_hashes(words: Column) -> Column:
    """Hash each word. Short words are hashed with the next word, so a window needs one extra word.

    Short words are frequent, and a few repeats of one would dominate a window's SimHash.
    """

    def hash_word(word: Column, i: Column) -> Column:
        is_short = F.octet_length(word) <= _SHORT_WORD_BYTES
        return F.xxhash64(word, F.when(is_short, F.get(words, i + 1)))

    return F.transform(words, hash_word)


def _explode_windows(
    df: DataFrame, words: Column, sizes: list[int], stride: int
) -> DataFrame:
    """Explode to one row per window, with ``start``, ``rung`` (size index) and ``fingerprint``."""
    passthrough_cols = [name for name in df.columns if name not in ("text", "words")]
    hashes = with_pushdown_barrier(bind(words, _feature_hashes))
    starts = F.explode(window_starts(F.col("hashes"), sizes[0], stride))
    windows_df = (
        df.select(*passthrough_cols, hashes.alias("hashes"))
        .withColumn("start", starts)
        .select(
            *passthrough_cols,
            "start",
            F.slice("hashes", F.col("start"), sizes[-1]).alias("window"),
        )
    )
    return simhash.with_fingerprints(windows_df, sizes).select(
        *passthrough_cols,
        "start",
        F.posexplode("fingerprints").alias("rung", "fingerprint"),
    )


def _with_window_sizes(items_df: DataFrame, stride: int) -> DataFrame:
    """Add each item's ``length`` and the ``size`` and ``half_size`` of its windows."""

    def max_window_size(words: Column) -> Column:
        return F.array_max(
            F.filter(F.lit(list(WINDOW_SIZES)), lambda size: size + stride <= words)
        )

    length = F.size("words")
    half_size = F.least(
        F.greatest(max_window_size(length / 2), F.lit(MIN_HALF_SIZE)),
        max_window_size(length),
    )
    return items_df.withColumns(
        {"length": length, "size": max_window_size(length), "half_size": half_size}
    )


def _build_item_index(items_df: DataFrame, sizes: list[int], radius: int) -> DataFrame:
    """Index item windows by every join ``key`` on which a document window could match them."""
    items_df = items_df.withColumn("wording", F.xxhash64("words"))
    windows_df = (
        _explode_windows(items_df, F.col("words"), sizes, stride=1)
        .withColumn("width", F.get(F.lit(sizes), F.col("rung")))
        .filter("width in (size, half_size) and start + width <= length")
    )
    windows_df = materialize(windows_df, "item-windows")
    keys = simhash.block_keys(F.col("fingerprint"), F.col("rung"))
    full_windows_df = (
        windows_df.filter("width = size")
        .withColumn("block", F.explode(keys))
        .withColumn("error", F.explode(F.lit(simhash.bit_flip_masks(radius))))
        .select(
            *windows_df.columns, F.col("block").bitwiseXOR(F.col("error")).alias("key")
        )
    )
    half_windows_df = windows_df.filter("width < size")
    shared_flags_df = half_windows_df.groupBy("rung", "fingerprint").agg(
        (F.min("wording") < F.max("wording")).alias("is_shared")
    )
    unique_halves_df = half_windows_df.join(
        shared_flags_df.filter("is_shared"), ["rung", "fingerprint"], "left_anti"
    )
    return full_windows_df.unionByName(
        unique_halves_df.withColumn("key", keys[0])
    ).select(
        "key",
        F.col("fingerprint").alias("item_fingerprint"),
        F.col("start").alias("item_start"),
        "item",
        "length",
    )


def _find_candidates(
    texts_df: DataFrame, items_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find texts with a window within the Hamming radius of an item window.

    ``places`` holds the position at which each candidate item would start in the text.
    """
    min_item_words = items_df.agg(F.min(F.size("words"))).first()[0] or 0
    stride = max(1, min(MAX_STRIDE, min_item_words // 3))
    items_df = _with_window_sizes(items_df.select("item", "words"), stride)
    size_rows = (
        items_df.select(F.explode(F.array("size", "half_size"))).distinct().collect()
    )
    sizes = sorted(size for (size,) in size_rows) or [WINDOW_SIZES[0]]

    index_df = materialize(
        _build_item_index(items_df, sizes, config.radius), "item-index"
    )
    keys = F.explode(simhash.block_keys(F.col("fingerprint"), F.col("rung")))
    num_shards = 1 + index_df.count() // config.broadcast_keys
    probes_df = _explode_windows(
        texts_df, normalized_words(F.col("text")), sizes, stride
    ).withColumn("key", keys)
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    first_word = (F.col("start") - F.col("item_start") + 1).alias("first_word")

    def search_shard(shard_id: int) -> DataFrame:
        shard_df = index_df.filter(
            F.pmod(F.xxhash64("item", "item_start"), F.lit(num_shards)) == shard_id
        )
        matches_df = probes_df.join(F.broadcast(shard_df), "key").filter(
            distance <= config.radius
        )
        position = F.struct("item", first_word, "length").alias("place")
        return materialize(
            matches_df.select(*DOCUMENT_KEY, position).distinct(), "near-windows"
        )

    candidates_df = reduce(DataFrame.union, map(search_shard, range(num_shards)))
    return candidates_df.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("place").alias("places")
    )


def _weighted_shingles(items_df: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's ``weights``, a map from its distinct shingles to their IDF weights."""
    shingle = F.explode(F.array_distinct(shingles(F.col("words"), shingle_words)))
    shingles_df = items_df.select("item", "item_id", shingle.alias("shingle"))
    weights_df = shingles_df.groupBy("shingle").agg(
        F.log1p(items_df.count() / F.count("*")).alias("weight")
    )
    entries = F.sort_array(F.collect_list(F.struct("shingle", "weight")))
    grouped = shingles_df.join(weights_df, "shingle").groupBy("item", "item_id")
    return materialize(
        grouped.agg(F.map_from_entries(entries).alias("weights")), "item-shingles"
    )


def _weighted_containment(passage_shingles: Column) -> Column:
    """Return the fraction of an item's ``weights`` covered by a passage's distinct shingles."""
    indicators = F.map_from_arrays(
        passage_shingles, F.array_repeat(F.lit(1.0), F.size(passage_shingles))
    )
    matched_weights = F.map_zip_with(
        "weights",
        indicators,
        lambda _, w, indicator: F.ifnull(w * indicator, F.lit(0.0)),
    )
    return F.round(
        total(F.map_values(matched_weights)) / total(F.map_values("weights")), 9
    )
