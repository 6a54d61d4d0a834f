"""Exact substring deduplication using suffix arrays over shards of the corpus.

A *window* is a substring of ``min_bytes`` bytes. Spark first co-locates equal windows in a shard:

1. A window's *anchor* (minimizer) is the minimum hash over its substrings of a quarter of its
   length. Equal windows have equal anchors, so a window with a unique anchor cannot repeat.
2. Each repeated anchor gets a *route* (partition key) that identifies the first text segment
   containing it. Similar documents are therefore shuffled together, as long *fragments* with
   little overlap.
3. Routes are packed into shards. In a shard's suffix array (see ``induced_sort``), a window repeats
   if and only if its suffix has a common prefix of ``min_bytes`` bytes with an adjacent suffix.

Anchors only control partitioning, so hash collisions affect performance but not results.

The same algorithm, applied to word windows, finds passages shared across documents.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrate.llm.corpus import DOCUMENT_KEY, select_keyed_texts, materialize
from stayrate.llm.expressions import bind
from stayrate.llm.induced_sort import MAX_DEPTH, ArrayAllocator, sort_suffixes
from stayrate.llm.tasks import map_groups, map_rows, make_text_udf

FRAGMENT_WINDOWS = 4_096

_FRAGMENT_SCHEMA = "doc_id long, version long, start long, route long, content binary"
_LOCATION_COLUMNS = [*DOCUMENT_KEY, "start"]
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_HASH_BASE, -1, 1 << 64)
_HASH_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 17) - 1)
_SEPARATOR, _FIRST_SYMBOL = 1, 2


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and memory settings. These do not affect results.

    Routes are packed into a shard up to ``shard_bytes``, and the shard's sort spills to disk above
    ``memory_bytes``. An anchor with more than ``crowd`` occurrences is a hot key and gets its own
    route, which is split using longer anchors while it has more than ``route_fragments`` distinct
    fragments.
    """

    shard_bytes: int = 4 << 20
    memory_bytes: int = 32 << 20
    crowd: int = 128
    route_fragments: int = 4_096


@dataclass(frozen=True)
class _ByteWindow:
    """A window of bytes. It counts as repeated if it also occurs at any other position."""

    size: int
    across_documents = False

    def split(self, text: bytes) -> bytes:
        return text

    def join(self, symbols: bytes) -> bytes:
        return symbols

    def hashes(self, text: bytes) -> np.ndarray:
        return np.frombuffer(text, np.uint8)

    def length(self, content: str) -> Column:
        return F.octet_length(content)

    def shard(self, capacity: int, memory_bytes: int) -> "_Shard":
        return _Shard(capacity, memory_bytes)


@dataclass(frozen=True)
class _WordWindow:
    """A window of words. It counts as repeated only if it also occurs under another ``doc_id``."""

    size: int
    across_documents = True

    def split(self, text: bytes) -> list[bytes]:
        return text.split()

    def join(self, symbols: list[bytes]) -> bytes:
        return b" ".join(symbols)

    def hashes(self, text: bytes) -> np.ndarray:
        return np.fromiter(map(zlib.crc32, text.split()), np.uint32)

    def length(self, content: str) -> Column:
        return F.regexp_count(F.col(content).cast("string"), F.lit(" ")) + 1

    def shard(self, capacity: int, memory_bytes: int) -> "_WordShard":
        return _WordShard(capacity, memory_bytes)


_Window = _ByteWindow | _WordWindow


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every UTF-8 byte covered by a repeated substring of at least ``min_bytes`` bytes.

    All occurrences are removed, including overlapping ones and those within a single document.
    Each output row has ``document`` (a struct of the input columns), ``spans`` (the maximal removed
    byte ranges, zero-based with an exclusive ``stop``), ``kept_bytes``, and ``kept_text``, which
    omits partial characters left at span boundaries.

    Null text is treated as empty, and long texts are not truncated. Rows with a null id are
    dropped. Rows that share an id are separate documents, so every passage in a duplicate row
    counts as repeated.
    """
    spans = repeated_spans(docs, min_bytes, sharding)
    text = F.coalesce(F.col("document.text").cast("string"), F.lit(""))
    keyed_docs = docs.filter(F.col("doc_id").isNotNull()).select(
        F.struct("*").alias("document")
    )
    keyed_docs = keyed_docs.select(
        "document", "document.doc_id", F.xxhash64(text).alias("version")
    )
    docs_with_spans = keyed_docs.join(spans, DOCUMENT_KEY, "left").select(
        "document", F.coalesce("spans", F.array()).alias("spans")
    )
    docs_with_spans = docs_with_spans.withColumn(
        "pieces", bind(text.cast("binary"), _slices_between_spans)
    )
    raw_text = F.array_join(F.col("pieces").cast("array<string>"), "")
    valid_text = F.array_join(F.transform("pieces", _trim_partial_utf8), "")
    return docs_with_spans.select(
        "document",
        "spans",
        raw_text.cast("binary").alias("kept_bytes"),
        F.when(F.size("spans") == 0, text).otherwise(valid_text).alias("kept_text"),
    )


def _slices_between_spans(content: Column) -> Column:
    return F.zip_with(
        F.array_prepend(F.col("spans.stop"), 0),
        F.array_append(F.col("spans.start"), F.octet_length(content)),
        lambda start, stop: F.substring(content, start + 1, stop - start),
    )


def _trim_partial_utf8(piece: Column) -> Column:
    """Decode a UTF-8 byte slice, dropping incomplete characters at either end."""
    num_bytes = F.octet_length(piece)
    head_hex = F.hex(F.substring(piece, 1, 3))
    tail_hex = F.hex(F.substring(piece, F.greatest(num_bytes - 2, F.lit(1)), 3))
    leading_trim = F.length(F.regexp_extract(head_hex, "^([89AB].)*", 0)) / 2
    trailing_trim = (
        F.length(F.regexp_extract(tail_hex, "^(?:..)*?([C-F].|[EF].[89AB].|F.{5})$", 1))
        / 2
    )
    length = (num_bytes - leading_trim - trailing_trim).cast("int")
    return F.substring(piece, leading_trim.cast("int") + 1, length).cast("string")


def repeated_spans(
    docs: DataFrame, min_bytes: int = 400, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``version`` and ``spans`` for texts that ``remove_repeats`` modifies."""
    if not 1 <= min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_DEPTH}")
    return _find_repeated_spans(docs, _ByteWindow(min_bytes), sharding)


def find_shared_passages(
    docs: DataFrame, min_words: int = 51, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Find passages of at least ``min_words`` words that also occur under another ``doc_id``.

    Words are split on ASCII whitespace and compared exactly; whitespace differences are ignored.
    Returns ``doc_id``, ``version`` and ``spans`` (the maximal shared word ranges, zero-based with
    an exclusive ``stop``), with one row per distinct id and text that has a match.

    Long texts are not truncated. Rows with a null id are dropped, and rows with the same id are
    not matched against each other.
    """
    if not 1 <= min_words <= MAX_DEPTH:
        raise ValueError(f"min_words must lie between 1 and {MAX_DEPTH}")
    return _find_repeated_spans(docs, _WordWindow(min_words), sharding)


def _find_repeated_spans(
    docs: DataFrame, window: _Window, sharding: ShardingConfig
) -> DataFrame:
    """Return the maximal symbol ranges covered by repeated windows, for each text with repeats."""
    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    reach = window.size - window.size // 4
    fragments = _build_routed_fragments(texts, window, reach, sharding.crowd)
    dfs_to_sort, duplicate_span_dfs = _reduce_anchor_skew(
        fragments.filter("crowded").drop("crowded"),
        window,
        reach,
        sharding.route_fragments,
    )
    shard_spans = map_groups(
        reduce(
            DataFrame.unionByName,
            dfs_to_sort,
            fragments.filter("not crowded").drop("crowded"),
        ),
        ["route"],
        partial(_sort_shards, window=window, sharding=sharding),
        "doc_id long, version long, start long, stop long",
    )
    span_bounds = (
        reduce(DataFrame.unionByName, duplicate_span_dfs, shard_spans)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
        .select(
            *DOCUMENT_KEY,
            F.sort_array(F.col("spans.start")).alias("starts"),
            F.sort_array(F.col("spans.stop")).alias("stops"),
        )
    )
    # Merge intervals. With starts and stops sorted independently, there is a gap wherever a start
    # exceeds the previous stop.
    starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > F.get("stops", i - 1))
    )
    stops = F.filter(
        "stops", lambda stop, i: F.ifnull(stop < F.get("starts", i + 1), F.lit(True))
    )
    merged = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
    )
    return materialize(
        span_bounds.select(*DOCUMENT_KEY, merged.alias("spans")), "repeated-spans"
    )


def _build_routed_fragments(
    texts: DataFrame, window: _Window, reach: int, crowd: int
) -> DataFrame:
    """Extract the text fragments with repeated anchors and assign each one a route."""
    anchors_udf = make_text_udf(
        texts.sparkSession,
        partial(_anchor_lists, window=window, reach=reach),
        "anchor array<long>, first array<int>, last array<int>, places array<int>",
    )
    anchor_arrays = texts.select(*DOCUMENT_KEY, anchors_udf("text").alias("runs"))
    anchor_arrays = anchor_arrays.select(*DOCUMENT_KEY, "runs.*")
    runs = F.inline(F.arrays_zip("anchor", "first", "last", "places"))
    anchors = materialize(anchor_arrays.select(*DOCUMENT_KEY, runs), "anchors")

    segment_hash = F.xxhash64(*DOCUMENT_KEY, F.floor(F.col("first") / FRAGMENT_WINDOWS))
    is_repeated = (
        F.min("doc_id") < F.max("doc_id")
        if window.across_documents
        else F.sum("places") > 1
    )
    routes = (
        anchors.groupBy("anchor")
        .agg(
            is_repeated.alias("recurs"),
            (F.count("*") > crowd).alias("crowded"),
            F.min(segment_hash).alias("route"),
        )
        .filter("recurs")
        .drop("recurs")
    )
    route = (
        F.when(F.col("crowded"), F.col("anchor"))
        .otherwise(F.col("route"))
        .alias("route")
    )
    candidate_runs = (
        anchors.join(materialize(routes, "routes"), "anchor")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(
                F.collect_set(F.struct("first", "last", route, "crowded"))
            ).alias("runs")
        )
        .select(*DOCUMENT_KEY, "runs.first", "runs.last", "runs.route", "runs.crowded")
    )
    fragments = map_rows(
        texts.join(materialize(candidate_runs, "wanted-windows"), DOCUMENT_KEY),
        partial(_extract_fragments, window=window),
        f"{_FRAGMENT_SCHEMA}, crowded boolean",
    )
    return materialize(fragments, "fragments")


def _reduce_anchor_skew(
    skewed_fragments: DataFrame, window: _Window, reach: int, max_fragments: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Limit route sizes for hot anchors; return the fragments to sort and the duplicates' spans.

    Identical fragments repeat in full, so only one or two representatives need sorting. A route
    that is still too large is split using longer anchors, up to the full window length.
    """
    dfs_to_sort, duplicate_span_dfs = [], []
    while not skewed_fragments.isEmpty():
        duplicates, deduplicated = (
            _find_cross_document_duplicates
            if window.across_documents
            else _find_duplicate_fragments
        )(skewed_fragments)
        stop = F.col("start") + window.length("content")
        duplicate_span_dfs.append(
            duplicates.select(*_LOCATION_COLUMNS, stop.alias("stop"))
        )

        if reach == 1:
            return [*dfs_to_sort, deduplicated], duplicate_span_dfs
        large_routes = materialize(
            deduplicated.groupBy("route")
            .count()
            .filter(F.col("count") > max_fragments),
            "large-routes",
        )
        dfs_to_sort.append(deduplicated.join(large_routes, "route", "left_anti"))
        if large_routes.isEmpty():
            break
        reach = max(1, reach // 4)
        split_fn = partial(_split_fragments, window=window, reach=reach)
        subfragments = map_rows(
            deduplicated.join(large_routes, "route", "left_semi"),
            split_fn,
            _FRAGMENT_SCHEMA,
        )
        skewed_fragments = materialize(subfragments, "split-fragments")
    return dfs_to_sort, duplicate_span_dfs


def _find_duplicate_fragments(fragments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all duplicated fragments, and one representative per distinct route and content."""
    distinct_fragments = fragments.groupBy("route", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct(*_LOCATION_COLUMNS)).alias("place")
    )
    distinct_fragments = materialize(distinct_fragments, "distinct-fragments")
    duplicates = fragments.join(
        distinct_fragments.filter("copies > 1"), ["route", "content"], "left_semi"
    )
    return duplicates, distinct_fragments.select("place.*", "route", "content")


def _find_cross_document_duplicates(
    fragments: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the fragments duplicated across document ids, and those that still need sorting.

    Each cross-document duplicate keeps two representatives with different ids, so any other
    fragment differs in id from at least one. Duplicates within a single id are not yet known to be
    shared, so all of them are kept.
    """
    location = F.struct(*_LOCATION_COLUMNS)
    distinct_fragments = fragments.groupBy("route", "content").agg(
        F.min(location).alias("first"), F.max(location).alias("last")
    )
    shared = materialize(
        distinct_fragments.filter("first.doc_id < last.doc_id"), "shared-fragments"
    )
    representatives = shared.select(
        F.inline(F.array("first", "last")), "route", "content"
    )
    duplicates = fragments.join(shared, ["route", "content"], "left_semi")
    return duplicates, representatives.unionByName(
        fragments.join(shared, ["route", "content"], "left_anti")
    )


@cache
def _hash_powers(base: int) -> np.ndarray:
    return np.full(_HASH_BATCH_SIZE + MAX_DEPTH, base, np.uint64).cumprod()


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], values[1:] != values[:-1])).nonzero()[0]


def _anchor_runs(text: bytes, window: _Window, reach: int) -> tuple[np.ndarray, ...]:
    """Run-length encode window anchors as (anchor, first window, last window, occurrence count).

    A window's anchor is the minimum hash over its ``reach`` substrings of equal length.
    """
    symbols = window.hashes(text)
    num_windows = len(symbols) - window.size + 1
    anchor_length = window.size - reach + 1
    if num_windows < 1:
        return (np.zeros(0, np.int64),) * 4
    anchors, first_windows = [], []
    for offset in range(0, num_windows, _HASH_BATCH_SIZE):
        block = symbols[offset : offset + _HASH_BATCH_SIZE + window.size - 1]
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(
            block * _hash_powers(_INVERSE_BASE)[: len(block)], out=prefix_sums[1:]
        )
        hashes = (
            prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
        ) * _hash_powers(_HASH_BASE)[anchor_length : len(prefix_sums)]
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _sliding_minimum(sort_keys, reach)
        change_points = _run_starts(min_keys)
        anchors.append(hashes[min_keys[change_points] & _POSITION_MASK])
        first_windows.append(offset + change_points)
    anchors = np.concatenate(anchors)
    first_windows = np.concatenate([*first_windows, [num_windows]])
    boundaries = np.concatenate((_run_starts(anchors), [len(anchors)]))
    starts, stops = boundaries[:-1], boundaries[1:]
    return (
        anchors[starts].view(np.int64),
        first_windows[starts],
        first_windows[stops] - 1,
        stops - starts,
    )


def _anchor_lists(texts: pa.Array, window: _Window, reach: int) -> list[pa.Array]:
    columns = list(
        zip(*(_anchor_runs(text, window, reach) for text in texts.to_pylist()))
    )
    offsets = np.cumsum([0, *map(len, columns[0])], dtype=np.int32)
    return [
        pa.ListArray.from_arrays(offsets, np.concatenate(column)) for column in columns
    ]


def _extract_fragments(rows: Iterator[dict], window: _Window) -> Iterator[tuple]:
    """Merge adjacent window runs with the same route and yield their bytes in bounded chunks."""
    for row in rows:
        symbols = window.split(row["text"])
        merged_runs = []
        for first, last, *route in zip(
            row["first"], row["last"], row["route"], row["crowded"]
        ):
            if merged_runs and merged_runs[-1][1:] == [first, route]:
                merged_runs[-1][1] = last + 1
            else:
                merged_runs.append([first, last + 1, route])
        for first, stop, (route, is_skewed) in merged_runs:
            for start in range(first, stop, FRAGMENT_WINDOWS):
                chunk = symbols[
                    start : min(start + FRAGMENT_WINDOWS, stop) + window.size - 1
                ]
                yield row["doc_id"], row["version"], start, route, window.join(
                    chunk
                ), is_skewed


def _split_fragments(
    rows: Iterator[dict], window: _Window, reach: int
) -> Iterator[tuple]:
    for row in rows:
        symbols = window.split(row["content"])
        runs = (
            column.tolist() for column in _anchor_runs(row["content"], window, reach)
        )
        for anchor, first, last, _ in zip(*runs):
            content = window.join(symbols[first : last + window.size])
            yield row["doc_id"], row["version"], row["start"] + first, anchor, content


class _Shard:
    """The distinct fragments of a set of routes, concatenated into one text for suffix sorting."""

    def __init__(self, capacity: int, memory_bytes: int):
        self.space = ArrayAllocator(memory_bytes)
        self.text = self.space.zeros(capacity + 1, np.uint16)
        self.size = 0
        self.fragments = []

    def has_room(self, size: int) -> bool:
        return self.size + size < len(self.text)

    def add(self, content: bytes, places: list[tuple]) -> None:
        stop = self.size + len(content)
        self.text[self.size : stop] = np.frombuffer(content, np.uint8) + np.uint16(
            _FIRST_SYMBOL
        )
        self.text[stop] = _SEPARATOR
        self.fragments.append((self.size, stop, places))
        self.size = stop + 1

    def spans(self, min_bytes: int) -> Iterator[tuple]:
        text = self.text[: self.size + 1]
        suffix_array, lcp = sort_suffixes(
            text, _FIRST_SYMBOL + 256, min_bytes, self.space
        )
        is_repeated = self.space.zeros(len(text), np.bool_)
        for low, high in self.space.blocks(1, len(text)):
            ranks = low + np.flatnonzero(lcp[low:high] == min_bytes)
            is_repeated[suffix_array[ranks]] = is_repeated[suffix_array[ranks - 1]] = (
                True
            )
        for begin, end, locations in self.fragments:
            # A fragment with several locations is stored only once, but all its windows repeat.
            window_mask = is_repeated[begin : end - min_bytes + 1] | (
                len(locations) > 1
            )
            yield from _windows_to_spans(locations, window_mask, min_bytes)


class _WordShard:
    """The distinct fragments of a set of routes, concatenated into one sequence of word ids.

    Each position has an *owner*: its document, or its fragment if that occurs in several documents.
    """

    def __init__(self, capacity: int, memory_bytes: int):
        self.space = ArrayAllocator(memory_bytes)
        self.text = self.space.zeros(capacity + 1, np.int32)
        self.room, self.size = capacity, 0
        self.numbers = {}
        self.fragments = []

    def has_room(self, size: int) -> bool:
        return size <= self.room

    def add(self, content: bytes, places: list[tuple]) -> None:
        word_ids = [
            self.numbers.setdefault(word, len(self.numbers)) for word in content.split()
        ]
        stop = self.size + len(word_ids)
        self.text[self.size : stop] = np.add(word_ids, _FIRST_SYMBOL)
        self.text[stop] = _SEPARATOR
        self.fragments.append(
            (self.size, stop, places, min(places)[0] < max(places)[0])
        )
        self.room, self.size = self.room - len(content) - 1, stop + 1

    def spans(self, min_words: int) -> Iterator[tuple]:
        is_repeated = self._with_other_owners(min_words)
        for begin, end, locations, is_shared in self.fragments:
            yield from _windows_to_spans(
                locations,
                is_repeated[begin : end - min_words + 1] | is_shared,
                min_words,
            )

    def _renumbered(self) -> np.ndarray:
        """Permute the word ids in place; sequential ids form ascending runs, which sort slowly."""
        permutation = np.random.default_rng(0).permutation(len(self.numbers))
        id_mapping = np.concatenate(
            (np.arange(_FIRST_SYMBOL), _FIRST_SYMBOL + permutation)
        )
        for low, high in self.space.blocks(0, self.size):
            self.text[low:high] = id_mapping[self.text[low:high]]
        return self.text[: self.size + 1]

    def _with_other_owners(self, min_words: int) -> np.ndarray:
        """Return a mask of the positions whose window also occurs under a different owner."""
        text, allocator = self._renumbered(), self.space
        suffix_array, lcp = sort_suffixes(
            text, _FIRST_SYMBOL + len(self.numbers), min_words, allocator
        )
        owners = allocator.zeros(len(text), suffix_array.dtype)
        owner_by_doc_id = {}
        for begin, end, locations, is_shared in self.fragments:
            owners[begin:end] = (
                begin
                if is_shared
                else owner_by_doc_id.setdefault(locations[0][0], begin)
            )
        run_ids = allocator.zeros(len(text), suffix_array.dtype)
        has_multiple_owners = allocator.zeros(len(text), np.bool_)
        for low, high in allocator.blocks(1, len(text)):
            matches_previous = lcp[low:high] == min_words
            run_ids[low:high] = run_ids[low - 1] + np.cumsum(~matches_previous)
            ranks = low + np.flatnonzero(matches_previous)
            has_multiple_owners[
                run_ids[
                    ranks[
                        owners[suffix_array[ranks]] != owners[suffix_array[ranks - 1]]
                    ]
                ]
            ] = True
        is_repeated = allocator.zeros(len(text), np.bool_)
        for low, high in allocator.blocks(0, len(text)):
            is_repeated[suffix_array[low:high]] = has_multiple_owners[run_ids[low:high]]
        return is_repeated


def _windows_to_spans(
    places: list[tuple], windows: np.ndarray, size: int
) -> Iterator[tuple]:
    """Convert a fragment's window mask to document spans, for each location of the fragment."""
    padded = np.concatenate(([False], windows, [False]))
    for first, stop in (
        np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).tolist()
    ):
        for doc_id, version, start in places:
            yield doc_id, version, start + first, start + stop + size - 1


def _sort_shards(
    routes: Iterable[list[dict]], window: _Window, sharding: ShardingConfig
) -> Iterator[tuple]:
    shard = window.shard(0, sharding.memory_bytes)
    for route_rows in routes:
        locations_by_content = defaultdict(list)
        for row in route_rows:
            locations_by_content[row["content"]].append(
                (row["doc_id"], row["version"], row["start"])
            )
        route_bytes = sum(len(content) + 1 for content in locations_by_content)
        if not shard.has_room(route_bytes):
            yield from shard.spans(window.size)
            shard = window.shard(
                max(route_bytes, sharding.shard_bytes), sharding.memory_bytes
            )
        for content, locations in locations_by_content.items():
            shard.add(content, locations)
    yield from shard.spans(window.size)
