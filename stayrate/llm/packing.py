"""Pack tokenized documents into training sequences using minimum bin slack bin packing.

The plan depends only on the histogram of piece lengths, which has at most ``capacity`` rows for any
corpus. It is computed once for the whole corpus, as patterns of lengths with a bin count for each.
A piece's rank among pieces of the same length then determines its sequence and offset.
"""

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayrate.llm.corpus import materialize, valid_utf8_text
from stayrate.llm.tasks import make_text_udf
from stayrate.llm.tokenizing import Tokenizer
from stayrate.sources.tables import create_dataframe

RANKING_PARTITIONS = 4_096

_PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long"
_RANK_OFFSET_SCHEMA = "length long, part long, base long"
_SLOT_SCHEMA = "length long, first_rank long, first_sequence long, per_sequence long, first_offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2_048,
    end_id: int = 0,
    ranking_parts: int = RANKING_PARTITIONS,
) -> DataFrame:
    """Assign every piece of every document to a sequence of at most ``capacity`` tokens.

    Each document is tokenized and terminated with ``end_id``. Only documents longer than
    ``capacity`` are split, with every piece but the first at full capacity. Returns ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32`` (the CRC-32 of the token ids), ``sequence_id``
    and ``offset``. Use ``build_sequences`` to get the token ids.

    A null text is treated as empty and takes one token, and long texts are not truncated. Every row
    is packed, including duplicate rows and rows with a null id. Ties in length are broken by hash
    and then by id. Each task sorts at most about ``1 / ranking_parts`` of the pieces.
    """
    split_fn = partial(
        _split_to_piece_metadata, tokenizer=tokenizer, capacity=capacity, end_id=end_id
    )
    split_udf = make_text_udf(
        docs.sparkSession, split_fn, f"pieces array<struct<{_PIECE_SCHEMA}>>"
    )
    pieces = docs.select("doc_id", split_udf(valid_utf8_text()).alias("cut"))
    pieces = materialize(pieces.select("doc_id", F.inline("cut.pieces")), "pieces")

    length_counts = dict(pieces.groupBy("length").count().collect())
    slots = create_dataframe(
        docs.sparkSession,
        StructType.fromDDL(_SLOT_SCHEMA),
        _assign_slots(length_counts, capacity),
    )
    next_first_rank = F.lead("first_rank").over(
        Window.partitionBy("length").orderBy("first_rank")
    )
    slots = slots.withColumn(
        "stop_rank", F.coalesce(next_first_rank, F.lit(sum(length_counts.values())))
    )

    return (
        _with_rank(pieces, length_counts, ranking_parts)
        .join(F.broadcast(slots), "length")
        .filter("first_rank <= rank and rank < stop_rank")
        .select(
            *pieces.columns,
            F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
                "sequence_id"
            ),
            F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
                "offset"
            ),
        )
    )


def build_sequences(
    docs: DataFrame,
    placements: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2_048,
    end_id: int = 0,
) -> DataFrame:
    """Return ``sequence_id`` and token ``ids`` for each sequence planned by ``pack_documents``.

    Pass the same arguments as to ``pack_documents``; the query fails if they do not reproduce a
    piece in ``placements``. The join key includes the checksum, so document ids may be null or
    duplicated.
    """
    split_fn = partial(
        _split_to_piece_tokens, tokenizer=tokenizer, capacity=capacity, end_id=end_id
    )
    split_udf = make_text_udf(
        docs.sparkSession,
        split_fn,
        f"pieces array<struct<{_PIECE_SCHEMA}, ids array<long>>>",
    )
    join_key = F.struct("doc_id", "start", "length", "ids_crc32").alias("key")
    piece_tokens = (
        docs.select("doc_id", split_udf(valid_utf8_text()).alias("cut"))
        .select("doc_id", F.inline("cut.pieces"))
        .select(join_key, "ids")
        .dropDuplicates(["key"])
    )
    ids = F.coalesce(
        "ids", F.raise_error("a placed piece is not among the documents' pieces")
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", ids.alias("ids"))))
    return (
        placements.select(join_key, "sequence_id", "offset")
        .join(materialize(piece_tokens, "piece-ids"), "key", "left")
        .groupBy("sequence_id")
        .agg(F.flatten(sorted_pieces["ids"]).alias("ids"))
    )


def plan_bins(
    length_counts: dict[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield ``(pattern, num_bins)`` pairs that together pack every piece in ``length_counts``.

    Each bin starts with the longest remaining piece and is filled as fully as the other pieces
    allow. That pattern stays valid until too few pieces of one of its lengths remain, so it is
    applied to all of those bins at once. Each length can be the limiting one only a few times, so
    the number of patterns is bounded in terms of the capacity.
    """
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = Counter([longest]) + max_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        num_bins = min(
            remaining[length] // per_bin for length, per_bin in pattern.items()
        )
        for length, per_bin in pattern.items():
            remaining[length] -= num_bins * per_bin
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_bins


def max_subset_sum(length_counts: dict[int, int], limit: int) -> Counter:
    """Return the lengths with the largest sum not exceeding ``limit``, preferring earlier entries.

    Solves bounded subset sum with a bitset: bit s of ``reachable`` is set if the lengths seen so far
    can sum to s. Pieces of each length are added in batches of 1, 2, 4 and so on (binary
    splitting), which can be combined to form any count.
    """
    reachable = 1
    limit_mask = (2 << limit) - 1
    batches = []
    for length, count in length_counts.items():
        if length > limit:
            continue
        if reachable >> limit:
            break
        usable = min(count, limit // length)
        batch_size = 1
        while usable:
            batches.append((length, batch_size, reachable))
            reachable |= (reachable << length * batch_size) & limit_mask
            usable -= batch_size
            batch_size = min(2 * batch_size, usable)
    selected = Counter()
    remainder = reachable.bit_length() - 1
    for length, batch_size, reachable_before in reversed(batches):
        if not reachable_before >> remainder & 1:
            selected[length] += batch_size
            remainder -= length * batch_size
    return selected


def _assign_slots(length_counts: dict[int, int], capacity: int) -> Iterator[tuple]:
    """Yield ``_SLOT_SCHEMA`` rows mapping each length's rank ranges to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, num_bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, per_bin in pattern.items():
            yield length, next_rank[length], sequence_id, per_bin, offset
            next_rank[length] += num_bins * per_bin
            offset += length * per_bin
        sequence_id += num_bins


def _with_rank(
    pieces: DataFrame, length_counts: dict[int, int], ranking_parts: int
) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting lengths in proportion to frequency."""
    total = sum(length_counts.values())
    salt_counts = [
        (length, 1 + count * ranking_parts // total)
        for length, count in length_counts.items()
    ]
    salt_counts = create_dataframe(
        pieces.sparkSession, StructType.fromDDL("length long, parts long"), salt_counts
    )
    salted = pieces.join(F.broadcast(salt_counts), "length").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.col("parts"))
    )
    # Safe to collect: at most ``ranking_parts`` rows, plus one per distinct length.
    partition_sizes = salted.groupBy("length", "part").count().collect()
    offsets = create_dataframe(
        pieces.sparkSession,
        StructType.fromDDL(_RANK_OFFSET_SCHEMA),
        _rank_offsets(partition_sizes),
    )
    window = Window.partitionBy("length", "part").orderBy(
        "doc_id", "piece", "ids_crc32"
    )
    return (
        salted.withColumn("number", F.row_number().over(window))
        .join(F.broadcast(offsets), ["length", "part"])
        .withColumn("rank", F.col("base") + F.col("number") - 1)
    )


def _rank_offsets(partition_sizes: list[tuple]) -> Iterator[tuple]:
    """Yield ``_RANK_OFFSET_SCHEMA`` rows with the starting rank of each salted partition."""
    next_rank = Counter()
    for length, part, size in sorted(partition_sizes):
        yield length, part, next_rank[length]
        next_rank[length] += size


def _split_document(tokens: np.ndarray, capacity: int, end_id: int) -> Iterator[tuple]:
    """Yield the ``_PIECE_SCHEMA`` fields followed by the token ids for each piece of a document."""
    ids = np.append(tokens, end_id).astype("<u4")
    for piece, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
        start = max(0, stop - capacity)
        yield piece, start, stop - start, zlib.crc32(ids[start:stop]), ids[start:stop]


def _split_to_piece_metadata(
    texts: pa.Array, tokenizer: Tokenizer, capacity: int, end_id: int
) -> list[list]:
    split_docs = (
        _split_document(tokens, capacity, end_id) for tokens in tokenizer.encode(texts)
    )
    return [[[piece[:-1] for piece in pieces] for pieces in split_docs]]


def _split_to_piece_tokens(
    texts: pa.Array, tokenizer: Tokenizer, capacity: int, end_id: int
) -> list[list]:
    split_docs = (
        _split_document(tokens, capacity, end_id) for tokens in tokenizer.encode(texts)
    )
    return [
        [
            [(*metadata, ids.astype(np.int64)) for *metadata, ids in pieces]
            for pieces in split_docs
        ]
    ]
