"""Pack documents into training sequences using best-fit decreasing, with conflicting documents in separate sequences.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language modeling", 2024).
Pieces are hash-partitioned into shards of a fixed expected size, which distributes sources and clusters evenly, and
each shard is packed independently. Sharding wastes less than one sequence per shard. Lengths are shuffled, not tokens.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import rows_to_columns
from tallymill.llm.columns import WHITE_SPACE, text_or_empty, remove_whitespace
from tallymill.session import add_package_to_worker_path
from tallymill.storage.scratch import materialize

PLACEMENTS_SCHEMA = (
    "sequence_id bigint, sequence_offset bigint, doc_id bigint, token_start bigint, n_tokens bigint,"
    " source string, cluster bigint"
)
_SEQUENCES_PER_SHARD = 1 << 32


@dataclass(slots=True)
class _Bin:
    """A sequence being packed. Bitmasks track the sources that have reached their limit and the clusters present."""

    closed_sources: int = 0
    clusters: int = 0
    pieces_by_source: Counter[int] = field(default_factory=Counter)


def _assign_conflict_bits(values: Iterable[Hashable]) -> list[int]:
    """Map each repeated value to a unique bit. Nulls and values that occur once cannot conflict and map to 0."""
    values = list(values)
    repeated_values = [
        value
        for value, count in Counter(values).items()
        if count > 1 and value is not None
    ]
    bit_by_value = {value: 1 << i for i, value in enumerate(repeated_values)}
    return [bit_by_value.get(value, 0) for value in values]


def best_fit(
    sizes: Sequence[int],
    sources: Iterable[Hashable],
    clusters: Iterable[Hashable],
    capacity: int,
    max_per_source: int,
) -> Iterator[tuple[int, int]]:
    """Yield each piece's bin index and offset, choosing the tightest conflict-free bin. Ties go to the oldest bin."""
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size, source_bit, cluster_bit in zip(
        sizes, _assign_conflict_bits(sources), _assign_conflict_bits(clusters)
    ):
        for i in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            remaining, bin_idx = open_bins[i]
            if not (
                bins[bin_idx].closed_sources & source_bit
                or bins[bin_idx].clusters & cluster_bit
            ):
                del open_bins[i]
                break
        else:
            remaining, bin_idx = capacity, len(bins)
            bins.append(_Bin())

        target_bin = bins[bin_idx]
        target_bin.clusters |= cluster_bit
        target_bin.pieces_by_source[source_bit] += 1
        if target_bin.pieces_by_source[source_bit] == max_per_source:
            target_bin.closed_sources |= source_bit
        if remaining > size:
            insort(open_bins, (remaining - size, bin_idx))
        yield bin_idx, capacity - remaining


def _pack_shard(pieces: pa.Table, capacity: int, max_per_source: int) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "token_start", "source", "cluster")
    ]
    pieces = pieces.sort_by([("n_tokens", "descending"), *tie_breakers])
    piece_columns = (
        pieces.select(["n_tokens", "source", "cluster"]).to_pydict().values()
    )
    bin_indices, offsets = rows_to_columns(
        best_fit(*piece_columns, capacity, max_per_source)
    )
    first_sequence_id = pieces["shard"][0].as_py() * _SEQUENCES_PER_SHARD
    placements = pieces.drop_columns(["shard", "copy"]).append_column(
        "sequence_offset", [offsets]
    )
    return placements.append_column(
        "sequence_id", [[first_sequence_id + bin_idx for bin_idx in bin_indices]]
    )


def pack_sequences(
    items: DataFrame,
    *,
    capacity: int = 2048,
    max_per_source: int = 4,
    shard_pieces: int = 2048,
) -> DataFrame:
    """Pack all tokens of `(doc_id, n_tokens, source, cluster)` items into sequences of `capacity` tokens.

    A sequence holds at most one piece per duplicate cluster and `max_per_source` pieces per source. A limit of 1 never
    repeats a source within a sequence, at the cost of padding when one source dominates. Returns one row per piece:
    `sequence_id`, `sequence_offset`, `doc_id`, `token_start` (within the document), `n_tokens`, `source` and `cluster`.
    The result does not depend on the order or partitioning of the input.

    An item with null, zero or negative `n_tokens` produces one row with 0 tokens and a null sequence. A null source or
    cluster never conflicts, and null ids and duplicate rows are packed like any others. Ties in length are broken by
    `doc_id`. Other columns are ignored, and empty input returns no rows.
    """
    if min(capacity, max_per_source, shard_pieces) < 1:
        raise ValueError("capacity, max_per_source and shard_pieces must be positive")
    pieces = materialize(_split_into_pieces(items, capacity))
    non_empty = pieces.filter(F.col("n_tokens") > 0)
    empty = pieces.filter(F.col("n_tokens") == 0)
    n_shards = non_empty.count() // shard_pieces + 1
    sharded = non_empty.withColumn(
        "shard", F.pmod(F.xxhash64(*non_empty.columns), F.lit(n_shards))
    )
    add_package_to_worker_path(items.sparkSession)
    placements = sharded.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, capacity, max_per_source), PLACEMENTS_SCHEMA
    )
    return placements.unionByName(empty.drop("copy"), allowMissingColumns=True)


def _split_into_pieces(items: DataFrame, capacity: int) -> DataFrame:
    """Split items into pieces of up to `capacity` tokens. `copy` salts duplicate rows to spread them across shards."""
    typed = items.select(
        F.col("doc_id").cast("bigint"),
        F.greatest(F.col("n_tokens").cast("bigint"), F.lit(0)).alias("length"),
        F.col("source").cast("string"),
        F.col("cluster").cast("bigint"),
    )
    salted = (
        typed.groupBy(*typed.columns)
        .count()
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
    )
    token_starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(capacity)
    )
    piece_size = F.least(F.col("length") - F.col("token_start"), F.lit(capacity)).alias(
        "n_tokens"
    )
    pieces = salted.withColumn("token_start", F.explode(token_starts))
    return pieces.select(
        "doc_id", "token_start", piece_size, "source", "cluster", "copy"
    )


def assemble_sequences(placements: DataFrame, encoded: DataFrame) -> DataFrame:
    """Build the token sequences from the output of `pack_sequences` and one row of token `ids` per `doc_id`.

    Returns `sequence_id`, its unpadded `ids`, and the `doc_ids` and `starts` of its pieces, which a trainer can use to
    mask attention across documents. Documents with a null id or no tokens are dropped.
    """
    tokens = F.slice(
        "ids", F.col("token_start").cast("int") + 1, F.col("n_tokens").cast("int")
    ).alias("ids")
    pieces = placements.filter(F.col("n_tokens") > 0).join(
        encoded.select("doc_id", "ids"), "doc_id"
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("sequence_offset", "doc_id", tokens))
    )
    return pieces.groupBy("sequence_id").agg(
        F.flatten(sorted_pieces["ids"]).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["sequence_offset"].alias("starts"),
    )


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+"))


def pack_documents(documents: DataFrame, **options: int) -> DataFrame:
    """Pack `(doc_id, text, source)` rows, counting words as tokens and clustering texts equal except for whitespace."""
    text = text_or_empty()
    cluster = F.xxhash64(remove_whitespace(text)).alias("cluster")
    return pack_sequences(
        documents.select(
            "doc_id", word_count(text).alias("n_tokens"), "source", cluster
        ),
        **options,
    )
