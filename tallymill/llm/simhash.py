"""Cluster near-duplicate documents using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallymill.llm.batches import Columns, map_rows
from tallymill.llm.columns import (
    PASSTHROUGH_COL,
    ID_COLUMNS,
    pack_passthrough,
    text_bytes,
    unpack_passthrough,
)
from tallymill.llm.covering import BITS, find_hamming_pairs
from tallymill.operators.graph import connected_components
from tallymill.operators.joins import join_dimension
from tallymill.storage.scratch import materialize, materialize_step

HASH_SEED = 42
# The largest batch that cannot overflow the uint16 per-bit counters.
_SHINGLE_BATCH_SIZE = 65_535


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash: the bitwise strict majority of the XXH64 hashes of its word shingles.

    Duplicate shingles each count, and ASCII letters are lowercased. A text with fewer than `shingle_words` words
    forms a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[i : i + _SHINGLE_BATCH_SIZE]
                    for i in range(start, start + width)
                )
            ),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), "little")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    return [
        np.array(
            [simhash(text, shingle_words) for text in texts.to_pylist()], np.uint64
        ).view(np.int64)
    ]


def near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Cluster documents `(doc_id, text)` by transitively linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row, with the `keep` columns and `fingerprint` (16 hex digits), `component_id` (the
    smallest id in the cluster), `component_size` and `kept` (true only for the row with the smallest id in each
    cluster). Fingerprints are deduplicated before the search, so exact copies cost no more than one document.

    Null, empty and blank texts have fingerprint 0 and are clustered like any other. `component_id` is null only if
    every id in the cluster is null. Duplicate rows each count, and at most one of them is marked `kept`. Other columns
    are ignored unless listed in `keep`, and empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    rows = documents.select(
        pack_passthrough(keep),
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        "text",
    )
    fingerprint_fn = partial(_compute_fingerprints, shingle_words)
    fingerprints = materialize(
        map_rows(
            rows,
            [PASSTHROUGH_COL, "doc_id", "row"],
            fingerprint_fn,
            "node bigint",
            text_bytes(),
        )
    )
    clusters = materialize_step(
        documents.sparkSession,
        partial(_find_duplicate_clusters, fingerprints, max_distance),
    )

    is_singleton = F.col("size").isNull()
    results = join_dimension(fingerprints, clusters, "node", "left").select(
        PASSTHROUGH_COL,
        F.format_string("%016x", "node").alias("fingerprint"),
        F.when(is_singleton, F.col("doc_id"))
        .otherwise(F.col("first.doc_id"))
        .alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
        (is_singleton | (F.col("first.row") == F.col("row"))).alias("kept"),
    )
    return unpack_passthrough(results, keep)


def _find_duplicate_clusters(printed: DataFrame, max_distance: int) -> DataFrame:
    """Return `(node, size, first)` for each fingerprint in `printed` whose cluster has more than one row."""
    representative = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias(
        "first"
    )
    nodes = materialize(
        printed.groupBy("node").agg(F.count("*").alias("size"), representative)
    )
    components = materialize(
        connected_components(find_hamming_pairs(nodes.select("node"), max_distance))
    )

    duplicate_nodes = nodes.join(components, "node", "left").filter(
        F.col("component").isNotNull() | (F.col("size") > 1)
    )
    members = materialize(
        duplicate_nodes.withColumn("component", F.coalesce("component", "node"))
    )
    cluster_stats = members.groupBy("component").agg(
        F.sum("size").alias("size"), F.min("first").alias("first")
    )
    return join_dimension(
        members.select("node", "component"), materialize(cluster_stats), "component"
    ).drop("component")
