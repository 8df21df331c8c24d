"""Exact deduplication based on content-defined chunking, using only DataFrame functions.

Each text is split into chunks at content-defined boundaries. Every distinct chunk gets an id that is verified against
its bytes, and a text's *recipe* is the ordered list of its chunk ids. Two texts are equal if and only if their recipes
are equal. Chunks are shuffled once, for verification; later aggregations and joins shuffle only recipes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.columns import (
    PASSTHROUGH_COL,
    ID_COLUMNS,
    pack_passthrough,
    text_or_empty,
    unpack_passthrough,
    remove_whitespace,
)
from tallymill.operators.joins import join_dimension
from tallymill.storage.scratch import materialize, materialize_step

# A chunk may end after five bytes that each match a fixed random quarter of all byte values: 1 in 1,024 positions.
_BOUNDARY_BYTES = 5
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


def _byte_class_pattern(place: int) -> str:
    """Build a regex class matching one in every four consecutive byte values, so all writing systems get boundaries."""
    random_bytes = hashlib.sha512(bytes([place])).digest()
    return (
        "["
        + "".join(
            f"\\x{4 * group + byte % 4:02x}" for group, byte in enumerate(random_bytes)
        )
        + "]"
    )


def content_defined_chunks(
    text: Column, min_bytes: int = 512, max_bytes: int = 8192
) -> Column:
    """Split a text's UTF-8 bytes at content-defined boundaries, returning strings with one character per byte.

    An edit affects only nearby chunks. The last chunk may be shorter than `min_bytes`, and an empty text has no chunks.
    """
    if not _BOUNDARY_BYTES <= min_bytes <= max_bytes:
        raise ValueError(
            f"chunk sizes must satisfy {_BOUNDARY_BYTES} <= min_bytes <= max_bytes"
        )
    boundary_pattern = "".join(map(_byte_class_pattern, range(_BOUNDARY_BYTES)))
    prefix_pattern = (
        f".{{{min_bytes - _BOUNDARY_BYTES},{max_bytes - _BOUNDARY_BYTES}}}?"
    )
    chunk_pattern = f"(?s){prefix_pattern}{boundary_pattern}|.{{1,{max_bytes}}}"
    return F.regexp_extract_all(
        F.decode(text.cast("binary"), _SINGLE_BYTE_CHARSET), F.lit(chunk_pattern), 0
    )


def exact_duplicates(
    documents: DataFrame,
    *,
    keep: Sequence[str] = ID_COLUMNS,
    min_bytes: int = 512,
    max_bytes: int = 8192,
    hash_bits: int = 64,
) -> DataFrame:
    """Group `(doc_id, text)` documents whose texts are identical after removing ASCII whitespace.

    Each group keeps the row with the most code points, breaking ties by smallest id. Returns one row per input row,
    with the `keep` columns plus `keep_id`, `group_size`, `kept` and `text_sha256` (of the text without whitespace).
    Chunk sizes and `hash_bits` affect performance only, not the result.

    Null, empty and blank texts form one group. Null ids sort last when breaking ties. Identical rows all count toward
    the group size, and only one of them is kept. Other columns are ignored unless listed in `keep`. Empty input
    returns no rows.
    """

    def build_recipes() -> DataFrame:
        return _build_chunk_recipes(
            materialize(
                _chunk_documents(documents, keep, min_bytes, max_bytes, hash_bits)
            )
        )

    recipes = materialize_step(documents.sparkSession, build_recipes)
    sort_key = F.struct(
        -F.col("code_points"), F.col("doc_id").isNull(), "doc_id", "row"
    )
    groups = recipes.groupBy("recipe").agg(
        F.count("*").alias("size"), F.min(sort_key).alias("best")
    )
    joined = join_dimension(
        recipes, materialize(groups.filter(F.col("size") > 1)), "recipe", "left"
    )
    is_unique = F.col("size").isNull()
    results = joined.select(
        PASSTHROUGH_COL,
        F.when(is_unique, F.col("doc_id"))
        .otherwise(F.col("best.doc_id"))
        .alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("best.row") == F.col("row"))).alias("kept"),
        "text_sha256",
    )
    return unpack_passthrough(results, keep)


def _chunk_documents(
    documents: DataFrame,
    keep: Sequence[str],
    min_bytes: int,
    max_bytes: int,
    hash_bits: int,
) -> DataFrame:
    """Compute each document's chunks and chunk hashes. `row` is a surrogate key that is stable once materialized."""
    normalized = documents.select(
        pack_passthrough(keep),
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        F.length(text_or_empty()).alias("code_points"),
        remove_whitespace(text_or_empty()).alias("content"),
    )
    chunked = normalized.withColumns(
        {
            "text_sha256": F.sha2("content", 256),
            "chunks": content_defined_chunks(F.col("content"), min_bytes, max_bytes),
        }
    )
    hashes = F.transform(
        "chunks", lambda chunk: F.shiftrightunsigned(F.xxhash64(chunk), 64 - hash_bits)
    )
    return chunked.drop("content").withColumn("hashes", hashes)


def _build_chunk_recipes(chunked: DataFrame) -> DataFrame:
    """Replace each row's chunks with a recipe. A chunk id is its hash, plus a variant number if the hash collides."""
    chunks = chunked.select(
        "row", F.posexplode(F.arrays_zip("hashes", "chunks")).alias("place", "entry")
    )
    chunks = chunks.select(
        "row",
        "place",
        F.col("entry.hashes").alias("hash"),
        F.col("entry.chunks").alias("chunk"),
    )
    hash_checks = chunks.groupBy("hash").agg(
        (F.min("chunk") == F.max("chunk")).alias("unique")
    )
    collisions = materialize(hash_checks.filter(~F.col("unique")).select("hash"))

    if collisions.isEmpty():
        chunked = chunked.withColumn("variants", F.lit(None).cast("map<int, int>"))
    else:
        chunked = chunked.drop("chunks").join(
            _resolve_hash_collisions(chunks, collisions), "row", "left"
        )

    def build_chunk_id(chunk_hash: Column, place: Column) -> Column:
        return F.concat_ws(
            ".", F.hex(chunk_hash), F.try_element_at("variants", place).cast("string")
        )

    recipe = F.array_join(F.transform("hashes", build_chunk_id), " ")
    return chunked.withColumn("recipe", recipe).drop("chunks", "hashes", "variants")


def _resolve_hash_collisions(chunks: DataFrame, collisions: DataFrame) -> DataFrame:
    """For each row with colliding chunks, map their positions to their ranks among distinct chunks with the same hash."""
    colliding = materialize(join_dimension(chunks, collisions, "hash", "left_semi"))
    rank = F.row_number().over(Window.partitionBy("hash").orderBy("chunk"))
    ranks = materialize(
        colliding.select("hash", "chunk")
        .distinct()
        .select("chunk", rank.alias("variant"))
    )
    variants = F.map_from_entries(F.collect_list(F.struct("place", "variant")))
    return (
        join_dimension(colliding, ranks, "chunk")
        .groupBy("row")
        .agg(variants.alias("variants"))
    )
