"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Shingle sets are partitioned into tiles by size band, and each pair of tiles with compatible set sizes is
compared within a task. Hashed bitmaps give an upper bound on the overlap of two sets, and the remaining
candidates are verified by exact intersection. Pairs are never materialized as rows: a task returns each
set's link (match) count and one set that it is connected to.

Three lossless optimizations keep the number of tiles small. Blocking separates documents that can't be
similar. Identical sets are deduplicated before comparison. Sets very close to the centroid of a large block
are linked by the triangle inequality, so they skip pairwise comparison with each other. When link counts
aren't needed, so do all sets that link to the block's hub, the set nearest the centroid.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    min_by,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    xxhash64,
)

from roamledger.functions.text import named
from roamledger.llm.batches import Batches, Columns, rebatch_by_text_size, map_batches
from roamledger.llm.columns import (
    pack_passthrough_columns,
    prefilter_by_key_hash,
    unpack_passthrough_columns,
)
from roamledger.llm.shingles import (
    FREQUENCY_CELLS,
    Sets,
    generate_blocking_keys,
    frequency_cells,
    build_shingle_sets,
    find_similar_sets,
)
from roamledger.operators.combine import skew_join
from roamledger.operators.components import find_connected_components
from roamledger.operators.tasks import register_pickle_by_value, task_count
from roamledger.sources.scratch import materialize

_TEXT_BATCH_BYTES = 1 << 20
_FREQUENCY_SLICES = 64


@dataclass(frozen=True)
class JaccardJoinSettings:
    """Settings for the Jaccard similarity join.

    Documents are linked when their sets of `shingle_words`-word shingles are at least `percent` percent similar.
    `tile_sets` and `tile_shingles` are approximate limits on sets and shingles per tile, and don't affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_sets: int = 512
    tile_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if (
            not 1 <= self.percent <= 100
            or min(self.shingle_words, self.tile_sets, self.tile_shingles) < 1
        ):
            raise ValueError(
                "percent must be between 1 and 100, and the other settings at least 1"
            )


def jaccard_join(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    settings: JaccardJoinSettings = JaccardJoinSettings(),
) -> DataFrame:
    """Return each row's integer id, `n_shingles`, `component_id` and `n_links` (the number of similar rows).

    `component_id` is the smallest id in the row's connected component, including its own. The similarity
    threshold is inclusive. Texts are not truncated (see `build_shingle_sets`), and shingles are compared by
    64-bit hash. Text that is null or has no words has no shingles or links. A row with a null id has no
    links and a null component. Duplicate rows are linked like any other identical texts, and all texts
    that share an id are treated as one node.
    """
    texts_df = docs.select(
        named(id_column).cast("long").alias("id"), named(text).alias("text")
    )

    def count_shingles(batches: Batches) -> Iterator[Columns]:
        return (
            {"id": ids, "n_shingles": sets.sizes()}
            for ids, sets in _iter_shingle_sets(batches, settings)
        )

    sizes_df = map_batches(texts_df, count_shingles, "id long, n_shingles long")
    return skew_join(
        sizes_df,
        _find_document_components(texts_df, settings, count_links=True),
        ["id"],
        "left",
    ).select(
        col("id").alias(id_column),
        "n_shingles",
        coalesce("component_id", "id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    settings: JaccardJoinSettings = JaccardJoinSettings(),
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per `jaccard_join` component.

    Rows without links are kept, and all input columns are preserved.
    """
    packed_df = docs.select(
        pack_passthrough_columns(docs.columns),
        named(id_column).cast("long").alias("id"),
        named(text).alias("text"),
    )
    components_df = _find_document_components(
        packed_df.select("id", "text"), settings, count_links=False
    )
    is_canonical = col("id") == col("component_id")
    is_duplicate_id = col("n_rows") > 1
    unique_df = skew_join(
        packed_df,
        components_df.filter(~is_canonical | is_duplicate_id).select("id"),
        ["id"],
        "left_anti",
    )
    duplicate_ids_df = components_df.filter(is_canonical & is_duplicate_id).select("id")
    duplicates_by_id = skew_join(
        prefilter_by_key_hash(packed_df, duplicate_ids_df, "id"),
        duplicate_ids_df,
        ["id"],
    ).groupBy("id")
    return unpack_passthrough_columns(
        unique_df.select("carried").union(
            duplicates_by_id.agg(min_by("carried", "text")).drop("id")
        ),
        {},
    )


def _find_document_components(
    texts_df: DataFrame, settings: JaccardJoinSettings, count_links: bool
) -> DataFrame:
    """Return `component_id`, `n_rows` and optionally `n_links` for each `id` that shares a block with another row."""
    texts_df = texts_df.filter(col("id").isNotNull())
    members_df = materialize(
        _get_block_members(texts_df, _assign_blocks(texts_df, settings), settings),
        "block_members",
    )
    sets_df = members_df.groupBy("block", "digest", "size").agg(
        F.min("id").alias("set_id"),
        count("*").alias("copies"),
        first("shingles").alias("shingles"),
    )
    sets_df = _flag_core_sets(
        materialize(sets_df, "distinct_sets"), settings, count_links
    )
    links_df = materialize(
        _compute_tile_links(sets_df, settings).unionByName(
            _compute_core_links(sets_df)
        ),
        "set_links",
    )

    components_df = find_connected_components(
        links_df.select(col("set_id").alias("node"), col("connected_to").alias("other"))
    )
    set_components_df = (
        sets_df.select("block", "digest", "set_id", "copies")
        .join(
            links_df.groupBy("set_id").agg(F.sum("n_links").alias("n_links")),
            "set_id",
            "left",
        )
        .join(
            components_df.select(col("node").alias("set_id"), "least_node"),
            "set_id",
            "left",
        )
    )
    members_by_id = skew_join(
        members_df.select("id", "block", "digest"),
        set_components_df,
        ["block", "digest"],
    ).groupBy("id")
    doc_components_df = members_by_id.agg(
        F.min(coalesce("least_node", "set_id")).alias("component_id"),
        F.max(coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        count("*").alias("n_rows"),
    )
    return materialize(
        doc_components_df if count_links else doc_components_df.drop("n_links"),
        "linked_documents",
    )


def _iter_shingle_sets(
    batches: Batches, settings: JaccardJoinSettings
) -> Iterator[tuple[pa.Array, Sets]]:
    for batch in rebatch_by_text_size(batches, "text", _TEXT_BATCH_BYTES):
        yield batch["id"], build_shingle_sets(batch["text"], settings.shingle_words)


def _build_rarity_table(
    texts_df: DataFrame, settings: JaccardJoinSettings
) -> np.ndarray:
    """Build a fixed-size lookup table that scores shingles by corpus frequency, from 1 (boilerplate) to 255 (rare)."""

    def compute_partial_counts(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(FREQUENCY_CELLS, np.float32)
        for _, sets in _iter_shingle_sets(batches, settings):
            np.add.at(counts, frequency_cells(sets), np.float32(1))
        if counts.any():
            slices = [part.tobytes() for part in np.split(counts, _FREQUENCY_SLICES)]
            yield {"slice": range(len(slices)), "counts": slices}

    def merge_counts(batches: Batches) -> Iterator[Columns]:
        totals = {}
        for batch in batches:
            for slice_id, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                totals[slice_id] = totals.get(slice_id, 0) + np.frombuffer(
                    counts.as_buffer(), np.float32
                )
        yield {
            "slice": list(totals),
            "counts": [counts.tobytes() for counts in totals.values()],
        }

    # Each task shuffles a full frequency table, so scale the task count with cluster cores rather than input size.
    coalesced_df = texts_df.coalesce(
        2 * texts_df.sparkSession.sparkContext.defaultParallelism
    )
    schema_ddl = "slice int, counts binary"
    slices = map_batches(
        map_batches(coalesced_df, compute_partial_counts, schema_ddl).repartition(
            "slice"
        ),
        merge_counts,
        schema_ddl,
    ).collect()
    if not slices:
        return np.ones(FREQUENCY_CELLS, np.uint8)
    counts = np.frombuffer(b"".join(counts for _, counts in sorted(slices)), np.float32)
    return (
        (255 * (np.median(counts) + 1) / counts.clip(min=1))
        .clip(1, 255)
        .astype(np.uint8)
    )


def _assign_blocks(texts_df: DataFrame, settings: JaccardJoinSettings) -> DataFrame:
    """Assign a `block` to each `id` that shares a blocking key with another row. Links never cross blocks."""
    rarity_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        _build_rarity_table(texts_df, settings)
    )

    def emit_keys(batches: Batches) -> Iterator[Columns]:
        for ids, sets in _iter_shingle_sets(batches, settings):
            for row_indices, keys in generate_blocking_keys(
                sets, settings.percent, rarity_broadcast.value
            ):
                yield _deduplicate_blocking_keys(ids.to_numpy(), row_indices, keys)

    key_window = Window.partitionBy("key")
    edges_df = map_batches(texts_df, emit_keys, "key long, id long").select(
        col("id").alias("node"),
        F.min("id").over(key_window).alias("other"),
        count("*").over(key_window).alias("holders"),
    )
    blocks_df = find_connected_components(
        edges_df.filter(col("holders") > 1).select("node", "other").distinct()
    )
    return materialize(
        blocks_df.select(col("node").alias("id"), col("least_node").alias("block")),
        "blocks",
    )


def _deduplicate_blocking_keys(
    ids: np.ndarray, row_indices: np.ndarray, keys: np.ndarray
) -> Columns:
    """Emit each blocking key only for the first row that has it, and connect the other rows to it by synthetic keys.

    A hot key, such as one shared by a third of all documents, then produces only one row per batch.
    """
    unique_keys, first_indices, inverse_indices = np.unique(
        keys, return_index=True, return_inverse=True
    )
    first_rows = row_indices[first_indices]
    is_duplicate = row_indices != first_rows[inverse_indices]
    endpoint_ids = ids[
        np.stack(
            np.divmod(
                np.unique(
                    row_indices[is_duplicate] * len(ids)
                    + first_rows[inverse_indices[is_duplicate]]
                ),
                len(ids),
            )
        )
    ]
    return {
        "key": np.concatenate([unique_keys, endpoint_ids[0], endpoint_ids[0]]),
        "id": np.concatenate([ids[first_rows], *endpoint_ids]),
    }


def _get_block_members(
    texts_df: DataFrame, blocks_df: DataFrame, settings: JaccardJoinSettings
) -> DataFrame:
    """Return the rows assigned to a block, with their `shingles` and that set's `size` and `digest`."""

    def compute_shingle_columns(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches, "text", _TEXT_BATCH_BYTES):
            sets = build_shingle_sets(batch["text"], settings.shingle_words)
            yield {
                "id": batch["id"],
                "block": batch["block"],
                "size": sets.sizes(),
                "digest": [
                    xxhash.xxh3_128_hexdigest(shingles)
                    for shingles in np.split(sets.values, sets.offsets[1:-1])
                ],
                "shingles": pa.ListArray.from_arrays(
                    sets.offsets.astype(np.int32), sets.values.view(np.int64)
                ),
            }

    members_df = skew_join(
        prefilter_by_key_hash(texts_df, blocks_df, "id"), blocks_df, ["id"]
    )
    return map_batches(
        members_df,
        compute_shingle_columns,
        "id long, block long, size long, digest string, shingles array<long>",
    )


def _flag_core_sets(
    sets_df: DataFrame, settings: JaccardJoinSettings, count_links: bool
) -> DataFrame:
    """Add an `is_core` flag for the sets in each block that are known to be connected without pairwise comparison.

    With `count_links`, core sets are those within half the distance threshold of the block's centroid, so they
    all link to each other. Otherwise they are the sets that link to the hub (the set nearest the centroid),
    which gives at least as many core sets.

    A centroid is computed only for blocks with more than `tile_sets` sets. It consists of the shingles found
    in a majority of the block's sets, so it is smaller than twice the mean set size.
    """
    large_blocks_df = (
        sets_df.groupBy("block")
        .agg(count("*").alias("n_sets"))
        .filter(col("n_sets") > settings.tile_sets)
    )
    large_block_sets_df = skew_join(
        sets_df, materialize(large_blocks_df, "crowded_blocks"), ["block"]
    )
    centroids_df = (
        large_block_sets_df.select(
            "block", "n_sets", explode("shingles").alias("shingle")
        )
        .groupBy("block", "n_sets", "shingle")
        .count()
        .filter(2 * col("count") > col("n_sets"))
        .groupBy("block")
        .agg(collect_list("shingle").alias("centre"))
    )
    union_size = size(array_union("shingles", "centre")).cast("long")
    symmetric_diff_size = 2 * union_size - col("size") - size("centre")
    candidates_df = skew_join(
        sets_df, materialize(centroids_df, "block_centres"), ["block"]
    )
    if not count_links:
        hubs_df = candidates_df.groupBy("block").agg(
            min_by(
                "shingles", struct(symmetric_diff_size / union_size, "digest")
            ).alias("centre")
        )
        candidates_df = skew_join(
            sets_df, materialize(hubs_df, "block_hubs"), ["block"]
        )
    core_df = candidates_df.filter(
        (200 if count_links else 100) * symmetric_diff_size
        <= (100 - settings.percent) * union_size
    )
    core_df = materialize(
        core_df.select("digest", lit(True).alias("is_core")), "core_sets"
    )
    return sets_df.join(core_df, "digest", "left").fillna({"is_core": False})


def _compute_core_links(sets_df: DataFrame) -> DataFrame:
    core_df = sets_df.filter("is_core").select("block", "set_id", "copies")
    block_totals_df = core_df.groupBy("block").agg(
        F.sum("copies").alias("all_copies"), F.min("set_id").alias("connected_to")
    )
    n_links = col("all_copies") - col("copies")
    return skew_join(core_df, block_totals_df, ["block"]).select(
        "set_id", n_links.alias("n_links"), "connected_to"
    )


def _compute_tile_links(sets_df: DataFrame, settings: JaccardJoinSettings) -> DataFrame:
    """Return each linked set's `n_links` and smallest connected set id (`connected_to`) within each tile pair."""
    band_ratio = max(100 / settings.percent, 1.1)
    banded_df = sets_df.withColumn(
        "band",
        floor(log("size") / math.log(band_ratio)) * 2 + col("is_core").cast("int"),
    )
    tile_id = shiftleft("band", 32) + pmod(xxhash64("digest"), "tiles")
    other_tile_id = shiftleft("other_band", 32) + col("other_tile")
    tile_assignments_df = (
        skew_join(banded_df, _build_band_pairs(banded_df, settings), ["block", "band"])
        .withColumn("other_tile", explode(sequence(lit(0), col("other_tiles") - 1)))
        .withColumns(
            {
                "left": least(tile_id, other_tile_id),
                "right": greatest(tile_id, other_tile_id),
                "is_right": tile_id > other_tile_id,
            }
        )
        .select("block", "left", "right", "is_right", "set_id", "copies", "shingles")
    )

    def compare_tiles(tile_pair: pa.Table) -> pa.Table:
        tile_pair = tile_pair.sort_by("is_right")
        shingles = tile_pair["shingles"].combine_chunks()
        copies = tile_pair["copies"].to_numpy()
        sets = Sets(
            shingles.flatten().to_numpy().view(np.uint64),
            shingles.offsets.to_numpy().astype(np.int64),
        )
        component_ids = tile_pair["set_id"].to_numpy().copy()
        n_links = np.zeros(len(tile_pair), np.int64)
        for set_index, match_indices in find_similar_sets(
            sets,
            len(tile_pair) - int(tile_pair["is_right"].to_numpy().sum()),
            settings.percent,
        ):
            n_links[set_index] += copies[match_indices].sum()
            n_links[match_indices] += copies[set_index]
            ids_to_merge = np.append(
                component_ids[match_indices], component_ids[set_index]
            )
            component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge.min()
        return pa.table(
            {
                "set_id": tile_pair["set_id"],
                "n_links": n_links,
                "connected_to": component_ids,
            }
        ).filter(n_links > 0)

    register_pickle_by_value()
    tile_pair_keys = ["block", "left", "right"]
    sets_by_tile_pair = tile_assignments_df.repartition(
        task_count(sets_df.sparkSession), *tile_pair_keys
    ).groupBy(*tile_pair_keys)
    return sets_by_tile_pair.applyInArrow(
        compare_tiles, "set_id long, n_links long, connected_to long"
    )


def _build_band_pairs(banded_df: DataFrame, settings: JaccardJoinSettings) -> DataFrame:
    """Return the pairs of size bands to compare within each block, with each band's tile count."""
    n_tiles_by_sets = count("*") / settings.tile_sets
    n_tiles_by_shingles = F.sum("size") / settings.tile_shingles
    bands_df = banded_df.groupBy("block", "band", "is_core").agg(
        least(ceil(greatest(n_tiles_by_sets, n_tiles_by_shingles)), count("*")).alias(
            "tiles"
        ),
        count("*").alias("n_sets"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
    )
    other_bands_df = bands_df.toDF(
        "block", *(f"other_{name}" for name in bands_df.columns[1:])
    )
    return (
        bands_df.join(other_bands_df, "block")
        .filter(100 * col("largest") >= settings.percent * col("other_smallest"))
        .filter(100 * col("other_largest") >= settings.percent * col("smallest"))
        .filter(~(col("is_core") & col("other_is_core")))
        .filter((col("band") != col("other_band")) | (col("n_sets") > 1))
        .select("block", "band", "tiles", "other_band", "other_tiles")
    )
