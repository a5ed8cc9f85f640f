"""Pack examples into training sequences under multiple capacity constraints.

Uses vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011).
Each sequence is filled greedily with the piece whose demand vector (tokens, segments, loss tokens)
has the largest weighted dot product with the sequence's remaining capacity.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from roamledger.functions.text import named
from roamledger.llm.batches import (
    Batches,
    Columns,
    rebatch_by_text_size,
    map_batches,
    split_on_label_change,
)
from roamledger.llm.columns import replicate_rows, text_or_empty
from roamledger.llm.tokens import TOKEN_DTYPE, Encoder, broadcast_encoder
from roamledger.operators.combine import skew_join
from roamledger.operators.tasks import task_count
from roamledger.sources.scratch import materialize

POOL_BYTES = 8 << 20
# Each example counts as at least this many bytes, which limits a pool to a few thousand examples.
_MIN_EXAMPLE_BYTES = 2048
# Pools with more pieces than this, which can happen with tight limits, are packed in multiple batches.
_PIECES_PER_BATCH = 8192
_ENCODE_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments (example pieces) and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


class _Piece(NamedTuple):
    example_id: object
    copy: int
    start: int
    length: int
    loss_tokens: int
    example_tokens: int
    token_ids: bytes


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    limits: SequenceLimits = SequenceLimits(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack examples contiguously into sequences, returning one row per piece with its `sequence_id` and `offset`.

    An example consists of its `prompt` tokens, which are masked from the loss, then its `text` tokens and
    `end_id`, which are not. It is split only if it exceeds a limit on its own, and every token belongs to exactly
    one piece. A piece has `example_id`, `copy`, `example_tokens`, its `start` in the example, its `length`,
    its number of trailing `loss_tokens`, and `token_ids` as little-endian 32-bit integers.

    Examples are hash-partitioned into pools of about `pool_bytes`, which are packed independently, so the
    result doesn't depend on input order or partitioning. The same hash breaks ties. Null texts and prompts are
    treated as empty, and ids may be null. Duplicate rows are all packed, with a zero-based `copy` index, and
    share a sequence only when nothing else fits. If they exceed the pool size, they are spread across all pools.
    """
    df = examples.select(
        named(id_column).alias("example_id"),
        (text_or_empty(prompt) if prompt else lit("")).alias("prompt"),
        text_or_empty(text).alias("text"),
    )
    open_encoder = broadcast_encoder(df.sparkSession, tokenizer_path)
    output_schema = (
        f"example_id {df.schema['example_id'].dataType.simpleString()}, copy long, start long, length long, "
        "loss_tokens long, example_tokens long, token_ids binary, sequence_id long, offset long"
    )
    pack_partition = partial(
        _pack_pools, open_encoder=open_encoder, end_id=end_id, capacity=astuple(limits)
    )
    return map_batches(_assign_pools(df, pool_bytes), pack_partition, output_schema)


def bin_pack_by_dot_product(
    demands: np.ndarray, capacity: Iterable[int], group_ids: np.ndarray
) -> Iterator[list[int]]:
    """Yield the item indices of each bin. `demands` has shape (dimensions, items), and each item must fit a bin.

    Dimensions are normalised by capacity and weighted by mean demand. Items with the same group id
    share a bin only if no other item fits.
    """
    capacity = np.array(capacity)
    scaled_demands = demands / capacity[:, None]
    weighted_demands = (
        scaled_demands * (scaled_demands.mean(axis=1) / capacity)[:, None]
    )
    unassigned = np.ones(demands.shape[1], bool)
    while unassigned.any():
        remaining = capacity.copy()
        feasible = unassigned.copy()
        priority = np.ones(len(unassigned))
        bin_items = []
        while feasible.any():
            best = int(np.argmax((remaining @ weighted_demands) * priority * feasible))
            bin_items.append(best)
            remaining -= demands[:, best]
            unassigned[best] = feasible[best] = False
            feasible &= (demands <= remaining[:, None]).all(axis=0)
            priority[group_ids == group_ids[best]] = 1e-12
        yield bin_items


def _assign_pools(df: DataFrame, pool_bytes: int) -> DataFrame:
    """Add a `pool` id, row hash (`draw`) and duplicate index (`copy`), then partition and sort by pool."""
    df = df.withColumn("draw", xxhash64(*df.columns))
    row_bytes = greatest(
        octet_length("prompt").cast("long") + octet_length("text"),
        lit(_MIN_EXAMPLE_BYTES),
    )
    key_sizes = df.groupBy("draw").agg(
        F.sum(row_bytes).alias("bytes"), count("*").alias("copies")
    )
    hot_key = when(
        (col("bytes") > pool_bytes) & (col("copies") > 1), col("draw")
    ).alias("draw")
    key_sizes = materialize(
        key_sizes.groupBy(hot_key).agg(F.sum("bytes").alias("bytes")), "pool_loads"
    )
    total_bytes, n_hot_keys = key_sizes.agg(F.sum("bytes"), count("draw")).first()

    # Duplicates hash to one pool and are numbered there. Those that overflow it are counted, regenerated and salted.
    salted = df.withColumn("number", lit(None).cast("long"))
    if n_hot_keys:
        hot_row_counts = (
            skew_join(df, key_sizes, ["draw"], "left_semi").groupBy(*df.columns).count()
        )
        salted = skew_join(salted, key_sizes, ["draw"], "left_anti")
        salted = salted.unionByName(replicate_rows(hot_row_counts, "count", "number"))
    pool_hash = when(isnull("number"), col("draw")).otherwise(
        xxhash64("draw", "number")
    )
    duplicate_window = Window.partitionBy("pool", "draw").orderBy(
        "example_id", "number"
    )
    return (
        salted.withColumn(
            "pool", pmod(pool_hash, lit(math.ceil((total_bytes or 1) / pool_bytes)))
        )
        .repartition(task_count(df.sparkSession), "pool")
        .withColumn("copy", coalesce("number", row_number().over(duplicate_window) - 1))
        .sortWithinPartitions("pool", "draw", "example_id", "number")
    )


def _pack_pools(
    batches: Batches,
    open_encoder: Callable[[], Encoder],
    end_id: int,
    capacity: tuple[int, int, int],
) -> Iterator[Columns]:
    chunks = (
        chunk
        for batch in batches
        for chunk in split_on_label_change(batch, batch["pool"].to_numpy())
    )
    for pool_id, pool_chunks in groupby(
        chunks, key=lambda chunk: chunk["pool"][0].as_py()
    ):
        piece_iter = _iter_pieces(pool_chunks, open_encoder(), end_id, capacity)
        sequence_id = pool_id << 32
        while piece_batch := list(islice(piece_iter, _PIECES_PER_BATCH)):
            row_hashes, pieces = zip(*piece_batch)
            demands = np.array(
                [(piece.length, 1, piece.loss_tokens) for piece in pieces]
            ).T.copy()
            packed_rows = []
            for bin_items in bin_pack_by_dot_product(
                demands, capacity, np.array(row_hashes)
            ):
                offset = 0
                for i in bin_items:
                    packed_rows.append((*pieces[i], sequence_id, offset))
                    offset += pieces[i].length
                sequence_id += 1
            yield dict(
                zip([*_Piece._fields, "sequence_id", "offset"], zip(*packed_rows))
            )


def _iter_pieces(
    batches: Batches, encode: Encoder, end_id: int, capacity: tuple[int, int, int]
) -> Iterator[tuple[int, _Piece]]:
    """Tokenize examples and split them to fit `capacity`, yielding (row hash, piece) pairs."""
    max_tokens, _, max_loss_tokens = capacity
    bytes_per_token = TOKEN_DTYPE.itemsize
    eos_bytes = np.array([end_id], TOKEN_DTYPE).tobytes()
    for batch in rebatch_by_text_size(
        rebatch_by_text_size(batches, "text", _ENCODE_BATCH_BYTES),
        "prompt",
        _ENCODE_BATCH_BYTES,
    ):
        metadata = zip(
            *(batch[name].to_pylist() for name in ("draw", "example_id", "copy"))
        )
        for (row_hash, *example_key), prompt, completion in zip(
            metadata, encode(batch["prompt"]), encode(batch["text"])
        ):
            token_ids = prompt + completion + eos_bytes
            start = 0
            n_tokens = len(token_ids) // bytes_per_token
            while start < n_tokens:
                loss_start = max(start, len(prompt) // bytes_per_token)
                end = min(n_tokens, start + max_tokens, loss_start + max_loss_tokens)
                piece_token_ids = token_ids[
                    start * bytes_per_token : end * bytes_per_token
                ]
                yield row_hash, _Piece(
                    *example_key,
                    start,
                    end - start,
                    max(0, end - loss_start),
                    n_tokens,
                    piece_token_ids,
                )
                start = end
