"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from roamledger.operators.combine import skew_join
from roamledger.sources.scratch import materialize

_EDGE_COLUMNS = ["node", "other"]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node`, with its component's `least_node` and `group_size`.

    `edges` holds undirected (node, other) pairs. A self-loop includes a node without connecting it to others.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours, then
    drops the resulting self-loops. This shrinks any graph by a constant factor in expectation, so
    even a long chain takes a logarithmic number of progressively smaller iterations. The neighbours
    of a high-degree node are only aggregated and joined, never collected.
    """
    roots = materialize(
        _find_roots(materialize(edges.select(*_EDGE_COLUMNS), "links"), seed=0), "roots"
    )
    components = roots.groupBy("root").agg(
        F.min("node").alias("least_node"), count("*").alias("group_size")
    )
    return skew_join(roots, components, ["root"]).drop("root")


def _find_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to its component's `root`. Hash-based ranking keeps retries deterministic."""
    # The first iteration ranks by node ID alone, which immediately collapses any star centred on its smallest node.
    ranks = {
        endpoint: xxhash64(lit(seed), endpoint) if seed else lit(0)
        for endpoint in _EDGE_COLUMNS
    }
    ranked_endpoints = [
        struct(rank.alias("rank"), col(endpoint).alias("id"))
        for endpoint, rank in ranks.items()
    ]
    parents = (
        edges.select(
            explode(array(*_EDGE_COLUMNS)).alias("node"),
            least(*ranked_endpoints).alias("lower_end"),
        )
        .groupBy("node")
        .agg(F.min("lower_end")["id"].alias("root"))
    )
    contracted = _remap_column_values(
        _remap_column_values(edges, "node", parents), "other", parents
    )
    remaining = contracted.filter(col("node") != col("other")).select(
        least(*_EDGE_COLUMNS), greatest(*_EDGE_COLUMNS)
    )
    remaining = materialize(remaining.toDF(*_EDGE_COLUMNS).distinct(), "links")
    return (
        parents
        if remaining.isEmpty()
        else _remap_column_values(parents, "root", _find_roots(remaining, seed + 1))
    )


def _remap_column_values(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values in `column` using the two-column (old, new) `mapping`. Unmapped values are unchanged."""
    joined = skew_join(df, mapping.toDF(column, "new_name"), [column], "left")
    return joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)
