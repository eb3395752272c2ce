"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from dockhop.functions.graph import find_component_roots
from dockhop.llm.frames import Lookup
from dockhop.runtime import ROWS_PER_TASK, get_tuning_value, materialize


def _label_local_components(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.column_stack([batch["a"], batch["b"]]).ravel() for batch in rows]
    if endpoints:
        nodes, indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        labels = nodes[find_component_roots(len(nodes), indices[::2], indices[1::2])]
        yield pa.record_batch({"node": nodes, "component": labels})


def _relabel_nodes(df: DataFrame, col_name: str, labels: Lookup) -> DataFrame:
    """Replace the nodes in ``col_name`` with their labels, leaving unlabelled nodes unchanged."""
    joined_df = labels.joined_to(
        df.withColumnRenamed(col_name, "node"), ["node"], "left"
    )
    return joined_df.withColumn(col_name, coalesce("component", "node")).select(
        *df.columns
    )


def connected_components(edges_df: DataFrame, seed: int = 0) -> Lookup:
    """Map each ``node`` of the edges ``(a, b)`` to a ``component``, labelled by one of its nodes.

    Each round maps every node to the lowest-ranked of itself and its neighbours under a random
    ordering. This shrinks any graph by a constant factor, including chains and hubs. Once the edge
    count is within the session's rows-per-task limit, a single task labels the remaining graph.
    """
    edges_df = materialize(edges_df.select("a", "b").filter("a != b"))
    if edges_df.count() <= get_tuning_value(edges_df.sparkSession, ROWS_PER_TASK):
        return Lookup.of(
            edges_df.coalesce(1).mapInArrow(
                _label_local_components, "node long, component long"
            )
        )
    rank_exprs = (
        f"named_struct('rank', xxhash64({seed}, {endpoint}), 'node', {endpoint})"
        for endpoint in "ab"
    )
    min_rank_expr = f"least({', '.join(rank_exprs)}) AS first"
    endpoints_df = edges_df.selectExpr("explode(array(a, b)) AS node", min_rank_expr)
    representatives = Lookup.of(
        endpoints_df.groupBy("node").agg(F.min("first")["node"].alias("component"))
    )
    contracted_df = _relabel_nodes(
        _relabel_nodes(edges_df, "a", representatives), "b", representatives
    )
    distinct_edges_df = contracted_df.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()
    members_df = representatives.frame.toDF("member", "label")
    labelled_df = _relabel_nodes(
        members_df, "label", connected_components(distinct_edges_df, seed + 1)
    )
    return Lookup.of(labelled_df.toDF("node", "component"))
