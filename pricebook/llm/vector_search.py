"""Exact top-k search by inner product over a forest of M-trees."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.mtree import (
    NO_SCORE,
    Page,
    BestFirstSearch,
    group_similar_queries,
    build_tree,
)
from pricebook.llm.workers import prepare_workers
from pricebook.sources.tables import scratch_table

_PAGE_SCHEMA = (
    "tree int, page int, is_leaf boolean, common_length double, targets array<long>, vectors binary,"
    " radii array<double>, parent_distances array<double>, component_type string"
)
_COMPONENT_TYPES = ("<i1", "<i2", "<i4", "<i8")
# Each round multiplies the number of trees searched so far by this factor, and returns about factor * k rows per query.
_ROUND_GROWTH_FACTOR = 16


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantized to an integer ``vector`` as floor(scale * x).

    Embeddings that are null or have a null, infinite or NaN component are dropped.
    """
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    vector = f"transform(embedding, x -> floor({int(scale)} * double(x))) AS vector"
    return embeddings.filter(is_finite).selectExpr("vec_id", vector)


def top_inner_products(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    rows_per_tree: int = 16_384,
    queries_per_block: int = 8_192,
) -> DataFrame:
    """Return the top k rows by inner product for each query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. A query never matches the row with its own id, ties go to
    the smaller id, and all rows are returned if there are fewer than k. Shorter vectors are zero-padded, and scores are
    clamped to the range of a long. Rows with a null id, vector or component are ignored. Rows are deduplicated by id,
    keeping the greatest vector.

    Rows are hash-partitioned into trees by id, so duplicate vectors cause no skew. Each tree is built once and stored
    as pages. Each task searches one tree for one block of queries. Trees are searched in rounds of increasing size,
    with each query's current k-th score as a threshold. This prunes pages and limits the rows that later trees emit.
    """
    prepare_workers(rows.sparkSession)
    rows, num_trees = _assign_groups(rows, "tree", rows_per_tree)
    queries, num_blocks = _assign_groups(queries, "block", queries_per_block)
    pages = scratch_table(
        rows.groupBy("tree").applyInArrow(_build_tree_pages, _PAGE_SCHEMA)
    )

    tree_ids = range(1)
    top_k = _rank_top_k(
        _search_trees(
            pages,
            tree_ids,
            queries.withColumn("to_beat", F.lit(NO_SCORE)),
            num_blocks,
            k,
        ),
        k,
    )
    while tree_ids := range(
        tree_ids.stop, min(tree_ids.stop * _ROUND_GROWTH_FACTOR, num_trees)
    ):
        top_k = scratch_table(top_k)
        # Subtract 1 because a row that ties the k-th score can still win the tie-break on id.
        thresholds = top_k.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score - 1 AS to_beat"
        )
        candidates = _search_trees(
            pages, tree_ids, queries.join(thresholds, "vec_id", "left"), num_blocks, k
        )
        top_k = _rank_top_k(candidates.unionByName(top_k.drop("rank")), k)
    return top_k


def _search_trees(
    pages: DataFrame, tree_ids: range, queries: DataFrame, num_blocks: int, k: int
) -> DataFrame:
    """Return the top k rows per query and tree that score above the query's ``to_beat`` threshold, if it has one."""

    def search(tree: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if tree.num_rows and query_block.num_rows:
            nodes = _read_pages(tree)
            ids = query_block["vec_id"].to_numpy()
            thresholds = query_block["to_beat"].fill_null(NO_SCORE).to_numpy()
            vectors = _to_matrix(query_block["vector"], nodes[-1].vectors.shape[1])
            results += [
                BestFirstSearch(
                    nodes, ids[group], vectors[group], k, thresholds[group]
                ).run()
                for group in group_similar_queries(vectors)
            ]
        return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])

    selected_pages = pages.filter(F.col("tree").between(tree_ids[0], tree_ids[-1]))
    pages_by_task = selected_pages.selectExpr(
        "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
    )
    queries_by_task = queries.selectExpr(
        "*", f"explode(sequence({tree_ids[0]}, {tree_ids[-1]})) AS tree"
    )
    tasks = pages_by_task.groupBy("tree", "block").cogroup(
        queries_by_task.groupBy("tree", "block")
    )
    return tasks.applyInArrow(search, "query_id long, vec_id long, score long")


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates.selectExpr("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_groups(
    vectors: DataFrame, group_col: str, group_size: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with a hash bucket in ``group_col``, and the number of groups."""
    valid_vectors = scratch_table(
        vectors.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy(F.expr("bigint(vec_id) AS vec_id"))
        .agg(F.expr("max(vector) AS vector"))
    )
    num_groups = max(1, math.ceil(valid_vectors.count() / group_size))
    return (
        valid_vectors.selectExpr(
            "*", f"int(pmod(xxhash64(vec_id), {num_groups})) AS {group_col}"
        ),
        num_groups,
    )


def _build_tree_pages(shard: pa.Table) -> pa.Table:
    """Build the M-tree for a shard and serialize it as one row per page.

    Pages are shuffled once per query block, so vectors are stored in the narrowest integer type that fits them.
    """
    num_dims = max(1, pc.max(pc.list_value_length(shard["vector"])).as_py())
    vectors = _to_matrix(shard["vector"], num_dims)
    max_magnitude = max(vectors.max(), ~vectors.min())
    component_type = next(
        dtype for dtype in _COMPONENT_TYPES if max_magnitude <= np.iinfo(dtype).max
    )
    pages = build_tree(shard["vec_id"].to_numpy(), vectors)
    fields = zip(
        *(
            page._replace(vectors=page.vectors.astype(component_type).tobytes())
            for page in pages
        )
    )
    key_columns = {
        "tree": pa.repeat(shard["tree"][0], len(pages)),
        "page": np.arange(len(pages), dtype=np.int32),
    }
    return pa.table(
        key_columns
        | dict(
            zip(Page._fields, map(list, fields)),
            component_type=[component_type] * len(pages),
        )
    )


def _read_pages(tree: pa.Table) -> list[Page]:
    pages = []
    component_type = tree["component_type"][0].as_py()
    for is_leaf, common_length, targets, packed_vectors, *distances in zip(
        *tree.sort_by("page").select(Page._fields).columns
    ):
        targets, radii, parent_distances = (
            entry.values.to_numpy() for entry in (targets, *distances)
        )
        vectors = np.frombuffer(packed_vectors.as_py(), component_type).reshape(
            len(targets), -1
        )
        pages.append(
            Page(
                is_leaf.as_py(),
                common_length.as_py(),
                targets,
                vectors,
                radii,
                parent_distances,
            )
        )
    return pages


def _to_matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    """Zero-pad or truncate vectors to a tree's dimension. Truncated components would only be multiplied by zero."""
    resized = pc.list_slice(
        vectors.combine_chunks(), 0, num_dims, return_fixed_size_list=True
    )
    return (
        resized.flatten().fill_null(0).to_numpy().astype(np.int64).reshape(-1, num_dims)
    )
