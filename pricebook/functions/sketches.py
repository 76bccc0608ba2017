"""Approximate aggregates backed by fixed-size sketches."""

# 2^14 buckets give a standard error of 0.8%, so an error of 5% is six standard errors away.
_LOG2_BUCKETS = 14


def approx_distinct_count(column: str) -> str:
    """Estimate the number of distinct non-null values with HyperLogLog."""
    # Hash the values first, because the sketch supports only some types and ignores empty strings.
    hash_expr = f"IF({column} IS NULL, NULL, xxhash64({column}))"
    return f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {_LOG2_BUCKETS}))"
