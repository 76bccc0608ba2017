"""Recommend product lines to quote to each ship-to, based on the quotes of similar ship-tos."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.operators.groups import count_row_occurrences
from pricebook.operators.joins import skew_aware_join, fan_out_join, restrict_to_keys
from pricebook.operators.mutations import delete_by_keys
from pricebook.operators.ship_tos import select_ship_tos
from pricebook.rules import ACTIVE_SHIP_TO
from pricebook.runtime import run_in_parallel
from pricebook.sources.tables import scratch_table

# Sentinel signature line for the global ranking across all ship-tos.
_GLOBAL_SIGNATURE = "'(all)'"

# Smoothing weight of the global prior, as a pseudo-count of peer ship-tos.
_PRIOR_PEERS = 100


def get_quoted_product_lines(quotes: DataFrame, line_members: DataFrame) -> DataFrame:
    """Return each quoted (``st``, ``ppl``) pair with its number of distinct quoted SKUs as ``skus``."""
    by_sku = fan_out_join(
        quotes.filter("ppl IS NULL").select("sku", "st").distinct(),
        line_members,
        ["sku"],
    )
    by_line = quotes.filter("ppl IS NOT NULL").select("sku", "st", "ppl")
    return count_row_occurrences(
        by_sku.unionByName(by_line).distinct().drop("sku"), "skus"
    )


def recommend_product_lines(
    quoted_lines: DataFrame, line_members: DataFrame, ship_tos: DataFrame, top: int = 5
) -> DataFrame:
    """Return the ``top`` sellable lines not yet quoted to each active ship-to, with their ``rank``.

    ``quoted_lines`` is the output of ``get_quoted_product_lines``. A ship-to's ``signature_line`` is its
    most distinctive line, as in TF-IDF: it has quotes for many of the line's SKUs, and few other ship-tos
    have any. Ship-tos with the same signature are peers. ``peer_holders`` counts the peers with quotes for
    a line, and ``score`` is their share of all peers, smoothed towards the line's global share.
    Ship-tos without quotes have no signature and fall back to the most popular lines.

    There is no pairwise comparison of ship-tos or lines. Lines are ranked once per signature and once
    globally. For a ship-to with n quoted lines, the first n + ``top`` of both rankings contain the exact result.
    """
    quoted_lines = scratch_table(quoted_lines)
    ship_to_count = max(quoted_lines.select("st").distinct().count(), 1)
    shares = scratch_table(
        quoted_lines.groupBy("ppl").agg(F.expr(f"count(*) / {ship_to_count} AS share"))
    )
    signatures, sellable_shares = run_in_parallel(
        quoted_lines.sparkSession,
        lambda: scratch_table(_find_signature_lines(quoted_lines, shares)),
        lambda: scratch_table(restrict_to_keys(shares, line_members, ["ppl"])),
    )
    with_peer_counts = skew_aware_join(
        signatures,
        count_row_occurrences(signatures.select("signature_line"), "peers"),
        ["signature_line"],
    )
    active_ship_tos = select_ship_tos(ship_tos, ACTIVE_SHIP_TO).join(
        with_peer_counts, "st", "left"
    )
    positions = active_ship_tos.selectExpr(
        "*", f"explode(sequence(1, int(coalesce(line_count, 0)) + {top})) AS place"
    )
    positions = positions.selectExpr(
        "*", f"explode(array(signature_line, {_GLOBAL_SIGNATURE})) AS ranking"
    )
    candidates = skew_aware_join(
        positions,
        _rank_product_lines(quoted_lines, signatures, sellable_shares),
        ["place", "ranking"],
    )
    scored = (
        delete_by_keys(candidates, quoted_lines, ["st", "ppl"])
        .groupBy("st", "ppl", "signature_line")
        .agg(
            F.expr(f"max(evidence / (coalesce(peers, 0) + {_PRIOR_PEERS})) AS score"),
            F.expr("max(peer_holders) AS peer_holders"),
        )
    )
    rank_expr = "row_number() OVER (PARTITION BY st ORDER BY score DESC, ppl) AS rank"
    return scored.selectExpr(
        "st", rank_expr, "ppl", "score", "signature_line", "peer_holders"
    ).filter(f"rank <= {top}")


def _find_signature_lines(quoted_lines: DataFrame, shares: DataFrame) -> DataFrame:
    by_ship_to = skew_aware_join(quoted_lines, shares, ["ppl"]).groupBy("st")
    return by_ship_to.agg(
        F.expr("min_by(ppl, struct(log1p(skus) * ln(share), ppl)) AS signature_line"),
        F.expr("count(*) AS line_count"),
    )


def _rank_product_lines(
    quoted_lines: DataFrame, signatures: DataFrame, shares: DataFrame
) -> DataFrame:
    """Rank quoted lines per signature and globally. ``ranking`` identifies the group and ``place`` is the rank."""
    peer_counts = count_row_occurrences(
        quoted_lines.join(signatures, "st").selectExpr(
            "signature_line AS ranking", "ppl"
        ),
        "peer_holders",
    )
    lines = skew_aware_join(peer_counts, shares, ["ppl"]).unionByName(
        shares.selectExpr("*", f"{_GLOBAL_SIGNATURE} AS ranking", "0L AS peer_holders")
    )
    smoothed = lines.selectExpr(
        "* EXCEPT (share)", f"peer_holders + {_PRIOR_PEERS} * share AS evidence"
    )
    return smoothed.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY ranking ORDER BY evidence DESC, ppl) AS place",
    )
