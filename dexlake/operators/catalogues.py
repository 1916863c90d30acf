"""Keep the token and pool tables current with the creations and migrations found in the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Mint address of wrapped SOL, the quote side of every pool that a migration opens.
SOL_MINT = "So11111111111111111111111111111111111111112"


def refreshed_tokens(tokens: DataFrame, created: DataFrame, migrated: DataFrame) -> DataFrame:
    """``tokens`` plus newly created ones, with migrated tokens marked.

    A token already listed keeps its values; only its status and ``updated_at``
    can change, and a migrated token never goes back.  Refreshing the result
    again with the same records changes nothing.
    """
    record = ["bonding_curve", "name", "symbol", "uri", "decimals", "creator", "created_ts"]
    first = created.groupBy("mint").agg(F.min_by(F.struct(*record), F.struct("created_ts", "signature")).alias("r"))
    new = first.join(tokens.select("mint"), "mint", "left_anti").select(
        "mint", "r.bonding_curve", "r.name", "r.symbol", "r.uri", "r.decimals", "r.creator",
        F.lit("PumpFun").alias("platform"), F.lit("Created").alias("status"),
        F.col("r.created_ts").alias("created_at"), F.col("r.created_ts").alias("updated_at"),
    )
    moves = migrated.groupBy("mint").agg(F.min("migrated_ts").alias("migrated_ts"))
    turned = F.col("migrated_ts").isNotNull() & (F.col("status") != "Migrated")
    return (
        tokens.unionByName(new)
        .join(moves, "mint", "left")
        .withColumn("updated_at", F.when(turned, F.greatest("updated_at", "migrated_ts")).otherwise(F.col("updated_at")))
        .withColumn("status", F.when(turned, F.lit("Migrated")).otherwise(F.col("status")))
        .select(*tokens.columns)
    )


def refreshed_pools(pools: DataFrame, migrated: DataFrame, quote_mint: str = SOL_MINT) -> DataFrame:
    """``pools`` unchanged, plus the pools that migrations opened, each by its earliest migration."""
    first = migrated.groupBy("pool").agg(
        F.min_by(F.struct("mint", "migrated_ts"), F.struct("migrated_ts", "signature")).alias("r")
    )
    new = first.join(pools.select("pool"), "pool", "left_anti").select(
        "pool", "r.mint", F.lit(quote_mint).alias("quote_mint"), F.lit("PumpSwap").alias("platform"),
        F.lit(None).cast("string").alias("pool_state"), F.col("r.migrated_ts").alias("created_at"),
    )
    return pools.unionByName(new)
