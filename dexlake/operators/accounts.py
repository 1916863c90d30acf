"""Decode account snapshots, keep latest account state, and clean token metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dexlake.functions.binary import U64, b58, byte_hex, bytes_at, u64_hex
from dexlake.functions.text import strict_json
from dexlake.programs import Programs

SNAPSHOT_KEY = ["pubkey", "write_version"]


def _hex_len(df: DataFrame) -> DataFrame:
    return df.withColumn("_h", F.hex("data")).withColumn("_n", F.length("data"))


def _h() -> tuple[Column, Column]:
    return F.col("_h"), F.col("_n")


def distinct_snapshots(df: DataFrame) -> DataFrame:
    """Exact copies share (pubkey, write_version); keep one."""
    return df.dropDuplicates(SNAPSHOT_KEY)


def curve_snapshots(snapshots: DataFrame, programs: Programs) -> DataFrame:
    """Bonding-curve reserves, supply, completion flag and creator (owner = curve program, >= 40 bytes)."""
    df = _hex_len(snapshots.where((F.col("owner") == programs.curve) & (F.length("data") >= 40)))
    h, n = _h()
    out = df.select(
        "pubkey",
        "write_version",
        F.col("slot").cast(U64).alias("slot"),
        "ingest_ts",
        u64_hex(h, n, 8).alias("virtual_token_reserves"),
        u64_hex(h, n, 16).alias("virtual_sol_reserves"),
        u64_hex(h, n, 24).alias("real_token_reserves"),
        u64_hex(h, n, 32).alias("real_sol_reserves"),
        F.when(n >= 49, u64_hex(h, n, 40)).alias("token_total_supply"),
        F.when(n >= 49, byte_hex(h, n, 48) != 0).alias("complete"),
        F.when(n >= 81, b58(bytes_at(F.col("data"), 49, 32))).alias("creator"),
    )
    return distinct_snapshots(out)


def pool_snapshots(snapshots: DataFrame, programs: Programs) -> DataFrame:
    """Swap-pool reserve counters at bytes 8 and 16 (owner = swap program, >= 24 bytes)."""
    df = _hex_len(snapshots.where((F.col("owner") == programs.swap) & (F.length("data") >= 24)))
    h, n = _h()
    out = df.select(
        "pubkey",
        "write_version",
        F.col("slot").cast(U64).alias("slot"),
        "ingest_ts",
        u64_hex(h, n, 8).alias("token_a_reserves"),
        u64_hex(h, n, 16).alias("token_b_reserves"),
    )
    return distinct_snapshots(out)


def launchlab_snapshots(snapshots: DataFrame, programs: Programs) -> DataFrame:
    """Launchlab pool state: decimals at 18/19, virtual base and quote at 37/45 (>= 53 bytes)."""
    df = _hex_len(snapshots.where((F.col("owner") == programs.launchlab) & (F.length("data") >= 53)))
    h, n = _h()
    out = df.select(
        "pubkey",
        "write_version",
        F.col("slot").cast(U64).alias("slot"),
        "ingest_ts",
        byte_hex(h, n, 18).alias("base_decimals"),
        byte_hex(h, n, 19).alias("quote_decimals"),
        u64_hex(h, n, 37).alias("virtual_base"),
        u64_hex(h, n, 45).alias("virtual_quote"),
    )
    return distinct_snapshots(out)


def raw_token_accounts(snapshots: DataFrame, programs: Programs) -> DataFrame:
    """Token accounts with mint and holder as raw keys (owner a token program, >= 72 bytes, not a mint)."""
    cond = F.col("owner").isin(*programs.token_programs) & (F.length("data") >= 72) & (F.length("data") != 82)
    df = _hex_len(snapshots.where(cond))
    h, n = _h()
    return df.select(
        "pubkey",
        "write_version",
        bytes_at(F.col("data"), 0, 32).alias("mint_raw"),
        bytes_at(F.col("data"), 32, 32).alias("holder_raw"),
        u64_hex(h, n, 64).alias("amount"),
        F.col("slot").cast(U64).alias("slot"),
    )


def token_accounts(snapshots: DataFrame, programs: Programs) -> DataFrame:
    """Token accounts: mint, holder and raw amount, one row per snapshot."""
    rows = distinct_snapshots(raw_token_accounts(snapshots, programs))
    return rows.select(
        "pubkey", "write_version", b58("mint_raw").alias("mint"), b58("holder_raw").alias("holder"), "amount", "slot"
    )


def latest_state(snapshots: DataFrame) -> DataFrame:
    """Latest snapshot per account by (slot, write_version, ingest_ts); arrival order is irrelevant.

    ``max_by`` aggregates partially before the shuffle, so an account with a
    very long write history is reduced map-side.
    """
    cols = ["owner", "data", "lamports", "slot", "write_version", "ingest_ts"]
    latest = snapshots.groupBy("pubkey").agg(
        F.max_by(F.struct(*cols), F.struct("slot", "write_version", "ingest_ts")).alias("_s")
    )
    return latest.select(
        "pubkey",
        F.col("_s.owner").alias("owner"),
        F.col("_s.data").alias("data"),
        F.col("_s.lamports").cast(U64).alias("lamports"),
        F.col("_s.slot").cast(U64).alias("slot"),
        F.col("_s.write_version").alias("write_version"),
        F.col("_s.ingest_ts").alias("ingest_ts"),
    )


def mint_decimals(snapshots: DataFrame, tokens: DataFrame, programs: Programs) -> DataFrame:
    """Decimals byte 44 of each catalogued mint's latest mint-account snapshot, compared to the catalogue."""
    mints = snapshots.where(F.col("owner").isin(*programs.token_programs) & (F.length("data") >= 45))
    latest = mints.groupBy("pubkey").agg(
        F.max_by(F.col("data"), F.struct("slot", "write_version")).alias("data")
    )
    dec = latest.select(F.col("pubkey").alias("mint"), byte_hex(F.hex("data"), F.length("data"), 44).alias("decimals"))
    out = tokens.select("mint", F.col("decimals").alias("catalog_decimals")).join(dec, "mint")
    return out.select(
        "mint", "decimals", "catalog_decimals", (F.col("decimals") == F.col("catalog_decimals")).alias("agrees")
    )


def layout_kind(programs: Programs) -> Column:
    """Layout of a snapshot by owner program and exact data length."""
    n, owner = F.length("data"), F.col("owner")
    token = owner.isin(*programs.token_programs)
    return (
        F.when((owner == programs.curve) & n.isin(150, 151), F.lit("curve"))
        .when((owner == programs.swap) & (n == 301), F.lit("pool"))
        .when((owner == programs.launchlab) & (n == 429), F.lit("launchlab"))
        .when(token & (n == 165), F.lit("token_account"))
        .when(token & (n == 82), F.lit("mint"))
        .otherwise(F.lit("unknown"))
    )


def account_kind(snapshots: DataFrame, programs: Programs) -> DataFrame:
    """The layout of each snapshot."""
    return distinct_snapshots(snapshots.select("pubkey", "write_version", "owner", layout_kind(programs).alias("kind")))


def full_layouts(snapshots: DataFrame, programs: Programs) -> DataFrame:
    """Every field of curve, swap-pool and launchlab accounts decoded by their complete layouts.

    One row per snapshot of a recognised layout; fields of other layouts are null.
    Curve: 8-byte prefix, five u64, complete flag, creator, mode flag (150/151 bytes).
    Pool: bump, index, six keys, lp supply, coin creator, mode flag (301 bytes).
    Launchlab: epoch, bump, status, two decimals, migrate type, ten u64, vesting,
    seven keys and a token-program flag (429 bytes).
    """
    recognised = snapshots.withColumn("kind", layout_kind(programs)).where(F.col("kind").isin("curve", "pool", "launchlab"))
    df = _hex_len(distinct_snapshots(recognised))
    h, n = _h()
    d = F.col("data")
    is_curve, is_pool, is_ll = (F.col("kind") == "curve"), (F.col("kind") == "pool"), (F.col("kind") == "launchlab")

    def key(off: int) -> Column:
        return b58(bytes_at(d, off, 32))

    fields = {
        # curve
        "virtual_token_reserves": F.when(is_curve, u64_hex(h, n, 8)),
        "virtual_sol_reserves": F.when(is_curve, u64_hex(h, n, 16)),
        "real_token_reserves": F.when(is_curve, u64_hex(h, n, 24)),
        "real_sol_reserves": F.when(is_curve, u64_hex(h, n, 32)),
        "token_total_supply": F.when(is_curve, u64_hex(h, n, 40)),
        "complete": F.when(is_curve, byte_hex(h, n, 48) != 0),
        "creator": F.when(is_curve, key(49)).when(is_pool, key(11)).when(is_ll, key(333)),
        "is_mayhem_mode": F.when(is_curve, byte_hex(h, n, 81) != 0).when(is_pool, byte_hex(h, n, 243) != 0),
        # pool
        "pool_bump": F.when(is_pool, byte_hex(h, n, 8)),
        "pool_index": F.when(is_pool, F.conv(F.concat(F.substring(h, 21, 2), F.substring(h, 19, 2)), 16, 10).cast("int")),
        "base_mint": F.when(is_pool, key(43)).when(is_ll, key(205)),
        "quote_mint": F.when(is_pool, key(75)).when(is_ll, key(237)),
        "lp_mint": F.when(is_pool, key(107)),
        "pool_base_token_account": F.when(is_pool, key(139)),
        "pool_quote_token_account": F.when(is_pool, key(171)),
        "lp_supply": F.when(is_pool, u64_hex(h, n, 203)),
        "coin_creator": F.when(is_pool, key(211)),
        # launchlab
        "epoch": F.when(is_ll, u64_hex(h, n, 8)),
        "auth_bump": F.when(is_ll, byte_hex(h, n, 16)),
        "status": F.when(is_ll, byte_hex(h, n, 17)),
        "base_decimals": F.when(is_ll, byte_hex(h, n, 18)),
        "quote_decimals": F.when(is_ll, byte_hex(h, n, 19)),
        "migrate_type": F.when(is_ll, byte_hex(h, n, 20)),
        "supply": F.when(is_ll, u64_hex(h, n, 21)),
        "total_base_sell": F.when(is_ll, u64_hex(h, n, 29)),
        "virtual_base": F.when(is_ll, u64_hex(h, n, 37)),
        "virtual_quote": F.when(is_ll, u64_hex(h, n, 45)),
        "real_base": F.when(is_ll, u64_hex(h, n, 53)),
        "real_quote": F.when(is_ll, u64_hex(h, n, 61)),
        "total_quote_fund_raising": F.when(is_ll, u64_hex(h, n, 69)),
        "quote_protocol_fee": F.when(is_ll, u64_hex(h, n, 77)),
        "platform_fee": F.when(is_ll, u64_hex(h, n, 85)),
        "migrate_fee": F.when(is_ll, u64_hex(h, n, 93)),
        "global_config": F.when(is_ll, key(141)),
        "platform_config": F.when(is_ll, key(173)),
        "base_vault": F.when(is_ll, key(269)),
        "quote_vault": F.when(is_ll, key(301)),
        "token_program_flag": F.when(is_ll, byte_hex(h, n, 365)),
    }
    return df.select("pubkey", "write_version", "owner", "kind", F.col("slot").cast(U64).alias("slot"), *[v.alias(k) for k, v in fields.items()])


# --------------------------------------------------------------------------- tracked accounts


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def parse_subscriptions(msgs: DataFrame) -> DataFrame:
    """Each subscription message with its map; ``valid`` when tracked_accounts maps strings to strings."""
    msgs = msgs.withColumn("_v", strict_json("value"))
    as_variants = F.expr("try_variant_get(_v, '$.tracked_accounts', 'map<string,variant>')")
    strings = F.forall(F.map_values(as_variants), lambda x: F.schema_of_variant(x) == "STRING")
    tracked = F.expr("try_variant_get(_v, '$.tracked_accounts', 'map<string,string>')")
    valid = _is_object(F.col("_v")) & as_variants.isNotNull() & F.coalesce(strings, F.lit(False))
    return msgs.select("sub_offset", "value", "ingest_ts", tracked.alias("tracked"), valid.alias("valid"))


def current_tracked_set(msgs: DataFrame) -> DataFrame:
    """Addresses of the valid subscription message with the greatest offset; each message replaces the set."""
    valid = parse_subscriptions(msgs).where("valid")
    latest = valid.agg(F.max_by(F.struct("sub_offset", "tracked"), F.col("sub_offset")).alias("_m"))
    return latest.select(F.explode(F.col("_m.tracked")).alias("address", "platform"), F.col("_m.sub_offset").alias("sub_offset"))


def tracked_snapshots(snapshots: DataFrame, tracked: DataFrame) -> DataFrame:
    """Snapshots of tracked accounts tagged with their subscription platform.

    Spark broadcasts the tracked set where its size allows.
    """
    t = tracked.select(F.col("address").alias("pubkey"), "platform")
    out = snapshots.join(t, "pubkey").select(
        "pubkey", "write_version", "platform", "owner", F.col("slot").cast(U64).alias("slot")
    )
    return distinct_snapshots(out)


# --------------------------------------------------------------------------- metadata


def clean_onchain_metadata(meta: DataFrame) -> DataFrame:
    """Strip trailing NUL padding from name, symbol and uri."""

    def strip(c: str) -> Column:
        return F.regexp_replace(F.col(c), r"\x00+\z", "").alias(c)

    return meta.select("mint", "standard", strip("name"), strip("symbol"), strip("uri"))


DOC_FIELDS = ["name", "symbol", "description", "twitter", "telegram", "website", "image"]


def parse_metadata_docs(docs: DataFrame) -> DataFrame:
    """One extended-metadata row per uri from its latest usable fetch; '' for absent or non-text fields.

    Usable: HTTP 200 and a body that is a JSON object.  Bodies are parsed once
    into a VARIANT, so the type of each field is checked without re-parsing.
    """
    parsed = docs.where(F.col("http_status") == 200).withColumn("_v", strict_json("body"))
    usable = parsed.where(_is_object(F.col("_v")))
    latest = usable.groupBy("uri").agg(F.max_by(F.struct("fetched_at", "body"), F.col("fetched_at")).alias("_d"))
    df = latest.withColumn("_v", F.expr("parse_json(_d.body)"))

    def text(field: str) -> Column:
        item = F.expr(f"variant_get(_v, '$.{field}')")
        val = F.expr(f"try_variant_get(_v, '$.{field}', 'string')")
        return F.when(F.schema_of_variant(item) == "STRING", val).otherwise(F.lit("")).alias(field)

    return df.select("uri", *[text(f) for f in DOC_FIELDS], F.col("_d.fetched_at").alias("fetched_at"))
