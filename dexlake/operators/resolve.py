"""Token resolution: catalogue joins that answer lookups by address, name or symbol.

Per-request point reads become set-at-a-time joins: requests are joined to a
key table built from the catalogues, and "first hit in this order" becomes a
rank column reduced with ``min_by``.  The catalogues are dimensions (one row
per token or pool), so AQE may broadcast them once their runtime size is known;
nothing here assumes a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dexlake.functions.text import identifier_classes, simple_lower, strict_json, trim_space
from dexlake.operators.accounts import DOC_FIELDS
from dexlake.operators.pricing import integer_price, pool_price

KEY_KINDS = ["mint", "bonding_curve", "pool", "pool_state"]
KEY_TTL_SECONDS = 72000

MARKET_FIELDS = ["mint", "platform", "bondingCurve", "pool", "poolState", "price", "decimal"]
RESOLVED_FIELDS = [
    *MARKET_FIELDS, "name", "symbol", "uri", "description", "twitter", "telegram", "website", "image",
]


def record_json(cols: list[str] = RESOLVED_FIELDS) -> Column:
    """The resolved-token record as JSON with camelCase names; absent addresses are JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


# --------------------------------------------------------------------------- catalogue views


def address_map(tokens: DataFrame, pools: DataFrame) -> DataFrame:
    """Per token: its bonding curve, its earliest swap pool and the first known pool state."""
    order = F.struct("created_at", "pool")
    swap_pool = pools.where(F.col("platform") == "PumpSwap").groupBy("mint").agg(F.min_by("pool", order).alias("pool"))
    state = pools.where(F.col("pool_state").isNotNull()).groupBy("mint").agg(
        F.min_by("pool_state", order).alias("pool_state")
    )
    return (
        tokens.select("mint", "bonding_curve")
        .join(swap_pool, "mint", "left")
        .join(state, "mint", "left")
        .select("mint", "bonding_curve", "pool", "pool_state")
    )


def token_with_pools(tokens: DataFrame, pools: DataFrame) -> DataFrame:
    """Each token with its pools ordered by (created_at, pool); an empty list when it has none."""
    items = pools.groupBy("mint").agg(
        F.array_sort(F.collect_list(F.struct("created_at", "pool", "platform", "quote_mint", "pool_state"))).alias("_p")
    )
    shaped = F.transform(
        F.col("_p"),
        lambda p: F.struct(
            p["pool"].alias("pool"),
            p["platform"].alias("platform"),
            p["quote_mint"].alias("quote_mint"),
            p["pool_state"].alias("pool_state"),
            p["created_at"].alias("created_at"),
        ),
    )
    empty = F.array().cast("array<struct<pool:string,platform:string,quote_mint:string,pool_state:string,created_at:timestamp>>")
    joined = tokens.select("mint", "name", "symbol", "platform", "status").join(items, "mint", "left")
    return joined.select("mint", "name", "symbol", "platform", "status", F.coalesce(shaped, empty).alias("pools"))


def metadata_precedence(tokens: DataFrame, clean_meta: DataFrame) -> DataFrame:
    """Name, symbol and uri per token: token-2022 first, then the legacy standard, else empty."""
    rank = F.when(F.col("standard") == "token2022", 0).when(F.col("standard") == "metaplex", 1)
    best = (
        clean_meta.where(rank.isNotNull())
        .groupBy("mint")
        .agg(F.min_by(F.struct("standard", "name", "symbol", "uri"), rank).alias("_m"))
    )
    joined = tokens.select("mint").join(best, "mint", "left")
    return joined.select(
        "mint",
        F.coalesce(F.col("_m.standard"), F.lit("none")).alias("source"),
        F.coalesce(F.col("_m.name"), F.lit("")).alias("name"),
        F.coalesce(F.col("_m.symbol"), F.lit("")).alias("symbol"),
        F.coalesce(F.col("_m.uri"), F.lit("")).alias("uri"),
    )


def _with_metadata(df: DataFrame, meta: DataFrame, docs: DataFrame) -> DataFrame:
    """Attach name/symbol/uri by mint and the document fields by that uri ('' when missing)."""
    m = meta.select("mint", "name", "symbol", "uri")
    d = docs.select("uri", *[F.col(f).alias(f"_doc_{f}") for f in DOC_FIELDS if f not in ("name", "symbol")])
    out = df.join(m, "mint", "left").join(d, "uri", "left")
    return out.withColumns({f: F.coalesce(F.col(f"_doc_{f}"), F.lit("")) for f in DOC_FIELDS if f not in ("name", "symbol")}).withColumns(
        {c: F.coalesce(F.col(c), F.lit("")) for c in ("name", "symbol", "uri")}
    )


def curve_markets(tokens: DataFrame, curves: DataFrame, addr: DataFrame) -> DataFrame:
    """Addresses and price of every token whose bonding curve's latest state decodes as a curve.

    ``curves`` is the curve decoding of the latest account state (one row per curve).
    """
    t = tokens.where(F.col("bonding_curve").isNotNull()).select("mint", "bonding_curve", F.col("decimals").cast("int").alias("decimal"))
    c = curves.select(F.col("pubkey").alias("bonding_curve"), "virtual_sol_reserves", "virtual_token_reserves")
    a = addr.select("mint", F.col("pool"), F.col("pool_state").alias("poolState"))
    price = integer_price(F.col("virtual_sol_reserves"), F.col("virtual_token_reserves"), F.col("decimal"))
    return t.join(c, "bonding_curve").join(a, "mint", "left").select(
        "mint", F.lit("PumpFun").alias("platform"), F.col("bonding_curve").alias("bondingCurve"), "pool", "poolState",
        price.alias("price"), "decimal",
    )


def pool_markets(tokens: DataFrame, pools: DataFrame, pool_states: DataFrame) -> DataFrame:
    """Addresses and price of every swap pool whose latest state decodes as a pool and whose mint is catalogued."""
    p = pools.where(F.col("platform") == "PumpSwap").select("pool", "mint", F.col("pool_state").alias("poolState"))
    s = pool_states.select(F.col("pubkey").alias("pool"), "token_a_reserves", "token_b_reserves")
    t = tokens.select("mint", F.col("bonding_curve").alias("bondingCurve"), F.col("decimals").cast("int").alias("decimal"))
    price = pool_price(F.col("token_a_reserves"), F.col("token_b_reserves"), F.col("decimal"))
    return p.join(s, "pool").join(t, "mint").select(
        "mint", F.lit("PumpSwap").alias("platform"), "bondingCurve", "pool", "poolState", price.alias("price"), "decimal"
    )


def resolved_records(markets: DataFrame, meta: DataFrame, docs: DataFrame) -> DataFrame:
    """Resolved records of :func:`curve_markets` or :func:`pool_markets`, with their JSON."""
    return _with_metadata(markets, meta, docs).select(*RESOLVED_FIELDS).withColumn("json", record_json())


# --------------------------------------------------------------------------- requests


def parse_requests(requests: DataFrame) -> DataFrame:
    """Lookup requests with ``well_formed`` (a JSON array of exactly two strings), identifier and channel."""
    df = requests.withColumn("_v", strict_json("payload"))
    df = df.withColumn("_a", F.expr("try_variant_get(_v, '$', 'array<variant>')"))
    two_strings = (F.size("_a") == 2) & F.forall(F.col("_a"), lambda x: F.coalesce(F.schema_of_variant(x) == "STRING", F.lit(False)))
    first_is_string = F.coalesce(F.schema_of_variant(F.get(F.col("_a"), 0)) == "STRING", F.lit(False))
    first = F.expr("try_variant_get(_a[0], '$', 'string')")
    second = F.expr("try_variant_get(_a[1], '$', 'string')")
    return df.select(
        "req_offset",
        "payload",
        "received_ts",
        F.coalesce(two_strings, F.lit(False)).alias("well_formed"),
        first_is_string.alias("first_is_string"),
        F.when(first_is_string, first).alias("raw_identifier"),
        F.when(F.coalesce(two_strings, F.lit(False)), second).alias("channel"),
    )


def classify_requests(requests: DataFrame) -> DataFrame:
    p = parse_requests(requests).where("first_is_string")
    c = identifier_classes(F.col("raw_identifier"))
    return p.select(
        "req_offset",
        F.col("raw_identifier").alias("identifier"),
        c["address"].alias("address"),
        c["symbol"].alias("symbol"),
        c["name"].alias("name"),
    )


def address_key_table(addr: DataFrame) -> DataFrame:
    """(kind, value, mint, rank) for every non-empty address of every token; rank follows KEY_KINDS."""
    rows = F.explode(
        F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value"), F.lit(i).alias("rank")) for i, k in enumerate(KEY_KINDS)])
    )
    return addr.select("mint", rows.alias("_k")).select(
        F.col("_k.kind").alias("kind"), F.col("_k.value").alias("value"), "mint", F.col("_k.rank").alias("rank")
    ).where(F.col("value").isNotNull() & (F.col("value") != ""))


def lookup_by_keys(requests: DataFrame, addr: DataFrame) -> DataFrame:
    """First address kind (mint, curve, pool, pool state) under which the trimmed identifier is a key."""
    p = parse_requests(requests).where("well_formed").withColumn("identifier", trim_space(F.col("raw_identifier")))
    keys = address_key_table(addr).withColumnRenamed("value", "identifier")
    hits = p.select("req_offset", "identifier").join(keys, "identifier").groupBy("req_offset").agg(
        F.min_by(F.struct("kind", "mint"), F.struct("rank", "mint")).alias("_h")
    )
    return p.select("req_offset", "identifier").join(hits, "req_offset", "left").select(
        "req_offset", "identifier", F.col("_h.kind").alias("matched_kind"), F.col("_h.mint").alias("mint")
    )


def resolve_names(requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """All tokens whose symbol, else whose name, equals the identifier ignoring case and outer spaces."""
    p = (
        parse_requests(requests)
        .where("well_formed")
        .select("req_offset", simple_lower(F.trim(F.col("raw_identifier"))).alias("q"))
        .where(F.col("q") != "")
    )
    sym = tokens.select("mint", simple_lower(F.trim("symbol")).alias("q"))
    name = tokens.select("mint", simple_lower(F.trim("name")).alias("q"))
    by_symbol = p.join(sym, "q").select("req_offset", "mint", F.lit("symbol").alias("matched_on"))
    has_symbol = by_symbol.select("req_offset").distinct()
    by_name = p.join(has_symbol, "req_offset", "left_anti").join(name, "q").select(
        "req_offset", "mint", F.lit("name").alias("matched_on")
    )
    return by_symbol.unionByName(by_name).dropDuplicates(["req_offset", "mint"])


def ways_to_resolve(curves: DataFrame, pools: DataFrame, addr: DataFrame) -> DataFrame:
    """(address, rank, market) of every market that an address leads to; the one with the lowest rank counts.

    An address is tried as a bonding curve, as a pool, as a mint by its curve,
    then as a mint by its main pool.
    """

    def candidates(markets: DataFrame, *ranked: tuple[Column, int]) -> DataFrame:
        names = F.explode(F.array(*[F.struct(c.alias("address"), F.lit(rank).alias("rank")) for c, rank in ranked]))
        return markets.select(names.alias("_n"), F.struct(*MARKET_FIELDS).alias("market")).select("_n.*", "market")

    main_pool = addr.where(F.col("pool").isNotNull()).select("mint", "pool", F.lit(True).alias("is_main"))
    return candidates(curves, (F.col("bondingCurve"), 1), (F.col("mint"), 3)).unionByName(
        candidates(pools.join(main_pool, ["mint", "pool"], "left"), (F.col("pool"), 2), (F.when(F.col("is_main"), F.col("mint")), 4))
    )


def resolved_addresses(curves: DataFrame, pools: DataFrame, addr: DataFrame) -> DataFrame:
    """Every address that a lookup can resolve, with the four addresses of the record that answers it."""
    found = ways_to_resolve(curves, pools, addr).where(F.col("address").isNotNull())
    best = found.groupBy("address").agg(F.min_by("market", "rank").alias("_m"))
    return best.select(
        "address", F.col("_m.mint").alias("mint"), F.col("_m.bondingCurve").alias("bonding_curve"),
        F.col("_m.pool").alias("pool"), F.col("_m.poolState").alias("pool_state"),
    )


def resolve_requests(
    requests: DataFrame, curves: DataFrame, pools: DataFrame, addr: DataFrame, meta: DataFrame, docs: DataFrame
) -> DataFrame:
    """Answer each lookup request: ok with the resolved record, unresolved, or malformed.

    Address identifiers try, in order: as a bonding curve, as a pool, the curve
    of the mint they name, then that mint's pool; the first success wins.
    ``curves`` and ``pools`` are the narrow market tables.  Each identifier is
    matched once, however often it is asked for, and only matches get a record.
    """
    p = parse_requests(requests).withColumn("identifier", trim_space(F.col("raw_identifier")))
    is_address = identifier_classes(F.col("raw_identifier"))["address"].isNotNull()
    p = p.withColumn("_asked", F.when(F.col("well_formed") & is_address, F.col("identifier")))

    found = ways_to_resolve(curves, pools, addr).withColumnRenamed("address", "_asked")
    asked = p.where(F.col("_asked").isNotNull()).select("_asked").distinct()
    best = asked.join(found, "_asked").groupBy("_asked").agg(F.min_by("market", "rank").alias("market")).select("_asked", "market.*")
    records = _with_metadata(best, meta, docs).select("_asked", F.struct(*RESOLVED_FIELDS).alias("_r")).dropDuplicates(["_asked"])
    out = p.join(records, "_asked", "left")
    status = F.when(~F.col("well_formed"), F.lit("malformed")).when(F.col("_r").isNotNull(), F.lit("ok")).otherwise(F.lit("unresolved"))
    return out.select(
        "req_offset",
        F.when(F.col("well_formed"), F.col("channel")).alias("channel"),
        F.when(F.col("well_formed"), F.col("identifier")).alias("identifier"),
        status.alias("status"),
        F.col("_r.mint").alias("mint"),
        F.col("_r.platform").alias("platform"),
        F.to_json("_r", {"ignoreNullFields": "false"}).alias("reply"),
        "received_ts",
        F.col("_r").alias("record"),
    )


def key_fanout(resolved: DataFrame) -> DataFrame:
    """Cache keys of resolved tokens in both namespaces; the latest request per key sets value and expiry."""
    ok = resolved.where(F.col("status") == "ok")
    kinds = {"mint": "mint", "bonding_curve": "bondingCurve", "pool": "pool", "pool_state": "poolState"}
    entries = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(f"record.{c}").alias("value")) for k, c in kinds.items()]))
    rows = ok.select("req_offset", "received_ts", "reply", F.col("record.mint").alias("mint"), entries.alias("_e")).where(
        F.col("_e.value").isNotNull() & (F.col("_e.value") != "")
    )
    ns = F.explode(F.array(F.lit("tokens"), F.lit("subscriptions"))).alias("namespace")
    keyed = rows.select("*", ns).withColumn("key", F.concat_ws(":", F.col("namespace"), F.concat(F.lit("by_"), F.col("_e.kind")), F.col("_e.value")))
    latest = keyed.groupBy("namespace", "key").agg(
        F.max_by(F.struct(F.col("_e.kind").alias("kind"), "mint", F.col("reply").alias("value_json"), "received_ts"), F.struct("received_ts", "req_offset")).alias("_l")
    )
    return latest.select(
        "namespace", "key", F.col("_l.kind").alias("kind"), F.col("_l.mint").alias("mint"), F.col("_l.value_json").alias("value_json"),
        (F.col("_l.received_ts") + F.expr(f"INTERVAL {KEY_TTL_SECONDS} SECONDS")).alias("expires_at"),
    )


def fulfil_rows(resolved: DataFrame) -> DataFrame:
    ok = resolved.where(F.col("status") == "ok")
    r = "record"
    return ok.select(
        "req_offset",
        F.lit("TOKEN_REQ_FULFILL").alias("req_type"),
        F.col(f"{r}.platform").alias("platform"),
        F.col(f"{r}.mint").alias("mint"),
        F.col(f"{r}.bondingCurve").alias("bonding_curve"),
        F.col(f"{r}.pool").alias("pool"),
        F.col(f"{r}.poolState").alias("pool_state"),
        F.col(f"{r}.name").alias("name"),
        F.col(f"{r}.symbol").alias("symbol"),
        F.col(f"{r}.uri").alias("uri"),
        F.col(f"{r}.decimal").alias("decimals"),
        F.col(f"{r}.price").alias("price"),
    )


def point_lookup_prices(requests: DataFrame, cached: DataFrame) -> DataFrame:
    """Price by bonding curve from the cache; the newest row wins when several share a curve."""
    p = parse_requests(requests).where("well_formed").select("req_offset", F.col("raw_identifier").alias("bonding_curve"))
    best = cached.groupBy("bonding_curve").agg(F.max_by("price", F.struct("updated_at", "mint")).alias("price"))
    out = p.join(best, "bonding_curve", "left").join(
        cached.select("bonding_curve").distinct().withColumn("_hit", F.lit(True)), "bonding_curve", "left"
    )
    return out.select(
        "req_offset", "bonding_curve",
        F.when(F.col("_hit"), F.lit("ok")).otherwise(F.lit("not_found")).alias("status"),
        "price",
    )


def point_lookup_progress(requests: DataFrame, progress: DataFrame) -> DataFrame:
    """Progress by mint from the progress state; the most recently updated curve wins."""
    p = parse_requests(requests).where("well_formed").select("req_offset", F.col("raw_identifier").alias("mint"))
    best = progress.groupBy("mint").agg(
        F.max_by(F.struct("progress_bps", "progress_pct"), F.struct("updated_at", "bonding_curve")).alias("_p")
    )
    out = p.join(best, "mint", "left")
    return out.select(
        "req_offset", "mint",
        F.when(F.col("_p").isNotNull(), F.lit("ok")).otherwise(F.lit("not_found")).alias("status"),
        F.col("_p.progress_bps").alias("progress_bps"),
        F.col("_p.progress_pct").alias("progress_pct"),
    )
