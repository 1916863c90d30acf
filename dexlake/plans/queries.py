"""Named jobs over a folder of landed tables: each takes (spark, root[, programs]) and returns a DataFrame.

``root`` holds one Parquet dataset per input table (``raw_tx.parquet``, ...).
Jobs that look at program ids take an optional :class:`~dexlake.programs.Programs`
value; left out, the ids come from the session settings (see
:meth:`Programs.of`), so every job can also be called as ``job(spark, root)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dexlake import sinks
from dexlake.functions.binary import U64
from dexlake.functions.once import computed_once
from dexlake.operators import accounts as acc
from dexlake.operators import analytics as an
from dexlake.operators import catalogues, copycats, gains
from dexlake.operators import envelopes as env
from dexlake.operators import markets as mk
from dexlake.operators import price_updates as pu
from dexlake.operators import pricing as pr
from dexlake.operators import resolve as rs
from dexlake.operators import routing as rt
from dexlake.operators import state as st
from dexlake.operators import transactions as tx
from dexlake.programs import Programs
from dexlake.sources.tables import read_table, stream_path
from dexlake.trade_table import TradeTable


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# =========================================================================== accounts


def decode_curve_snapshots(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    return acc.curve_snapshots(_t(spark, root, "account_snapshots"), programs)


def decode_pool_snapshots(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    return acc.pool_snapshots(_t(spark, root, "account_snapshots"), programs)


def decode_launchlab_snapshots(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    return acc.launchlab_snapshots(_t(spark, root, "account_snapshots"), programs)


def token_account_balances(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    return acc.token_accounts(_t(spark, root, "account_snapshots"), programs)


def mint_decimals(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    return acc.mint_decimals(_t(spark, root, "account_snapshots"), _t(spark, root, "token_catalog"), programs)


def latest_account_state(spark, root):
    return acc.latest_state(_t(spark, root, "account_snapshots"))


def current_tracked_set(spark, root):
    return acc.current_tracked_set(_t(spark, root, "subscription_msgs"))


def tracked_snapshots(spark, root):
    tracked = current_tracked_set(spark, root)
    return acc.tracked_snapshots(_t(spark, root, "account_snapshots"), tracked)


def clean_onchain_metadata(spark, root):
    return acc.clean_onchain_metadata(_t(spark, root, "onchain_metadata"))


def parse_metadata_docs(spark, root):
    return acc.parse_metadata_docs(_t(spark, root, "metadata_docs"))


def account_kind(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    return acc.account_kind(_t(spark, root, "account_snapshots"), programs)


def decode_full_account_layouts(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    return acc.full_layouts(_t(spark, root, "account_snapshots"), programs)


def float_curve_price(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    curves = decode_curve_snapshots(spark, root, programs)
    tokens = _t(spark, root, "token_catalog").where(F.col("bonding_curve").isNotNull())
    j = curves.join(tokens.select(F.col("bonding_curve").alias("pubkey"), "mint", "decimals"), "pubkey")
    return j.select(
        "pubkey", "write_version", "mint",
        pr.float_curve_price(F.col("virtual_sol_reserves"), F.col("virtual_token_reserves"), F.col("decimals")).alias("price"),
    )


def pool_price(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    pools = decode_pool_snapshots(spark, root, programs)
    cat = _t(spark, root, "pool_catalog").select(F.col("pool").alias("pubkey"), "mint")
    tokens = _t(spark, root, "token_catalog").select("mint", "decimals")
    j = pools.join(cat, "pubkey").join(tokens, "mint", "left")
    return j.select(
        "pubkey", "write_version", "mint",
        pr.pool_price(F.col("token_a_reserves"), F.col("token_b_reserves"), F.col("decimals")).alias("price"),
    )


def launchlab_price(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    s = decode_launchlab_snapshots(spark, root, programs)
    return s.select(
        "pubkey", "write_version",
        pr.launchlab_price(F.col("virtual_base"), F.col("virtual_quote"), F.col("base_decimals"), F.col("quote_decimals")).alias("price"),
    )


def publish_price_updates(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    tracked = current_tracked_set(spark, root)
    return pu.price_updates(_t(spark, root, "account_snapshots"), tracked, programs).select(*pu.UPDATE_COLUMNS)


def replay_price_updates(spark, root, programs: Programs | None = None):
    """Publish the updates of accounts that were tracked when their snapshot arrived, by topic; returns them."""
    snapshots, msgs = (_t(spark, root, t) for t in ("account_snapshots", "subscription_msgs"))
    updates = pu.replayed_updates(snapshots, msgs, Programs.of(spark, programs))
    updates = _stored(spark, updates, sinks.new_table_path(spark, "replayed-updates"))
    pu.write_updates(updates, sinks.new_table_path(spark, "price-topics"))
    return updates.select(*pu.UPDATE_COLUMNS, "sub_offset")


# =========================================================================== transactions


def _classified(spark, root, programs):
    return tx.with_platform_and_class(_t(spark, root, "raw_tx"), programs)


def tx_platform(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    raw = _t(spark, root, "raw_tx")
    return raw.select("topic_partition", "topic_offset", tx.platform(programs).alias("platform")).dropDuplicates(tx.DELIVERY_KEY)


def tx_prefilter(spark, root, programs: Programs | None = None, program_ids: list[str] | None = None):
    programs = Programs.of(spark, programs)
    ids = program_ids or [programs.curve, programs.swap, programs.launchlab]
    kept = tx.prefilter(_t(spark, root, "raw_tx"), ids)
    return kept.select("topic_partition", "topic_offset", F.col("slot").cast(U64).alias("slot")).dropDuplicates(tx.DELIVERY_KEY)


def _class_of(spark, root, programs, platform_name):
    df = _classified(spark, root, programs).where(F.col("platform") == platform_name)
    return df.select("topic_partition", "topic_offset", "event_class").dropDuplicates(tx.DELIVERY_KEY)


def curve_event_class(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    return _class_of(spark, root, programs, tx.CURVE)


def swap_event_class(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    return _class_of(spark, root, programs, tx.SWAP)


def launchlab_event_class(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    df = _class_of(spark, root, programs, tx.LAUNCHLAB)
    return df.withColumn("quarantine_reason", F.when(F.col("event_class").isNotNull(), F.lit("launchlab decoder missing")))


def _curve_trades_all(spark, root, programs):
    """Curve trades including votes and failures, every delivery."""
    df = _classified(spark, root, programs)
    return df.where((F.col("platform") == tx.CURVE) & (F.col("event_class") == "trade"))


def instruction_name(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    df = _curve_trades_all(spark, root, programs)
    name = tx.instruction_name(F.col("log_messages"))
    out = df.select("topic_partition", "topic_offset", name.alias("ix_name"))
    return out.withColumn("is_buy", tx.is_buy_of(F.col("ix_name"))).dropDuplicates(tx.DELIVERY_KEY)


def log_direction(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    df = _classified(spark, root, programs).where(F.col("platform").isin(tx.CURVE, tx.SWAP) & (F.col("event_class") == "trade"))
    out = df.select("topic_partition", "topic_offset", "platform", tx.log_direction(F.col("log_messages")).alias("direction"))
    return out.dropDuplicates(tx.DELIVERY_KEY)


def decode_trade_payload(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    from dexlake.functions.binary import b58

    df = _curve_trades_all(spark, root, programs).select(
        "topic_partition", "topic_offset", tx.trade_payload(F.col("log_messages")).alias("payload")
    ).dropDuplicates(tx.DELIVERY_KEY)
    df = df.withColumn("_ph", F.hex("payload")).withColumn("_pl", F.length("payload"))
    df = computed_once(computed_once(df, _ph=F.col("_ph"), _pl=F.col("_pl")), **tx.payload_fields(F.col("payload"), F.col("_ph"), F.col("_pl")))
    return df.select(
        "topic_partition", "topic_offset",
        b58("mint_raw").alias("mint"), b58("event_user_raw").alias("event_user"), "event_ts", "is_buy",
        "sol_amount", "token_amount", "virtual_sol_reserves", "virtual_token_reserves", "real_sol_reserves",
        "real_token_reserves", b58("fee_recipient_raw").alias("fee_recipient"), "fee_basis_points", "fee_lamports",
        b58("creator_raw").alias("creator"), "creator_fee_basis_points", "creator_fee_lamports", "track_volume",
        "total_unclaimed_tokens", "total_claimed_tokens", "current_sol_volume", "last_update_timestamp",
    )


def decode_fee_logs(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    df = _curve_trades_all(spark, root, programs)
    logs = F.col("log_messages")
    out = df.select(
        "topic_partition", "topic_offset",
        *[tx.fee_log_value(logs, k).alias(k) for k in tx.FEE_LOG_KEYS],
        tx.is_pump_pool(logs).alias("is_pump_pool"),
    )
    return out.dropDuplicates(tx.DELIVERY_KEY)


def curve_and_mint_from_balances(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    df = _curve_trades_all(spark, root, programs)
    first = F.get(F.col("pre_token_balances"), 0)
    owner = tx.largest_post_balance_owner(F.col("post_token_balances"))
    out = df.select(
        "topic_partition", "topic_offset", first["mint"].alias("mint"), first["decimals"].cast("smallint").alias("decimals"),
        owner.alias("bonding_curve"), owner.alias("user"),
    )
    return out.dropDuplicates(tx.DELIVERY_KEY)


def sol_and_token_moved(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    df = _classified(spark, root, programs).where(F.col("platform").isin(tx.CURVE, tx.SWAP) & (F.col("event_class") == "trade"))
    inner = F.col("inner_instructions")
    token = F.when(F.col("platform") == tx.CURVE, tx.tokens_moved(inner, 0)).otherwise(tx.tokens_moved(inner, 1))
    out = df.select(
        "topic_partition", "topic_offset", "platform",
        tx.sol_moved(F.col("pre_balances"), F.col("post_balances"), F.col("fee")).alias("sol_amount"),
        token.alias("token_amount"),
    )
    return out.dropDuplicates(tx.DELIVERY_KEY)


def decode_swap_trades(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    return tx.swap_trades(_t(spark, root, "raw_tx"), programs)


def decode_token_created(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    return tx.token_creations(_t(spark, root, "raw_tx"), programs)


def decode_migrations(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    return tx.token_migrations(_t(spark, root, "raw_tx"), programs)


def address_text(spark, root):
    return tx.address_dictionary(_t(spark, root, "raw_tx"))


def ingest_raw_trades(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    return tx.canonical_trades(_t(spark, root, "raw_tx"), programs)


def trade_validity_rejects(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    return tx.trade_rejects(_t(spark, root, "raw_tx"), programs)


def u64_range_rejects(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    trades = ingest_raw_trades(spark, root, programs)
    cols = ["virtual_sol_reserves", "virtual_token_reserves", "real_sol_reserves", "real_token_reserves",
            "sol_amount", "token_amount", "market_cap_lamports"]
    stacked = trades.select(
        "signature", F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])).alias("_c")
    )
    return stacked.select("signature", "_c.column", "_c.value").where(F.col("value") > F.lit(9223372036854775807))


def token_lifecycle(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    return an.token_lifecycle(decode_token_created(spark, root, programs), decode_migrations(spark, root, programs))


def newest_tokens(spark, root, programs: Programs | None = None, n: int = 10):
    programs = Programs.of(spark, programs)
    return an.newest_tokens(token_lifecycle(spark, root, programs), n)


def monthly_trade_partitions(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    return an.monthly_partitions(ingest_raw_trades(spark, root, programs))


def ingest_health(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    raw = _t(spark, root, "raw_tx")
    return an.ingest_health(raw, tx.canonical_trades_with_reason(raw, programs))


def slot_gaps(spark, root):
    return an.slot_gaps(_t(spark, root, "raw_tx"))


def missing_signatures(spark, root, existing: DataFrame, programs: Programs | None = None):
    """Signatures decodable from the archive that ``existing`` (a trade table) lacks."""
    programs = Programs.of(spark, programs)
    full = ingest_raw_trades(spark, root, programs)
    return an.missing_trades(full, existing).select("signature", "slot", F.col("ts").alias("received_ts"))


def backfill_missing_trades(spark, root, existing: DataFrame, programs: Programs | None = None):
    """Trade rows to append so that ``existing`` covers every decodable archived trade."""
    programs = Programs.of(spark, programs)
    return an.missing_trades(ingest_raw_trades(spark, root, programs), existing)


def publish_tx_events(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    return rt.tx_events(_t(spark, root, "raw_tx"), programs)


def archive_raw_tx(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    rows = rt.archive_rows(_t(spark, root, "raw_tx"), programs)
    return rows.select(
        "topic_partition", "topic_offset", "signature", F.col("slot").cast(U64).alias("slot"), "received_ts",
        "block_date", "platform",
    )


# =========================================================================== broker messages


def parse_envelopes(spark, root):
    return env.envelope_report(env.parse_messages(_t(spark, root, "bus_messages")))


def _trade_events(spark, root):
    return env.trade_events(_t(spark, root, "bus_messages"))


def _priced(spark, root):
    return pr.with_trade_pricing(_trade_events(spark, root))


def integer_price(spark, root):
    p = _priced(spark, root)
    return p.select("msg_id", "mint", "price", F.col("price_reason").alias("reason"))


def curve_progress(spark, root):
    p = _priced(spark, root).where(F.col("progress_bps").isNotNull())
    return p.select("msg_id", "mint", "bonding_curve", "progress_bps", "progress_pct", "is_migrated", "is_pre_migration", "is_tradeable")


def price_invariant_rejects(spark, root):
    return pr.invariant_reject_counts(_priced(spark, root))


def latest_price_state(spark, root):
    return st.latest_prices(_priced(spark, root)).select(
        "mint", "bonding_curve", "last_signature", "price", "source", "direction", "decimals",
        "virtual_sol_reserves", "virtual_token_reserves", "real_sol_reserves", "real_token_reserves",
        "ts", "created_at", "updated_at",
    )


def latest_progress_state(spark, root):
    return st.latest_progress(_priced(spark, root)).select(
        "bonding_curve", "mint", "last_signature", "decimals", "virtual_sol_reserves", "virtual_token_reserves",
        "real_sol_reserves", "real_token_reserves", "progress_bps", "progress_pct", "price_lamports",
        "market_cap_lamports", "is_migrated", "is_pre_migration", "is_tradeable", "created_at", "updated_at",
    )


def merge_price_cache(spark, root):
    return st.merge_price_cache(_t(spark, root, "cached_prices"), latest_price_state(spark, root))


def merge_progress_cache(spark, root):
    return st.progress_cache_rows(_priced(spark, root)).select(
        "mint", "bonding_curve", "progress_bps", "progress_pct", "is_migrated", "is_pre_migration", "is_tradeable",
        "price_lamports", "virtual_sol_reserves", "virtual_token_reserves", "real_sol_reserves", "real_token_reserves",
        "last_trade_slot", "last_update_ts", "created_at", "updated_at",
    )


def dedupe_trades(spark, root):
    first = an.first_arrivals(_trade_events(spark, root))
    return first.select("signature", "msg_id", "mint", "is_buy", "sol_amount", "ts", "copies")


def _candle_events(events: DataFrame) -> DataFrame:
    first = an.first_arrivals(events)
    priced = pr.with_trade_pricing(first)
    return st.accepted_events(priced)


def trade_candles(spark, root):
    return an.candles(_candle_events(_trade_events(spark, root)))


def streaming_trade_candles(spark, root, late_after_minutes: int = 30):
    """Batch form of the streaming candles: late events (arrival more than 30 min after event time) dropped first."""
    e = _trade_events(spark, root)
    on_time = e.where(F.col("ingest_ts") <= F.col("ts") + F.expr(f"INTERVAL {late_after_minutes} MINUTES"))
    return an.candles(_candle_events(on_time))


def dedupe_trade_stream(spark, root, horizon_seconds: int = 3600):
    return an.dedupe_within_horizon(_trade_events(spark, root).select("msg_id", "signature", "ingest_ts"), horizon_seconds)


def approx_unique_traders(spark, root):
    return an.unique_traders(_trade_events(spark, root))


def _typed(spark, root, event_type):
    return env.events_of(_t(spark, root, "bus_messages"), event_type)


def creation_feed(spark, root):
    return _typed(spark, root, "PF_TOKEN_CREATED").select(
        "msg_id", "mint", "bonding_curve", "name", "symbol", "uri", "creator", "decimals", "ts"
    )


def migration_feed(spark, root):
    return _typed(spark, root, "PF_TOKEN_MIGRATED").select("msg_id", "mint", "bonding_curve", "pool", "status", "platform", "ts")


def progress_point_lookup(spark, root):
    return rs.point_lookup_progress(_t(spark, root, "lookup_requests"), latest_progress_state(spark, root))


def price_point_lookup(spark, root):
    return rs.point_lookup_prices(_t(spark, root, "lookup_requests"), _t(spark, root, "cached_prices"))


# =========================================================================== resolver


def address_map(spark, root):
    return rs.address_map(_t(spark, root, "token_catalog"), _t(spark, root, "pool_catalog"))


def token_with_pools(spark, root):
    return rs.token_with_pools(_t(spark, root, "token_catalog"), _t(spark, root, "pool_catalog"))


def metadata_precedence(spark, root):
    return rs.metadata_precedence(_t(spark, root, "token_catalog"), clean_onchain_metadata(spark, root))


def classify_identifier(spark, root):
    return rs.classify_requests(_t(spark, root, "lookup_requests"))


def lookup_by_address_keys(spark, root):
    return rs.lookup_by_keys(_t(spark, root, "lookup_requests"), address_map(spark, root))


def resolve_name_symbol(spark, root):
    return rs.resolve_names(_t(spark, root, "lookup_requests"), _t(spark, root, "token_catalog"))


def _latest(spark, root):
    return acc.latest_state(_t(spark, root, "account_snapshots"))


def _curve_markets(spark, root, programs: Programs):
    curves = acc.curve_snapshots(_latest(spark, root), programs)
    return rs.curve_markets(_t(spark, root, "token_catalog"), curves, address_map(spark, root))


def _pool_markets(spark, root, programs: Programs):
    pools = acc.pool_snapshots(_latest(spark, root), programs)
    return rs.pool_markets(_t(spark, root, "token_catalog"), _t(spark, root, "pool_catalog"), pools)


def resolve_curve_token(spark, root, programs: Programs | None = None):
    markets = _curve_markets(spark, root, Programs.of(spark, programs))
    return rs.resolved_records(markets, metadata_precedence(spark, root), parse_metadata_docs(spark, root))


def resolve_pool_token(spark, root, programs: Programs | None = None):
    markets = _pool_markets(spark, root, Programs.of(spark, programs))
    return rs.resolved_records(markets, metadata_precedence(spark, root), parse_metadata_docs(spark, root)).drop("json")


def resolve_lookup_stream(spark, root, programs: Programs | None = None, with_record: bool = False):
    programs = Programs.of(spark, programs)
    out = rs.resolve_requests(
        _t(spark, root, "lookup_requests"), _curve_markets(spark, root, programs), _pool_markets(spark, root, programs),
        address_map(spark, root), metadata_precedence(spark, root), parse_metadata_docs(spark, root),
    )
    if with_record:
        return out
    return out.select("req_offset", "channel", "identifier", "status", "mint", "platform", "reply")


def token_key_fanout(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    return rs.key_fanout(resolve_lookup_stream(spark, root, programs, with_record=True))


def expire_token_keys(spark, root, programs: Programs | None = None, at=None):
    programs = Programs.of(spark, programs)
    resolved = resolve_lookup_stream(spark, root, programs, with_record=True)
    if at is None:
        at_col = _t(spark, root, "lookup_requests").agg(F.max("received_ts")).scalar()
    else:
        at_col = F.lit(at).cast("timestamp")
    alive = rs.key_fanout(resolved.where(F.col("received_ts") <= at_col))
    return alive.where(F.col("expires_at") > at_col).select("namespace", "key", "mint", "expires_at")


def _resolved_addresses(spark, root, programs: Programs):
    """The addresses that lookups resolve, stored once for the streams that join them."""
    addresses = rs.resolved_addresses(_curve_markets(spark, root, programs), _pool_markets(spark, root, programs), address_map(spark, root))
    return _stored(spark, addresses, sinks.new_table_path(spark, "addresses"))


def answer_from_cache(spark, root, programs: Programs | None = None):
    """Answer lookup requests from the token cache as it stands at each request.

    The requests are read as a stream.  Each reads the cache first, then writes
    its own record; a key expires when nobody renews it for 72,000 seconds.
    """
    from dexlake.streaming import cache

    addresses = _resolved_addresses(spark, root, Programs.of(spark, programs))
    out, checkpoint = (sinks.new_table_path(spark, name) for name in ("cache-answers", "cache-checkpoint"))
    cache.start_cache_stream(spark, stream_path(root, "lookup_requests"), addresses, out, checkpoint).awaitTermination()
    return spark.read.schema(cache.ANSWERS).parquet(out)


def fulfil_requests(spark, root, programs: Programs | None = None):
    programs = Programs.of(spark, programs)
    return rs.fulfil_rows(resolve_lookup_stream(spark, root, programs, with_record=True))


# =========================================================================== streams


def process_trade_stream(spark, root):
    """Trade fact rows the trade-topic processor appends, one per valid message, redeliveries included.

    This is the batch form of :func:`dexlake.streaming.trades.start_trade_stream`,
    which writes the same rows plus the four state tables from a checkpointed stream.
    """
    from dexlake.streaming.trades import trade_fact

    return trade_fact(_trade_events(spark, root))


def price_feed_by_mint(spark, root):
    """Price updates pushed to each price subscription: accepted trades of the requested mint after the request.

    A well-formed lookup request whose trimmed identifier is a traded mint
    subscribes its reply channel to that mint; every first-arrival trade event
    of the mint that arrives at or after the request becomes one feed row.
    """
    from dexlake.streaming.feeds import price_feed

    return price_feed(_t(spark, root, "lookup_requests"), _trade_events(spark, root))


def client_price_feed(spark, root):
    """Price updates of each followed token, published once with the number of clients that follow it by then."""
    from dexlake.streaming import feeds

    return feeds.client_price_feed(*[_t(spark, root, t) for t in ("lookup_requests", "bus_messages", "token_catalog", "pool_catalog")])


# =========================================================================== stored tables


def ingest_trade_table(spark, root, programs: Programs | None = None, table: str | None = None):
    """The stored trade table after the archive was ingested twice; the second time adds nothing.

    ``table`` is the table's path, by default a new one in the shared folder.
    """
    programs = Programs.of(spark, programs)
    trades = TradeTable(spark, table or sinks.new_table_path(spark, "trades"))
    for _ in range(2):
        trades.ingest(tx.canonical_trades_with_reason(_t(spark, root, "raw_tx"), programs))
    return trades.read()


def compact_trade_table(spark, table: str):
    """Merge the small files of a stored trade table; returns its rows."""
    trades = TradeTable(spark, table)
    trades.compact()
    return trades.read()


def reconcile_trade_table(spark, root, table: str, programs: Programs | None = None):
    """Repair a stored trade table from the transaction archive; returns the slot ranges that differed."""
    programs = Programs.of(spark, programs)
    return TradeTable(spark, table).reconcile(_t(spark, root, "raw_tx"), lambda raw: tx.canonical_trades(raw, programs))


def _stored(spark, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def refresh_token_catalog(spark, root, programs: Programs | None = None, table: str | None = None):
    """Write the token table with new tokens added and migrated ones marked to ``table``, a path not in use yet."""
    fresh = catalogues.refreshed_tokens(
        _t(spark, root, "token_catalog"), decode_token_created(spark, root, programs), decode_migrations(spark, root, programs)
    )
    return _stored(spark, fresh, table or sinks.new_table_path(spark, "tokens"))


def refresh_pool_catalog(spark, root, programs: Programs | None = None, table: str | None = None):
    """Write the pool table with the pools that migrations opened to ``table``, a path not in use yet."""
    fresh = catalogues.refreshed_pools(_t(spark, root, "pool_catalog"), decode_migrations(spark, root, programs))
    return _stored(spark, fresh, table or sinks.new_table_path(spark, "pools"))


# =========================================================================== markets


def trader_positions(spark, root, programs: Programs | None = None):
    """What each trader bought and sold of each token."""
    return mk.trader_positions(ingest_raw_trades(spark, root, programs), decode_swap_trades(spark, root, programs))


def trader_gains(spark, root, programs: Programs | None = None):
    """What the tokens each trader sold had cost and brought in, the oldest purchases used up first."""
    columns = ["mint", "ts", "signature", "is_buy", "token_amount", "sol_amount"]
    curve = ingest_raw_trades(spark, root, programs).select(F.col("signer").alias("trader"), F.lit(0).alias("venue"), *columns)
    swap = decode_swap_trades(spark, root, programs).select(F.col("user").alias("trader"), F.lit(1).alias("venue"), *columns)
    return gains.trader_gains(curve.unionByName(swap))


def trade_vs_quote(spark, root):
    """The price paid in each trade against the last price published for its bonding curve."""
    quotes = env.events_of(_t(spark, root, "bus_messages"), "PF_PRICE_UPDATED")
    quotes = quotes.where("virtual_sol_reserves > 0 and virtual_token_reserves > 0")
    return gains.trade_vs_quote(an.first_arrivals(_trade_events(spark, root)), quotes)


def rebuild_market_state(spark, root, programs: Programs | None = None, at=None, table: str | None = None):
    """Price and progress of every curve token as of a past moment, rebuilt from the transaction archive.

    Both are stored in one table, at ``table``, a path not in use yet: readers
    that are pointed to it see the price and progress of the same trade.
    """
    trades = ingest_raw_trades(spark, root, programs)
    state = st.state_from_trades(trades if at is None else trades.where(F.col("ts") <= F.lit(at)))
    return _stored(spark, state, table or sinks.new_table_path(spark, "market-state"))


def copycat_tokens(spark, root):
    """Tokens whose name imitates that of an earlier token."""
    return copycats.copycat_tokens(_t(spark, root, "token_catalog"))


def market_state_history(spark, root, programs: Programs | None = None):
    """Periods of unchanged reserves of every bonding curve and swap pool."""
    states = mk.market_states(_t(spark, root, "account_snapshots"), Programs.of(spark, programs))
    return mk.state_periods(states).select("pubkey", "from_slot", "to_slot", "kind", *[f"reserve_{i}" for i in range(1, 5)])


def token_holders(spark, root, programs: Programs | None = None):
    """Holders of each token and how much of it the ten largest hold."""
    return mk.token_holders(_t(spark, root, "account_snapshots"), Programs.of(spark, programs))


def launch_cohorts(spark, root, programs: Programs | None = None):
    """Tokens launched per day, how many migrated, and how fast."""
    return mk.launch_cohorts(token_lifecycle(spark, root, programs))
