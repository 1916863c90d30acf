"""The live price feed, fed in several batches, publishes what the batch job returns."""

from __future__ import annotations

from pyspark.sql import functions as F

from dexlake.operators import envelopes as env
from dexlake.plans import queries as jobs
from dexlake.sources.tables import read_table
from dexlake.streaming.live_prices import start_price_feed
from tests.compare import diff, spark_rows


def test_stream_equals_batch_job(spark, sf001, scratch_dir):
    requests, msgs = read_table(spark, sf001, "lookup_requests"), read_table(spark, sf001, "bus_messages")
    tokens, pools = (read_table(spark, sf001, t) for t in ("token_catalog", "pool_catalog"))
    times = requests.select(F.col("received_ts").alias("at")).union(msgs.select("ingest_ts"))
    middle, last = times.agg(F.percentile_approx("at", 0.5), F.max("at")).first()
    # A request and a message of a day later, made up for the test, move the watermarks past all others.
    later = F.lit(last) + F.expr("interval 1 day")
    valid = env.parse_messages(msgs).where("reason is null and event_type = 'PF_PRICE_UPDATED'").select(*msgs.columns).limit(1)
    end = {
        "requests": spark.createDataFrame([(10**9, '["nobody","c"]')], "req_offset long, payload string").withColumn("received_ts", later),
        "msgs": valid.withColumn("ingest_ts", later),
    }
    for part in ("early", "late", "end"):
        for name, df, at in (("requests", requests, "received_ts"), ("msgs", msgs, "ingest_ts")):
            rows = end[name] if part == "end" else df.where(F.col(at) <= middle if part == "early" else F.col(at) > middle)
            rows.coalesce(1).write.parquet(f"{scratch_dir}/{name}/{part}")
        query = start_price_feed(spark, f"{scratch_dir}/requests/*", f"{scratch_dir}/msgs/*", tokens, pools, f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
        query.awaitTermination(200)
        assert query.exception() is None
    got, want = spark_rows(spark.read.parquet(f"{scratch_dir}/out")), spark_rows(jobs.client_price_feed(spark, sf001))
    assert got == want, diff(got, want)
    assert want
