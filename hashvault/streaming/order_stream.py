"""Order and line deliveries as a stream, keeping the order hub, customer-order link and order satellite current.

Deliveries arrive as parquet files under ``<folder>/src_orders`` and
``<folder>/src_lineitem``, partitioned by ``load_date``.  The stream itself
only says which (order key, load date) pairs received rows.  Each micro-batch
then recomputes those pairs from everything landed so far — orders joined to
their same-load lines, as the order stage does — and brings the three tables
up to date:

* the per-(order, load date) satellite candidates are replaced for the pairs;
* hub and link rows are recomputed as first sightings over the stored rows
  and the new ones, for the touched keys only;
* satellite versions are recomputed for the touched orders from their stored
  candidates.

Customer deliveries are not read: the customer key of a link row comes from
the order row itself, and no customer attribute reaches these three tables.

Each table is changed by difference: rows that appear are appended, and only
if a stored row must change (deliveries arriving out of load-date order) is a
new generation written.  Replays and repeated rows therefore add nothing, the
result does not depend on the order files arrive in, and the checkpoint lets
a stopped stream resume where it stopped.  Reads of landed files are pruned to
the load dates present in the micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hashvault.functions.hashing import hash_key, hashdiff
from hashvault.operators.common import pick_per_key, union_all
from hashvault.operators.vault import satellite, satellite_candidates
from hashvault.plans.stages import ORDERS_SOURCE
from hashvault.sources.landing import LANDING_SCHEMAS
from hashvault.sources.tables import TableStore

ORDER_PAYLOAD = ["orderstatus", "totalprice", "orderdate", "orderpriority", "clerk", "shippriority",
                 "order_comment"]
CANDIDATES = "stream_order_candidates"


def _landed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.schema(LANDING_SCHEMAS[table]).parquet(f"{folder}/{table}")


def _staged_orders(spark: SparkSession, folder: str, pairs: DataFrame, dates: list) -> DataFrame:
    """Order-stage columns for every landed order row of the touched (order, load date) pairs."""
    day = F.col("load_date").isin(dates)
    orders = _landed(spark, folder, "src_orders").filter(day).join(
        pairs.withColumnRenamed("orderkey", "o_orderkey"), ["o_orderkey", "load_date"], "left_semi")
    lines = _landed(spark, folder, "src_lineitem").filter(day).select("l_orderkey", "load_date").join(
        pairs.withColumnRenamed("orderkey", "l_orderkey"), ["l_orderkey", "load_date"], "left_semi")
    rows = orders.join(lines, (F.col("o_orderkey") == F.col("l_orderkey"))
                       & (orders["load_date"] == lines["load_date"]), "inner").select(
        F.col("l_orderkey").alias("orderkey"),
        F.col("o_custkey").alias("customerkey"),
        F.col("o_orderstatus").alias("orderstatus"),
        F.col("o_totalprice").alias("totalprice"),
        F.col("o_orderdate").alias("orderdate"),
        F.col("o_orderpriority").alias("orderpriority"),
        F.col("o_clerk").alias("clerk"),
        F.col("o_shippriority").alias("shippriority"),
        F.col("o_comment").alias("order_comment"),
        orders["load_date"],
    )
    return rows.select(
        "*",
        hash_key("orderkey").alias("order_pk"),
        hash_key("customerkey").alias("customer_pk"),
        hash_key("customerkey", "orderkey").alias("order_customer_pk"),
        hashdiff({c: c for c in ["orderkey", "clerk", "order_comment", "orderdate", "orderpriority", "orderstatus",
                                 "shippriority", "totalprice"]}).alias("order_hashdiff"),
        F.col("orderdate").alias("effective_from"),
        F.lit(ORDERS_SOURCE).alias("record_source"),
    )


def _apply_difference(store: TableStore, name: str, recomputed: DataFrame, touched: DataFrame,
                      key: str | list[str]) -> None:
    """Make the stored rows of the touched keys equal ``recomputed``: append if only rows appear."""
    stored = store.read(name)
    if stored is None:
        store.append(name, recomputed)
        return
    mine = stored.join(touched, key, "left_semi").select(*stored.columns)
    recomputed = recomputed.select(*stored.columns).persist()
    try:
        if mine.exceptAll(recomputed).limit(1).count() == 0:
            store.append(name, recomputed.exceptAll(mine))
        else:
            store.overwrite(name, stored.join(touched, key, "left_anti").unionByName(recomputed))
    finally:
        recomputed.unpersist()


def apply_deliveries(spark: SparkSession, folder: str, store: TableStore, pairs: DataFrame) -> None:
    """Bring the three tables up to date for the touched (order key, load date) pairs."""
    pairs = pairs.filter(F.col("orderkey").isNotNull() & F.col("load_date").isNotNull()).distinct().persist()
    try:
        # The load dates of one micro-batch: a small list used to prune the landed files.
        dates = [r[0] for r in pairs.select("load_date").distinct().collect()]
        if not dates:
            return
        staged = _staged_orders(spark, folder, pairs, dates).persist()
        try:
            _apply_batch(store, staged)
        finally:
            staged.unpersist()
    finally:
        pairs.unpersist()


def _apply_batch(store: TableStore, staged: DataFrame) -> None:
    cand = satellite_candidates(staged, "order_pk", "order_hashdiff", ORDER_PAYLOAD)
    touched_cand = cand.select("order_pk", "load_date").distinct()
    _apply_difference(store, CANDIDATES, cand, touched_cand, ["order_pk", "load_date"])
    touched_orders = staged.select("order_pk").distinct()
    all_cand = store.read(CANDIDATES).join(touched_orders, "order_pk", "left_semi")
    sat = satellite(all_cand, "order_pk", "order_hashdiff", ORDER_PAYLOAD)
    _apply_difference(store, "sat_order_order_details", sat, touched_orders, "order_pk")

    hub_new = staged.select("order_pk", "orderkey", "load_date", "record_source")
    stored_hub = store.read("hub_order")
    hub_all = hub_new if stored_hub is None else union_all(
        [hub_new, stored_hub.join(touched_orders, "order_pk", "left_semi")])
    hub = pick_per_key(hub_all, ["order_pk"], ["load_date"])
    _apply_difference(store, "hub_order", hub, touched_orders, "order_pk")

    link_new = staged.filter(F.col("customerkey").isNotNull()).select(
        "order_customer_pk", "customer_pk", "order_pk", "load_date", "record_source")
    touched_links = link_new.select("order_customer_pk").distinct()
    stored_link = store.read("link_customer_order")
    link_all = link_new if stored_link is None else union_all(
        [link_new, stored_link.join(touched_links, "order_customer_pk", "left_semi")])
    link = pick_per_key(link_all, ["order_customer_pk"], ["load_date", "customer_pk", "order_pk"])
    _apply_difference(store, "link_customer_order", link, touched_links, "order_customer_pk")


def start_order_stream(spark: SparkSession, folder: str, store: TableStore, checkpoint: str,
                       files_per_trigger: int = 2000, available_now: bool = True) -> StreamingQuery:
    """Start the stream over the delivery folders; ``available_now`` consumes what is there and stops."""
    orders = (spark.readStream.schema(LANDING_SCHEMAS["src_orders"])
              .option("maxFilesPerTrigger", files_per_trigger).parquet(f"{folder}/src_orders"))
    lines = (spark.readStream.schema(LANDING_SCHEMAS["src_lineitem"])
             .option("maxFilesPerTrigger", files_per_trigger).parquet(f"{folder}/src_lineitem"))
    touched = orders.select(F.col("o_orderkey").alias("orderkey"), "load_date").unionByName(
        lines.select(F.col("l_orderkey").alias("orderkey"), "load_date"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_deliveries(spark, folder, store, batch)

    writer = touched.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_order_stream(spark: SparkSession, folder: str, store: TableStore, checkpoint: str,
                     files_per_trigger: int = 2000) -> DataFrame:
    """Consume every delivery now present, then return the stored order satellite."""
    query = start_order_stream(spark, folder, store, checkpoint, files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return store.read("sat_order_order_details")
