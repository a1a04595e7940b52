"""Feed-level decisions: is a poll's transaction feed complete, which pages remain, which feeds to keep.

The collector pages the transaction feed backwards by id (a keyset cursor) and the
contract feed by page number.  A failed page abandons the account's poll; a contract
failure abandons only its contracts and items.  These decisions are taken once per
(poll, account) from exchange labels, on a one-row-per-exchange projection with no
bodies, so the aggregation is tiny and partial aggregation removes any account skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.envelope import FAILED, OK, RETRY

# A full transaction page; a shorter page ends the feed.
TRANSACTION_PAGE_SIZE = 2500


def _last(value: Column, applies: Column) -> Column:
    """Value of the row with the largest request_no among rows where ``applies`` holds."""
    return F.max_by(value, F.when(applies, F.col("request_no")))


def feed_summary(tagged: DataFrame, page_size: int = TRANSACTION_PAGE_SIZE) -> DataFrame:
    """One row per (poll, configured account) with any exchange: the state of both paged feeds.

    Columns: poll_id, character_id, account_no, tx_state (done, more, missing, failed),
    next_from_id, tx_pages/records/retries, ct_failed, ct_pages/records/retries,
    next_page and final_page (contract pages still to fetch, NULL for none) and ct_complete.
    """
    endpoint, label = F.col("endpoint"), F.col("label")
    tx, ct = endpoint == "transactions", endpoint == "contracts"
    nonretry = label != RETRY
    agg = tagged.groupBy("poll_id", "character_id", "account_no").agg(
        F.bool_or(tx & (label == FAILED)).alias("tx_failed"),
        F.count_if(tx & nonretry).alias("tx_pages"),
        F.coalesce(F.sum(F.when(tx & (label == OK), F.col("records"))), F.lit(0)).cast("long").alias("tx_records"),
        F.count_if(tx & (label == RETRY)).alias("tx_retries"),
        _last(F.struct("records", "page_min_id"), tx & nonretry).alias("tx_last"),
        F.bool_or(ct & (label == FAILED)).alias("ct_failed"),
        F.count_if(ct & nonretry).alias("ct_pages"),
        F.coalesce(F.sum(F.when(ct & (label == OK), F.col("records"))), F.lit(0)).cast("long").alias("ct_records"),
        F.count_if(ct & (label == RETRY)).alias("ct_retries"),
        _last(F.struct("records", "page", "total_pages"), ct & nonretry).alias("ct_last"),
    )
    tx_state = (
        F.when(F.col("tx_failed"), F.lit("failed"))
        .when(F.col("tx_pages") == 0, F.lit("missing"))
        .when(F.col("tx_last.records") < page_size, F.lit("done"))
        .otherwise(F.lit("more"))
    )
    last_page, total = F.col("ct_last.page"), F.coalesce(F.col("ct_last.total_pages"), F.lit(1))
    at_end = last_page.isNull() | (F.col("ct_last.records") == 0) | (last_page >= total)
    next_page = F.when(F.col("ct_failed"), None).when(F.col("ct_pages") == 0, 1).when(~at_end, last_page + 1)
    return (
        agg.withColumn("tx_state", tx_state)
        .withColumn("next_from_id", F.when(F.col("tx_state") == "more", F.col("tx_last.page_min_id")))
        .withColumn("next_page", next_page)
        .withColumn("final_page", F.when(F.col("ct_pages") == 0, 1).otherwise(total))
        .withColumn("ct_complete", ~F.col("ct_failed") & (F.col("ct_pages") > 0) & at_end)
        .drop("tx_last", "ct_last", "tx_failed")
    )


def keyset_cursors(summary: DataFrame) -> DataFrame:
    return summary.select("poll_id", "character_id", F.col("tx_state").alias("state"), "next_from_id")


def pending_pages(summary: DataFrame) -> DataFrame:
    return summary.filter(F.col("next_page").isNotNull()).select(
        "poll_id", "character_id", F.explode(F.sequence("next_page", "final_page")).alias("page")
    )


def feed_status(summary: DataFrame) -> DataFrame:
    """Per (poll, account, feed): done, failed, unfinished or skipped, with page, record and retry counts."""
    tx_status = F.when(F.col("tx_state").isin("more", "missing"), F.lit("unfinished")).otherwise(F.col("tx_state"))
    ct_status = (
        F.when(F.col("tx_state") != "done", F.lit("skipped"))
        .when(F.col("ct_failed"), F.lit("failed"))
        .when(~F.col("ct_complete"), F.lit("unfinished"))
        .otherwise(F.lit("done"))
    )
    feeds = F.array(
        F.struct(F.lit("transactions").alias("feed"), tx_status.alias("status"),
                 F.col("tx_pages").cast("long").alias("pages"), F.col("tx_records").alias("records"),
                 F.col("tx_retries").cast("long").alias("retries")),
        F.struct(F.lit("contracts").alias("feed"), ct_status.alias("status"),
                 F.col("ct_pages").cast("long").alias("pages"), F.col("ct_records").alias("records"),
                 F.col("ct_retries").cast("long").alias("retries")),
    )
    return summary.select("poll_id", "character_id", F.inline(feeds))


def keep_completed_feeds(tagged: DataFrame, summary: DataFrame) -> DataFrame:
    """Exchanges of feeds that completed; retries are always dropped.

    An account's whole poll goes when its transaction feed is not done; its contracts
    and items go when the contract feed failed, never landed or left pages unfetched.
    The decision table has one row per (poll, account), so AQE broadcasts it at run time.
    """
    decisions = summary.select("poll_id", "character_id", "tx_state", "ct_complete")
    endpoint = F.col("endpoint")
    keep = (
        (F.col("label") != RETRY)
        & (F.col("tx_state") == "done")
        & (endpoint.isin("transactions", "names") | F.col("ct_complete"))
    )
    return tagged.join(decisions, ["poll_id", "character_id"]).filter(keep).drop("tx_state", "ct_complete")
