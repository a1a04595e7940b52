"""Audit reports over landed exchanges, decoded rows and the merged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import json as J
from landfall.functions.names import is_placeholder


# The same reports in plain SQL over the landed tables, used to cross-check the DataFrame plans.
REPEATED_LANDINGS_SQL = """
SELECT response_id, any_value(poll_id) AS poll_id, any_value(endpoint) AS endpoint, count(*) AS copies
FROM responses
GROUP BY response_id
HAVING count(*) > 1
"""

ACCOUNT_COVERAGE_SQL = """
WITH listed AS (
    SELECT character_id, count(*) AS listed, min(account_no) AS account_no FROM accounts GROUP BY character_id
), landed AS (
    SELECT character_id, count(DISTINCT poll_id) AS polls, count(DISTINCT response_id) AS exchanges
    FROM responses GROUP BY character_id
)
SELECT coalesce(l.character_id, r.character_id) AS character_id, coalesce(l.listed, 0) AS listed, l.account_no,
       coalesce(r.polls, 0) AS polls, coalesce(r.exchanges, 0) AS exchanges
FROM listed l FULL OUTER JOIN landed r ON l.character_id = r.character_id
"""

LATE_RESPONSES_SQL = """
WITH deadlines AS (
    SELECT poll_id,
           coalesce(lead(started_at) OVER (ORDER BY poll_id), started_at + interval_hours * INTERVAL 1 HOUR) AS deadline
    FROM polls
), exchanges AS (
    SELECT DISTINCT response_id, poll_id, endpoint, landed_at FROM responses
)
SELECT e.response_id, e.poll_id, e.endpoint, e.landed_at,
       (epoch_us(e.landed_at) - epoch_us(d.deadline)) / 3600000000.0 AS hours_late
FROM exchanges e JOIN deadlines d ON e.poll_id = d.poll_id
WHERE e.landed_at >= d.deadline
"""


def repeated_landings(raw: DataFrame) -> DataFrame:
    """Exchanges that reached the landing area more than once, with the number of copies."""
    return raw.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("poll_id").alias("poll_id"), F.first("endpoint").alias("endpoint")
    ).filter(F.col("copies") > 1).select("response_id", "poll_id", "endpoint", "copies")


def late_responses(exchanges: DataFrame, polls: DataFrame) -> DataFrame:
    """Exchanges that landed at or after the next poll started (or the last poll's interval ended)."""
    # The polls table holds one row per collector cycle, so one ordered window over it is small.
    w = Window.orderBy("poll_id")
    deadlines = polls.select(
        "poll_id",
        F.coalesce(
            F.lead("started_at").over(w),
            F.col("started_at") + F.make_interval(hours=F.col("interval_hours")),
        ).alias("deadline"),
    )
    joined = exchanges.select("response_id", "poll_id", "endpoint", "landed_at").join(deadlines, "poll_id")
    hours = (F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("deadline"))) / F.lit(3_600_000_000.0)
    return joined.filter(F.col("landed_at") >= F.col("deadline")).select(
        "response_id", "poll_id", "endpoint", "landed_at", hours.alias("hours_late")
    )


def account_coverage(accounts: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Configured accounts against accounts with landed data."""
    listed = accounts.groupBy("character_id").agg(
        F.count(F.lit(1)).alias("listed"), F.min("account_no").alias("account_no")
    )
    landed = exchanges.groupBy("character_id").agg(
        F.count_distinct("poll_id").alias("polls"), F.count_distinct("response_id").alias("exchanges")
    )
    joined = listed.join(landed, "character_id", "full_outer")
    return joined.select(
        "character_id",
        F.coalesce("listed", F.lit(0)).cast("long").alias("listed"),
        "account_no",
        F.coalesce("polls", F.lit(0)).cast("long").alias("polls"),
        F.coalesce("exchanges", F.lit(0)).cast("long").alias("exchanges"),
    )


def repeated_page_records(transaction_records: DataFrame) -> DataFrame:
    """Transaction ids one account's feed delivered more than once in a poll."""
    ids = transaction_records.select(
        "poll_id", "character_id", "request_no",
        F.when(J.is_object(F.col("element")), J.integer_or_null(J.member(F.col("element"), "transaction_id")))
        .alias("transaction_id"),
    ).filter(F.col("transaction_id").isNotNull())
    return ids.groupBy("poll_id", "character_id", "transaction_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("request_no").alias("first_request_no"),
        F.max("request_no").alias("last_request_no"),
    ).filter(F.col("copies") > 1)


def contract_first_sighting(decoded: DataFrame) -> DataFrame:
    seq = F.struct("poll_id", "account_no", "request_no", "pos")
    return decoded.groupBy("contract_id").agg(
        F.min_by(F.struct("poll_id", "character_id"), seq).alias("_f"),
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct("character_id").alias("characters"),
        F.max("poll_id").alias("last_poll_id"),
    ).select("contract_id", "_f.poll_id", "_f.character_id", "sightings", "characters", "last_poll_id")


def shared_contracts(decoded: DataFrame, contracts: DataFrame) -> DataFrame:
    """Contracts validly seen by two or more accounts, with the account owning the merged row."""
    seen = decoded.groupBy("contract_id").agg(F.sort_array(F.collect_set("character_id")).alias("characters"))
    shared = seen.filter(F.size("characters") >= 2)
    return shared.join(contracts.select("contract_id", F.col("character_id").alias("owner")), "contract_id", "left")


def transaction_owner_changes(stored: DataFrame, merged: DataFrame) -> DataFrame:
    old = stored.select("transaction_id", F.col("character_id").alias("old_character_id"))
    new = merged.select("transaction_id", F.col("character_id").alias("new_character_id"))
    return old.join(new, "transaction_id").filter(~F.col("old_character_id").eqNullSafe(F.col("new_character_id")))


def contract_status_changes(stored: DataFrame, decoded: DataFrame) -> DataFrame:
    """Status moves between consecutive versions of a contract (stored row first, then by seq).

    Versions are cut into chunks by (poll, account), which are contiguous in seq order.
    Moves inside a chunk come from a window over that chunk; the move into a chunk's
    first row compares with the last status of the previous chunk, found from a window
    over one summary row per chunk.  So no task holds all versions of a contract, even
    one that shows up on a large share of all pages.
    """
    chunk = ["contract_id", "src", "poll_id", "account_no"]
    base = stored.join(decoded.select("contract_id").distinct(), "contract_id", "left_semi").select(
        "contract_id", F.lit(0).alias("src"), F.lit(None).cast("long").alias("poll_id"),
        F.lit(None).cast("long").alias("account_no"), F.lit(None).cast("int").alias("request_no"),
        F.lit(None).cast("int").alias("pos"), F.lit(None).cast("long").alias("response_id"),
        F.lit(None).cast("long").alias("character_id"), "status",
    )
    new = decoded.select(
        "contract_id", F.lit(1).alias("src"), "poll_id", "account_no", "request_no", "pos", "response_id",
        "character_id", "status",
    )
    versions = base.unionByName(new)
    in_chunk = Window.partitionBy(*chunk).orderBy("request_no", "pos")
    rows = versions.withColumn("_prev", F.lag("status").over(in_chunk)).withColumn(
        "_first", F.row_number().over(in_chunk) == 1
    )
    chunks = versions.groupBy(*chunk).agg(F.max_by("status", F.struct("request_no", "pos")).alias("_last"))
    across = Window.partitionBy("contract_id").orderBy("src", "poll_id", "account_no")
    chunks = chunks.select(
        *chunk, F.lag("_last").over(across).alias("_prev_chunk"), F.lag(F.lit(True)).over(across).alias("_has_prev")
    )
    joined = rows.filter(F.col("src") == 1).join(chunks.filter(F.col("src") == 1), chunk, "left")
    old = F.when(F.col("_first"), F.col("_prev_chunk")).otherwise(F.col("_prev"))
    has_prev = F.when(F.col("_first"), F.coalesce(F.col("_has_prev"), F.lit(False))).otherwise(F.lit(True))
    changed = joined.withColumn("old_status", old).filter(has_prev & ~F.col("old_status").eqNullSafe(F.col("status")))
    return changed.select(
        "contract_id", "response_id", "pos", "poll_id", "character_id", "old_status",
        F.col("status").alias("new_status"),
        (F.coalesce(F.col("status") == "outstanding", F.lit(False))
         & F.col("old_status").isNotNull() & (F.col("old_status") != "outstanding")).alias("backwards"),
    )


def stale_stored_rows(contracts: DataFrame, decoded: DataFrame, latest_poll: DataFrame) -> DataFrame:
    """Contracts the latest poll no longer shows, with the last poll that did."""
    seen = decoded.groupBy("contract_id").agg(F.max("poll_id").alias("last_seen_poll_id"))
    in_latest = decoded.join(latest_poll, "poll_id", "left_semi").select("contract_id").distinct()
    return contracts.join(in_latest, "contract_id", "left_anti").join(seen, "contract_id", "left").select(
        "contract_id", "last_seen_poll_id", "status"
    )


def orphan_contract_items(items: DataFrame, contracts: DataFrame, stored_items: DataFrame) -> DataFrame:
    orphans = items.select("record_id", "contract_id").join(
        contracts.select("contract_id"), "contract_id", "left_anti"
    )
    stored = stored_items.select("record_id", F.lit(True).alias("_s"))
    return orphans.join(stored, "record_id", "left").select(
        "record_id", "contract_id", F.coalesce("_s", F.lit(False)).alias("stored")
    )


def batch_key_conflicts(decoded: DataFrame, feed: str, key: str, version_columns: list[str]) -> DataFrame:
    """Keys delivered with more than one distinct content; NULL equals NULL."""
    per_version = decoded.groupBy(key, *version_columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_version.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("rows")
    ).filter(F.col("versions") > 1).select(
        F.lit(feed).alias("feed"), F.col(key).alias("record_key"), "versions", "rows"
    )


def repairable_placeholder_names(table: DataFrame, table_name: str, key: str, names: DataFrame) -> DataFrame:
    """Rows still carrying a placeholder name whose type id some lookup has since resolved."""
    resolved = names.filter(F.col("name").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct("poll_id", "name"), F.struct("poll_id", "name")).alias("_r")
    )
    placeholders = table.filter(is_placeholder(F.col("type_name"), F.col("type_id"))).select(
        F.col(key).alias("record_key"), "type_id"
    )
    return placeholders.join(resolved, placeholders["type_id"].cast("long") == resolved["id"]).select(
        F.lit(table_name).alias("table"), "record_key", "type_id", F.col("_r.poll_id").alias("last_poll_id"),
        F.col("_r.name").alias("name"),
    )


def name_changes(names: DataFrame) -> DataFrame:
    """Ids whose set of names differs from the set of the nearest earlier poll that resolved them."""
    sets = names.filter(F.col("name").isNotNull()).groupBy("id", "poll_id").agg(
        F.sort_array(F.collect_set("name")).alias("new_names")
    )
    w = Window.partitionBy("id").orderBy("poll_id")
    prev = sets.withColumn("previous_poll_id", F.lag("poll_id").over(w)).withColumn(
        "old_names", F.lag("new_names").over(w)
    )
    return prev.filter(F.col("previous_poll_id").isNotNull() & (F.col("old_names") != F.col("new_names"))).select(
        "id", "poll_id", "previous_poll_id", "old_names", "new_names"
    )


def chain_parents(pages: DataFrame) -> DataFrame:
    """Each transaction page with the page it follows: the latest earlier page of the same
    (poll, account) whose smallest integer transaction_id equals the page's cursor."""
    nodes = pages.select("response_id", "poll_id", "character_id", "request_no", "from_id", "page_min_id")
    a, b = nodes.alias("a"), nodes.alias("b")
    links = b.join(
        a,
        (F.col("a.poll_id") == F.col("b.poll_id")) & (F.col("a.character_id") == F.col("b.character_id"))
        & (F.col("a.page_min_id") == F.col("b.from_id")) & (F.col("a.request_no") < F.col("b.request_no")),
    ).groupBy(F.col("b.response_id").alias("response_id")).agg(
        F.max_by(F.col("a.response_id"), F.col("a.request_no")).alias("parent_id")
    )
    return nodes.join(links, "response_id", "left")


def keyset_chain_walk(pages: DataFrame) -> DataFrame:
    """Depth of each transaction page along its poll's cursor chain; NULL for pages the chain does not reach.

    A page with no cursor starts a chain at depth 1.  Depths come from pointer jumping:
    every round joins each page to its current ancestor's ancestor, doubling the hops
    covered, so a chain of n pages resolves in about log2(n) distributed joins.  A
    chain whose first page has a cursor (it follows no landed page) is unreachable.
    """
    edges = chain_parents(pages)
    state = edges.select(
        F.col("response_id").alias("node"),
        F.coalesce("parent_id", "response_id").alias("anc"),
        F.when(F.col("parent_id").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("hops"),
    )
    spark = pages.sparkSession
    checkpointing = spark.sparkContext.getCheckpointDir() is not None
    while True:
        step = state.select(F.col("node").alias("_n"), F.col("anc").alias("_a"), F.col("hops").alias("_h"))
        moved = state.join(step, F.col("anc") == F.col("_n")).select(
            "node", F.col("_a").alias("anc"), (F.col("hops") + F.col("_h")).alias("hops"),
            (F.col("_a") != F.col("anc")).alias("_moved"),
        )
        state = moved.drop("_moved")
        if checkpointing:
            state = state.checkpoint()
        if moved.filter("_moved").limit(1).count() == 0:
            break
    roots = edges.select(F.col("response_id").alias("anc"), F.col("from_id").isNull().alias("_starts"))
    depth = state.join(roots, "anc").select(
        F.col("node").alias("response_id"), F.when(F.col("_starts"), F.col("hops") + 1).cast("int").alias("depth")
    )
    return edges.select("response_id", "poll_id", "character_id", "request_no").join(depth, "response_id")


# Trades per item type and day in plain SQL over the stored table, used to cross-check the plan.
MARKET_HISTORY_SQL = """
SELECT type_id, CAST(date AS DATE) AS day, count(*) AS trades, CAST(sum(quantity) AS BIGINT) AS volume,
       min(unit_price) AS lowest, max(unit_price) AS highest, sum(unit_price * quantity) / sum(quantity) AS average,
       last(unit_price ORDER BY date, transaction_id) AS closing
FROM stored_transactions
WHERE date IS NOT NULL AND type_id IS NOT NULL AND unit_price IS NOT NULL AND quantity >= 1
GROUP BY ALL
"""


def market_history(transactions: DataFrame) -> DataFrame:
    """Trades, volume and lowest, highest, average and closing price per item type and day.

    Rows without a date, type, price or positive quantity are left out.  One item type may hold
    most trades: all measures are partially aggregated before the shuffle.
    """
    price, quantity = F.col("unit_price"), F.col("quantity")
    traded = transactions.filter("date is not null and type_id is not null and unit_price is not null").filter(quantity >= 1)
    return traded.groupBy("type_id", F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum(quantity).alias("volume"), F.min(price).alias("lowest"),
        F.max(price).alias("highest"), (F.sum(price * quantity) / F.sum(quantity)).alias("average"),
        F.max_by(price, F.struct("date", "transaction_id")).alias("closing"),
    )
