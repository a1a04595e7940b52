"""Runnable jobs: each takes a session and a tables folder and returns the job's DataFrame.

The tables folder holds ``responses``, ``accounts``, ``polls`` and the stored tables
``stored_transactions``, ``stored_contracts`` and ``stored_contract_items`` as Parquet.
Every job reads them with declared schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import json as J
from landfall.operators import decode as D
from landfall.operators import feeds as FD
from landfall.operators import items as I
from landfall.operators import lookup as L
from landfall.operators import reports as R
from landfall.operators import scans as S
from landfall.operators import sketches as SK
from landfall.operators import trading as T
from landfall.plans.cycle import change_log, run_cycle, run_polls, version_log, write_changes
from landfall.plans.ledger import Ledger
from landfall.schemas import CONTRACT_ITEMS, CONTRACTS, ENDPOINTS, MARKET_TRANSACTIONS
from landfall.session import configure
from landfall.sources.staging import staging_dir
from landfall.sources.tables import TABLE_SCHEMAS, read_or_create, read_table, table_path
from landfall.sources.versions import VersionedStore


def ledger(spark: SparkSession, tables_dir: str, *feeds: str, keep_text: bool = False, staged: bool = True, cursors: bool = False) -> Ledger:
    """The ingest plan over a tables folder, for the records of ``feeds`` (all, if none is named).

    With ``staged`` the parsed exchanges are written once, when the job is called, to a new folder under the
    session's shared checkpoint folder (``spark.checkpoint.dir``), so every branch of the
    job reads them instead of parsing again.  These hold the smallest id of each transaction page only with ``cursors``.
    """
    configure(spark)
    lg = Ledger(
        read_table(spark, tables_dir, "responses"),
        read_table(spark, tables_dir, "accounts"),
        read_or_create(spark, table_path(tables_dir, "stored_transactions"), MARKET_TRANSACTIONS),
        read_or_create(spark, table_path(tables_dir, "stored_contracts"), CONTRACTS),
        read_or_create(spark, table_path(tables_dir, "stored_contract_items"), CONTRACT_ITEMS),
        keep_text=keep_text, feeds=feeds or ENDPOINTS,
    )
    return lg.stage(staging_dir(spark), cursors=cursors) if staged else lg


def publish(spark: SparkSession, out_root: str | None, **tables: DataFrame) -> DataFrame:
    """Write tables as one new version under ``out_root`` and return the first as written.

    Without ``out_root`` they go to a new folder of the session's warehouse.
    """
    name = next(iter(tables))
    store = VersionedStore(spark, out_root or f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}-{uuid.uuid4().hex}")
    current = store.current_version()
    version = 0 if current is None else current + 1
    store.write(version, tables)
    return store.read(name, version)


def _text(records: DataFrame) -> DataFrame:
    return S.with_record_text(records)


# -- landing and exchanges ----------------------------------------------------------------------


def load_landed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed exchange with a usable envelope, all columns unchanged."""
    return ledger(spark, tables_dir, staged=False).exchanges


def unusable_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows set aside because their envelope cannot be used, with the reason."""
    return ledger(spark, tables_dir, staged=False).unusable


def tag_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchanges of configured accounts with the account's processing number."""
    return ledger(spark, tables_dir, staged=False).tagged.select(
        "response_id", "poll_id", "character_id", "endpoint", "request_no", "account_no"
    )


def classify_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exchange labelled ok, empty, retry, degraded or failed, with its record count when ok."""
    return ledger(spark, tables_dir, staged=False).labeled.select(
        "response_id", "poll_id", "character_id", "endpoint", "request_no", "label", "records"
    )


def keyset_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (poll, account): whether the backwards-paged transaction feed is complete, else the next cursor."""
    return FD.keyset_cursors(ledger(spark, tables_dir, staged=False).summary)


def pending_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract pages each account still has to fetch in each poll."""
    return FD.pending_pages(ledger(spark, tables_dir, staged=False).summary)


def drop_failed_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchanges of completed feeds only, with their account number and label."""
    return ledger(spark, tables_dir).kept.select(
        "response_id", "poll_id", "character_id", "account_no", "endpoint", "request_no", "label"
    )


def feed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (poll, account, feed): done, failed, unfinished or skipped, with page, record and retry counts."""
    return FD.feed_status(ledger(spark, tables_dir, staged=False).summary)


def keyset_chain_walk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth of every ok transaction page along its poll's cursor chain."""
    lg = ledger(spark, tables_dir, "transactions", cursors=True)
    pages = lg.tagged.filter((F.col("endpoint") == "transactions") & (F.col("label") == "ok"))
    return R.keyset_chain_walk(pages)


# -- scans --------------------------------------------------------------------------------------


def scan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed transaction record of accepted pages, repeats and order kept."""
    return _text(ledger(spark, tables_dir, "transactions", keep_text=True).transaction_records).select(
        "response_id", "poll_id", "character_id", "account_no", "request_no", "pos", "record"
    )


def scan_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed contract record of accepted pages, with the page number."""
    return _text(ledger(spark, tables_dir, "contracts", keep_text=True).contract_records).select(
        "response_id", "poll_id", "character_id", "account_no", "request_no", "page", "pos", "record"
    )


def scan_contract_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item record of accepted item exchanges, carrying the requested contract id."""
    carry = ["response_id", "poll_id", "character_id", "account_no", "request_no", "contract_id"]
    return _text(S.explode_pages(ledger(spark, tables_dir, "contract_items", keep_text=True).kept, "contract_items", carry)).select(
        *carry, "pos", "record"
    )


def scan_type_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed (id, name, category) of every accepted name-lookup element."""
    return ledger(spark, tables_dir, "names").name_entries.select(
        "response_id", "poll_id", "character_id", "account_no", "request_no", "pos", "id", "name", "category"
    )


def parse_record_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every present date key of transaction and contract records: raw text, parsed instant, bad flag."""
    lg = ledger(spark, tables_dir, "transactions", "contracts")
    return D.record_dates(lg.transaction_records, "transactions").unionByName(
        D.record_dates(lg.contract_records, "contracts")
    )


# -- names --------------------------------------------------------------------------------------


def name_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One item-type name per (poll, account, id) from the name lookups."""
    return ledger(spark, tables_dir, "names").name_map


def _type_id_requests(lg) -> DataFrame:
    def ids(records: DataFrame, feed: str) -> DataFrame:
        e = F.col("element")
        value = J.member(e, "type_id")
        return records.select(
            "poll_id", "character_id", F.lit(feed).alias("feed"),
            F.when(J.is_object(e) & J.is_int32(value), F.try_variant_get(value, "$", "int")).alias("type_id"),
        )

    both = ids(lg.transaction_records, "transactions").unionByName(ids(lg.item_records, "contract_items"))
    return both.filter(F.col("type_id").isNotNull()).distinct()


def distinct_type_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct item type ids each account's save must look up, per poll and feed."""
    return _type_id_requests(ledger(spark, tables_dir, "transactions", "contracts", "contract_items"))


def name_lookup_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type ids to look up, packed into ascending batches of at most 1,000."""
    return L.lookup_batches(_type_id_requests(ledger(spark, tables_dir, "transactions", "contracts", "contract_items")), ["poll_id", "character_id", "feed"])


def name_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested type ids against those the lookups resolved, per poll, account and feed."""
    lg = ledger(spark, tables_dir)
    resolved = lg.name_map.select("poll_id", "character_id", F.col("id").alias("_id"), F.lit(True).alias("_hit"))
    req = _type_id_requests(lg).withColumn("_id", F.col("type_id").cast("long"))
    return req.join(resolved, ["poll_id", "character_id", "_id"], "left").groupBy(
        "poll_id", "character_id", "feed"
    ).agg(F.count(F.lit(1)).alias("requested"), F.count("_hit").alias("resolved"))


def unresolved_type_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type ids no lookup of a poll resolved, with how many accounts asked for them."""
    lg = ledger(spark, tables_dir)
    resolved = lg.name_map.select("poll_id", F.col("id").alias("_id")).distinct()
    req = _type_id_requests(lg).withColumn("_id", F.col("type_id").cast("long"))
    return req.join(resolved, ["poll_id", "_id"], "left_anti").groupBy("poll_id", "type_id").agg(
        F.count_distinct("character_id").alias("accounts")
    )


def name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item types whose looked-up names changed since the previous poll that resolved them."""
    return R.name_changes(ledger(spark, tables_dir, "names").name_map)


# -- decoding -----------------------------------------------------------------------------------


def decode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid transaction records as typed, named market transaction rows, before any merge."""
    return ledger(spark, tables_dir, "transactions", "names").decoded_transactions


def decode_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid contract records as typed contract rows with defaults, before any merge."""
    return ledger(spark, tables_dir, "contracts").decoded_contracts


def decode_contract_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of requested contracts as typed, named contract item rows."""
    return ledger(spark, tables_dir, "contracts", "contract_items", "names").decoded_contract_items


def rejected_records(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Quarantine of every landed record that fails validation, with the reason, published as a table."""
    return publish(spark, out_root, rejected_records=ledger(spark, tables_dir, "transactions", "contracts", "contract_items").rejected)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per feed and reason, with the number of accounts affected."""
    return ledger(spark, tables_dir, "transactions", "contracts", "contract_items").rejected.groupBy("feed", "reason").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("character_id").alias("accounts")
    )


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched, saved and skipped records per poll, account and feed."""
    return ledger(spark, tables_dir, "transactions", "contracts", "contract_items").counts


# -- contracts and items ------------------------------------------------------------------------


def known_contract_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming contract ids that are already stored."""
    lg = ledger(spark, tables_dir, "contracts")
    return I.known_contract_ids(lg.contract_sightings, lg.stored_contract_keys)


def item_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item requests for new item-exchange and auction contracts."""
    return ledger(spark, tables_dir, "contracts").item_requests


def item_request_batches(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Item requests still open, numbered per poll and account in the order the collector sends them.

    Published as a table for the collector.
    """
    lg = ledger(spark, tables_dir, "contracts", "contract_items")
    return publish(spark, out_root, item_request_batches=I.request_batches(lg.item_requests, lg.tagged, lg.contract_records))


def attach_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item records of each request's last ok answer, stamped with the requested contract id."""
    return _text(ledger(spark, tables_dir, "contracts", "contract_items", keep_text=True).item_records).select(
        "response_id", "pos", "poll_id", "character_id", "account_no", "request_no", "contract_id", "record"
    )


def failed_item_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item requests without a usable answer, and whether the contract is asked for again."""
    lg = ledger(spark, tables_dir, "contracts", "contract_items")
    return I.failed_item_requests(lg.item_requests, lg.item_answers)


# -- merges -------------------------------------------------------------------------------------


def ingest_transactions(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The next market_transactions table: stored rows merged with decoded rows, last write winning.

    Published as a new version together with the quarantine and the counts of the feed.
    """
    lg = ledger(spark, tables_dir, "transactions", "names")
    return publish(spark, out_root, market_transactions=lg.market_transactions,
                   rejected_records=D.rejected(lg.checked_transactions, "transactions"), ingest_counts=lg.counts_of(transactions=lg.checked_transactions))


def ingest_contracts(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The next contracts table: four state columns from the last write, the rest from the first.

    Published as a new version together with the quarantine, the counts and the item requests still to be made.
    """
    lg = ledger(spark, tables_dir, "contracts")
    return publish(spark, out_root, contracts=lg.contracts, rejected_records=D.rejected(lg.checked_contracts, "contracts"),
                   ingest_counts=lg.counts_of(contracts=lg.checked_contracts), item_requests=lg.item_requests)


def ingest_contract_items(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The next contract_items table: new record ids only, first write winning.

    Published as a new version together with the quarantine and the counts of the feed.
    """
    lg = ledger(spark, tables_dir, "contracts", "contract_items", "names")
    return publish(spark, out_root, contract_items=lg.contract_items, rejected_records=D.rejected(lg.checked_items, "contract_items"),
                   ingest_counts=lg.counts_of(items=lg.checked_items))


upsert_transactions = ingest_transactions
upsert_contracts = ingest_contracts
insert_new_contract_items = ingest_contract_items


def ingest_cycle(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Run all three ingests at once and publish tables, quarantine and counts as one version.

    Writes under ``out_root``; by default the session's warehouse folder.  Returns the
    commit log of the store, one row per committed version.
    """
    lg = ledger(spark, tables_dir, staged=False)
    root = out_root or f"{spark.conf.get('spark.sql.warehouse.dir')}/landfall_ledger"
    store = VersionedStore(spark, root)
    version = run_cycle(lg, store)
    return store.read("ingest_counts", version).withColumn("version", F.lit(version))


def rebuild_tables(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Build the three tables from the landing area alone and publish them as one version.

    For a first run, or after the stored tables were lost.  Writes under ``out_root``, by default a
    folder of the session's warehouse.  Returns one row per row of the new tables.
    """
    configure(spark)
    empty = [spark.createDataFrame([], layout) for layout in (MARKET_TRANSACTIONS, CONTRACTS, CONTRACT_ITEMS)]
    lg = Ledger(read_table(spark, tables_dir, "responses"), read_table(spark, tables_dir, "accounts"), *empty)
    store = VersionedStore(spark, out_root or f"{spark.conf.get('spark.sql.warehouse.dir')}/landfall_rebuilt")
    version = run_cycle(lg, store)
    keys = {"market_transactions": "transaction_id", "contracts": "contract_id", "contract_items": "record_id"}
    parts = [store.read(table, version).select(F.lit(table).alias("table"), F.col(key).alias("record_key"), "*")
             for table, key in keys.items()]
    both = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return both.select("table", "record_key", "character_id", "type_id", "type_name", "status")


def _poll_versions(spark: SparkSession, tables_dir: str, out_root: str | None) -> tuple[dict[str, DataFrame], VersionedStore]:
    """The stored tables, and the store to which every poll committed its version of them."""
    lg = ledger(spark, tables_dir, staged=False)
    store = VersionedStore(spark, out_root or f"{spark.conf.get('spark.sql.warehouse.dir')}/landfall_polls-{uuid.uuid4().hex}")
    stored = {table: lg.stored(table) for table in ("market_transactions", "contracts", "contract_items")}
    run_polls(lg.responses, lg.accounts, stored, store)
    return stored, store


def ledger_versions(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Ingest poll by poll, one committed version each, and list the versions with their tables and sizes."""
    return version_log(_poll_versions(spark, tables_dir, out_root)[1])


def ledger_changes(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Ingest poll by poll and list the rows that each poll added to or changed in the three tables.

    The changed rows are written in full under ``changes`` in ``out_root``, one version per poll.
    """
    stored, store = _poll_versions(spark, tables_dir, out_root)
    changes = VersionedStore(spark, f"{store.root}/changes")
    write_changes(stored, store, changes)
    return change_log(changes)


def migrate_stored_transactions(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The stored transactions in their fixed ten-column layout.

    All three stored tables are published in their fixed layouts; an absent one is created empty.
    """
    stored = _stored(spark, tables_dir, "stored_transactions", "stored_contracts", "stored_contract_items")
    return publish(spark, out_root, market_transactions=stored[0], contracts=stored[1], contract_items=stored[2])


# -- audit reports ------------------------------------------------------------------------------


def orphan_contract_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = ledger(spark, tables_dir, "contracts", "contract_items", "names")
    return R.orphan_contract_items(lg.contract_items, lg.contracts, lg.stored("contract_items"))


def contract_first_sighting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.contract_first_sighting(ledger(spark, tables_dir, "contracts").decoded_contracts)


def shared_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = ledger(spark, tables_dir, "contracts")
    return R.shared_contracts(lg.decoded_contracts, lg.contracts)


def transaction_owner_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = ledger(spark, tables_dir, "transactions", "names")
    return R.transaction_owner_changes(lg.stored("market_transactions"), lg.market_transactions)


def contract_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = ledger(spark, tables_dir, "contracts")
    return R.contract_status_changes(lg.stored("contracts"), lg.decoded_contracts)


def stale_stored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = ledger(spark, tables_dir, "contracts")
    latest = lg.responses.agg(F.max("poll_id").alias("poll_id"))
    return R.stale_stored_rows(lg.contracts, lg.decoded_contracts, latest)


def repeated_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.repeated_page_records(ledger(spark, tables_dir, "transactions").transaction_records)


def batch_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = ledger(spark, tables_dir)
    skip = {"response_id", "pos", "poll_id", "account_no", "request_no", "character_id"}

    def version(df: DataFrame) -> list[str]:
        return [c for c in df.columns if c not in skip]

    parts = [
        (lg.decoded_transactions, "transactions", "transaction_id"),
        (lg.decoded_contracts, "contracts", "contract_id"),
        (lg.decoded_contract_items, "contract_items", "record_id"),
    ]
    frames = [R.batch_key_conflicts(df, feed, key, [c for c in version(df) if c != key]) for df, feed, key in parts]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def market_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades and prices per item type and day of the stored transactions."""
    configure(spark)
    return R.market_history(read_or_create(spark, table_path(tables_dir, "stored_transactions"), MARKET_TRANSACTIONS))


def _stored(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_or_create(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name]) for name in names]


def cost_of_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the goods of every sale had cost, first in, first out, with the sale's proceeds."""
    return T.cost_of_sales(*_stored(spark, tables_dir, "stored_transactions"))


def contract_appraisal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contract's asking price beside the value of its items at the prices of its issue date."""
    return T.contract_appraisal(*_stored(spark, tables_dir, "stored_contracts", "stored_contract_items", "stored_transactions"))


def account_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movement of money of each configured account, with the running balance."""
    return T.account_statement(*_stored(spark, tables_dir, "accounts", "stored_transactions", "stored_contracts"))


def stock_on_hand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goods that each configured account should still hold, and what they are worth."""
    return T.stock_on_hand(*_stored(spark, tables_dir, "accounts", "stored_transactions", "stored_contracts", "stored_contract_items"))


def late_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = ledger(spark, tables_dir, staged=False)
    polls = read_table(spark, tables_dir, "polls")
    return R.late_responses(lg.responses.dropDuplicates(["response_id"]), polls)


def repeated_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return R.repeated_landings(read_table(spark, tables_dir, "responses"))


def account_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = ledger(spark, tables_dir, staged=False)
    return R.account_coverage(lg.accounts, lg.responses)


def repairable_placeholder_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    lg = ledger(spark, tables_dir)
    return R.repairable_placeholder_names(
        lg.market_transactions, "market_transactions", "transaction_id", lg.name_map
    ).unionByName(R.repairable_placeholder_names(lg.contract_items, "contract_items", "record_id", lg.name_map))


def approx_distinct_type_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll, the number of distinct item types the decoded rows mention (sketch-based for large polls)."""
    lg = ledger(spark, tables_dir)
    ids = lg.decoded_transactions.select("poll_id", "type_id").unionByName(
        lg.decoded_contract_items.select("poll_id", "type_id")
    )
    return SK.distinct_estimate(ids, "poll_id", "type_id")


def approx_heavy_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts delivering at least about 5% of all scanned transaction records."""
    return SK.heavy_hitters(ledger(spark, tables_dir, "transactions").transaction_records, "character_id")
