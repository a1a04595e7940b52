"""The ingest plan, stage by stage.

``Ledger`` wires the operators into one lazy DataFrame plan per output.  Stages are
cached properties, so every output of one ``Ledger`` shares the same upstream
DataFrames and Spark can reuse their exchanges inside one query.

Data flow::

    responses --envelope check, parse and label bodies, one row per response_id--> labeled
    the same for responses x accounts ---------------------------------------------> tagged
    tagged --per (poll, account) decisions--> summary --> kept exchanges
    kept --explode--> transaction / contract / name records; item requests --> item records
    records --validate, type, name--> decoded rows + quarantine
    stored tables + decoded rows --merge rule--> next tables
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import json as J
from landfall.functions.records import CONTRACT, CONTRACT_ITEM, TRANSACTION, Layout
from landfall.operators import accounts as A
from landfall.operators import decode as D
from landfall.operators import envelope as E
from landfall.operators import feeds as FD
from landfall.operators import items as I
from landfall.operators import lookup as L
from landfall.operators import merge as M
from landfall.operators import scans as S
from landfall.schemas import CONTRACT_ITEMS, CONTRACT_STATE_COLUMNS, CONTRACTS, ENDPOINTS, MARKET_TRANSACTIONS, RESPONSES, names
from landfall.sources.staging import staged

PAGE_CARRY = ["response_id", "poll_id", "character_id", "account_no", "request_no"]


class Ledger:
    """All stages of one ingest run over landed exchanges, configured accounts and stored tables.

    ``feeds`` names the endpoints whose records the run reads; other bodies are not kept.
    """

    def __init__(self, responses: DataFrame, accounts: DataFrame, stored_transactions: DataFrame | None = None,
                 stored_contracts: DataFrame | None = None, stored_contract_items: DataFrame | None = None,
                 keep_text: bool = False, feeds: Iterable[str] = ENDPOINTS):
        self.responses = responses
        self.feeds = set(feeds)
        # Whether a feed is kept depends on those before it.
        self.endpoints = self.feeds | {"transactions"} | ({"contracts"} if self.feeds & {"contracts", "contract_items"} else set())
        self.keep_text = keep_text
        self._staged = None
        self.accounts = accounts
        self._stored = {
            "market_transactions": stored_transactions,
            "contracts": stored_contracts,
            "contract_items": stored_contract_items,
        }

    def stored(self, table: str) -> DataFrame:
        df = self._stored[table]
        if df is None:
            raise ValueError(f"this run was built without the stored {table} table")
        return df

    # -- exchanges ---------------------------------------------------------------------------

    @cached_property
    def exchanges(self) -> DataFrame:
        """One row per distinct usable exchange, every landed column unchanged."""
        return E.one_per_exchange(E.usable_landings(self.responses)).select(*names(RESPONSES))

    @cached_property
    def unusable(self) -> DataFrame:
        return E.unusable_exchanges(self.responses)

    @cached_property
    def labeled(self) -> DataFrame:
        return E.one_per_exchange(E.label_exchanges(E.usable_landings(self.responses), self.keep_text))

    @cached_property
    def tagged(self) -> DataFrame:
        """Labelled exchanges of configured accounts; bodies of other accounts are never parsed.

        Repeats go after labelling, so jobs that need labels only never shuffle a body.
        """
        landings = A.tag_accounts(E.usable_landings(self.responses, self.endpoints), self.accounts)
        return E.one_per_exchange(E.label_exchanges(landings, self.keep_text))

    @cached_property
    def summary(self) -> DataFrame:
        meta = self.tagged.select(
            "poll_id", "character_id", "account_no", "endpoint", "request_no", "label", "records",
            "page_min_id", "page", "total_pages",
        )
        return FD.feed_summary(meta)

    @cached_property
    def kept(self) -> DataFrame:
        return FD.keep_completed_feeds(self.tagged, self.summary)

    def persist_exchanges(self) -> "Ledger":
        """Keep the parsed, labelled exchanges of configured accounts in memory (spilling to disk).

        For runs that write several outputs from one ledger: the bodies are parsed once
        instead of once per output.  Lost blocks are recomputed from the lineage.
        """
        self.__dict__["tagged"] = self.tagged.persist()
        return self

    def stage(self, base: str, records_of: Iterable[str] | None = None, cursors: bool = True) -> "Ledger":
        """Write the parsed, labelled exchanges once as a table partitioned by endpoint, and read on from it.

        Every output of the run then shares one parse: the feed decisions read only the
        small label columns, each record branch reads only its endpoint's partition, and
        the lineage is cut at a table on shared storage that survives executor loss.
        It goes to a new folder under ``base``, which ``release`` or the end of the application removes.

        ``records_of`` names the endpoints whose records are read later, if not those of all feeds.  Without
        ``cursors`` the smallest id of each transaction page is NULL; finding it takes longer than parsing the page.
        """
        path = f"{base.rstrip('/')}/landfall-stage-{uuid.uuid4().hex}"
        landings = A.tag_accounts(E.without_repeats(E.usable_landings(self.responses, self.endpoints)), self.accounts)
        parsed = E.label_exchanges(landings, self.keep_text)
        for c in ("elements", "texts") if self.keep_text else ("elements",):
            parsed = parsed.withColumn(c, F.when(F.col("endpoint").isin(*(self.feeds if records_of is None else records_of)), F.col(c)))
        if not cursors:
            parsed = parsed.withColumn("page_min_id", F.lit(None).cast("long"))
        parsed.write.partitionBy("endpoint").parquet(path)
        self._staged = self.responses.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system().deleteOnExit(self._staged)
        self.__dict__["tagged"] = self.responses.sparkSession.read.schema(parsed.schema).parquet(path)
        return self

    def _checked(self, records: DataFrame, layout: Layout) -> DataFrame:
        """Records checked and typed; a staged run writes them once, as outputs filter them in several ways."""
        checked = D.check_records(records, layout)
        if layout is CONTRACT:
            checked = checked.withColumn("listed_type", J.string_or_null(J.member(F.col("element"), "type")))
        return staged(checked.drop("element")) if self._staged is not None else checked

    def _file_system(self):
        return self._staged.getFileSystem(self.responses.sparkSession._jsc.hadoopConfiguration())

    def release(self) -> None:
        """Drop what ``stage`` or ``persist_exchanges`` kept; outputs not written yet can't be read afterwards."""
        if self._staged is not None:
            self._file_system().delete(self._staged, True)
        elif "tagged" in self.__dict__:
            self.__dict__["tagged"].unpersist()

    # -- records -----------------------------------------------------------------------------

    @cached_property
    def transaction_records(self) -> DataFrame:
        return S.explode_pages(self.kept, "transactions", PAGE_CARRY)

    @cached_property
    def contract_records(self) -> DataFrame:
        return S.explode_pages(self.kept, "contracts", PAGE_CARRY + ["page"])

    @cached_property
    def name_entries(self) -> DataFrame:
        return S.type_name_entries(S.explode_pages(self.kept, "names", PAGE_CARRY))

    @cached_property
    def name_map(self) -> DataFrame:
        return L.name_map(self.name_entries)

    @cached_property
    def checked_transactions(self) -> DataFrame:
        return self._checked(self.transaction_records, TRANSACTION)

    @cached_property
    def checked_contracts(self) -> DataFrame:
        return self._checked(self.contract_records, CONTRACT)

    # -- items -------------------------------------------------------------------------------

    @cached_property
    def stored_contract_keys(self) -> DataFrame:
        return self.stored("contracts").select("contract_id").filter(F.col("contract_id").isNotNull())

    @cached_property
    def contract_sightings(self) -> DataFrame:
        return I.contract_sightings(self.checked_contracts)

    @cached_property
    def item_requests(self) -> DataFrame:
        return I.item_requests(self.contract_sightings, self.stored_contract_keys)

    @cached_property
    def item_answers(self) -> DataFrame:
        return I.last_item_answers(self.kept)

    @cached_property
    def item_records(self) -> DataFrame:
        return I.attach_items(self.item_requests, self.item_answers, self.kept)

    @cached_property
    def checked_items(self) -> DataFrame:
        return self._checked(self.item_records, CONTRACT_ITEM)

    # -- decoded rows ------------------------------------------------------------------------

    @cached_property
    def decoded_transactions(self) -> DataFrame:
        valid = self.checked_transactions.filter(F.col("reason").isNull())
        typed = valid.select(*D.ORDER_COLUMNS, "character_id", "typed.*")
        named = L.attach_type_names(typed, self.name_map)
        return named.select(*D.ORDER_COLUMNS, *names(MARKET_TRANSACTIONS))

    @cached_property
    def decoded_contracts(self) -> DataFrame:
        valid = self.checked_contracts.filter(F.col("reason").isNull())
        return valid.select(*D.ORDER_COLUMNS, "character_id", "typed.*").select(*D.ORDER_COLUMNS, *names(CONTRACTS))

    @cached_property
    def decoded_contract_items(self) -> DataFrame:
        return self.decode_items(self.checked_items)

    def decode_items(self, checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Typed, named item rows of the valid records among ``checked`` item records."""
        valid = checked.filter(F.col("reason").isNull())
        typed = valid.select(
            *D.ORDER_COLUMNS, "character_id", "contract_id", *[c for c in keep if c not in ("character_id",)], "typed.*"
        )
        named = L.attach_type_names(typed, self.name_map)
        return named.select(*D.ORDER_COLUMNS, *keep, *names(CONTRACT_ITEMS))

    @cached_property
    def checked_answer_items(self) -> DataFrame:
        """Validated elements of every last ok item answer, requested or not."""
        return self._checked(I.answer_records(self.item_answers, self.kept), CONTRACT_ITEM)

    @cached_property
    def rejected_transactions_and_contracts(self) -> DataFrame:
        return D.rejected(self.checked_transactions, "transactions").unionByName(
            D.rejected(self.checked_contracts, "contracts")
        )

    @cached_property
    def rejected(self) -> DataFrame:
        return self.rejected_transactions_and_contracts.unionByName(D.rejected(self.checked_items, "contract_items"))

    # -- next tables -------------------------------------------------------------------------

    @cached_property
    def market_transactions(self) -> DataFrame:
        return M.upsert_last(self.stored("market_transactions"), self.decoded_transactions, "transaction_id",
                             names(MARKET_TRANSACTIONS))

    @cached_property
    def contracts(self) -> DataFrame:
        return M.upsert_columns(self.stored("contracts"), self.decoded_contracts, "contract_id", names(CONTRACTS),
                                CONTRACT_STATE_COLUMNS)

    @cached_property
    def contract_items(self) -> DataFrame:
        return M.insert_missing(self.stored("contract_items"), self.decoded_contract_items, "record_id",
                                names(CONTRACT_ITEMS))

    # -- counts ------------------------------------------------------------------------------

    @cached_property
    def counts(self) -> DataFrame:
        """Fetched, saved and skipped records per (poll, account, feed); saved counts rows submitted."""
        return self.counts_of(self.checked_transactions, self.checked_contracts, self.checked_items)

    @staticmethod
    def counts_of(transactions: DataFrame | None = None, contracts: DataFrame | None = None, items: DataFrame | None = None) -> DataFrame:
        """Counts of the feeds whose checked records are given."""
        frames = [
            checked.select("poll_id", "character_id", F.lit(feed).alias("feed"), "reason")
            for feed, checked in (("transactions", transactions), ("contracts", contracts), ("contract_items", items)) if checked is not None
        ]
        return reduce(DataFrame.unionByName, frames).groupBy("poll_id", "character_id", "feed").agg(
            F.count(F.lit(1)).alias("fetched"), F.count("reason").alias("skipped")
        ).select("poll_id", "character_id", "feed", "fetched", (F.col("fetched") - F.col("skipped")).alias("saved"),
                 "skipped")
