"""Contract items: which contracts are new, which item requests they call for, and their answers.

The collector asks for a contract's items only when the contract is new -- not stored
before the run and not validly seen earlier in it, judged by (poll, account) order --
and only for item exchanges and auctions.  Invalid sightings still count, so a
contract that never validates is asked for in every poll that shows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import json as J
from landfall.operators.envelope import DEGRADED, OK, RETRY
from landfall.operators.scans import explode_elements

ITEM_CONTRACT_TYPES = ("item_exchange", "auction")


def contract_sightings(checked_contracts: DataFrame) -> DataFrame:
    """Checked contract records with an integer contract_id: place, listed type and validity."""
    return checked_contracts.filter(F.col("record_key").isNotNull()).select(
        "poll_id", "character_id", "account_no", F.col("record_key").alias("contract_id"), F.col("listed_type").alias("type"),
        F.col("reason").isNull().alias("valid"),
    )


def known_contract_ids(sightings: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Distinct incoming contract ids that are already stored (a semi join; never a collected IN list)."""
    return sightings.select("contract_id").join(stored_keys, "contract_id", "left_semi").distinct()


def item_requests(sightings: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Requests (poll, account, contract) for new item-bearing contracts, judged before each save.

    The first valid sighting of each contract is a partially aggregated minimum, so a contract that
    every account shows does not meet in one task.
    """
    place = F.struct("poll_id", "account_no")
    wanted = sightings.filter(F.col("type").isin(*ITEM_CONTRACT_TYPES)).select(
        "poll_id", "character_id", "account_no", "contract_id").distinct().join(stored_keys, "contract_id", "left_anti")
    first_valid = sightings.filter("valid").groupBy("contract_id").agg(F.min(place).alias("_first_valid"))
    return wanted.join(first_valid, "contract_id", "left").filter(
        F.col("_first_valid").isNull() | (place <= F.col("_first_valid"))
    ).select("poll_id", "character_id", "account_no", "contract_id")


def last_item_answers(kept: DataFrame) -> DataFrame:
    """Per (poll, account, contract): the last kept item exchange by request_no, with its label."""
    items = kept.filter(F.col("endpoint") == "contract_items")
    return items.groupBy("poll_id", "character_id", "contract_id").agg(
        F.max_by(F.struct("response_id", "request_no", "label"), F.col("request_no")).alias("_a")
    ).select("poll_id", "character_id", "contract_id", "_a.*")


def attach_items(requests: DataFrame, answers: DataFrame, kept: DataFrame) -> DataFrame:
    """Expand each request into the elements of its last ok answer, stamped with the requested contract id."""
    chosen = requests.join(answers, ["poll_id", "character_id", "contract_id"]).filter(F.col("label") == OK)
    page_cols = ["response_id", "elements"] + (["texts"] if "texts" in kept.columns else [])
    pages = kept.filter(F.col("endpoint") == "contract_items").select(*page_cols)
    carry = ["response_id", "poll_id", "character_id", "account_no", "request_no", "contract_id"]
    return explode_elements(chosen.select(*carry).join(pages, "response_id"), carry)


def answer_records(answers: DataFrame, kept: DataFrame) -> DataFrame:
    """Elements of every last ok item answer, whether or not a request asked for it.

    Used by incremental runs: the per-poll answers are decoded once, and the request
    filter, which depends on all polls, is applied when the tables are published.
    """
    page_cols = ["response_id", "account_no", "elements"] + (["texts"] if "texts" in kept.columns else [])
    pages = kept.filter(F.col("endpoint") == "contract_items").select(*page_cols)
    carry = ["response_id", "poll_id", "character_id", "account_no", "request_no", "contract_id"]
    ok = answers.filter(F.col("label") == OK).select("response_id", "poll_id", "character_id", "request_no",
                                                     "contract_id")
    return explode_elements(ok.join(pages, "response_id"), carry)


def failed_item_requests(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Requests whose last answer is degraded or that got none, and whether the contract is asked again."""
    place = F.struct("poll_id", "account_no")
    latest = requests.groupBy("contract_id").agg(F.max(place).alias("_latest"))
    joined = requests.join(latest, "contract_id").join(
        answers.select("poll_id", "character_id", "contract_id", "label"),
        ["poll_id", "character_id", "contract_id"], "left",
    )
    outcome = F.when(F.col("label").isNull(), F.lit("missing")).when(F.col("label") == DEGRADED, F.lit(DEGRADED))
    return joined.withColumn("outcome", outcome).filter(F.col("outcome").isNotNull()).select(
        "poll_id", "character_id", "contract_id", "outcome", (F.col("_latest") > place).alias("asked_again")
    )


def request_batches(requests: DataFrame, exchanges: DataFrame, contract_records: DataFrame) -> DataFrame:
    """Item requests nobody has answered yet, numbered as the collector sends them.

    Any answer but a rate limit closes a request.  An account's open requests of a poll are
    numbered in the order in which its contract pages first list the contracts.
    """
    key = ["poll_id", "character_id", "contract_id"]
    closed = exchanges.filter((F.col("endpoint") == "contract_items") & (F.col("label") != RETRY)).select(*key)
    e = F.col("element")
    listed = contract_records.select(
        "poll_id", "character_id", F.when(J.is_object(e), J.integer_or_null(J.member(e, "contract_id"))).alias("contract_id"),
        J.string_or_null(J.member(e, "type")).alias("type"), F.struct("request_no", "pos").alias("place"),
    ).filter(F.col("type").isin(*ITEM_CONTRACT_TYPES)).groupBy(*key).agg(F.min("place").alias("place"))
    order = Window.partitionBy("poll_id", "character_id").orderBy("place", "contract_id")
    return requests.join(closed, key, "left_anti").join(listed, key).select(
        "poll_id", "character_id", "account_no", F.row_number().over(order).alias("send_no"), "contract_id"
    )
