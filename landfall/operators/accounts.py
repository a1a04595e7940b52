"""Account configuration operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Configured-account tagging in plain SQL over the landed tables, used to cross-check the plan.
TAG_ACCOUNTS_SQL = """
WITH numbers AS (
    SELECT character_id, min(account_no) AS account_no FROM accounts GROUP BY character_id
), exchanges AS (
    SELECT DISTINCT response_id, poll_id, character_id, endpoint, request_no
    FROM responses
    WHERE endpoint IN ('transactions', 'contracts', 'contract_items', 'names')
      AND NOT (endpoint = 'contract_items' AND contract_id IS NULL)
)
SELECT e.response_id, e.poll_id, e.character_id, e.endpoint, e.request_no, n.account_no
FROM exchanges e JOIN numbers n ON e.character_id = n.character_id
"""


def account_numbers(accounts: DataFrame) -> DataFrame:
    """One row per configured character: its smallest account_no and how often it is listed."""
    return accounts.groupBy("character_id").agg(
        F.min("account_no").alias("account_no"), F.count(F.lit(1)).alias("listed")
    )


def tag_accounts(exchanges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep exchanges of configured accounts and attach the account's processing number."""
    return exchanges.join(account_numbers(accounts).select("character_id", "account_no"), "character_id")
