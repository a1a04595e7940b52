"""Exchange-level operators: envelope checks, de-duplication of repeated landings, labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import json as J
from landfall.schemas import ENDPOINTS, RESPONSES, names
from landfall.sources.staging import staged

# Ids of repeated landings that are sent to every task; each takes about 50 bytes.
MAX_SENT_REPEATS = 1_000_000

# Label of an exchange: ok, empty, retry, degraded or failed.
OK, EMPTY, RETRY, DEGRADED, FAILED = "ok", "empty", "retry", "degraded", "failed"


# One row per usable exchange in plain SQL over the landed table, used to cross-check the plan.
LANDED_EXCHANGES_SQL = """
SELECT DISTINCT *
FROM responses
WHERE endpoint IN ('transactions', 'contracts', 'contract_items', 'names')
  AND NOT (endpoint = 'contract_items' AND contract_id IS NULL)
"""


def envelope_problem(df: DataFrame):
    """Why an exchange's envelope cannot be used (unknown endpoint, item request without contract), else NULL."""
    return (
        F.when(~F.coalesce(F.col("endpoint").isin(*ENDPOINTS), F.lit(False)), F.lit("endpoint"))
        .when((F.col("endpoint") == "contract_items") & F.col("contract_id").isNull(), F.lit("contract_id"))
    )


def usable_landings(raw: DataFrame, endpoints: Iterable[str] = ENDPOINTS) -> DataFrame:
    """Landed rows with a usable envelope, repeats included; the endpoint check reaches the scan."""
    return raw.filter(F.col("endpoint").isin(*endpoints)).filter(
        (F.col("endpoint") != "contract_items") | F.col("contract_id").isNotNull()
    )


def one_per_exchange(landings: DataFrame) -> DataFrame:
    """One row per distinct response_id.

    Repeated landings are identical copies, so any copy may stand for the exchange.  The
    other keys are equal in all copies; naming them lets filters on them pass to the scan.
    The shuffle is spread by response_id, which no account or item type can skew, and holds
    only the columns that are read later.
    """
    return landings.dropDuplicates(["response_id", "poll_id", "character_id", "endpoint"])


def without_repeats(landings: DataFrame) -> DataFrame:
    """One row per distinct response_id, without moving a body between tasks.

    A scan of the ids alone finds the few that landed more than once, and where their first copy stands;
    the other copies are then dropped where they are read.  Beyond MAX_SENT_REPEATS such ids, or
    when ``landings`` are not read from files, rows are shuffled by id instead.
    """
    place = F.struct(F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index"))
    try:
        placed = landings.withColumn("_place", place)
    except AnalysisException:
        return one_per_exchange(landings)
    repeated = staged(placed.groupBy("response_id").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n"))
    if repeated.count() > MAX_SENT_REPEATS:
        return one_per_exchange(landings)
    kept = placed.join(F.broadcast(repeated), "response_id", "left").filter(F.col("_first").isNull() | (F.col("_first") == F.col("_place")))
    return kept.select(*names(RESPONSES))


def unusable_exchanges(raw: DataFrame) -> DataFrame:
    """Quarantine of landed rows whose envelope cannot be used, with the reason, one row per response_id."""
    return (
        raw.withColumn("reason", envelope_problem(raw))
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(["response_id"])
    )


def label_exchanges(exchanges: DataFrame, keep_text: bool = False) -> DataFrame:
    """Parse each body once and label the exchange from its endpoint, status and body.

    Adds ``elements`` (the body as ``array<variant>``, NULL unless a JSON array),
    ``label``, ``records`` (array size when ok) and, for transaction pages,
    ``page_min_id``: the smallest integer transaction_id on the page (the keyset cursor).
    The body text is dropped: later stages work on the parsed elements only.  With
    ``keep_text`` a ``texts`` column keeps each element's JSON text as sent (numbers
    keep their written form), for outputs that show records as text.
    """
    elements = J.parse_array(F.col("body"))
    status = F.col("http_status")
    endpoint = F.col("endpoint")
    parsed = exchanges.withColumn("elements", elements)
    is_ok = (status == 200) & F.col("elements").isNotNull()
    label = (
        F.when(is_ok, F.lit(OK))
        .when(endpoint.isin("transactions", "contracts") & (status == 420), F.lit(RETRY))
        .when(endpoint.isin("transactions", "contracts"), F.lit(FAILED))
        .when((endpoint == "contract_items") & (status == 404), F.lit(EMPTY))
        .when((endpoint == "contract_items") & (status == 420), F.lit(RETRY))
        .otherwise(F.lit(DEGRADED))
    )
    page_min = F.array_min(
        F.transform(F.col("elements"), lambda e: J.integer_or_null(J.member(e, "transaction_id")))
    )
    if keep_text:
        parsed = parsed.withColumn(
            "texts", F.when(F.col("elements").isNotNull(), F.from_json(F.col("body"), "array<string>"))
        )
    return (
        parsed.withColumn("label", label)
        .withColumn("records", F.when(F.col("label") == OK, F.size("elements")))
        .withColumn("page_min_id", F.when((F.col("label") == OK) & (endpoint == "transactions"), page_min))
        .drop("body")
    )
