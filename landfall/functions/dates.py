"""The date rule of the ledger.

A landed date is a UTC wall-clock string ``YYYY-M-DTh:m:sZ``: a four-digit year from
0001, the other fields one or two digits, naming a real date and time.  Anything else
(fractions, offsets, a space instead of ``T``, 30 February, empty or free text) reads
as NULL.  The result is a TIMESTAMP_NTZ, so no time zone is applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}Z\z"


def parse_timestamp(text: Column) -> Column:
    """Parse with the ledger's date rule; NULL when the text does not name a real instant.

    The pattern is checked once; what it lets through, a cast reads by the same rule.
    """
    shaped = text.rlike(DATE_PATTERN) & ~text.startswith("0000")
    return F.when(shaped, F.left(text, F.length(text) - 1).try_cast("timestamp_ntz"))
