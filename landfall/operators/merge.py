"""Keyed merges under the ledger's three conflict rules.

Order is explicit: stored rows come before every incoming row, and incoming rows are
ordered by ``seq = (poll_id, account_no, request_no, pos)``.  Each rule is one
aggregation over the union of stored and incoming rows, keyed on the table key,
with ``max_by``/``min_by`` over the order ``(source, seq)``:

* last write wins -- ``max_by`` of the whole row;
* state columns -- ``max_by`` of the state columns, ``min_by`` of the rest;
* first write wins -- ``min_by`` of the whole row.

All columns of a winner come from the same row because they travel as one struct,
and partial aggregation collapses repeats (a record seen in six overlapping polls)
before the one shuffle on the key.  The incoming plan is evaluated once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEQ = ("poll_id", "account_no", "request_no", "pos")


def _seq(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def _ordered(stored: DataFrame, incoming: DataFrame, columns: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Stored rows (source 0) and incoming rows (source 1) with one order column ``_o``."""
    types = {f.name: f.dataType for f in incoming.select(*order).schema.fields}
    empty_seq = F.struct(*[F.lit(None).cast(types[c]).alias(c) for c in order])
    old = stored.select(*columns, F.struct(F.lit(0).alias("src"), empty_seq.alias("seq")).alias("_o"))
    new = incoming.select(*columns, F.struct(F.lit(1).alias("src"), _seq(order).alias("seq")).alias("_o"))
    return old.unionByName(new)


def _reduce(rows: DataFrame, key: str, columns: Sequence[str], order_col: Column | str,
            mutable: Sequence[str] | None, pick_last: bool) -> DataFrame:
    rest = [c for c in columns if c != key]
    order = F.col(order_col) if isinstance(order_col, str) else order_col
    if mutable is None:
        pick = F.max_by if pick_last else F.min_by
        return rows.groupBy(key).agg(pick(F.struct(*rest), order).alias("_v")).select(key, "_v.*")
    frozen = [c for c in rest if c not in mutable]
    reduced = rows.groupBy(key).agg(
        F.min_by(F.struct(*frozen), order).alias("_first"),
        F.max_by(F.struct(*mutable), order).alias("_last"),
    )
    return reduced.select(
        *[F.col(key) if c == key else F.col(f"_last.{c}" if c in mutable else f"_first.{c}").alias(c)
          for c in columns]
    )


def last_rows(incoming: DataFrame, key: str, columns: Sequence[str], order: Sequence[str] = SEQ) -> DataFrame:
    """The whole last row of each key by ``order``."""
    return _reduce(incoming, key, columns, _seq(order), None, pick_last=True)


def first_rows(incoming: DataFrame, key: str, columns: Sequence[str], order: Sequence[str] = SEQ) -> DataFrame:
    """The whole first row of each key by ``order``."""
    return _reduce(incoming, key, columns, _seq(order), None, pick_last=False)


def first_with_last(incoming: DataFrame, key: str, columns: Sequence[str], mutable: Sequence[str],
                    order: Sequence[str] = SEQ) -> DataFrame:
    """One row per key: ``mutable`` columns from the last row, all others from the first."""
    return _reduce(incoming, key, columns, _seq(order), mutable, pick_last=True)


def upsert_last(stored: DataFrame, incoming: DataFrame, key: str, columns: Sequence[str],
                order: Sequence[str] = SEQ) -> DataFrame:
    """Last write wins on every column: the whole last row replaces the stored row, NULLs included."""
    return _reduce(_ordered(stored, incoming, columns, order), key, columns, "_o", None, pick_last=True)


def upsert_columns(stored: DataFrame, incoming: DataFrame, key: str, columns: Sequence[str],
                   mutable: Sequence[str], order: Sequence[str] = SEQ) -> DataFrame:
    """``mutable`` columns take the last write (NULLs included); all others keep the first write.

    A stored row is the first write of its key, so its frozen columns never change.
    """
    return _reduce(_ordered(stored, incoming, columns, order), key, columns, "_o", mutable, pick_last=True)


def insert_missing(stored: DataFrame, incoming: DataFrame, key: str, columns: Sequence[str],
                   order: Sequence[str] = SEQ) -> DataFrame:
    """First write wins: stored rows never change; a new key takes its whole first incoming row."""
    return _reduce(_ordered(stored, incoming, columns, order), key, columns, "_o", None, pick_last=False)
