"""landfall: turn landed, paginated JSON API exchanges into clean keyed tables with Spark.

A collector polls a market API for a set of accounts and lands every HTTP exchange
(status, request parameters, raw body) in a landing table.  landfall reads that
table and produces the three stored tables of the market ledger:

* ``market_transactions`` -- last write wins on every column,
* ``contracts`` -- four state columns take the last write, the rest keep the first,
* ``contract_items`` -- the first write wins, later copies are ignored,

together with a quarantine of rejected records, per-feed status and counts, and the
requests the collector still has to make (next cursors, pages, item requests, name
lookups).  Everything is expressed as DataFrame plans so Catalyst and AQE choose the
physical strategy; no row goes through a Python worker.
"""

from landfall.session import configure

__all__ = ["configure"]
