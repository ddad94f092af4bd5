"""Reconciliation of store and warehouse operations against an ERP ledger, on Spark.

The package is organised as the layers of a report:

* ``sources``   - reading the source tables with declared schemas, exporting reports,
  stored snapshots.
* ``functions`` - column expressions: key folding, document-number derivation,
  durations, business rules.
* ``operators`` - reusable DataFrame operators (filters, joins, aggregates, windows,
  ordering), each a pure function usable with ``DataFrame.transform``.
* ``plans``     - the reconciliation reports, each a function of the source tables and
  its parameters that returns a lazy DataFrame.
* ``streaming`` - jobs that keep stored reports current as integration-log rows arrive.
"""

from crossledger.sources.tables import Tables

__all__ = ["Tables"]
