"""meterflow: utility metering and billing analytics on Apache Spark.

Landed responses of a metering web API (hourly readings and invoices) are
parsed with fixed schemas, validated, cleaned and merged into a readings table
(last write wins) and an invoice-lines table (first write wins).  Consumption
is priced at each account's latest VAT-inclusive rate and reported per local
day, week and month.  Everything is a ``DataFrame -> DataFrame`` function, so
the same code serves batch jobs, Structured Streaming micro-batches and SQL
views.

Sub-packages:

* ``functions`` - column expressions (exact rounding, value coercion, epochs,
  VAT, local calendar periods, row ids).
* ``sources``   - landed-response readers and payload parsers, account/node
  registers, the API fetch job.
* ``operators`` - flatten, validate, merge, pricing, rollups, series and
  audit operators.
* ``sinks``     - stored tables (partitioned upsert, append-only insert),
  catalog views, JDBC export.
* ``streaming`` - checkpointed Structured Streaming loads.
* ``plans``     - end-to-end jobs that read the landed tables from a folder.
"""

from meterflow.session import configure_session, workspace_root

__all__ = ["configure_session", "workspace_root"]
