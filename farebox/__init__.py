"""farebox: incremental, quality-checked loading of taxi trip records on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators and the two trip
pipelines built from them:

* the **incremental load** finds inbox files not yet in the load ledger,
  checks each against the schema contract, cleans and deduplicates the rows
  per file, drops physically impossible trips, adds zone names and writes the
  result so that a replay replaces its own rows, then commits the ledger;
* the **measured refresh** rebuilds enriched trips from the whole inbox with
  lenient rules, overwrites the touched pickup-date partitions and records
  the run, with per-stage row counts, in a run history table.

Subpackages:

``functions``  column expressions (time arithmetic, safe casts)
``operators``  row filters, deduplication, lookup joins, lineage, union
``sources``    table layout, inbox listing and footers, scans, sinks
``plans``      schema contract, ledger, strict and lenient pipelines,
               run history and reports
``streaming``  the incremental load as a Structured Streaming query

``farebox.jobs`` runs each query on a folder of tables;
``farebox.sql_equivalents`` states the jobs' results in plain SQL;
``python -m farebox`` runs the two pipelines on an inbox folder.
"""

__version__ = "0.1.0"
