"""Pipelines and queries built from the operators: the schema contract, the
load ledger, the strict and lenient trip rules, the two loaders, the run
history and the reports over them."""
