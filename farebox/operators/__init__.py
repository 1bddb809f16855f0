"""Row operators on trip DataFrames: filters, deduplication, lookup joins,
lineage columns and union. Each takes and returns a DataFrame, so they chain
with ``df.transform``."""
