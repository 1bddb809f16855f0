"""Where trip data comes from and goes to: the table layout, the physical
inbox (listing, footers, per-schema scans) and the Parquet sinks."""
