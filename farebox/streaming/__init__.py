"""The incremental load as a Structured Streaming query over the inbox."""
