"""Output sinks: versioned Parquet tables, text reports, the results store and streaming sinks."""
