"""Log readers for CSV shards, Parquet and streams, and writers for durable tables."""
