"""Change-feed ingestion with checkpointed Structured Streaming queries."""
