"""Readers for the raw inputs: message dumps, source-table snapshots, JDBC."""

from towerlake.sources.feeds import (
    FEED_SCHEMA,
    MESSAGE_KEY,
    distinct_messages,
    read_feed,
    read_table,
    stream_feed,
)

__all__ = ["FEED_SCHEMA", "MESSAGE_KEY", "distinct_messages", "read_feed", "read_table",
           "stream_feed"]
