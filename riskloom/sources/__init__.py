"""Feed readers and table writers."""

from riskloom.sources.feeds import FEED_SCHEMAS, read_feed
from riskloom.sources.snapshots import as_table, publish_days, publish_snapshot, publish_view, write_snapshot

__all__ = ["FEED_SCHEMAS", "read_feed", "as_table", "publish_days", "publish_snapshot", "publish_view", "write_snapshot"]
