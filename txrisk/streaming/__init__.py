"""Structured Streaming jobs on the live feeds.

None of the jobs sets a watermark. Feeds can redeliver rows and arrive days late, and transactions
must never be dropped or double-counted, so state is retained indefinitely on disk in RocksDB.
"""
