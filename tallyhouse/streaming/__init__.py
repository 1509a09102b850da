"""Streaming queries that keep tables up to date between nightly builds.

No query uses a watermark, so late-arriving rows are never dropped. Each table commit records the ID of the
micro-batch that produced it, which makes replaying a batch after a restart idempotent.
"""
