"""Structured Streaming jobs.

Each ``start_*`` function takes any streaming DataFrame with the table's schema and incrementally
updates tables in a workspace. Each ``stream_*`` job replays a stored table through it in
micro-batches and returns the result. Writes use the batch's idempotency token, so a batch replayed
after a restart is not applied twice. No watermark is set, so late data is never dropped.
"""
