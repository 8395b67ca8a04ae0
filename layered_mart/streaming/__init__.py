"""Incremental file loads using Structured Streaming.

Unbounded state, such as the latest line of every order, is stored in warehouse tables rather than
in executor memory. Each batch function either marks its writes with the batch id or is naturally
idempotent, so Spark can safely replay a micro-batch after a restart.
"""
