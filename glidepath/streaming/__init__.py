"""Structured Streaming jobs over the intraday quote feeds.

The feeds are read as file streams; the static dimensions (markets, fund
universe) and the stored history are joined stream-static. State lives in
the checkpoint folder under the session's checkpoint root, and every sink is
idempotent on the replay of a micro-batch.
"""
