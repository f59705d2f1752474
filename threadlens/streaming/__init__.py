"""Structured Streaming jobs: archives, flagging, live feeds, reply edges, dedup, trends."""
