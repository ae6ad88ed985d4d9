"""Structured Streaming jobs: landing archives and payloads as they arrive,
and keeping count tables current, all restartable from checkpoints."""
