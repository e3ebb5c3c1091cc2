"""Structured Streaming jobs: the same transforms as the batch jobs, with
checkpointed offsets and state, and idempotent per-batch writes."""
