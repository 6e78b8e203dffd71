"""Structured Streaming: micro-batch runners and stream jobs."""
from kassa.streaming.runner import fan_out, read_batch_log, run_micro_batches, run_to_keyed_log, running_totals

__all__ = ["fan_out", "read_batch_log", "run_micro_batches", "run_to_keyed_log", "running_totals"]
