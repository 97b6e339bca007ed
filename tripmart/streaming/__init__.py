"""Structured Streaming jobs."""

from tripmart.streaming.clean_stream import (
    clean_batch_writer,
    clean_stream_output,
    run_clean_stream,
    start_clean_stream,
)

__all__ = ["clean_batch_writer", "clean_stream_output", "run_clean_stream", "start_clean_stream"]
