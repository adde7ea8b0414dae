"""Incremental extraction of flow files as they land, with Structured Streaming."""

from tradeflow.streaming.extract_stream import extract_stream, start_extract_stream

__all__ = ["extract_stream", "start_extract_stream"]
