"""Applying fitted transforms to listing files as they arrive.

A fitted encoder or price model is a projection, so it runs unchanged on a
streaming DataFrame: new Parquet files in a folder are read incrementally,
transformed and appended to a sink folder, with progress kept in a
checkpoint folder so that a restarted query neither skips nor repeats files.
"""

from rentwise.streaming.scoring import apply_to_stream, score_stream

__all__ = ["apply_to_stream", "score_stream"]
