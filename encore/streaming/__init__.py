"""Incremental versions of the mart, daily activity, quality counters and
breakout watch, as Structured Streaming queries that restart from their
checkpoints without loss or double counting."""
