"""Streaming jobs that update tables incrementally as files arrive.

Each run processes the files added since the last run with the same ``output_dir``, then stops.
Rows may arrive late or be replayed after any delay, which rules out watermarks. State is therefore
kept in stored tables rather than in executor state, where it would grow without bound.
"""
