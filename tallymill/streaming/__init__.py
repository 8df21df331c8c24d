"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job takes a source and a store path, processes the available data, and returns the stored result.
When rerun with the same store, it resumes from its checkpoint. No job uses a watermark: late data is
never dropped, so results do not depend on arrival order or batch size.
"""
