"""Structured Streaming jobs that incrementally update stored tables as sales and snapshot files arrive.

There are no watermarks: late-arriving sales are never dropped, and state grows only with months and ZIP areas.
"""
