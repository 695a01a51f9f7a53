"""Structured Streaming jobs that incrementally update the store and result tables as files arrive.

Meter data can arrive weeks late and must not be dropped, so no job uses a watermark. Results are independent
of micro-batch boundaries and restarts.
"""
