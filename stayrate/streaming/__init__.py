"""Structured Streaming jobs that incrementally update tables as files arrive.

Changes can arrive twelve days late and none may be dropped, so a watermark cannot be used to bound
a state store. The jobs keep their state in their output tables instead and apply each micro-batch
idempotently, so they resume after a restart without losing or double-counting rows.
"""
