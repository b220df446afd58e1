"""Structured Streaming jobs that process manifest and invoice files as they arrive.

Duplicate rows and repeat bills can arrive months late and must still be detected, so late data is never
dropped and state is stored in RocksDB. Results do not depend on arrival order or batch boundaries.
"""
