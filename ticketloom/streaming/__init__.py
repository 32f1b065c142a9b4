"""Streaming jobs that update their results incrementally.

Rows may be duplicated, out of order or weeks late, and late data is never dropped. No job sets a watermark, so state
grows with the number of keys; ``ticketloom.session`` configures the RocksDB state store to hold it.
"""
