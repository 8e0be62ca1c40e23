"""Incrementally updated tables that recover from restarts.

Late data is always accepted, so there are no watermarks and state grows with the number of members
or claims. On a cluster, use Spark's RocksDB state store to keep state off the heap.
"""
