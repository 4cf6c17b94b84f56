"""Streaming tables that are updated incrementally as source rows arrive.

Late data is always accepted, so there are no watermarks. Results do not depend on batching or arrival order.
"""
