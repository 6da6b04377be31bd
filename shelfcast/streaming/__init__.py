"""Tables maintained incrementally with Structured Streaming.

Corrections can apply to any month and arrive at any time, so these queries use no watermarks and never
drop late data.
"""
