"""DataFrame operators that stay parallel under heavy key skew.

They are independent of the log schema. Each replaces a standard approach (a window over the whole key, a
self-join, a recursive query) that would process a hot key in a single task.
"""
