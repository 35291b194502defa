"""Log analysis reports. Each report takes one or more DataFrames and returns a DataFrame.

``requests`` refers to the output of ``storetrail.sources.tables.as_requests``. Unless a report states
otherwise, redelivered records are not deduplicated, strings are compared exactly, and dates and
hours are in UTC.
"""
