"""DataFrame -> DataFrame operators.

Each operator is a plain function over DataFrames with no I/O, so it composes
into one Catalyst plan: filters and projections reach the Parquet scans, and
aggregations run partially on the map side before any shuffle.
"""
