"""Time-windowed rollups of payment transactions on Spark.

Transactions are assigned to tumbling windows on a grid anchored at any
instant and summarised per window in two document shapes: per-attribute
histograms for each outlet, currency and channel (the facet rollup) and
labelled counts of each observed attribute combination for each outlet (the
combination rollup). Both are plain DataFrame transforms; an incremental job
runs them checkpointed with a retention purge, and a Structured Streaming
query runs the combination rollup on a live feed.
"""

__version__ = "0.1.0"
