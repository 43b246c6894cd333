"""cohortlens: customer segmentation and segment-migration analytics on Spark.

The library turns raw retail sales lines into per-customer behavioural
features, scores them against a k-means segmentation, describes the
segments as personas, replays later purchases to log every change of
segment (in batch and as a stream), and prices the outcome.

Every public operator is a plain ``DataFrame -> DataFrame`` function, so
steps chain with ``DataFrame.transform`` and Catalyst sees one lazy plan.
"""

__version__ = "0.1.0"
