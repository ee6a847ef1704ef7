"""Product analytics on Spark: from raw usage events to funnels, experiments and decisions."""

__version__ = "0.1.0"
