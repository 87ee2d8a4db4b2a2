"""Transit ridership analytics on Spark: landing, loading, typed models, reports and data checks."""
