"""volumecast: daily ticket-volume rollups, forecasts and anomaly flags on Apache Spark.

The library turns help-desk ticket exports into daily counts per queue, fits one
linear forecaster per series in a single distributed plan, scores later days for
anomalies, backtests the models and runs the recurring retrain-and-report job.
Every step is a Spark DataFrame or Structured Streaming job.
"""

__version__ = "0.1.0"
