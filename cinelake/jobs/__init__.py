"""Runnable jobs: each takes a SparkSession and the folder of raw feed tables."""
