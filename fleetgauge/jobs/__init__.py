"""Batch jobs. Each takes DataFrames and an output folder, and publishes its reports and models there."""
