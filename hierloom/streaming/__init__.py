"""Structured Streaming jobs over the change topic.

Every job reads records as a stream (Kafka, or files holding the same record
columns), keeps its progress in a checkpoint folder, and writes each
micro-batch so that a retried batch replaces its own earlier output.
"""
