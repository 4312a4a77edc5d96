"""Room-sensor telemetry analytics on Apache Spark.

Loads raw requests and the room-keyed log into typed rows with reject
reasons, routes each reading to the room its sensor was in when it arrived,
keeps sensor and room registries, and computes per-room means, running
means, histories and look-ups, in batch (``roomtrace.plans``) and as
Structured Streaming services (``roomtrace.streaming``).
"""
