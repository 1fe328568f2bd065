"""Structured Streaming jobs over landed readings and payloads.

Every job reads a file source with a declared schema, keeps its progress in a checkpoint folder and
can be stopped and restarted from it. Sinks are exactly-once: Spark's file sink for appends, and
``foreachBatch`` merges into keyed tables that stage each micro-batch and record its commit, so a
micro-batch that Spark runs again after a failure is applied once.
"""
