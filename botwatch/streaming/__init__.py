"""Structured Streaming forms of the detector, panels, ban state and pipeline.

Every query keeps a checkpoint (offsets, watermark and open state) in a
caller-supplied folder, and writes through ``foreachBatch`` sinks that
overwrite the partition of their micro-batch id, so a retried batch leaves
every table unchanged.
"""
