"""Structured Streaming jobs over the request log and the staging log.

Each job keeps its progress in a checkpoint on shared storage and writes every micro-batch
to a new committed folder of its output table, so a restart resumes where it stopped and a
replayed batch cannot corrupt what readers see.
"""
