"""Structured Streaming jobs over files arriving in a folder.

Every job keeps its progress in a checkpoint folder (offsets and, for
aggregations, the state store), runs with ``availableNow`` so that one call
processes everything that has arrived, and can be stopped and restarted at
any point: a restart resumes from the last committed batch.
"""
