"""Preparing text for training language models: dedup, decontamination, token counts, packing and more.

Every module holds one operator with a general interface over DataFrames and a job over the
stored tables. Operators that run Python do so over Arrow batches inside Spark tasks.
"""
