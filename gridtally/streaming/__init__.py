"""Structured Streaming jobs that incrementally update stored tables as a feed's Parquet files arrive.

By default each job processes the available files, stops, and returns its table. Given an ``interval`` such as
``"5 minutes"``, it keeps running instead. When restarted with the same ``out_dir``, it resumes from its
checkpoint. Micro-batches are applied idempotently, so an interruption never loses or duplicates data.
``files_per_batch`` limits the size of a micro-batch.

Statistics can be revised years later, so there are no watermarks and late data is never dropped. Sums and counts
are kept in Spark's state store, with one entry per result row. Where only the latest version of a row matters,
the stored table serves as the state. Tables are append-only journals (``sinks.journal``): each micro-batch appends
the rows it changed without reading or rewriting existing ones.
"""
