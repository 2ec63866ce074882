"""Structured Streaming jobs over landed files, with exactly-once table sinks.

Each job reads a folder of landed Parquet files as a stream and handles every
micro-batch in ``foreachBatch``. Writes are tagged with the batch id and
committed by Spark's ``_SUCCESS`` marker; a batch replayed after a failure
finds its committed output and does nothing, so a restart neither loses nor
repeats rows. Progress (source offsets) lives in the checkpoint folder.
"""
