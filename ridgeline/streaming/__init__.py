"""Structured Streaming jobs that keep results current as new input files arrive.

Each job reads its table folder as a file stream, keeps its progress (offsets and any aggregation
state) in a checkpoint folder, and writes each micro-batch into result tables with ``foreachBatch``.
Every batch replaces whole hash-bucket (or day) partitions, computed from the stored data plus the
batch, and readers see the new ones only once all of them are written.  A batch replayed after a failure
gives the same content again: a restart neither loses nor double-counts input.
"""
