"""Incremental versions of the jobs as Structured Streaming queries.

Each query reads a table as a stream of files and writes through
``foreachBatch`` into a batch-committed store, using the micro-batch id as
the store batch id: a micro-batch that Spark replays after a failure
rewrites the same partition, so every batch lands exactly once.
"""
