"""Structured Streaming versions of the batch jobs.

Sources are Parquet files arriving in a folder, read in file order.  Each
micro-batch is written by ``foreachBatch`` to a fresh attempt folder under a
folder named after its batch id; a batch that already holds a committed
attempt (``_SUCCESS``) is skipped on replay, and readers take one committed
attempt per batch.  With the query checkpoint every input row lands exactly
once, also across a stop and restart, and nothing is ever deleted.
"""
