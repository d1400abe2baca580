"""Structured Streaming: sources, micro-batch logs, sinks and the streaming jobs.

Two execution styles are used, each where it fits:

* Stateful streaming aggregation (``groupBy().count()`` in update mode) for running
  totals that live in Spark's state store across batches and restarts.
* Micro-batch jobs (``foreachBatch``) that turn each batch into per-batch partial
  aggregates written under ``batch_id=N`` folders.  The final answer is the merge of
  all partials (a sum, a distinct union or a re-rank), so no row is ever dropped
  for lateness, no state store grows with the key space, and a replayed batch simply
  rewrites its own folder.

Every job takes an explicit checkpoint folder; restarting with the same folder
resumes after the last committed batch.
"""
