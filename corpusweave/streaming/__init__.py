"""Structured Streaming versions of the document and word-count jobs.

Every stream reads a landed line table as files arrive, drops lines already
seen (state keyed by ``(file, line_no)``, kept for as long as the stream
runs, so copies are dropped however far apart they land), and hands each
micro-batch to ``foreachBatch``. A batch writes its output into
``<part>/batch_id=<n>`` with overwrite, so a batch replayed after a restart
replaces its own earlier attempt: together with the checkpoint this gives
exactly-once results, neither losing nor repeating lines.

Running counts are kept as per-batch deltas and read back summed; the TF-IDF
index publishes a full snapshot per batch, merged from the previous snapshot
and the new lines only.
"""

__all__ = [
]
