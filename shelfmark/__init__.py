"""shelfmark: point-in-time promotion enrichment for catalogue event logs on Spark.

A promotion changelog (activations, updates, endings, deletions) is folded into
the ordered list of promotions active for each book, and every book event is
stamped with the list and the best discount in force at its own position in the
log -- as a batch DataFrame job over history or as a checkpointed Structured
Streaming job.  Around that core sit JSON ingestion, validation and export
jobs, snapshot tables and reports over the archives.
"""

__version__ = "0.1.0"
