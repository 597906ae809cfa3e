"""Structured Streaming jobs: ingest, extraction, register flags and live counters.

Every job reads landed files with a declared schema and keeps its progress
(and any state) in a checkpoint folder, so a stopped job resumes where it
left off.  Repeated ids are dropped by streaming deduplication and counts are
kept by streaming aggregation, so a micro-batch costs work in proportion to
its own rows.  Rows a micro-batch stores go to its own ``batch_id=N`` folder
with overwrite, or are checked against the store before appending, so a
batch replayed after a failure rewrites the same rows instead of adding them
twice; published counters carry the id of the batch that produced them.
"""
