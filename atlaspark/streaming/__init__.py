"""Structured Streaming jobs over the fetch log and snapshot files.

Every job takes a source folder that new files land in, an output folder and
a checkpoint folder, and returns the started ``StreamingQuery``.  Progress
(offsets, dedupe state, sink logs) lives in the checkpoint, so a stopped job
resumes where it left off without losing or repeating rows:

* single appending outputs use Spark's file sink, whose log makes writes
  exactly-once;
* jobs with two outputs, upserts and running counts use ``foreachBatch`` and
  write one folder per batch id (overwritten if a batch is re-run after a
  failure), so a replay can never write or count twice.
"""
