"""Structured Streaming jobs over files arriving in a landing folder.

Files are read one per trigger, so a micro-batch is one delivered file, in
order of arrival (file modification time).  Results are written from
``foreachBatch`` into folders keyed by batch id; a batch replayed after a
failure finds its committed folder and keeps it, so every batch lands
exactly once.
"""
