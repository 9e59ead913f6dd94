"""Streaming jobs that incrementally update tables as responses, files, manifests and raw rows arrive.

Data can arrive weeks late and must still be included, so no job drops rows by watermark. A resumed job produces the
same result as a fresh run on the same tables, even after a run is reloaded or a rating changes. The exception is the
fetch monitor, which still counts responses superseded by a later fetch, since those requests did occur.

Per-row state is stored in Parquet, and each micro-batch shuffles only the stored rows that match its keys. Small
per-response and per-window state is stored off-heap in RocksDB.
"""
