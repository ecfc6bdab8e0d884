"""tidemark: incremental type-2 history loading (slowly-changing dimensions) on Spark.

A batch captures source rows changed since a stored high-water mark, stages one row
per key, compares it null-safely with the open version of the history, writes new
versions, closes superseded ones, tombstones keys that left the source and advances the
watermark.  Every step is a DataFrame operator; the whole batch is one key-grouped pass.
"""

from tidemark.spec import LoadSpec

__all__ = ["LoadSpec"]
