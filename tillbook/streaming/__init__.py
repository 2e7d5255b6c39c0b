"""Streaming jobs that update tables incrementally as files arrive.

These jobs accept arbitrarily late data, so none uses a watermark. The cost of a micro-batch still
depends on its own size rather than on the accumulated history:

- Per-customer state is kept in Spark's state store, which uses point lookups by key.
- Per-order state is kept in append-only tables. Order ids increase over time, so a batch reads
  only the id ranges it references, and adaptive query execution splits skewed partitions.
"""
