"""Structured Streaming versions of the batch loads, writing to warehouse tables.

A bank cannot drop late-arriving rows, so a watermark could never evict state. These jobs therefore use
no state store: state lives in the warehouse tables, and each micro-batch reads only the dates it affects.
Within a batch, standard partial aggregation and adaptive joins handle skewed keys.
"""
