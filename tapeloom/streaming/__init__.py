"""Tables maintained incrementally with Structured Streaming.

Quotes can arrive weeks late and must not be dropped, so no job uses a watermark. The resulting
unbounded state is kept in day-partitioned tables instead of the state store, and a micro-batch reads
and writes only the affected partitions. Every sink is idempotent, which together with the
stream's checkpoint gives exactly-once semantics.
"""
