"""adledger: a PySpark engine for advertising events.

Ad events (impressions, clicks, conversions) arrive as JSON queue messages.
The ingest decodes each payload once, appends every accepted event to an
append-only history table (the cold path) and upserts keyable events into a
per-user timeline whose row keys sort newest first (the hot path); rejected
deliveries are quarantined with a reason.  Lookups answer "what did this user
do most recently?" for one user or for every user at once, and a set of
reports and audits run over the history, the timeline and the raw messages.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so the same code serves batch jobs and Structured
Streaming micro-batches.
"""

__all__ = ["schemas", "session"]
