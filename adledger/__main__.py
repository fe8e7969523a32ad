"""Command line: run a report, a batch ingest, the streaming ingest or a compaction.

  python -m adledger query NAME TABLES_DIR OUT_DIR
      Run a read-only query over the tables in TABLES_DIR and write it as Parquet.
  python -m adledger ingest MESSAGES_DIR STORE_ROOT --batch N
      Ingest one batch of queue deliveries into STORE_ROOT/{history,timeline,quarantine}.
  python -m adledger stream QUEUE_DIR STORE_ROOT --first-batch N [--once]
      Run the dual-write ingest over a folder of delivery files, checkpointed under STORE_ROOT.
      Its batches count from N, which must be greater than all numbers used before; a
      restart takes the same N.
  python -m adledger compact TIMELINE NEW_TIMELINE [--rewritable-from N]
      Copy the timeline store without hidden versions, in key order.  Batches from N on can
      still be written again in the copy.

Submit with spark-submit (``--py-files`` with this package zipped) on a
cluster; the session must name a shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from adledger.plans import jobs, queries, stores, writes
from adledger.session import build_session, configure
from adledger.streaming import ingest as stream_ingest


def _query(name: str):
    fn = getattr(queries, name, None) or getattr(writes, name, None)
    if fn is None or name.startswith("_"):
        raise SystemExit(f"unknown query: {name}")
    return fn


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adledger")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("tables_dir")
    q.add_argument("out_dir")
    i = sub.add_parser("ingest")
    i.add_argument("messages_dir")
    i.add_argument("store_root")
    i.add_argument("--batch", type=int, required=True)
    s = sub.add_parser("stream")
    s.add_argument("queue_dir")
    s.add_argument("store_root")
    s.add_argument("--first-batch", type=int, required=True)
    s.add_argument("--once", action="store_true", help="process what is there, then stop")
    c = sub.add_parser("compact")
    c.add_argument("timeline")
    c.add_argument("new_timeline")
    c.add_argument("--rewritable-from", type=int)
    args = parser.parse_args(argv)

    spark = configure(build_session())
    if args.command == "query":
        _query(args.name)(spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_dir)
    elif args.command == "ingest":
        root = args.store_root.rstrip("/")
        report = jobs.ingest_batch(
            stream_ingest.read_messages(spark, args.messages_dir),
            f"{root}/history",
            f"{root}/timeline",
            f"{root}/quarantine",
            f"{root}/staging",
            batch=args.batch,
        )
        report.show()
    elif args.command == "compact":
        print(stores.compact_store(spark, args.timeline.rstrip("/"), args.new_timeline.rstrip("/"), args.rewritable_from))
    else:
        root = args.store_root.rstrip("/")
        source = stream_ingest.read_event_stream(spark, args.queue_dir)
        query = stream_ingest.start_dual_write(
            source, root, f"{root}/history", f"{root}/timeline", args.first_batch, available_now=args.once
        )
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
