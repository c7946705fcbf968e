"""Command line: ``python -m quarry <job> --input PATH --output PATH [...]``.

Jobs run on the session's master: ``python -m quarry ...`` locally (``--master``),
or ``spark-submit quarry/__main__.py ...`` on a cluster. See ``quarry.jobs`` for what
each job writes.
"""

from __future__ import annotations

import argparse

from quarry import jobs
from quarry.session import build_session

BATCH = {
    "incident-ingest": jobs.ingest_incidents,
    "incident-versions": jobs.write_incident_versions,
    "bar-ingest": jobs.ingest_bars,
    "ngram-parse": jobs.parse_ngram_file,
    "song-parse": jobs.parse_song_file,
    "mail-ingest": jobs.ingest_mail,
    "mail-load": jobs.load_mail_snapshot,
    "mail-index": jobs.index_mail,
    "incident-reports": jobs.write_incident_reports,
    "ngram-reports": jobs.write_ngram_reports,
    "song-reports": jobs.write_song_reports,
    "profit-backtest": jobs.write_backtest_report,
    "weekly-predictions": jobs.write_weekly_predictions,
    "next-week": jobs.write_next_week,
}
MERGES = {
    "incident-merge": jobs.merge_incidents,
    "incident-versions-merge": jobs.merge_incident_versions,
    "mail-merge": jobs.merge_mail,
}
STREAMS = {
    "incident-stream": jobs.stream_incidents,
    "arrest-notices": jobs.stream_arrest_notices,
    "bar-stream": jobs.stream_bars,
    "mail-stream": jobs.stream_mail,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry")
    parser.add_argument("job", choices=sorted([*BATCH, *STREAMS, *MERGES, "mail-scan"]))
    parser.add_argument("--input", required=True, help="raw table, or data folder for report jobs")
    parser.add_argument("--output", required=True)
    parser.add_argument("--base", help="stored table to merge into (merge jobs)")
    parser.add_argument("--checkpoint", help="progress folder (stream jobs)")
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "text", "tree"],
                        help="raw input: parquet table, csv export (incidents, bars), text lines "
                             "(n-grams, songs) or a mail folder tree")
    parser.add_argument("--user", help="user to scan for (mail-scan)")
    parser.add_argument("--month", help="month token to scan for (mail-scan)")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(f"quarry-{args.job}", master=args.master)
    if args.job in STREAMS:
        if not args.checkpoint:
            parser.error("stream jobs need --checkpoint")
        STREAMS[args.job](spark, args.input, args.output, args.checkpoint, args.files_per_batch)
    elif args.job in MERGES:
        if not args.base:
            parser.error("merge jobs need --base")
        MERGES[args.job](spark, args.base, args.input, args.output, fmt=args.format)
    elif args.job == "mail-scan":
        jobs.scan_mail(spark, args.input, args.output, user=args.user, month=args.month)
    elif args.job in ("incident-ingest", "incident-versions", "bar-ingest", "ngram-parse", "song-parse", "mail-ingest", "mail-load", "mail-index",
                      "incident-reports", "next-week"):
        BATCH[args.job](spark, args.input, args.output, fmt=args.format)
    else:
        BATCH[args.job](spark, args.input, args.output)


if __name__ == "__main__":
    main()
