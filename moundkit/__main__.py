"""Command-line entry for the weekly jobs and the streaming jobs."""

from __future__ import annotations

import argparse
import logging

from moundkit.operators.model import load_model
from moundkit.operators.schedule import game_count_per_run, ingest_rows
from moundkit.plans.games import catchup_runs, run_weekly_ingest
from moundkit.plans.model import export_inputs, run_weekly_model_job
from moundkit.session import build_session
from moundkit.sources.tables import read_table
from moundkit.sources.topic import publish, stream_topic
from moundkit.streaming import pitch_files, topic

STREAM_JOBS = ["topic-landing", "game-state", "weekly-counts", "payload-dedup", "pitch-labels", "pitch-scores"]


def _options(args) -> dict[str, str]:
    return dict(o.split("=", 1) for o in args.option)


def _ingest(spark, args) -> None:
    responses = read_table(spark, args.data_dir, "schedule_responses")
    report = run_weekly_ingest(spark, responses, args.date, args.sink, fmt=args.format, options=_options(args))
    print(f"{report.start_date} ~ {report.end_date}: {report.game_count} games")


def _model(spark, args) -> None:
    inputs = None
    if args.pitch_csv:
        inputs = export_inputs(spark, args.pitch_csv, args.run_value_csv, args.topic, args.topic_format, _options(args))
    for r in run_weekly_model_job(spark, args.data_dir, [args.date], args.out, inputs=inputs):
        print(f"{r.execution_date}: {r.start_date} ~ {r.end_date}, test RMSE {r.rmse}, "
              f"{r.dropped_rows} rows dropped")


def _stream(spark, args) -> None:
    trigger = {"availableNow": True} if args.available_now else {"processingTime": args.every}
    out, ck = f"{args.out}/table", f"{args.out}/checkpoint"
    if args.job == "pitch-scores":
        stream = pitch_files.stream_pitch_files(spark, args.source, fmt=args.format, options=_options(args))
        query = pitch_files.score_pitch_stream(stream, read_table(spark, args.data_dir, "pitches"), load_model(args.model), out, ck, trigger)
    elif args.job == "pitch-labels":
        stream = pitch_files.stream_pitch_files(spark, args.source, fmt=args.format, options=_options(args))
        query = pitch_files.label_pitch_stream(stream, read_table(spark, args.data_dir, "run_values"), out, ck, trigger)
    else:
        stream = stream_topic(spark, args.source, fmt=args.format, options=_options(args))
        if args.job == "topic-landing":
            query = topic.land_parsed_games(stream, out, ck, trigger)
        elif args.job == "game-state":
            query = topic.upsert_game_state(stream, out, ck, trigger)
        elif args.job == "weekly-counts":
            query = topic.write_complete_counts(topic.weekly_distinct_games(stream), out, ck, trigger)
        else:
            query = topic.upsert_first_copies(topic.first_copies(stream), out, ck, trigger)
    query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="moundkit", description="Weekly baseball data jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    ingest = sub.add_parser("weekly-ingest", help="publish the games of one weekly run")
    catch = sub.add_parser("weekly-catchup", help="publish the games of every Monday in a range")
    catch.add_argument("--first", default="2022-05-02")
    catch.add_argument("--last", default=None)
    model = sub.add_parser("weekly-model", help="label, featurize, fit, score and write one weekly run")
    weekly = sub.add_parser("weekly", help="the weekly run: publish the week's games, then the model job")
    for p in (ingest, weekly):
        p.add_argument("--date", required=True)
    model.add_argument("--date", required=True)
    for p in (ingest, catch, weekly):
        p.add_argument("--sink", required=True, help="topic folder, or the topic name with --format kafka")
        p.add_argument("--format", default="parquet")
    for p in (model, weekly):
        p.add_argument("--out", required=True)
        p.add_argument("--pitch-csv", help="read pitches from this CSV export; needs --run-value-csv and --topic too")
        p.add_argument("--run-value-csv", help="CSV export of the run values")
        p.add_argument("--topic", help="game topic: a folder, or the topic name with --topic-format kafka")
        p.add_argument("--topic-format", default="parquet")
    stream = sub.add_parser("stream", help="run a streaming job")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("--source", required=True, help="topic name (kafka), topic folder, or pitch export folder")
    stream.add_argument("--format", default="parquet")
    stream.add_argument("--out", required=True, help="folder for the job's table and checkpoint")
    stream.add_argument("--model", help="folder of the saved model that pitch-scores applies")
    stream.add_argument("--every", default="1 minute", help="trigger interval")
    stream.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    for p in (ingest, catch, model, weekly, stream):
        p.add_argument("--data-dir", required=True)
        p.add_argument("--master", default=None)
        p.add_argument("--option", action="append", default=[],
                       help="source or sink option KEY=VALUE, e.g. kafka.bootstrap.servers=host:9092")
    args = parser.parse_args(argv)
    if getattr(args, "job", None) == "pitch-scores" and not args.model:
        parser.error("pitch-scores needs --model")
    exports = [getattr(args, name, None) for name in ("pitch_csv", "run_value_csv", "topic")]
    if any(exports) and not all(exports):
        parser.error("--pitch-csv, --run-value-csv and --topic go together")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(args.master)
    if args.command == "weekly-ingest":
        _ingest(spark, args)
    elif args.command == "weekly-catchup":
        responses = read_table(spark, args.data_dir, "schedule_responses")
        runs = catchup_runs(spark, responses, args.first, args.last)
        rows = ingest_rows(responses, runs)
        publish(rows, args.sink, fmt=args.format, options=_options(args),
                partition_by="execution_date" if args.format != "kafka" else None)
        for r in game_count_per_run(rows, runs).orderBy("execution_date").collect():
            print(f"{r['execution_date']}: {r['start_date']} ~ {r['end_date']}: {r['game_count']} games")
    elif args.command == "weekly-model":
        _model(spark, args)
    elif args.command == "weekly":
        _ingest(spark, args)
        _model(spark, args)
    else:
        _stream(spark, args)


if __name__ == "__main__":
    main()
