"""Command-line entry: ``python -m tabloop.cli <job> --data DIR [settings]``.

Jobs run on the active Spark configuration (spark-submit or a local session)
and write their tables, models and run logs under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import json
import sys

from tabloop.session import get_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tabloop")
    sub = parser.add_subparsers(dest="job", required=True)
    train = sub.add_parser("train-heart-risk", help="train and maybe promote the heart-attack risk model")
    train.add_argument("--data", required=True, help="folder holding patients.parquet")
    train.add_argument("--model", default="logistic", choices=["logistic", "gbt", "forest"])
    train.add_argument("--seed", type=int, default=42)
    train.add_argument("--min-precision", type=float, default=0.9)
    score = sub.add_parser("score-heart-risk", help="score unlabelled patients with the stored bundle")
    score.add_argument("--data", required=True)
    score.add_argument("--out", help="folder for CSV and JSON predictions")
    run = sub.add_parser("run", help="run one named job and print its first rows")
    run.add_argument("name")
    run.add_argument("--data", required=True)
    run.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master", default=None, help="only for local runs, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = get_session(master=args.master)
    if args.job == "train-heart-risk":
        from tabloop.plans.heart_models import heart_bundle_path, train_heart_risk
        from tabloop.session import shared_path
        from tabloop.sources.tables import read_table
        settings = {"model": args.model, "seed": args.seed, "min_precision": args.min_precision}
        out = train_heart_risk(read_table(spark, args.data, "patients"), heart_bundle_path(spark),
                               shared_path(spark, "runs", "heart_risk"), settings)
        print(out.count(), "holdout rows scored")
    elif args.job == "score-heart-risk":
        from tabloop.plans.heart_models import heart_bundle_path, score_patients, write_predictions
        from tabloop.session import shared_path
        from tabloop.sources.tables import read_table
        scored = score_patients(spark, read_table(spark, args.data, "patients"), heart_bundle_path(spark))
        counts = write_predictions(scored, args.out or shared_path(spark, "predictions", "heart_risk"))
        print(json.dumps({"per_class": counts}))
    else:
        from tabloop.jobs import JOBS
        JOBS[args.name](spark, args.data).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
