"""Command line: run (or resume) the whole pipeline from a CSV export.

    python -m newsgrain --source exports/ --root /data/news --lexicon /data/lexicon.parquet \\
        --jdbc-url jdbc:mariadb://db/news_analytics --jdbc-user news --jdbc-password-env NEWS_DB_PASSWORD
"""

from __future__ import annotations

import argparse
import os

from newsgrain.plans.pipeline import STAGES, run_pipeline
from newsgrain.plans.publish import EMBEDDED_DRIVER, embedded_database_url
from newsgrain.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="newsgrain", description=__doc__.splitlines()[0])
    parser.add_argument("--source", required=True, help="CSV export file or folder")
    parser.add_argument("--root", required=True, help="output root for raw zone, clean table, marts and exports")
    parser.add_argument("--lexicon", required=True, help="Parquet table (word, lemma)")
    parser.add_argument("--stop-words", help="Parquet table (word) of further lemmas to leave out of the keyword mart")
    parser.add_argument("--jdbc-url", help="target database; omitted: an in-process embedded database")
    parser.add_argument("--jdbc-driver", help="JDBC driver class of the target database")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password-env", help="name of the environment variable holding the password")
    parser.add_argument("--database", default="news", help="catalog namespace for the mart tables")
    parser.add_argument("--restart", action="store_true", help="ignore finished stages and run everything")
    parser.add_argument("--only", choices=STAGES, help="run just this stage on what earlier ones have stored")
    parser.add_argument("--master", help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.jdbc_url:
        url, props = args.jdbc_url, {}
        if args.jdbc_driver:
            props["driver"] = args.jdbc_driver
        if args.jdbc_user:
            props["user"] = args.jdbc_user
        if args.jdbc_password_env:
            props["password"] = os.environ[args.jdbc_password_env]
    else:
        url, props = embedded_database_url("newsgrain"), EMBEDDED_DRIVER
    lexicon = spark.read.parquet(args.lexicon)
    summary = run_pipeline(spark, args.source, args.root, lexicon, url, props, args.database, restart=args.restart,
                           only=args.only, stop_words=spark.read.parquet(args.stop_words) if args.stop_words else None)
    summary.show(truncate=False)


if __name__ == "__main__":
    main()
