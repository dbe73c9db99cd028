"""Run any query or job from the command line.

    spark-submit --py-files moodline.zip -m moodline \\
        streaming.jobs.hashtag_sentiment_stream --data-dir /data/tables \\
        --param source_dir=/landing/posts --param out_dir=hdfs:///stores/hashtags \\
        --param until_idle=false

The first argument names a function below ``moodline.plans`` or
``moodline.streaming`` as ``module.function``; ``--param key=value`` passes
keyword arguments (values are read as JSON when they parse, else as text).
The result is written as Parquet to ``--out`` or its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

ROOTS = ("moodline.plans", "moodline.streaming")


def resolve(name: str) -> Callable[..., DataFrame]:
    """The function ``module.function`` below one of the packages in ``ROOTS``."""
    module, _, func = name.rpartition(".")
    if not module:
        raise ValueError(f"name a function as module.function, got {name!r}")
    for root in ROOTS:
        prefix = root.rsplit(".", 1)[1] + "."
        path = module if module.startswith(prefix) else f"{root.rsplit('.', 1)[1]}.{module}"
        try:
            mod = importlib.import_module(f"moodline.{path}")
        except ModuleNotFoundError:
            continue
        if hasattr(mod, func):
            return getattr(mod, func)
    raise ValueError(f"no function {name!r} in {', '.join(ROOTS)}")


def parse_params(items: list[str]) -> dict:
    params = {}
    for item in items:
        key, sep, raw = item.partition("=")
        if not sep:
            raise ValueError(f"--param takes key=value, got {item!r}")
        try:
            params[key] = json.loads(raw)
        except ValueError:
            params[key] = raw
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="moodline", description=__doc__.split("\n\n")[0])
    parser.add_argument("function", help="module.function, e.g. plans.posts.post_sentiment")
    parser.add_argument("--data-dir", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--param", action="append", default=[], help="keyword argument key=value")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"moodline {args.function}").getOrCreate()
    result = resolve(args.function)(spark, args.data_dir, **parse_params(args.param))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
