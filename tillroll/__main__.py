"""Run the batch job: ``python -m tillroll <input_dir> <output_dir>``."""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from tillroll.plans.jobs import publish_clean_retail


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print("usage: python -m tillroll <input_dir> <output_dir>", file=sys.stderr)
        return 2
    spark = (
        SparkSession.builder.appName("tillroll-publish")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    fact = publish_clean_retail(spark, argv[0], argv[1])
    print(f"published {fact.count()} clean transactions to {argv[1]}")
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
