"""Write the result of one corpus query as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from threatflow.llm import queries
from threatflow.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.warc_salvage,
        queries.consensus_extraction,
        queries.language_mixture,
        queries.quality_trees,
        queries.toxicity_grammar,
        queries.jaccard_join,
        queries.multi_index_dedup,
        queries.pivotal_mixing,
        queries.merge_dropout,
        queries.feistel_sharding,
        queries.feast_whitening,
        queries.prefix_trie,
        queries.benchmark_contamination,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="threatflow.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--input", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    QUERIES[args.query](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
