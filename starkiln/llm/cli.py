"""Prepare training text step by step. Documents are Parquet tables of doc_id, text and source; outputs must be new."""

import argparse
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.errors import JobError
from starkiln.llm import (
    host_rules,
    jaccard_join,
    language_id,
    mixing,
    packing,
    quality_classifier,
    warc_derivatives,
)
from starkiln.llm.pivot_search import PivotIndex
from starkiln.llm.tables import DOCUMENTS, EMBEDDINGS
from starkiln.llm.token_counts import TokenCountCache
from starkiln.llm.token_store import TokenStore
from starkiln.llm.tokenizing import Vocabulary
from starkiln.llm.web_content import MAX_INFLATED_BYTES
from starkiln.operators.cleaning import require_columns
from starkiln.session import build_session

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def run_extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Derive metadata and text records from web archives, and give the texts as documents with their host as source."""
    warc_derivatives.build_derivatives(
        spark, args.archives, args.derivatives, args.max_inflated_bytes
    )
    texts = warc_derivatives.read_derivatives(spark, args.derivatives).filter(
        "warc_type = 'conversion'"
    )
    return texts.select(
        F.xxhash64("record_id").alias("doc_id"),
        F.col("content").alias("text"),
        host_rules.extract_host("target_uri").alias("source"),
        F.col("target_uri").alias("url"),
    )


def run_languages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the documents that are mainly in one of the languages that the column lang of the labelled ones names."""
    model = language_id.train(_read(spark, args.labelled, "doc_id", "text", "lang"))
    return language_id.filter_by_language_score(
        _read(spark, args.documents, "text"), model
    )


def run_rules(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the documents that break no quality rule and whose source is accepted."""
    rules = host_rules.Rules(min_words=args.min_words)
    return host_rules.filter_by_quality_rules(
        _read(spark, args.documents, "text", "source"), rules=rules
    )


def run_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score every document by its likeness to those whose doc_id the trusted table lists."""
    trusted = _read(spark, args.trusted, "doc_id")
    described = quality_classifier.describe(
        _read(spark, args.documents, "doc_id", "text")
    )
    return quality_classifier.train(described, trusted).score(described)


def run_dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    settings = jaccard_join.JoinSettings(args.width, args.min_percent)
    return jaccard_join.drop_near_duplicates(
        _read(spark, args.documents, "doc_id", "text"), settings
    )


def run_mix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Repeat or sample documents until the sources meet their weights. A source without a weight is left out."""
    recipe = mixing.Recipe(dict(args.weight), args.budget, args.max_epochs, args.seed)
    return mixing.mix(_read(spark, args.documents, "doc_id", "text", "source"), recipe)


def run_count(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count every document's tokens, encoding only the texts that the cache folder does not know yet."""
    cache = TokenCountCache(spark, args.cache, Vocabulary.load(args.tokenizer))
    return cache.count_tokens(_read(spark, args.documents, "doc_id", "text"))


def run_pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    docs = _read(spark, args.documents, "doc_id", "text")
    return packing.pack(
        docs, Vocabulary.load(args.tokenizer), args.end_id, args.capacity
    )


def run_store(spark: SparkSession, args: Namespace) -> None:
    """Tokenize the documents into raw shards with an index for access by doc_id."""
    docs = _read(spark, args.documents, "doc_id", "text")
    TokenStore.write(docs, args.output, Vocabulary.load(args.tokenizer), args.end_id)


def run_search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find each query's embeddings of the highest inner product. Both tables have vec_id and embedding."""
    rows, queries = (
        EMBEDDINGS.read_path(spark, at).toDF("vec_id", "vector")
        for at in (args.embeddings, args.queries)
    )
    return PivotIndex.build(rows).search(queries, args.k, args.skip_own_id)


def _read(spark: SparkSession, path: str, *needed: str) -> DataFrame:
    docs = DOCUMENTS.read_as_stored(spark, path)
    require_columns(docs, needed, path)
    return docs


def source_weight(argument: str) -> tuple[str, float]:
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m starkiln.llm", description=__doc__)
    parser.add_argument("--master", help="by default, the one given to spark-submit")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Command, *inputs: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.removeprefix("run_"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in (*inputs, "output"):
            command.add_argument(name)
        return command

    def option(
        command: argparse.ArgumentParser, name: str, default: float, meaning: str
    ) -> None:
        command.add_argument(
            name,
            type=type(default),
            default=default,
            help=f"{meaning}; {default} by default",
        )

    command = add(run_extract, "archives", "derivatives")
    option(
        command,
        "--max-inflated-bytes",
        MAX_INFLATED_BYTES,
        "stop at a compressed body that holds more",
    )
    add(run_languages, "documents", "labelled")
    option(
        add(run_rules, "documents"),
        "--min-words",
        host_rules.DEFAULT_RULES.min_words,
        "the shortest text to keep",
    )
    add(run_quality, "documents", "trusted")

    command = add(run_dedup, "documents")
    option(
        command,
        "--width",
        jaccard_join.DEFAULT_SETTINGS.width,
        "the words of a shingle",
    )
    option(
        command,
        "--min-percent",
        jaccard_join.DEFAULT_SETTINGS.min_percent,
        "the similarity from which texts link",
    )

    command = add(run_mix, "documents")
    command.add_argument(
        "--weight",
        type=source_weight,
        action="append",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    option(
        command,
        "--budget",
        mixing.DEFAULT_MIX_CONFIG.budget,
        "the words to take, as a multiple of the corpus's",
    )
    option(
        command,
        "--max-epochs",
        mixing.DEFAULT_MIX_CONFIG.max_epochs,
        "how often a document may be taken",
    )
    option(
        command,
        "--seed",
        mixing.DEFAULT_MIX_CONFIG.seed,
        "the same seed gives the same mix",
    )

    add(run_count, "documents", "tokenizer", "cache")
    pack = add(run_pack, "documents", "tokenizer")
    store = add(run_store, "documents", "tokenizer")
    option(pack, "--capacity", 2048, "the tokens of a sequence")
    for command in (pack, store):
        command.add_argument(
            "--end-id",
            type=int,
            required=True,
            help="the token that ends each document",
        )

    command = add(run_search, "embeddings", "queries")
    option(command, "-k", 5, "the results for each query")
    command.add_argument(
        "--skip-own-id",
        action="store_true",
        help="leave out rows that have the query's id",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(arguments)
    try:
        result = args.run(build_session(args.master), args)
    except JobError as error:
        print(f"starkiln: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.write.parquet(args.output)
    return 0
