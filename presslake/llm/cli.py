"""Command-line interface for the training-data operators."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from presslake.llm.bpe import decode_documents, encode_documents
from presslake.llm.chat import format_chats
from presslake.llm.decontamination import drop_contaminated
from presslake.llm.html_extraction import extract_main_text
from presslake.llm.licenses import scan_licenses
from presslake.llm.line_dedup import drop_shared_lines
from presslake.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from presslake.llm.quality import filter_by_quality
from presslake.llm.substring_dedup import dedup_substrings
from presslake.llm.token_files import write_token_files
from presslake.session import open_session

# Takes the input and parsed arguments. Returns a DataFrame to write as Parquet, or None if the
# operator writes its own output.
Operator = Callable[[DataFrame, argparse.Namespace], DataFrame | None]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per operator."""
    parser = argparse.ArgumentParser(
        "presslake.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(
        dest="operator", required=True, metavar="OPERATOR"
    )

    def add(name: str, description: str, operator: Operator) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=description, description=description)
        command.add_argument("input", help="Parquet file or folder")
        command.add_argument("output", help="new folder")
        command.set_defaults(apply=operator)
        return command

    add(
        "extract",
        "take the main text of web pages",
        lambda pages, _: extract_main_text(pages),
    )
    add(
        "quality",
        "remove bad lines and bad documents",
        lambda docs, _: filter_by_quality(docs),
    )
    add(
        "lines",
        "remove lines that documents share",
        lambda docs, _: drop_shared_lines(docs),
    )
    add("passages", "remove repeated passages", lambda docs, _: dedup_substrings(docs))
    add("licenses", "find licence notices", lambda docs, _: scan_licenses(docs))
    add(
        "chat",
        "format conversations for training",
        lambda records, _: format_chats(records),
    )
    add(
        "near-duplicates",
        "keep one of each group of similar documents",
        lambda docs, given: drop_near_duplicates(
            docs, SimilarityConfig(given.threshold)
        ),
    ).add_argument("--threshold", type=float, default=SimilarityConfig.threshold)
    add(
        "decontaminate",
        "remove documents that hold benchmark items",
        _decontaminate,
    ).add_argument(
        "--benchmark", required=True, help="Parquet rows of item_id and text"
    )

    encode = add(
        "encode",
        "turn texts into ids",
        lambda docs, given: encode_documents(docs, given.tokenizer),
    )
    decode = add(
        "decode",
        "turn ids into texts",
        lambda ids, given: decode_documents(ids, given.tokenizer),
    )
    pack = add(
        "pack",
        "write compressed files of token ids",
        lambda docs, given: write_token_files(
            docs, given.output, given.tokenizer, given.end_id
        ),
    )
    pack.add_argument(
        "--end-id", type=int, required=True, help="the id after each document"
    )
    for command in (encode, decode, pack):
        command.add_argument(
            "--tokenizer", required=True, help="path of a tokenizer.json"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the operator selected on the command line."""
    args = build_parser().parse_args(argv)
    spark = open_session(f"presslake.llm {args.operator}")
    result = args.apply(spark.read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)


def _decontaminate(docs: DataFrame, given: argparse.Namespace) -> DataFrame:
    return drop_contaminated(docs, docs.sparkSession.read.parquet(given.benchmark))
