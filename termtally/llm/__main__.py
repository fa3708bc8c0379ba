"""Apply one corpus operator to a Parquet table, and write its result to a new folder."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termtally.errors import TermTallyError
from termtally.llm.chat_formatting import format_chats
from termtally.llm.decontamination import decontaminate
from termtally.llm.hard_negatives import mine_hard_negatives
from termtally.llm.html_extraction import extract_main_text
from termtally.llm.line_dedup import remove_repeated_lines
from termtally.llm.mixing import mix_sources
from termtally.llm.near_dedup import drop_near_duplicates
from termtally.llm.quality_classifier import fit_quality_model, score_quality
from termtally.llm.quality_rules import filter_quality
from termtally.llm.secret_scan import redact_secrets
from termtally.llm.substring_dedup import remove_repeated_strings
from termtally.llm.token_alignment import align_tokens, map_vocabularies
from termtally.llm.token_files import write_token_files
from termtally.session import build_session
from termtally.sources.corpus import require_table
from termtally.sources.storage import require_absent


def fit_and_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a quality model on labelled documents, and score all documents."""
    return score_quality(docs, fit_quality_model(docs, labels))


# Maps each command to its operator and input table names.
COMMANDS = {
    "extract-text": (extract_main_text, ["pages"]),
    "filter-quality": (filter_quality, ["documents"]),
    "score-quality": (fit_and_score, ["documents", "labels"]),
    "redact-secrets": (redact_secrets, ["documents"]),
    "dedup-documents": (drop_near_duplicates, ["documents"]),
    "dedup-lines": (remove_repeated_lines, ["documents"]),
    "dedup-strings": (remove_repeated_strings, ["documents"]),
    "decontaminate": (decontaminate, ["documents", "benchmark"]),
    "mix": (mix_sources, ["documents"]),
    "write-tokens": (write_token_files, ["documents"]),
    "format-chats": (format_chats, ["conversations"]),
    "mine-negatives": (mine_hard_negatives, ["embeddings"]),
    "align-tokens": (align_tokens, ["documents"]),
    "map-vocabularies": (map_vocabularies, ["documents"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(prog="termtally.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (operator, tables) in COMMANDS.items():
        description = operator.__doc__.replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for argument in [*tables, "output"]:
            subparser.add_argument(argument)
    args = vars(parser.parse_args(argv))
    (operator, tables), output = COMMANDS[args["command"]], args["output"]
    spark = SparkSession.getActiveSession() or build_session()
    try:
        require_absent(spark, output)
        inputs = [require_table(spark, args[table]) for table in tables]
        if operator is write_token_files:
            write_token_files(*inputs, output)
        else:
            operator(*inputs).write.parquet(output)
    except TermTallyError as error:
        print(f"termtally: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
