"""Command-line interface for the corpus operators: ``python -m viewtide.llm JOB``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from viewtide.llm.chat_format import chat_formatting
from viewtide.llm.cross_entropy import lm_scoring
from viewtide.llm.decontamination import benchmark_decontamination
from viewtide.llm.language_id import language_id
from viewtide.llm.licenses import license_scan
from viewtide.llm.line_dedup import line_dedup
from viewtide.llm.piece_coding import sentencepiece_encoding
from viewtide.llm.quality import quality_rules
from viewtide.llm.simhash import simhash_near_dedup
from viewtide.llm.substring_dedup import substring_dedup
from viewtide.session import build_session
from viewtide.storage.results import write_table

JOBS = {
    "decontaminate": benchmark_decontamination,
    "identify-languages": language_id,
    "dedup-lines": line_dedup,
    "encode": sentencepiece_encoding,
    "format-chats": chat_formatting,
    "assess-quality": quality_rules,
    "score": lm_scoring,
    "group-near-duplicates": simhash_near_dedup,
    "dedup-passages": substring_dedup,
    "scan-licenses": license_scan,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="viewtide.llm")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        command = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
        command.add_argument(
            "--input", required=True, help="folder of the corpus tables"
        )
        command.add_argument("--output", required=True, help="folder of the result")
    options = parser.parse_args(argv)
    spark = build_session(f"viewtide {options.job}")
    write_table(JOBS[options.job](spark, options.input), options.output)


if __name__ == "__main__":
    main()
