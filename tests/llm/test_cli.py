from __future__ import annotations

from lapsewatch import cli
from lapsewatch.llm import jobs


def test_help_lists_all_corpus_jobs():
    help_text = cli.build_parser([jobs]).format_help()
    assert len(cli.discover_jobs([jobs])) == 10 and all(
        name in help_text for name in cli.discover_jobs([jobs])
    )
