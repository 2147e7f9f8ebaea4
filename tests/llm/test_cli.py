"""Tests for the training-data operator CLI. All documents are synthetic."""

import pytest

from presslake.llm import cli
from presslake.llm.queries import BYTE_TOKENIZER
from presslake.llm.tables import tokenizer_path
from presslake.llm.token_files import read_token_files
from presslake.session import RUNTIME_DEFAULTS
from tests.llm.support import random_sentence, write_table
from tests.support import collect_sorted_rows, settings, collect_values


def test_operators_chain_through_output_directories(spark, tmp_path):
    write_table(tmp_path, "documents", [(1, random_sentence(1, 60)), (2, "Too short.")])
    tokenizer_option = f"--tokenizer {tokenizer_path(BYTE_TOKENIZER)}"
    with settings(spark, RUNTIME_DEFAULTS):
        for command in (
            "quality ~/documents.parquet ~/clean",
            f"encode ~/clean ~/ids {tokenizer_option}",
            f"decode ~/ids ~/texts {tokenizer_option}",
            f"pack ~/texts ~/packed {tokenizer_option} --end-id 2",
        ):
            cli.main(command.replace("~", str(tmp_path)).split())
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/texts")) == [
        (1, random_sentence(1, 60))
    ]
    assert collect_values(read_token_files(spark, f"{tmp_path}/packed"), "doc_id") == [
        1
    ]


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["decontaminate", "in", "out"])
    assert "--benchmark" in capsys.readouterr().err
