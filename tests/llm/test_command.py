"""Tests for the corpus reports CLI."""

from tests.support import assert_same_rows, get_sample_dir
from trendmood.llm.__main__ import REPORTS, main
from trendmood.sources.outputs import read_result


def test_cli_writes_report_to_output_dir(spark, tmp_path):
    data_dir = get_sample_dir("sf0.001")
    main(["chat_perspectives", "--data", data_dir, "--output", str(tmp_path)])
    expected = REPORTS["chat_perspectives"](spark, data_dir)
    assert_same_rows(read_result(spark, str(tmp_path)), expected)
