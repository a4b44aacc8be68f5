"""Raw period files and stored quality suites, on files made up for the tests."""

import pytest
from sabana.plans import quality_suites as Q
from sabana.sources.stores import stored_database


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ('[{"name": "a", "type": "not_null", "columns": ["v"]}, {"name": "b", "type": "regex", "columns": ["v"]}]', "suite.json, rule 2: unknown type 'regex'"),
        ('[{"name": "a", "type": "between", "columns": ["v"], "max": 3}]', "rule 1: unknown field 'max'"),
        ('[{"name": "a", "type": "pair_ge", "columns": ["v"]}]', "rule 1: type 'pair_ge' needs more columns"),
        ("[{", "not a JSON file"),
    ],
)
def test_faulty_suites_are_refused(spark, tmp_path, text, message):
    (tmp_path / "suite.json").write_text(text)
    with pytest.raises(Q.SuiteError, match=message.replace("[", r"\[")):
        Q.read_suite(spark, str(tmp_path / "suite.json"))
