"""Farm rules from a YAML file."""

import pytest

from gaugeflow import jobs
from gaugeflow.operators.farms import FarmRule
from gaugeflow.sources.rules import read_rules, read_rules_file

RULES = """
# made up for the test
farm_rules:
  - pattern: edge-a
    farm: 10
    owner: someone
  - farm: yes
  - pattern: ""
    farm: " a: 'b' # é "
  - pattern: default
  - just a text
other: 1
"""


def test_texts_are_taken_as_written(spark, tmp_path):
    path = tmp_path / "farm_rules.yaml"
    path.write_text(RULES)
    want = [FarmRule(1, "edge-a", "10"), FarmRule(2, None, "yes"), FarmRule(3, "", " a: 'b' # é "),
            FarmRule(4, "default", None), FarmRule(5, None, None)]
    assert read_rules_file(spark, str(path)) == want
    assert read_rules(spark, str(tmp_path)) == want


@pytest.mark.parametrize("text", ["", "farm_rules: [", "farm_rules: 5", "- a", "rules: []", "\x00", None])
def test_broken_files_give_no_rules(spark, tmp_path, text):
    if text is not None:
        (tmp_path / "farm_rules.yaml").write_text(text)
    assert read_rules(spark, str(tmp_path)) == []


def test_jobs_take_their_rules_from_the_file(spark, tables_dir, tmp_path):
    (tmp_path / "raw_messages.parquet").symlink_to(f"{tables_dir}/raw_messages.parquet")
    farms = jobs.assign_farm(spark, str(tmp_path)).select("farm").distinct()
    assert [r.farm for r in farms.collect()] == ["other"]
    (tmp_path / "farm_rules.yaml").write_text("farm_rules: [{pattern: default, farm: all}]")
    samples = jobs.logs_to_metrics(spark, str(tmp_path)).select("farm").distinct()
    assert sorted(r.farm for r in samples.collect()) == ["all"]
