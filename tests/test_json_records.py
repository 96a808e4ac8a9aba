"""Raw JSON files of both forms, cut into splits at every possible place."""

import json
import random

import pytest

from reelsmith.sources.json_records import read_json_records

# Made-up records with everything that could mislead a search for their ends.
TRICKY = [
    {"title": "A } B", "n": 1}, {}, {"quote": 'say "}{" \\', "deep": {"a": [{"b": {}}, {}]}}, {"é{": "ü}\n{", "list": [1, None, "]["]},
    {"long": "{" * 90 + '"' * 7}, {"": {"": {}}},
]


def write(path, records, form, rng=random.Random(0)):
    texts = [json.dumps(r, ensure_ascii=rng.random() < 0.5) for r in records]
    if form == "array":
        path.write_text("[" + rng.choice([",", " ,\n "]).join(texts) + rng.choice(["]", "\n]\n"]), encoding="utf-8")
    else:
        path.write_text(rng.choice(["\n", "\r\n", "\n\n"]).join(texts) + rng.choice(["", "\n"]), encoding="utf-8")


def read(spark, path, split_bytes):
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        return [(r.rec_pos, json.loads(r.body)) for r in read_json_records(spark, str(path)).orderBy("rec_pos").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("split_bytes", [23, 61, 300, 1_000_000])
def test_numbers_have_no_gaps_wherever_files_are_split(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    expected = []
    for name, form, n in (("a.json", "array", 9), ("b.json", "lines", 12), ("c.json", "array", 0), ("d.json", "lines", 0), ("e.json", "array", 7)):
        records = [rng.choice(TRICKY) for _ in range(n)]
        write(tmp_path / name, records, form, rng)
        expected += records
    assert read(spark, tmp_path, split_bytes) == list(enumerate(expected))


@pytest.mark.parametrize("text", [
    '[{"a": 1}, {"a": ', '[{"a": 1}, {"a": 2}', '[{"a": 1}', '[{"a": 1},]', '[{"a": 1} {"a": 2}]', '[{"a": 1}, 7]', '[{"a": 1}]]', '[',
    '{"a": 1}\n{"a": "cut', '{"a": 1}\n{"a": "cut\n{"a": "b"}', '{"a": 1\n{"a": 2}', '{"a": 1}{"a": 2}', '{"a": 1}\nnull', '{"a":\n1}',
    '{"a": 1}\n}', '{"a": NaN}', '{"a" 1}', '{"a": 1}\n{"b": {"c": 2}',
])
def test_broken_files_fail(spark, tmp_path, text):
    write(tmp_path / "a.json", TRICKY, "lines")
    (tmp_path / "b.json").write_text(text)
    for split_bytes in (11, 1_000_000):
        with pytest.raises(Exception, match="malformed|JSON"):
            read(spark, tmp_path, split_bytes)
