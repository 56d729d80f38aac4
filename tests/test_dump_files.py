"""Records cut while dump files are read, against a line-by-line model. Damaged dumps are made up."""

from __future__ import annotations

import bz2
import random
from collections import Counter

import pytest

from linkweave.sources.dump_files import read_dump_records
from tests import models

PIECES = ["<page>", "<page>", "  <page>\r", "</page>", "</page>", "\t</page> ", "<title>A</title>", "  two  words ", "", " \t",
          "x<page>", "<page>x", "</page>x", "y </page>", "<page></page>", "</page><page>", "a\rb", "é　"]


def _wanted(texts: dict[str, str]) -> Counter:
    lines = {name: list(enumerate(text.split("\n"), 1)) for name, text in texts.items()}
    return Counter((name, record) for name, _, _, record, _ in models.split_records(lines))


def _found(spark, path: str) -> Counter:
    rows = read_dump_records(spark, path).collect()
    assert len({(r.file, r.record_id) for r in rows}) == len(rows)
    return Counter((r.file.rsplit("/", 1)[-1], r.record) for r in rows)


@pytest.mark.parametrize("part_bytes", ["40", "700", "128m"])
def test_damaged_dumps_match_the_line_model(spark, tmp_path, part_bytes):
    rng, texts = random.Random(3), {}
    for i in range(40):
        lines = []
        for _ in range(rng.randrange(12)):
            page = ["  <page>", f"    <title>T{rng.randrange(99)}</title>", "  text", "  </page>"]
            lines += page if rng.random() < 0.6 else rng.choices(PIECES, k=rng.randrange(6))
        texts[f"d{i}.xml"] = "\n".join(lines) + rng.choice(["", "\n"])
    texts |= {"empty.xml": "", "closer.xml": "\n</page>\n", "bare.xml": "<page>\nx\n</page>"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        assert _found(spark, str(tmp_path)) == _wanted(texts)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_compressed_dump(spark, tmp_path):
    text = "<mediawiki>\n" + "".join(f"<page>\n <title>{i}</title>\n</page>\n" for i in range(500)) + "</mediawiki>\n"
    (tmp_path / "d.xml.bz2").write_bytes(bz2.compress(text.encode()))
    assert _found(spark, str(tmp_path)) == _wanted({"d.xml.bz2": text})


def test_page_text_is_not_shuffled(spark, tmp_path):
    text = "<mediawiki>\n" + "".join(f"<page>\n <title>{i}</title>\n</page>\n" for i in range(500))
    (tmp_path / "d.xml").write_text(text)
    plan = read_dump_records(spark, str(tmp_path)).where("record_id >= 0")._jdf.queryExecution().executedPlan().toString()
    whole = plan.split("LeftAnti")[0]
    assert "Exchange hashpartitioning" not in whole and "BroadcastHashJoin" in plan
