"""Jobs over text files: dumps, page lines, link, category and seed files."""

from __future__ import annotations

import gzip
import os

import pyspark.sql.functions as F
import pytest
from linkweave.plans import dump_reports, link_reports
from linkweave.sources import tables


def _write_files(df, folder, name_col="file", line_col="line", gz=False, subdir_col=None):
    files = {}
    for r in df.collect():
        key = (r[subdir_col] if subdir_col else None, os.path.basename(r[name_col]))
        files.setdefault(key, []).append((r.line_no, r[line_col]))
    for (sub, name), rows in files.items():
        d = os.path.join(folder, sub) if sub else folder
        os.makedirs(d, exist_ok=True)
        body = "\n".join(line for _, line in sorted(dict(rows).items())) + "\n"
        if gz:
            with gzip.open(os.path.join(d, name + ".gz"), "wt", encoding="utf-8") as fh:
                fh.write(body)
        else:
            with open(os.path.join(d, name), "w", encoding="utf-8", newline="") as fh:
                fh.write(body)


@pytest.fixture(scope="module")
def files(spark, sf01, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("inputs"))
    _write_files(tables.dump_lines(spark, sf01), f"{root}/dump")
    _write_files(tables.page_lines(spark, sf01), f"{root}/page_lines", line_col="xml")
    _write_files(tables.link_lines(spark, sf01), f"{root}/links", gz=True)
    _write_files(tables.adjacency_lines(spark, sf01), f"{root}/adjacency")
    _write_files(tables.category_lines(spark, sf01), f"{root}/categories")
    _write_files(tables.topic_pages(spark, sf01), f"{root}/seeds", subdir_col="topic")
    return root


def _text(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def link_reports_page_articles(spark, folder):
    from linkweave.plans import page_reports

    return page_reports.page_lines_to_articles(spark, folder).collect()


def test_command_line(spark, sf01, files, scratch):
    from linkweave.__main__ import main

    out = main(["category-counts", f"{files}/categories", f"{scratch}/counts"])
    assert out["categories"] == link_reports.category_counts(spark, sf01).count()
