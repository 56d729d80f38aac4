"""Command line: run one job over files, e.g. with ``spark-submit``.

    spark-submit --py-files linkweave.zip linkweave/__main__.py split-dump DUMP_GLOB OUT
    python -m linkweave global-ranks DUMP_GLOB WORK OUT --rounds 10 --reset 0.15

Every job prints its counters as one JSON line.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from linkweave.plans import jobs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="linkweave", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    def add(name, *args, **opts):
        s = sub.add_parser(name)
        for a in args:
            s.add_argument(a)
        for o, kw in opts.items():
            s.add_argument(f"--{o.replace('_', '-')}", **kw)
        return s

    add("split-dump", "dump", "out")
    add("filter-page-lines", "input", "out", quarantine=dict(default=None),
        fail_on_malformed=dict(action="store_true"))
    add("filter-dump", "dump", "out", quarantine=dict(default=None))
    add("link-files", "dump", "out", quarantine=dict(default=None), rejects=dict(default=None))
    add("global-ranks", "dump", "work", "out", rounds=dict(type=int, default=10),
        reset=dict(type=float, default=0.15))
    add("category-files", "dump", "memberships", "counts")
    add("category-topic-ranks", "dump", "work", "out", setting_id=dict(type=int, default=0),
        topics=dict(required=True), rounds=dict(type=int, default=10),
        reset=dict(type=float, default=0.15))
    add("link-file-ranks", "links", "out", work=dict(default=None),
        rounds=dict(type=int, default=10), reset=dict(type=float, default=0.15))
    add("domain-ranks", "links", "seeds", "out", work=dict(default=None),
        rounds=dict(type=int, default=10), reset=dict(type=float, default=0.15),
        fail_on_missing_tab=dict(action="store_true"))
    add("tab-to-delimited", "links", "out", rejects=dict(default=None))
    add("category-counts", "categories", "out")
    add("upsert-dump", "dump", "pages", "links", quarantine=dict(default=None))
    add("rank-updates", "dump", "pages", "links", "out", ranks=dict(default=None), quarantine=dict(default=None))
    add("index-titles", "dump", "index")
    add("index-words", "dump", "index")
    add("answer-saved-ranks", "ranks", "titles", "out", k=dict(type=int, default=20))
    rank_layout = dict(choices=("delimited", "tab"), default="delimited")
    add("top-ranks", "ranks", "out", k=dict(type=int, default=20), layout=rank_layout)
    add("look-up-ranks", "ranks", "titles", "out", layout=rank_layout)
    return p


def main(argv: list[str] | None = None) -> dict:
    a = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"linkweave {a.job}").getOrCreate()
    if a.job == "split-dump":
        out = jobs.split_dump(spark, a.dump, a.out)
    elif a.job == "filter-page-lines":
        out = jobs.filter_page_lines(spark, a.input, a.out, quarantine_path=a.quarantine,
                                     fail_on_malformed=a.fail_on_malformed)
    elif a.job == "filter-dump":
        out = jobs.filter_dump(spark, a.dump, a.out, quarantine_path=a.quarantine)
    elif a.job == "link-files":
        out = jobs.dump_to_link_files(spark, a.dump, a.out, quarantine_path=a.quarantine,
                                      rejects_path=a.rejects)
    elif a.job == "global-ranks":
        out = jobs.dump_to_global_ranks(spark, a.dump, a.work, a.out, rounds=a.rounds,
                                        reset_weight=a.reset)
    elif a.job == "category-files":
        out = jobs.dump_to_category_files(spark, a.dump, a.memberships, a.counts)
    elif a.job == "category-topic-ranks":
        setting = {"setting_id": a.setting_id, "topics": a.topics, "rounds": a.rounds,
                   "reset_weight": a.reset}
        out = jobs.dump_to_category_topic_ranks(spark, a.dump, a.work, a.out, setting)
    elif a.job == "link-file-ranks":
        out = jobs.link_files_to_global_ranks(spark, a.links, a.out, rounds=a.rounds,
                                              reset_weight=a.reset, work_path=a.work)
    elif a.job == "domain-ranks":
        out = jobs.domain_topic_ranks(spark, a.links, a.seeds, a.out, rounds=a.rounds,
                                      reset_weight=a.reset, work_path=a.work,
                                      fail_on_missing_tab=a.fail_on_missing_tab)
    elif a.job == "tab-to-delimited":
        out = jobs.tab_to_delimited_links(spark, a.links, a.out, rejects_path=a.rejects)
    elif a.job == "upsert-dump":
        out = jobs.upsert_dump(spark, a.dump, a.pages, a.links, quarantine_path=a.quarantine)
    elif a.job == "rank-updates":
        out = jobs.rank_updates(spark, a.dump, a.pages, a.links, a.out, ranks_path=a.ranks, quarantine_path=a.quarantine)
    elif a.job == "index-titles":
        out = jobs.index_titles(spark, a.dump, a.index)
    elif a.job == "index-words":
        out = jobs.index_words(spark, a.dump, a.index)
    elif a.job == "answer-saved-ranks":
        out = jobs.answer_saved_ranks(spark, a.ranks, a.titles, a.out, k=a.k)
    elif a.job == "top-ranks":
        out = jobs.top_saved_ranks(spark, a.ranks, a.out, k=a.k, layout=a.layout)
    elif a.job == "look-up-ranks":
        out = jobs.look_up_saved_ranks(spark, a.ranks, a.titles, a.out, layout=a.layout)
    else:
        out = jobs.category_counts_file(spark, a.categories, a.out)
    print(json.dumps(out))
    return out


if __name__ == "__main__":
    main()
