"""linkweave: link analysis of wiki page dumps on Spark.

The package splits multi-line XML dumps into page records, separates real
articles from stubs, redirects and disambiguation pages, extracts the link
graph and category memberships, and ranks pages by their links, globally or
biased toward topics. Every step is a DataFrame function made of Spark's
built-in expressions, so the same code runs on one machine or a cluster.

Modules:

- ``sources``: readers of dumps, page lines, link, category and seed files,
  and the matching writers.
- ``functions``: column expressions (trimming, page flags, link and category
  extraction).
- ``operators``: DataFrame operators (page splitting and parsing, link graph,
  categories, ranking, top-k, graph statistics, revisions, estimates).
- ``plans``: the end-to-end jobs, taking paths, and the named reports over a
  folder of input tables.
- ``streaming``: the dump splitter and namespace counts as streaming jobs.
"""

__version__ = "0.1.0"
