"""DuckDB SQL that states what some reports return, for cross-checking.

Each statement reads the input tables registered as views under their
names (``link_lines``, ``adjacency_lines``, ``category_lines``,
``topic_pages``, ``rank_settings``) and returns the report's columns. Rank
statements spell out every round as one CTE, built by :func:`_rank_ctes`.
Reports over XML dumps have no statement here: DuckDB has no XML reader.
"""

from __future__ import annotations

# Tab layout: source before the first tab; non-empty fields after it, each
# losing one leading [[ and one trailing ]].
TAB_EDGES = r"""
tab_fields AS (
  SELECT substr(line, 1, instr(line, chr(9)) - 1) AS src,
         unnest(list_filter(string_split(substr(line, instr(line, chr(9)) + 1), chr(9)),
                            lambda x: x <> '')) AS fld
  FROM link_lines WHERE instr(line, chr(9)) > 0),
tab_heads AS (
  SELECT src, CASE WHEN starts_with(fld, '[[') THEN substr(fld, 3) ELSE fld END AS rest
  FROM tab_fields),
edges AS (
  SELECT DISTINCT src,
         CASE WHEN length(rest) >= 2 AND ends_with(rest, ']]')
              THEN substr(rest, 1, length(rest) - 2) ELSE rest END AS dst
  FROM tab_heads)
"""

# Delimited layout over a table ``t``: key before the first ':::', items
# split at '---' with empty pieces dropped.
def _delimited(table: str, name: str, key: str, item: str) -> str:
    return f"""
{name} AS (
  SELECT DISTINCT {key}, {item} FROM (
    SELECT substr(line, 1, instr(line, ':::') - 1) AS {key},
           unnest(list_filter(string_split(substr(line, instr(line, ':::') + 3), '---'),
                              lambda x: x <> '')) AS {item}
    FROM {table} WHERE instr(line, ':::') > 0))
"""


DELIMITED_EDGES = _delimited("adjacency_lines", "edges", "src", "dst")
MEMBERSHIPS = _delimited("category_lines", "memberships", "title", "category")

SEEDS = r"""
seeds AS (
  SELECT DISTINCT topic,
         CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1)
              ELSE line END AS page
  FROM topic_pages)
"""

SETTINGS_TOPICS = r"""
setting_topics AS (
  SELECT setting_id, CAST(pos AS INTEGER) AS position, topic,
         CAST(rounds AS INTEGER) AS rounds, CAST(reset_weight AS DOUBLE) AS reset_weight
  FROM (SELECT setting_id, rounds, reset_weight,
               unnest(list_filter(string_split(topics, ','), lambda x: x <> '')) AS topic,
               generate_subscripts(list_filter(string_split(topics, ','), lambda x: x <> ''), 1)
                 AS pos
        FROM rank_settings))
"""


def _rank_ctes(rounds: int = 10, w: float = 0.15, topic: bool = False) -> str:
    """CTEs ``deg``, ``wedges`` and ``r0`` .. ``r<rounds>`` over ``edges``.

    With ``topic``, ranks are per (topic, page), seeds come from ``seeds``
    and only seeds receive the reset term.
    """
    w_s = f"CAST({w!r} AS DOUBLE)"
    d_s = f"CAST({1.0 - w!r} AS DOUBLE)"
    parts = ["deg AS (SELECT src, count(*) AS deg FROM edges GROUP BY src)",
             "wedges AS (SELECT edges.src, edges.dst, deg.deg FROM edges JOIN deg USING (src))"]
    if topic:
        parts.append("topics AS (SELECT DISTINCT topic FROM seeds)")
        parts.append("r0 AS (SELECT topics.topic, deg.src AS page, CAST(0 AS DOUBLE) AS rank "
                     "FROM topics CROSS JOIN deg)")
    else:
        parts.append("r0 AS (SELECT src AS page, CAST(0 AS DOUBLE) AS rank FROM deg)")
    for k in range(1, rounds + 1):
        if topic:
            parts.append(
                f"m{k} AS (SELECT r.topic, w.dst AS page, sum(r.rank / w.deg) AS mass "
                f"FROM r{k - 1} r JOIN wedges w ON r.page = w.src GROUP BY r.topic, w.dst)")
            parts.append(
                f"r{k} AS (SELECT m.topic, m.page, (CASE WHEN s.page IS NULL THEN "
                f"CAST(0 AS DOUBLE) ELSE {w_s} END) + {d_s} * m.mass AS rank "
                f"FROM m{k} m LEFT JOIN seeds s ON m.topic = s.topic AND m.page = s.page)")
        else:
            parts.append(
                f"r{k} AS (SELECT w.dst AS page, {w_s} + {d_s} * sum(r.rank / w.deg) AS rank "
                f"FROM r{k - 1} r JOIN wedges w ON r.page = w.src GROUP BY w.dst)")
    return ",\n".join(parts)


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


QUERIES: dict[str, str] = {
    "read_tab_links": _with(TAB_EDGES) + "SELECT src, dst FROM edges",
    "read_delimited_links": _with(DELIMITED_EDGES) + "SELECT src, dst FROM edges",
    "read_category_lines": _with(MEMBERSHIPS) + "SELECT title, category FROM memberships",
    "read_seed_lists": _with(SEEDS) + "SELECT topic, page FROM seeds",
    "parse_topic_settings": _with(SETTINGS_TOPICS)
    + "SELECT setting_id, position, topic, rounds, reset_weight FROM setting_topics",
    "out_degrees": _with(TAB_EDGES)
    + "SELECT src, count(*) AS out_degree FROM edges GROUP BY src",
    "out_degree_histogram": _with(TAB_EDGES)
    + "SELECT out_degree, count(*) AS n_sources FROM "
      "(SELECT src, count(*) AS out_degree FROM edges GROUP BY src) GROUP BY out_degree",
    "link_graph_stats": _with(TAB_EDGES) + """
SELECT (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(DISTINCT src) FROM edges) AS n_sources,
       (SELECT count(*) FROM (SELECT src FROM edges UNION SELECT dst FROM edges)) AS n_nodes,
       (SELECT count(*) FROM (SELECT DISTINCT src FROM edges
                              WHERE src NOT IN (SELECT dst FROM edges))) AS n_no_inlinks,
       (SELECT count(*) FROM (SELECT DISTINCT dst FROM edges
                              WHERE dst NOT IN (SELECT src FROM edges))) AS n_dangling,
       (SELECT count(*) FROM edges WHERE src = dst) AS n_self_loops""",
    "reciprocal_links": _with(TAB_EDGES) + """
SELECT a.src AS page_a, a.dst AS page_b FROM edges a JOIN edges b
  ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst""",
    "top_linked_titles": _with(TAB_EDGES) + """
SELECT CAST(row_number() OVER (ORDER BY n_in DESC, page) AS INTEGER) AS position, page, n_in
FROM (SELECT dst AS page, count(*) AS n_in FROM edges GROUP BY dst)
ORDER BY n_in DESC, page LIMIT 100""",
    "category_counts": _with(MEMBERSHIPS)
    + "SELECT category, count(*) AS n_pages FROM memberships GROUP BY category",
    "category_cooccurrence": _with(MEMBERSHIPS) + """
SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_pages
FROM memberships a JOIN memberships b ON a.title = b.title AND a.category < b.category
GROUP BY 1, 2""",
    "category_link_flows": _with(DELIMITED_EDGES, MEMBERSHIPS) + """
SELECT f.category AS from_category, t.category AS to_category, count(*) AS n_links
FROM edges e JOIN memberships f ON e.src = f.title JOIN memberships t ON e.dst = t.title
GROUP BY 1, 2""",
    "category_seeds": _with(SETTINGS_TOPICS, MEMBERSHIPS) + """
SELECT DISTINCT s.setting_id, s.topic, m.title AS page
FROM setting_topics s JOIN memberships m ON s.topic = m.category""",
    "split_topic_links": _with(TAB_EDGES, SEEDS) + """
SELECT t.topic, e.src, e.dst, (s.page IS NOT NULL) AS in_topic
FROM edges e CROSS JOIN (SELECT DISTINCT topic FROM seeds) t
LEFT JOIN seeds s ON s.topic = t.topic AND s.page = e.dst""",
    "topic_seed_coverage": _with(TAB_EDGES, SEEDS) + """
SELECT topic, count(*) AS n_seeds,
       count(*) FILTER (WHERE page IN (SELECT src FROM edges)
                           OR page IN (SELECT dst FROM edges)) AS n_in_graph,
       count(*) FILTER (WHERE page IN (SELECT src FROM edges)) AS n_sources,
       count(*) FILTER (WHERE page IN (SELECT dst FROM edges)) AS n_with_inlinks
FROM seeds GROUP BY topic""",
    "delimited_link_lines": _with(TAB_EDGES) + """
SELECT src, n_targets, line,
       (instr(line, ':::') > 0
        AND substr(line, 1, instr(line, ':::') - 1) = src
        AND list_sort(list_distinct(list_filter(
              string_split(substr(line, instr(line, ':::') + 3), '---'),
              lambda x: x <> ''))) = items) AS readable
FROM (SELECT src, count(*) AS n_targets, list_sort(list(dst)) AS items,
             src || ':::' || array_to_string(list_sort(list(dst)), '---') AS line
      FROM edges GROUP BY src)""",
    "global_rank": _with(TAB_EDGES, _rank_ctes()) + "SELECT page, rank FROM r10",
    "rank_contributions": _with(TAB_EDGES, _rank_ctes()) + """
SELECT w.src, w.dst, r.rank / w.deg AS share FROM r10 r JOIN wedges w ON r.page = w.src""",
    "inbound_mass": _with(TAB_EDGES, _rank_ctes()) + """
SELECT w.dst AS page, sum(r.rank / w.deg) AS mass FROM r10 r JOIN wedges w ON r.page = w.src
GROUP BY w.dst""",
    "rank_by_round": _with(TAB_EDGES, _rank_ctes()) + "\nUNION ALL\n".join(
        f"SELECT CAST({k} AS INTEGER) AS round, page, rank FROM r{k}" for k in range(11)),
    "rank_mass_by_round": _with(TAB_EDGES, _rank_ctes()) + "\nUNION ALL\n".join(
        f"SELECT CAST({k} AS INTEGER) AS round, count(*) AS n_pages, "
        f"coalesce(sum(rank), 0) AS rank_sum, coalesce(max(rank), 0) AS rank_max FROM r{k}"
        for k in range(11)),
    "rank_lookup": _with(TAB_EDGES, SEEDS, _rank_ctes()) + """
SELECT p.page, r.rank FROM (SELECT DISTINCT page FROM seeds) p LEFT JOIN r10 r USING (page)""",
    "domain_topic_ranks": _with(TAB_EDGES, SEEDS, _rank_ctes(topic=True))
    + "SELECT topic, page, rank FROM r10",
    "top_pages_per_topic": _with(TAB_EDGES, SEEDS, _rank_ctes(topic=True)) + """
SELECT topic, position, page, rank FROM (
  SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY rank DESC, page)
                     AS INTEGER) AS position, page, rank FROM r10) WHERE position <= 20""",
    "link_files_to_global_ranks": _with(DELIMITED_EDGES, _rank_ctes())
    + "SELECT page, rank FROM r10",
    "category_rank_totals": _with(DELIMITED_EDGES, MEMBERSHIPS, _rank_ctes()) + """
SELECT m.category, count(*) AS n_members, count(r.rank) AS n_ranked,
       coalesce(sum(r.rank), 0) AS rank_sum
FROM memberships m LEFT JOIN r10 r ON m.title = r.page GROUP BY m.category""",
    "category_top_pages": _with(DELIMITED_EDGES, MEMBERSHIPS, _rank_ctes()) + """
SELECT category, position, page, rank FROM (
  SELECT m.category, CAST(row_number() OVER (PARTITION BY m.category
                                             ORDER BY r.rank DESC, m.title) AS INTEGER)
           AS position, m.title AS page, r.rank
  FROM memberships m JOIN r10 r ON m.title = r.page) WHERE position <= 5""",
}
