"""Plain-Python models of the workload's rules, for brute-force comparison."""

from __future__ import annotations

CTRL = "".join(chr(c) for c in range(0x21))


def split_records(lines_by_file: dict[str, list[tuple[int, str]]]):
    """Line-by-line page cutter: yields (file, end_line, start_line, record, xml)."""
    out = []
    for file, rows in lines_by_file.items():
        rows = sorted(dict(rows).items())
        buf, orig, start = None, None, None
        for no, line in rows:
            t = line.strip(CTRL)
            if buf is None:
                if t == "<page>":
                    buf, orig, start = [t], [line], no
                elif t == "</page>":
                    out.append((file, no, None, t, line))
            else:
                buf.append(t)
                orig.append(line)
                if t == "</page>":
                    out.append((file, no, start, "".join(buf), "\n".join(orig)))
                    buf, orig, start = None, None, None
    return out


def link_targets(text: str) -> set[str]:
    """Scanner for ``[[...]]`` links by the workload's rules."""
    out, i = set(), 0
    while True:
        a = text.find("[[", i)
        if a < 0:
            return out
        b = text.find("]]", a + 2)
        if b < 0:
            return out
        span = text[a + 2:b]
        i = b + 2
        if span == "" or ":" in span:
            continue
        span = span.split("|", 1)[0].split("#", 1)[0]
        if span == "":
            continue
        out.add(span.replace("\n", "").replace("\r", ""))


def category_names(text: str) -> set[str]:
    """Scanner for ``[[Category:...]]`` memberships by the workload's rules."""
    out, i, opener = set(), 0, "[[Category:"
    while True:
        a = text.find(opener, i)
        if a < 0:
            return out
        b = text.find("]]", a + len(opener))
        if b < 0:
            return out
        span = text[a + len(opener):b]
        i = b + 2
        if span == "":
            continue
        p = span.find("|")
        if p > 0:
            span = span[:p]
        out.add(span.replace("\n", "").replace("\r", ""))


def rank_rounds(edges: set[tuple[str, str]], w: float, rounds: int,
                seeds: set[str] | None = None) -> list[dict[str, float]]:
    """The unnormalized rank recurrence; returns the rank dict of every round."""
    deg: dict[str, int] = {}
    for s, _ in edges:
        deg[s] = deg.get(s, 0) + 1
    ranks = {s: 0.0 for s in deg}
    history = [dict(ranks)]
    for _ in range(rounds):
        mass: dict[str, float] = {}
        for s, d in edges:
            if s in ranks:
                mass[d] = mass.get(d, 0.0) + ranks[s] / deg[s]
        b = (lambda v: w) if seeds is None else (lambda v: w if v in seeds else 0.0)
        ranks = {v: b(v) + (1 - w) * m for v, m in mass.items()}
        history.append(dict(ranks))
    return history


def parse_record(rec: str):
    """Independent page parser: (title, ns, page_id, revisions, text) or None."""
    import xml.etree.ElementTree as ET

    if rec.count("</page>") != 1:
        return None
    try:
        root = ET.fromstring(rec)
    except ET.ParseError:
        return None
    if root.tag != "page":
        return None

    def child(el, tag):
        c = el.find(tag)
        return None if c is None else (c.text or "")

    revs = []
    for r in root.findall("revision"):
        rid = child(r, "id")
        revs.append((int(rid) if rid and rid.strip().isdigit() else None,
                     child(r, "timestamp"), child(r, "text") or ""))
    pid = child(root, "id")
    return (child(root, "title") or "", child(root, "ns") or "",
            int(pid) if pid and pid.strip().isdigit() else None, revs,
            "".join(t for _, _, t in revs))


def is_stub(t: str) -> bool:
    low = t.lower()
    return "stub}}" in low or "wikipedia:stub" in low


def is_redirect(t: str) -> bool:
    return "#redirect" in t.lower()


def is_disambiguation(t: str) -> bool:
    import re

    return re.search(r"\{\{disambig[A-Za-z0-9_]*\}\}", t.lower()) is not None


def is_loose(t: str) -> bool:
    return not (is_stub(t) or is_redirect(t) or is_disambiguation(t))


def is_strict(ns: str, t: str) -> bool:
    return ns == "0" and t != "" and is_loose(t)
