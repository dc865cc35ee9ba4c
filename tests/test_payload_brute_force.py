"""XML payload jobs on the real tables against a DOM-based evaluation of their rules."""

from __future__ import annotations

import os
from collections import Counter
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

from reportkit.plans import payloads as PP


def bodies(sf):
    rows = pq.read_table(os.path.join(sf, "api_payloads.parquet"), columns=["payload_id", "xml_body"]).to_pylist()
    return [(r["payload_id"], r["xml_body"]) for r in rows if r["xml_body"] is not None]


def parse(text):
    try:
        return minidom.parseString(text.encode())
    except ExpatError:
        return None


def text_of(node):
    if node is None:
        return None
    out = []
    for child in node.childNodes:
        if child.nodeType in (child.TEXT_NODE, child.CDATA_SECTION_NODE):
            out.append(child.data)
        elif child.nodeType == child.ELEMENT_NODE:
            out.append(text_of(child))
    return "".join(out)


def elements(node, depth=0):
    yield depth, node
    for child in node.childNodes:
        if child.nodeType == child.ELEMENT_NODE:
            yield from elements(child, depth + 1)


def test_first_tag_text(spark, sf001):
    expected = {}
    for pid, body in bodies(sf001):
        doc = parse(body)
        if doc is None:
            expected[pid] = (False, None)
            continue
        found = doc.documentElement.getElementsByTagName("status")
        expected[pid] = (True, text_of(found[0]) if found.length else None)
    got = {r.payload_id: (r.well_formed, r.value) for r in PP.xml_first_tag_text(spark, sf001).collect()}
    assert got == expected


def test_element_walk(spark, sf001):
    expected = []
    for pid, body in bodies(sf001):
        doc = parse(body)
        if doc is None:
            expected.append((pid, 0, None, None, None, "malformed"))
            continue
        for pos, (depth, el) in enumerate(elements(doc.documentElement), start=1):
            attrs = tuple(sorted((k, v) for k, v in el.attributes.items()))
            expected.append((pid, pos, depth, el.tagName, attrs, None))
    got = [(r.payload_id, r.position, r.depth, r.tag,
            None if r.attributes is None else tuple(sorted(r.attributes.items())), r.error)
           for r in PP.xml_element_walk(spark, sf001).collect()]
    assert Counter(got) == Counter(expected)


def test_vendor_records(spark, sf001):
    expected, malformed = [], []
    for pid, body in bodies(sf001):
        doc = parse(body)
        if doc is None:
            malformed.append(pid)
            continue
        root = doc.documentElement
        status = None
        for op in [c for c in root.childNodes if c.nodeType == c.ELEMENT_NODE and c.tagName == "operation"][:1]:
            for res in [c for c in op.childNodes if c.nodeType == c.ELEMENT_NODE and c.tagName == "result"][:1]:
                st = [c for c in res.childNodes if c.nodeType == c.ELEMENT_NODE and c.tagName == "status"]
                status = text_of(st[0]) if st else None
        for pos, v in enumerate(root.getElementsByTagName("VENDOR"), start=1):
            kids = {c.tagName: c for c in reversed(v.childNodes) if c.nodeType == c.ELEMENT_NODE}
            email = v.getElementsByTagName("EMAIL1")
            rid = v.getAttribute("id") if v.hasAttribute("id") else None
            expected.append((pid, pos, int(rid) if rid and rid.strip().lstrip("-").isdigit() else None,
                             text_of(kids.get("VENDORID")), text_of(kids.get("NAME")),
                             text_of(email[0]) if email.length else None, status))
    got = [tuple(r) for r in PP.api_vendor_records(spark, sf001).collect()]
    assert Counter(got) == Counter(expected)
    assert sorted(r.payload_id for r in PP.api_vendor_quarantine(spark, sf001).collect()) == sorted(malformed)
