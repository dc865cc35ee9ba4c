"""JSON fields, XML parsing and export, Base64."""

from __future__ import annotations

import base64

from pyspark.sql import functions as F

from reportkit.operators import payloads as PL


def test_json_fields_top_level_only(spark):
    # Made-up token bodies for the test.
    df = spark.createDataFrame([(1, '{"token":"a","expires_in":3600}'), (2, '{"data":{"token":"b"},"token":null}'),
                                (3, '{"token": "tk_23'), (4, '{"error":"x"}'), (5, None)], "id long, j string")
    out = {r.id: (r.token, r.expires_in) for r in PL.extract_json_fields(
        df, "j", {"token": "string", "expires_in": "bigint"}, keep=["id"]).collect()}
    assert out == {1: ("a", 3600), 2: (None, None), 3: (None, None), 4: (None, None)}


def test_first_tag_text(spark):
    df = spark.createDataFrame([(1, "<r><a><id>S1</id></a><id>S2</id></r>"), (2, "<r/>"), (3, "<r><id></id></r>"),
                                (4, "<r><a>"), (5, "<id>root</id>"), (6, "<r><id>a &amp; b</id></r>")], "k long, x string")
    out = {r.k: (r.well_formed, r.value) for r in PL.xml_first_tag_text(df, "k", "x", "id").collect()}
    assert out == {1: (True, "S1"), 2: (True, None), 3: (True, ""), 4: (False, None), 5: (True, None),
                   6: (True, "a & b")}


def test_element_walk(spark):
    df = spark.createDataFrame([(1, '<r a="1"><b><c x="&amp;"/></b><d/></r>'), (2, "<r>")], "k long, x string")
    rows = PL.explode_xml_elements(df, "k", "x").orderBy("k", "position").collect()
    assert [(r.position, r.depth, r.tag, r.attributes) for r in rows if r.k == 1] == [
        (1, 0, "r", {"a": "1"}), (2, 1, "b", {}), (3, 2, "c", {"x": "&"}), (4, 1, "d", {})]
    bad = [r for r in rows if r.k == 2]
    assert len(bad) == 1 and (bad[0].position, bad[0].tag, bad[0].error) == (0, None, "malformed")


def test_xml_records_and_quarantine(spark):
    body = ('<response><operation><result><status>success</status><data>'
            '<VENDOR id="7"><VENDORID>V7</VENDORID><NAME>A &amp; B</NAME><C><NAME>n</NAME><EMAIL1>e@x</EMAIL1></C>'
            '</VENDOR><VENDOR id="8"/></data></result></operation></response>')
    df = spark.createDataFrame([(1, body), (2, "<response><oper")], "k long, x string")
    recs, quarantine = PL.xml_records(df, "k", "x", "VENDOR", attr={"rec": "id"},
                                      children={"vid": "VENDORID", "name": "NAME"}, descendants={"email": "EMAIL1"},
                                      paths={"status": "operation/result/status"})
    rows = recs.orderBy("position").collect()
    assert [(r.position, r.rec, r.vid, r.name, r.email, r.status) for r in rows] == [
        (1, "7", "V7", "A & B", "e@x", "success"), (2, "8", None, None, None, "success")]
    assert [r.k for r in quarantine.collect()] == [2]


def test_xml_export_escapes_and_skips_nulls(spark):
    df = spark.createDataFrame([(1, None, 'A&B <"x">', "", None, None)], "id long, co string, name string, st string, "
                                                                         "phone string, email string")
    doc = PL.xml_document("account", {"id": F.col("id"), "company": F.col("co")},
                          [PL.xml_element("name", F.col("name")), PL.xml_element("status", F.col("st")),
                           PL.xml_parent("contact", [PL.xml_element("phone", F.col("phone")),
                                                     PL.xml_element("email", F.col("email"))])])
    assert df.select(doc.alias("x")).first().x == \
        '<account id="1"><name>A&amp;B &lt;&quot;x&quot;&gt;</name><status></status></account>'


def test_base64_one_line(spark):
    payload = bytes(range(100))
    df = spark.createDataFrame([(bytearray(payload),), (bytearray(b""),), (bytearray(bytes(range(256)) * 4),)], "c binary")
    out = [r.e for r in df.select(PL.base64_one_line("c").alias("e")).collect()]
    assert len(out[0]) == 136 and "\n" not in out[0] and base64.b64decode(out[0]) == payload
    assert out[1] == ""
    assert base64.b64decode(out[2]) == bytes(range(256)) * 4 and "\r" not in out[2]


def test_strict_json_parse(spark):
    from reportkit.functions.jsontext import is_object, parse_json_strict
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1}\n{"a":2}', '{"a":1} junk', '[1,2]', "", "   ", '{"a', "5 6", '"s"']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [(r.ok, r.obj) for r in df.select(parse_json_strict("t").isNotNull().alias("ok"),
                                            is_object(parse_json_strict("t")).alias("obj")).collect()]
    assert out == [(True, True), (True, True), (False, False), (False, False), (True, False), (False, False),
                   (False, False), (False, False), (False, False), (True, False)]


def test_element_walk_children_only(spark):
    df = spark.createDataFrame([(1, "<r><a><b/></a><c/></r>"), (2, "<r")], "k long, x string")
    rows = PL.explode_xml_elements(df, "k", "x", children_only=True).orderBy("k", "position").collect()
    assert [(r.k, r.tag, r.depth) for r in rows] == [(1, "a", 1), (1, "c", 1), (2, None, None)]


def test_elements_in_a_namespace(spark):
    body = '<r xmlns="urn:a" xmlns:b="urn:b"><b:status b:x="1" y="2">ok</b:status><status b:x="1" x="2"/></r>'
    df = spark.createDataFrame([(1, body)], "k int, x string")
    assert PL.xml_first_tag_text(df, "k", "x", "status").first().value == "ok"
    walked = PL.explode_xml_elements(df, "k", "x").orderBy("position").collect()
    assert [(r.tag, r.attributes) for r in walked] == [
        ("r", {}), ("status", {"x": "1", "y": "2"}), ("status", {"{urn:b}x": "1", "x": "2"})]
