"""Jobs over API responses: token fields, XML statuses, element walks, vendor
records and Base64 export; and XML export of the account master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportkit.operators import payloads as PL
from reportkit.sources.tables import read_table


def _payloads(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, base_dir, "api_payloads", ["payload_id", *cols])


def json_token_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top-level ``token`` and ``expires_in`` of each JSON response body."""
    return PL.extract_json_fields(_payloads(spark, base_dir, "json_body"), "json_body",
                                  {"token": "string", "expires_in": "bigint"}, keep=["payload_id"])


def xml_first_tag_text(spark: SparkSession, base_dir: str, tag: str = "status") -> DataFrame:
    """Whether each XML response is well-formed, and the text of its first ``status`` element."""
    return PL.xml_first_tag_text(_payloads(spark, base_dir, "xml_body"), "payload_id", "xml_body", tag)


def xml_element_walk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every element of each XML response in document order, with depth, tag and attributes."""
    return PL.explode_xml_elements(_payloads(spark, base_dir, "xml_body"), "payload_id", "xml_body")


def api_vendor_records_with_quarantine(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Vendor records of the XML responses, and the responses that are not well-formed."""
    records, quarantine = PL.xml_records(
        _payloads(spark, base_dir, "xml_body"), "payload_id", "xml_body", "VENDOR",
        attr={"record_no": "id"}, children={"vendor_id": "VENDORID", "name": "NAME"},
        descendants={"email": "EMAIL1"}, paths={"result_status": "operation/result/status"})
    out = records.select("payload_id", "position", F.col("record_no").try_cast("bigint").alias("record_no"),
                         "vendor_id", "name", "email", "result_status")
    return out, quarantine


def api_vendor_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendor records parsed out of the XML responses; malformed bodies give none."""
    return api_vendor_records_with_quarantine(spark, base_dir)[0]


def api_vendor_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """XML responses that are not well-formed, set aside with their bodies."""
    return api_vendor_records_with_quarantine(spark, base_dir)[1]


def upload_content_base64(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded contents as single-line Base64 text."""
    p = _payloads(spark, base_dir, "content").where(F.col("content").isNotNull())
    enc = PL.base64_one_line("content")
    return p.select("payload_id", enc.alias("encoded"), F.length(enc).cast("long").alias("chars"))


def account_xml_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account as one escaped XML document for export."""
    m = read_table(spark, base_dir, "account_master")
    doc = PL.xml_document(
        "account", {"id": F.col("account_id"), "company": F.col("company_code")},
        [PL.xml_element("name", F.col("account_name")), PL.xml_element("status", F.col("status_code")),
         PL.xml_element("region", F.col("region_code")),
         PL.xml_parent("contact", [PL.xml_element("phone", F.col("phone")), PL.xml_element("email", F.col("email"))]),
         PL.xml_element("credit_limit", F.col("credit_limit").cast("decimal(18,2)"))])
    return m.select("account_id", "company_code", doc.alias("xml"))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

JSON_TOKEN_EXTRACT_SQL = """
SELECT payload_id,
  CASE WHEN json_valid(json_body) THEN json_extract_string(json_body, '$.token') END AS token,
  CASE WHEN json_valid(json_body) THEN TRY_CAST(json_extract(json_body, '$.expires_in') AS BIGINT) END AS expires_in
FROM api_payloads WHERE json_body IS NOT NULL"""

UPLOAD_CONTENT_BASE64_SQL = """
SELECT payload_id, base64(content) AS encoded, CAST(length(base64(content)) AS BIGINT) AS chars
FROM api_payloads WHERE content IS NOT NULL"""
