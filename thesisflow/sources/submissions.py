"""Parse submission XML into a nested, typed table; malformed documents are set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thesisflow.functions.binding import evaluated_once

_NAME = "STRUCT<DISS_surname: STRING, DISS_fname: STRING, DISS_middle: STRING, DISS_suffix: STRING>"

# The parts of a submission document that the jobs read.  Attributes carry a
# leading underscore; every value stays text.
SUBMISSION_SCHEMA = f"""
_publishing_option STRING, _embargo_code STRING, _third_party_search STRING,
_third_party_sales STRING, _free_publishing_flag STRING,
DISS_authorship STRUCT<DISS_author: ARRAY<STRUCT<_type: STRING, DISS_name: {_NAME}>>>,
DISS_description STRUCT<_page_count: STRING, _external_id: STRING, DISS_title: STRING,
  DISS_dates: STRUCT<DISS_comp_date: STRING, DISS_accept_date: STRING>, DISS_degree: STRING,
  DISS_institution: STRUCT<DISS_inst_code: STRING, DISS_inst_name: STRING, DISS_inst_contact: STRING>,
  DISS_advisor: ARRAY<STRUCT<DISS_name: {_NAME}>>,
  DISS_categorization: STRUCT<DISS_keyword: ARRAY<STRING>, DISS_language: STRING>>,
DISS_content STRUCT<DISS_abstract: STRUCT<DISS_para: ARRAY<STRING>>,
  DISS_attachment: ARRAY<STRUCT<DISS_file_name: STRING>>>,
DISS_restriction ARRAY<STRUCT<DISS_sales_restriction: ARRAY<STRUCT<_code: STRING, _remove: STRING>>>>,
DISS_repository STRUCT<DISS_agreement_decision_date: STRING, DISS_delayed_release: STRING,
  DISS_access_option: STRING>,
DISS_creative_commons_license STRUCT<DISS_abbreviation: STRING>,
_corrupt_record STRING
"""

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    # Keep values exactly as written (blanks and surrounding spaces matter).
    "ignoreSurroundingSpaces": "false",
}


def parse_submissions(docs: DataFrame) -> DataFrame:
    """Parse ``xml`` of each document row into ``submission``.

    Returns the input columns (minus ``xml``) plus ``submission`` (NULL when the
    document is malformed) and ``error`` ('malformed_xml' or NULL).
    """
    parsed = docs.withColumn("_s", evaluated_once(F.from_xml(F.col("xml"), SUBMISSION_SCHEMA, XML_OPTIONS)))
    bad = F.col("xml").isNull() | F.col("_s._corrupt_record").isNotNull()
    keep = [c for c in docs.columns if c not in ("xml", "error")]
    return parsed.select(
        *keep,
        F.when(~bad, F.col("_s").dropFields("_corrupt_record")).alias("submission"),
        F.when(bad, F.lit("malformed_xml")).alias("error"),
    )


def valid_submissions(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("submission").isNotNull()).drop("error")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Documents that did not parse, with file, member and reason."""
    return (parsed.filter(F.col("submission").isNull())
            .select("filename", "member", "landed_at", F.col("error").alias("reason"))
            .dropDuplicates())
