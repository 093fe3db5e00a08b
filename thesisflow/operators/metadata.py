"""Submission metadata: ledger columns, deposit requests and the catalog embargo rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thesisflow import settings
from thesisflow.functions.dates import us_date
from thesisflow.functions.text import blank, empty_to_null

KEY_COLUMNS = ["filename", "member", "landed_at"]

METADATA_COLUMNS = [
    "local_id", "author", "title", "accept_date", "embargo_code", "degree", "dept", "advisor",
    "student_agreement_date", "local_embargo_period", "local_IR_access_option",
    "sales_restrict_remove", "cc_license", "pub_option", "third_party_search",
    "third_party_sales", "free_publishing_flag", "aux_file",
]

_S = "submission"


def _sub(path: str) -> F.Column:
    return F.col(f"{_S}.{path}")


def first_author():
    return F.try_element_at(_sub("DISS_authorship.DISS_author"), F.lit(1))


def first_sales_restriction():
    return F.try_element_at(F.flatten(F.transform(
        _sub("DISS_restriction"), lambda r: r["DISS_sales_restriction"])), F.lit(1))


def raw_local_id() -> F.Column:
    """The vendor's id: the external id after its last '/'."""
    return F.substring_index(blank(_sub("DISS_description._external_id")), "/", -1)


def ledger_local_id(raw: F.Column) -> F.Column:
    """``uci:12345`` becomes ``PQETD:uci12345``."""
    return F.concat(F.lit(settings.LOCAL_ID_PREFIX), F.replace(raw, F.lit(":"), F.lit("")))


def flatten_metadata(submissions: DataFrame) -> DataFrame:
    """The eighteen raw ledger text columns of each parsed submission.

    A missing value reads as ''.  Names are ``surname, fname middle`` (so no
    middle name leaves a trailing space); the advisor's middle name is never
    read.  Values are not trimmed.
    """
    author = first_author()["DISS_name"]
    advisor = F.try_element_at(_sub("DISS_description.DISS_advisor"), F.lit(1))["DISS_name"]
    removes = F.filter(F.flatten(F.transform(_sub("DISS_restriction"),
                                             lambda r: r["DISS_sales_restriction"])),
                       lambda x: x["_remove"].isNotNull())
    return submissions.select(
        *KEY_COLUMNS,
        F.concat(blank(author["DISS_surname"]), F.lit(", "), blank(author["DISS_fname"]),
                 F.lit(" "), blank(author["DISS_middle"])).alias("author"),
        blank(_sub("DISS_description.DISS_title")).alias("title"),
        blank(_sub("DISS_description.DISS_dates.DISS_accept_date")).alias("accept_date"),
        blank(_sub("_embargo_code")).alias("embargo_code"),
        blank(_sub("DISS_description.DISS_degree")).alias("degree"),
        blank(_sub("DISS_description.DISS_institution.DISS_inst_contact")).alias("dept"),
        F.concat(blank(advisor["DISS_surname"]), F.lit(", "), blank(advisor["DISS_fname"]),
                 F.lit(" ")).alias("advisor"),
        raw_local_id().alias("local_id"),
        blank(_sub("DISS_repository.DISS_agreement_decision_date")).alias("student_agreement_date"),
        blank(_sub("DISS_repository.DISS_delayed_release")).alias("local_embargo_period"),
        blank(_sub("DISS_repository.DISS_access_option")).alias("local_IR_access_option"),
        blank(F.try_element_at(removes, F.lit(1))["_remove"]).alias("sales_restrict_remove"),
        blank(_sub("DISS_creative_commons_license.DISS_abbreviation")).alias("cc_license"),
        blank(_sub("_publishing_option")).alias("pub_option"),
        blank(_sub("_third_party_search")).alias("third_party_search"),
        blank(_sub("_third_party_sales")).alias("third_party_sales"),
        blank(_sub("_free_publishing_flag")).alias("free_publishing_flag"),
        F.when(F.coalesce(F.size(_sub("DISS_content.DISS_attachment")), F.lit(0)) > 0,
               F.lit("Y")).otherwise(F.lit("N")).alias("aux_file"),
    )


def clean_metadata(raw: DataFrame) -> DataFrame:
    """Type and clean raw ledger columns.

    Sentinels become NULL, ``mm/dd/yyyy`` dates become dates, vendor ids become
    ledger local ids, and the embargo code becomes an integer.
    """
    cc = F.col("cc_license")
    return raw.select(
        *KEY_COLUMNS,
        ledger_local_id(F.col("local_id")).alias("local_id"),
        "author", "title",
        us_date("accept_date").alias("accept_date"),
        F.col("embargo_code").try_cast("int").alias("embargo_code"),
        "degree", "dept", "advisor",
        empty_to_null("student_agreement_date").alias("student_agreement_date"),
        empty_to_null("local_embargo_period").alias("local_embargo_period"),
        empty_to_null("local_IR_access_option").alias("local_IR_access_option"),
        us_date("sales_restrict_remove").alias("sales_restrict_remove"),
        F.when((F.length(cc) > 1) & ~cc.startswith("none"), cc).alias("cc_license"),
        "pub_option", "third_party_search",
        empty_to_null("third_party_sales").alias("third_party_sales"),
        empty_to_null("free_publishing_flag").alias("free_publishing_flag"),
        "aux_file",
    )


def deposit_manifest(submissions: DataFrame, campuses: DataFrame) -> DataFrame:
    """One preservation deposit request per parsed submission.

    The profile is ``<feed name>_lib_etd_content`` of the campus whose
    institution code matches, or the text ``NULL`` for a campus without a
    deposit profile or an unknown code (which is also flagged).
    """
    author = first_author()["DISS_name"]
    middle = blank(author["DISS_middle"])
    dims = F.broadcast(campuses.select(F.col("inst_code").alias("_code"),
                                       F.col("campus").alias("_campus"),
                                       F.col("eschol_abbr").alias("_abbr")))
    df = submissions.join(dims, _sub("DISS_description.DISS_institution.DISS_inst_code")
                          == F.col("_code"), "left")
    no_profile = F.col("_campus").isNull() | F.col("_campus").isin(
        settings.CAMPUSES_WITHOUT_DEPOSIT_PROFILE)
    return df.select(
        *KEY_COLUMNS,
        F.concat(blank(author["DISS_surname"]), F.lit(", "), blank(author["DISS_fname"]),
                 F.when(middle != "", F.concat(F.lit(" "), middle)).otherwise(F.lit("")))
        .alias("creator"),
        blank(_sub("DISS_description.DISS_title")).alias("title"),
        ledger_local_id(raw_local_id()).alias("local_id"),
        blank(_sub("DISS_description.DISS_dates.DISS_comp_date")).alias("year"),
        F.when(no_profile, F.lit("NULL"))
        .otherwise(F.concat(F.col("_abbr"), F.lit(settings.ETD_PROFILE_SUFFIX))).alias("profile"),
        F.when(F.col("_campus").isNull(), F.lit("unknown_campus")).alias("error"),
    )


def embargo_end_fixed(submissions: DataFrame) -> DataFrame:
    """Embargo end under the catalog rule.

    Codes 1-3 add 550, 730 or 1,095 days to the acceptance date and write it
    ``MM/dd/yyyy``; code 4 gives the first sales restriction's ``remove`` date
    as written; anything else gives NULL.
    """
    code = _sub("_embargo_code")
    accept = us_date(_sub("DISS_description.DISS_dates.DISS_accept_date"))
    days = F.create_map(*[x for k, v in settings.EMBARGO_DAYS.items()
                          for x in (F.lit(str(k)), F.lit(v))])
    plus = F.date_format(F.date_add(accept, F.try_element_at(days, code)), "MM/dd/yyyy")
    return submissions.select(
        *KEY_COLUMNS,
        ledger_local_id(raw_local_id()).alias("local_id"),
        code.alias("embargo_code"),
        F.when(code.isin("1", "2", "3"), plus)
        .when(code == "4", first_sales_restriction()["_remove"])
        .alias("embargo_until"),
    )
