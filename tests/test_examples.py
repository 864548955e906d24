"""Small worked examples that document the business rules with explicit expected results. All drugs are fictional."""

from datetime import date

from feedlake.analytics.markets import count_patents_at_generic_approval
from feedlake.analytics.openings import find_carve_outs, compute_filing_dates
from feedlake.history.products import product_versions, get_versions_as_of
from feedlake.layout import PATENTS, PRODUCTS
from feedlake.operators.cleaning import clean, clean_listing
from feedlake.operators.gold import build_gold
from feedlake.plans.deliveries import load_bronze, load_silver
from tests.support.compare import collect_dicts, tuples
from tests.support.inputs import (
    START_TIME,
    exclusivity,
    make_dataframe,
    landed_files,
    patent,
    product,
    raw,
)


def test_loads_product_line_from_bytes_to_silver(spark, warehouse):
    header = " appl_no ~PRODUCT_NO~Trade_Name~Ingredient~Applicant~Strength~Approval_Date~RLD~Remark"
    line = '1234~1~"ZINEX ~ FORTE"~ ZINOL\xa0~ACME~5MG~Oct 7, 2014~yes~none '
    files_df = make_dataframe(
        spark,
        "landed_files",
        landed_files({"files/OTC.txt": f"{header}\r\n\r\n{line}", "notes.txt": "hi"}),
    )
    load_bronze(files_df, warehouse)
    load_silver(PRODUCTS, files_df, warehouse)
    assert tuples(warehouse.bronze().read(), "source_file", "raw_content.*") == [
        ("OTC.txt", 1, header.strip()),
        ("OTC.txt", 3, line.strip()),
    ]
    assert collect_dicts(warehouse.silver(PRODUCTS).read().drop("record_id")) == [
        {
            "delivery_id": 1,
            "ingredient": "ZINOL",
            "trade_name": "ZINEX ~ FORTE",
            "applicant_short": "ACME",
            "strength": "5MG",
            "application_number": "001234",
            "product_number": "001",
            "te_code": None,
            "approval_date": date(2014, 10, 7),
            "is_rld": True,
            "marketing_status": "OTC",
            "source_id": "001234001OTC",
        }
    ]


def test_gold_fans_out_protections_and_filters_discontinued_case_sensitively(spark):
    products = [
        product("1"),
        product("2", mkt_type="discn"),
        product("3", mkt_type=" DISCN "),
    ]
    patents = [
        patent("01", patent_no="900"),
        patent("1", patent_no="901"),
        patent("2", None),
        patent("3"),
    ]
    listing = clean_listing(
        raw(spark, products, patents, [exclusivity("1"), exclusivity("1", "1", "ODE")]),
        keep=(),
    )
    columns = ("application_number", "patent_number", "exclusivity_code", "is_delisted")
    marketed = [
        ("000001", patent_no, code, False)
        for patent_no in ("900", "901")
        for code in ("NCE", "ODE")
    ]
    marketed.append(("000002", None, None, None))
    assert tuples(build_gold(listing), *columns) == marketed
    assert tuples(build_gold(listing, include_discontinued=True), *columns) == [
        *marketed,
        ("000003", "900", None, False),
    ]


def test_as_of_lookup_for_removed_and_relisted_product(spark):
    rows = [
        product("1", applicant=name, release_date=date(2025, month, 1))
        for month, name in ((9, "A"), (11, "B"))
    ]
    rows.append(product("2", release_date=date(2025, 10, 1)))
    versions_df = product_versions(
        make_dataframe(
            spark, "past_products", [row | {"landed_at": START_TIME} for row in rows]
        )
    )
    product_df = versions_df.filter("application_number = '000001'")
    as_of_dates = (date(2025, 9, 30), date(2025, 10, 1), date(2030, 1, 1))
    assert [
        tuples(get_versions_as_of(product_df, as_of), "applicant_short")
        for as_of in as_of_dates
    ] == [[("A",)], [], [("B",)]]


def test_duplicate_patent_counts_once_with_latest_expiry(spark):
    products = [
        product("1", appl_type="N", df_route="GEL;TOPICAL"),
        product(
            "2", appl_type="A", df_route="GEL;TOPICAL", approval_date="Jun 1, 2020"
        ),
    ]
    patents = [
        patent(submission_date="Jan 1, 2010", patent_expire_date_text="Jan 1, 2021"),
        patent(submission_date="Jan 1, 2015", patent_expire_date_text="Jan 1, 2030"),
    ]
    listing = raw(spark, products, patents)
    products_df = clean(PRODUCTS, listing.products, keep=PRODUCTS.descriptive_fields)
    approvals_df = count_patents_at_generic_approval(
        products_df, clean(PATENTS, listing.patents)
    )
    assert tuples(approvals_df, "patents_in_force", "last_expiry") == [
        (1, date(2030, 1, 1))
    ]


def test_generic_filing_dates_and_carve_outs(spark):
    patents = [
        patent(
            patent_no="900",
            drug_substance_flag="Y",
            patent_expire_date_text="Jan 1, 2030",
        ),
        patent(patent_no="900*PED", patent_expire_date_text="Jul 1, 2030"),
        patent(
            patent_no="901",
            patent_use_code="U-1",
            patent_expire_date_text="Jul 11, 2030",
        ),
    ]
    nce_exclusivities = [
        exclusivity(appl_no, exclusivity_date="Jun 30, 2026") for appl_no in "12"
    ]
    listing = clean_listing(
        raw(spark, [product("1"), product("2")], patents, nce_exclusivities)
    )
    assert tuples(
        compute_filing_dates(listing),
        "application_number",
        "first_filing_date",
        "is_open",
    ) == [
        ("000001", date(2025, 7, 1), True),
        ("000002", date(2026, 7, 1), False),
    ]
    assert tuples(find_carve_outs(listing), "blocked_until", "days_gained") == [
        (date(2030, 7, 1), 10)
    ]
