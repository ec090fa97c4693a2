"""Snapshot data in which nearly every value is an edge case. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime

from tests.builders import FROM_FIELDS, NO_PAGE, ScrapedRecord, award, company, notice

TENDER_IDS = [
    None,
    "",
    " ",
    "NA",
    "4000123",
    " 2021_PWD_1_1",
    *(f"2021_PWD_{n}_1" for n in range(40)),
]
BUYERS = [
    None,
    "",
    " &amp; ",
    "||Zone",
    "Odisha",
    "Odisha",
    " ORISSA ",
    "odisha",
    "Telegana",
    "NCT of Delhi",
    "Daman and Diu",
    "Dadra and Nagar Haveli (UT)",
    "Grid Power Ltd||North|| Depot\t1",
    "GRID POWER LTD||North",
    "Grid Power Ltd||",
    "Grid Power Ltd||a||",
    "Grid Power Ltd|||b",
    "Röad &amp; Rail Board||Café",
    "जल निगम",
    "Nowhere Pradesh",
]
PORTALS = [
    "state",
    "state",
    "state",
    "central",
    "central",
    "central",
    "Central",
    "org",
    None,
]
TITLES = [
    None,
    "",
    "Road repair",
    "ROAD\r\n  REPAIR",
    "Broadband &ampamp#x0d cable",
    "100% pure_ghee",
    "a\x0bb\xa0c",
]
WINNERS = [
    None,
    "",
    "-",
    "NA",
    "M/s",
    "ठेकेदार",
    "Alpha Infra Pvt. Ltd.",
    "M/s ALPHA INFRA",
    "M. S. Alpha Infra",
    "Alpha Infrb",
    "Beta Builders and Co",
    "Beta Builders &amp; Co",
    "Beta Builder",
    "Gamma Engineering Works LLP",
    "Gamma Enginering Works",
    "Delta Constructions (P) Ltd",
    'Epsilon "Quoted", Sons\\',
    "Zeta Traders, Eta Pumps Ltd",
]
ADDRESSES = [
    None,
    "",
    "NA",
    "-",
    "1 Mill Road",
    "1 MILL ROAD",
    "1, Mill Road",
    *(f"{n} Fort Lane" for n in range(60)),
]
AMOUNTS = [
    None,
    "",
    "nil",
    ".",
    "0",
    "99.994",
    "99.995",
    "-10",
    "1.2.3",
    "Rs. 4,82,000/-",
    "₹ 4,82,000",
    " 482000.5 ",
    2500000,
    12500000.5,
    "1000000",
    "1000000.01",
    "4999999.99",
    "123456",
    "0123456",
    "1123456.50",
    "777777",
    "12345678",
    "1,23,45,678",
    "10000000000",
    "10000000000.01",
    "100000000000.01",
    "9999999999999999.99",
    "9999999999999999.995",
]
DEPOSITS = [None, "", "0", "4999.99", "5000", "₹ 10,000", "10000.01", "12500", "900000"]
BIDS = [
    None,
    "",
    "1",
    "1",
    "1",
    " 1 ",
    1,
    "0",
    "-1",
    "2.0",
    "7",
    "two",
    "2147483648",
    "01-Jan-2021 10:00 AM",
]
TIMES = [
    None,
    "",
    "NA",
    "01-Mar-2021 11:59 PM",
    "8-mar-2021 12:00 am",
    " 07-MAR-2021 1:05 PM ",
    "14-Mar-2021 02:30 AM",
    "29-Feb-2020 12:00 PM",
    "29-Feb-2021 12:00 PM",
    "01-Mar-2021",
    "2021-03-01 10:00",
    "01-Jan-1900 12:00 AM",
    "17-Aug-2005 11:59 PM",
    "18-Aug-2005 12:00 AM",
    "31-Dec-2091 11:59 PM",
]
TYPES = [
    None,
    "",
    " ",
    "Works",
    " works ",
    "GOODS",
    "Services",
    "open/ADVERTISED",
    "Single ",
    "7",
    " 12 ",
    3,
    "1.5",
]
ORG_TYPES = [
    None,
    "",
    " STATE GOVERNMENT",
    "Public Sector Undertakings",
    "Public Sector Banks",
    "Autonomous Bos",
    "Guild",
]
SCRAPE_TIMES = [
    None,
    datetime(2026, 4, 1),
    datetime(2026, 5, 15),
    datetime(2026, 5, 15, 0, 0, 0, 1),
    datetime(2026, 6, 1),
]
BLOBS = [
    *[FROM_FIELDS] * 30,
    NO_PAGE,
    NO_PAGE,
    None,
    "",
    "[]",
    "{}",
    "null",
    "<html>",
    '{"EMD": "5',
    '{"EMD": "5"} x',
]


def generate_edge_case_rows() -> dict[str, list]:
    """Return ``write_snapshot`` arguments sampled from the values above with a fixed seed."""
    choice = random.Random(7).choice

    def sample_award_fields() -> dict:
        return {
            "tender_id": choice(TENDER_IDS),
            "org_name": choice(BUYERS),
            "portal_type": choice(PORTALS),
            "title": choice(TITLES),
            "listing_year": choice([None, 0, 2009, 2010, 2020, 2021, 2026, 2027]),
            "ref_no": choice([None, "", " R/1 "]),
            "page_ref": choice([None, "", "P/1"]),
            "closing_date": choice(TIMES),
            "winner": choice(WINNERS),
            "value": choice(AMOUNTS),
            "bids": choice(BIDS),
            "dated": choice(TIMES),
            "kind": choice(TYPES),
            "unit": choice([None, " ", "Roads  &amp; Bridges", "roads", "Roads"]),
            "description": choice(TITLES),
        }

    originals = [sample_award_fields() for _ in range(400)]
    high_volume_buyer_rows = [
        {
            **sample_award_fields(),
            "org_name": "Odisha",
            "winner": "Alpha Infra",
            "bids": "1",
        }
        for _ in range(220)
    ]
    duplicates = [choice(originals) for _ in range(100)] + [originals[0]] * 300
    missing_id_rows = [
        {**fields, "tender_id": missing_id}
        for fields in originals[:60]
        for missing_id in (None, "")
    ]
    awards = [
        award(
            2**40 + 3 * i + choice([0, 1, 2]),
            **fields,
            address=choice(ADDRESSES),
            scraped_at=choice(SCRAPE_TIMES),
            blob=choice(BLOBS),
        )
        for i, fields in enumerate(
            originals + high_volume_buyer_rows + duplicates + missing_id_rows
        )
    ]
    notices = [
        notice(
            internal_id,
            tender_id=choice(TENDER_IDS),
            organisation_name=choice([*BUYERS, "Notices Only Power Board"]),
            portal_type=choice(PORTALS),
            title=choice(TITLES),
            corrigendum_url=choice([None, "", " &amp; ", "/amended"]),
            e_published_date=choice(TIMES),
            bid_submission_closing_date=choice(TIMES),
            scraped_at=choice(SCRAPE_TIMES),
            org_type=choice(ORG_TYPES),
            kind=choice(TYPES),
            emd=choice(DEPOSITS),
            fee=choice(DEPOSITS),
            published=choice(TIMES),
            closes=choice(TIMES),
            blob=choice(BLOBS),
        )
        for internal_id in range(-20, 130)
    ]
    companies = [
        company("U1", "ALPHA INFRA PRIVATE LIMITED   "),
        company("U2", "BETA BUILDERS LTD", status="STOF", registered="01-01-2030"),
        company("U2", "BETA BUILDERS LTD", status="STOF", registered="01-01-2030"),
        company("U3", "BETA BUILDERS LLP", status=None, registered=None),
        company(
            None,
            "BETA BUILDER LIMITED",
            status="XXXX",
            registered="31-02-2004",
            paidup_capital="1e5",
        ),
        company(
            "U5",
            "GAMMA ENGINEERING WORKS (OPC) PRIVATE LIMITED",
            status="CLLD",
            registered="1-1-2004",
        ),
        company(
            "U6",
            "DELTA CONSTRUCTIONS CORPORATION",
            status="",
            registered="08-03-2021",
            paidup_capital=" 5",
        ),
        company("U7", None),
        company(
            "U8",
            "PRIVATE LIMITED",
            registered_office_address='Plot "9",\r\nBack\\Lane\\',
        ),
    ]
    return {
        "awards": [
            *awards,
            ScrapedRecord(None, award(1).page),
            ScrapedRecord(None, award(2, blob="{").page),
        ],
        "notices": [*notices, ScrapedRecord(None, notice(999).page)],
        "companies": companies,
        "regions": [
            "Odisha",
            "Odisha",
            "Telangana",
            "Delhi",
            "Dadra and Nagar Haveli and Daman and Diu",
            "Empty",
            None,
        ],
    }
