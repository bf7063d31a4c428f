"""Small input tables covering edge cases. All rows and malformed payloads are synthetic."""

import json
import math

from tests.support import parse_date, parse_utc_timestamp, write_inputs

RUN_DATES = [parse_date(text) for text in ("2026-01-01", "2026-01-02", "2026-01-20")]
FIRST, SECOND, LAST = RUN_DATES
EARLY = parse_utc_timestamp("2026-01-09T10:00:00.123456")
LATE = parse_utc_timestamp("2026-01-09T23:30:00")


def write_edge_case_tables(directory):
    return write_inputs(
        directory,
        bronze_prices=PRICES,
        bronze_companies=COMPANIES,
        bronze_macro=MACRO,
        bronze_news=NEWS,
        raw_payloads=PAGE_PAYLOADS
        + DOCUMENT_PAYLOADS
        + REPLY_PAYLOADS
        + MALFORMED_PAYLOADS,
        fin_reports=REPORTS,
        fin_statements=STATEMENTS,
        fin_flows=FLOWS,
        ticker_book=TICKER_BOOK,
        entities=ENTITIES,
        api_requests=REQUESTS,
        lookups=LOOKUPS,
    )


def make_price(ticker, date, close, run_date=FIRST, **overrides):
    defaults = {"feed": "local", "is_backfill": False, "open": 10.0, "volume": 7.9}
    return {
        **defaults,
        "ticker": ticker,
        "date": date,
        "close": close,
        "run_date": run_date,
        **overrides,
    }


def make_company_profile(symbol, run_date, sector="Oil", **overrides):
    return {
        "symbol": symbol,
        "run_date": run_date,
        "sector": sector,
        "market_cap": 5,
        **overrides,
    }


def make_macro_observation(country, date, value, run_date=FIRST, **overrides):
    defaults = {
        "is_backfill": False,
        "indicator_code": "GDP",
        "indicator_name": "gdp_growth",
    }
    return {
        **defaults,
        "country": country,
        "date": date,
        "value": value,
        "run_date": run_date,
        **overrides,
    }


def make_article(article_id, title, pub_date, run_date=FIRST, **overrides):
    article = {
        "feed": "cards",
        "article_id": article_id,
        "title": title,
        "pub_date": pub_date,
    }
    return {**article, "run_date": run_date, **overrides}


def make_payload(kind, body, subject=None, fetched_at=EARLY):
    body_text = (
        body
        if body is None or isinstance(body, str)
        else json.dumps(body, ensure_ascii=False)
    )
    fetch_metadata = {
        "url": "https://site.example:8443/list?page=1",
        "fetched_at": fetched_at,
    }
    return {"kind": kind, "subject": subject, "body": body_text, **fetch_metadata}


def make_report(report_id, ticker, fiscal_year, **overrides):
    defaults = {
        "doc_type": "annual_ifrs",
        "source_url": f"https://site.example/{report_id}.pdf",
    }
    key = {"report_id": report_id, "ticker": ticker, "fiscal_year": fiscal_year}
    return {**defaults, **key, "extracted": False, "indexed_at": EARLY, **overrides}


def make_statement(report_id, ticker, fiscal_year, **overrides):
    key = {"report_id": report_id, "ticker": ticker, "fiscal_year": fiscal_year}
    return {**key, "extracted_at": parse_utc_timestamp("2026-01-01T00:00"), **overrides}


def make_flow(source, target, value, report_id="r1", fiscal_year=2024, **overrides):
    link = {"source_label": source, "target_label": target, "value": float(value)}
    return make_statement(report_id, "AB", fiscal_year, **link, **overrides)


def make_listing(ticker, **overrides):
    defaults = {
        "name": f"{ticker} Ltd",
        "market": "local",
        "sector": "Oil",
        "is_bank": False,
    }
    return {"ticker": ticker, **defaults, **overrides}


def make_entity(entity_id, *stakes, **overrides):
    owners = [stake and {"owner_id": stake[0], "stake": stake[1]} for stake in stakes]
    defaults = {"name": entity_id.upper(), "entity_type": "private", "country": "KZ"}
    return {"entity_id": entity_id, **defaults, "owners": owners, **overrides}


def make_request(endpoint, **parameters):
    return {"endpoint": endpoint, "requested_at": EARLY, **parameters}


def make_lookup(kind, term, **overrides):
    return {"kind": kind, "term": term, **overrides}


PRICES = [
    make_price("AB", "2025-01-01", 99.0, is_backfill=True),
    make_price("AB", "2025-01-02", 1.0, is_backfill=True),
    make_price("AB", "2025-01-02", 2.0, LAST, is_backfill=True),
    make_price("AB", "2025-12-26", 0.0),
    make_price("AB", "2025-12-31 00:00:00", 11.0),
    make_price("AB", "2026-01-01", 12.0),
    make_price("AB", "2026-01-01", 13.0, feed="global", high=math.inf),
    make_price("AB", "2026-01-01", math.nan, SECOND),
    make_price("AB", "2026-01-02", 8.0, SECOND),
    make_price("AB", "2026-01-02", 8.0, LAST),
    make_price("AB", "2025-12-31", 11.0, LAST, open=None),
    make_price("AB", "2026-01-19", 9.0, LAST, volume=math.nan),
    make_price("ABC", "2026-01-02", -3.0, SECOND, open=0.0, feed="odd feed/name"),
    make_price("ab", "2000-01-01", 1.0, volume=-1.5),
    make_price("", "2030-12-31", 1.0, feed=""),
    make_price("OIL", "2026-01-01", 70.0),
    make_price("OIL", "2031-01-01", 71.0),
    make_price("OIL", "1999-12-31", 69.0, LAST),
    make_price("BOOK", "2026-01-01", 0.0),
    make_price(None, "2026-01-01", 1.0),
    *[
        make_price("AB", text, 1.0)
        for text in (None, "", "2026-02-30", "2026-1-5", "30.12.2025")
    ],
]

COMPANIES = [
    make_company_profile("AB", FIRST, short_name="Old"),
    make_company_profile("AB", SECOND, short_name="Renamed only"),
    make_company_profile("AB", LAST, market_cap=None),
    make_company_profile("ABC", FIRST, industry=None),
    make_company_profile("ABC", SECOND, industry="x"),
    make_company_profile("ABC", SECOND, industry=""),
    make_company_profile("ABC", SECOND, sector=None),
    make_company_profile("ABC", LAST, industry=None),
    make_company_profile("GONE", FIRST, sector=""),
    make_company_profile("NEW", LAST),
    make_company_profile(None, parse_date("2026-01-10")),
]

MACRO = [
    make_macro_observation("KZ", "2026", 1.0, is_backfill=True),
    make_macro_observation("KZ", " 2026 ", 2.0, SECOND),
    make_macro_observation("KZ", "2026", 3.0, SECOND, indicator_code="OTHER"),
    make_macro_observation("KZ", "2026", None, LAST),
    make_macro_observation("KZ", "2025", math.nan),
    make_macro_observation("RU", "2024", -0.5, LAST),
    make_macro_observation("XX", "2024", 4.0, LAST, is_backfill=True),
    make_macro_observation("", "2026", 0.0, is_backfill=True),
    make_macro_observation("kz", "2026", 5.0, indicator_name="Zinc"),
    make_macro_observation(None, "2026", 1.0),
    *[
        make_macro_observation("US", text, 1.0)
        for text in (None, "2021Q2", "n/a", "2026\n", "２０２６")
    ],
]

NEWS = [
    make_article(
        "a1",
        "ALPHA BETA gains",
        "2026-01-02T02:00:00+05:00",
        reviewed_impact="positive",
    ),
    make_article(
        "a1",
        "A later line of the same run",
        "2026-01-01",
        feed="rss",
        link="https://a.example",
    ),
    make_article("a1", "Alpha, edited", "2025-11-30", LAST),
    make_article(
        "a2",
        "Альфа: war and gain 📈",
        "Thu, 01 Jan 2026 23:30:00 -0500",
        description="я" * 600,
    ),
    make_article("a3", "", "2026-02-30T10:00:00+05:00", feed="legal"),
    make_article(
        "a4", "Award for alpha", "2026-01-01T10:00:00Z", SECOND, source="Central Desk"
    ),
    make_article(
        "a5",
        "Alpha at the central",
        "2026-01-05",
        SECOND,
        source="desk",
        source_type="legal",
    ),
    make_article("a6", "Alpha far ahead", "2099-01-01", SECOND, source=""),
    make_article("a6", "Alpha again", None, LAST),
    make_article("0a", "Old alpha news", "2025-01-20", LAST, reviewed_impact="mixed"),
    make_article(
        "a7", "Too old", "2025-01-19", LAST, language="en", reviewed_impact="odd"
    ),
    make_article("a8", "Alpha (c++) yesterday", "вчера", LAST, feed="channels"),
    make_article("a9", None, "2026-01-01", source="central desk", feed="sections"),
    make_article(None, "No id", "2026-01-01", parse_date("2026-01-03")),
]

LOOKUPS = [
    make_lookup("positive", "gain"),
    make_lookup("negative", "war"),
    make_lookup("negative", ""),
    make_lookup("topic", "war", codes=["politics", None, "conflict"]),
    make_lookup("topic", "(c++)", codes=["tech"]),
    make_lookup("sector", "beta", codes=None),
    make_lookup("sector", "too", codes=["age"]),
    make_lookup("country", "📈", codes=["KZ"]),
    make_lookup("country", "no id", codes=["XX"]),
    make_lookup("country", "desk", codes=["ZZ"]),
    make_lookup("authority", "central desk", weight=3),
    make_lookup("authority", "alpha", weight=None),
    make_lookup("country_name", "KZ", label="Kazakhstan"),
    make_lookup("indicator", "GDP", label="gdp_growth"),
    make_lookup("airline", "KCQ", label="Long prefix"),
    make_lookup("airline", "KC", label="Short prefix"),
    make_lookup("kpi", "wells", label="Wells"),
    make_lookup("kpi", "unlabelled"),
    make_lookup("audit_name", "auditor report"),
    make_lookup("interim_name", "quarter"),
    make_lookup("annual_link", "annual"),
    make_lookup("excluded_link", "draft"),
]

TICKER_BOOK = [
    make_listing(
        "AB",
        keywords=["alpha", "альфа", "", None, "UPPER"],
        shares_outstanding=10**9,
        sector_kpis=[
            None,
            {"kpi": "wells"},
            {"value": 1.0},
            {"kpi": "unlabelled", "value": 2.0},
        ],
        annual=[
            {"year": 2020, "dps": 9.0},
            {"year": 2024, "dps": 1.0},
            {"year": 2024, "dps": 2.0},
        ],
    ),
    make_listing(
        "ABC",
        keywords=["alpha beta"],
        is_bank=True,
        shares_outstanding=0,
        sector_kpis=[],
    ),
    make_listing("OIL", market="global", sector="Commodity"),
    make_listing(
        "BOOK",
        annual=[
            {
                "year": 2024,
                "revenue_bn": 8.0,
                "ebitda_bn": 2.0,
                "total_debt_bn": 7.995,
                "eps": 1.0,
            },
            {
                "year": 2021,
                "revenue_bn": 1.0,
                "ebitda_bn": 1000.0,
                "total_debt_bn": -1.0,
            },
            {"year": 2024, "revenue_bn": 99.0},
            {"revenue_bn": 5.0},
            None,
        ],
    ),
]

REPORTS = [
    make_report("r1", "AB", 2024, stored_path="reports/r1.pdf"),
    make_report("r2", "AB", 2022, extracted=True, stored_path="reports/r2.pdf"),
    make_report("r3", "ABC", 2024, stored_path=""),
    make_report("r4", "ABC", 2023, quarter=2, doc_type="quarterly_ifrs"),
    make_report("r5", "AB", 2021, stored_path="reports/r5.pdf"),
]

_UNBALANCED_BALANCE_SHEET = {
    "total_assets": 100.0,
    "total_equity": 50.0,
    "total_liabilities": 40.0,
}
STATEMENTS = [
    make_statement(
        "r1", "AB", 2024, revenue=1.0, operating_profit=1.0, **_UNBALANCED_BALANCE_SHEET
    ),
    make_statement(
        "r1", "AB", 2024, revenue=1.0, operating_profit=1.0, **_UNBALANCED_BALANCE_SHEET
    ),
    make_statement(
        "r1",
        "AB",
        2024,
        extracted_at=LATE,
        units="ТЫС",
        revenue=4e6,
        operating_profit=0.0,
    ),
    make_statement(
        "r2", "AB", 2022, units="Thousands of KZT", revenue=1e6, operating_profit=5.0
    ),
    make_statement("r6", "AB", 2022, units="units", revenue=7.0),
    make_statement(
        "r7",
        "AB",
        2025,
        quarter=1,
        **{**_UNBALANCED_BALANCE_SHEET, "total_assets": -100.0},
    ),
    make_statement(
        "r5",
        "AB",
        2021,
        revenue=500.0,
        operating_profit=1.0,
        operating_cash_flow=9.0,
        capex=-2.0,
    ),
    make_statement(
        "r3", "ABC", 2024, revenue=9.0, net_interest_income=0.0, operating_profit=3.0
    ),
    make_statement("r8", "STRAY", 2019, units="млрд", ebitda=0.0, total_debt=1.0),
]

FLOWS = [
    make_flow("Dropped reading", "Revenue", 1),
    *[
        make_flow(source, target, value, extracted_at=LATE, units=units)
        for source, target, value, units in [
            ("Sales", "Revenue", 100, None),
            ("Revenue", "Gross profit", 80, "millions"),
            ("Revenue", "Rent", 6, None),
            ("Revenue", "Fuel cost", 2, None),
            ("Revenue", "Fuel cost", 2, None),
            ("Revenue", "Fuel cost", 2, "millions"),
            ("Revenue", "Прочие расходы", 7, None),
            ("Revenue", "Loop", 1, None),
            ("Loop", "Loop", 0, None),
            ("Gross profit", "NET INCOME", 79, None),
            ("Gross profit", "Income tax expense", 1, None),
        ]
    ],
    make_flow("Выручка", "Себестоимость", 98, "r2", 2022),
    make_flow("Выручка", "Чистая прибыль", 1, "r2", 2022),
    make_flow("Выручка", "Налог", 1, "r2", 2022),
    make_flow("A", "B", 5, "r5", 2021),
    make_flow("B", "A", 5, "r5", 2021),
]

ENTITIES = [
    make_entity("c00", ("unknown", 100.0), ticker="AB"),
    *[make_entity(f"c{n:02}", (f"c{n - 1:02}", 90.0)) for n in range(1, 24)],
    make_entity(
        "tranches", ("c00", 30.0), None, (None, 60.0), ("c00", 30.0), ("tranches", 70.0)
    ),
    make_entity("tie", ("c02", 60.0), ("c01", 60.0), ("c03", None)),
    make_entity("half", ("unknown", 50.0), ("x", -5.0)),
    make_entity("x", ("y", 60.0), ("fund", 40.0)),
    make_entity("y", ("x", 60.0)),
    make_entity("z", ("y", 51.0), ticker=""),
    make_entity("alone", ("unknown", 1.0)),
    make_entity("fund", owners=None),
]

REQUESTS = [
    *[
        make_request(endpoint, ticker=ticker, on_date=on_date and parse_date(on_date))
        for endpoint in ("causality", "company")
        for ticker in ("ab", "AB", "AB ", "ABC", "", None)
        for on_date in (
            None,
            "2025-12-31",
            "2026-01-02",
            "2026-01-07",
            "2026-01-08",
            "2026-01-20",
        )
    ],
    *[
        make_request(endpoint, ticker=ticker, from_date=start, to_date=end)
        for endpoint in ("prices", "range", "news")
        for ticker in ("ab", "ABC", "A", "", None)
        for start, end in [
            (None, None),
            (FIRST, SECOND),
            (SECOND, FIRST),
            (FIRST, FIRST),
            (None, FIRST),
        ]
    ],
    *[make_request("news", row_limit=limit) for limit in (-1, 0, 1, 2, 200, 201)],
    make_request("news", topic="POLITICS", ticker="ab", source="CARDS"),
    make_request("news", source="Central Desk"),
    make_request("macro"),
    make_request("macro", indicator="", country="kz", from_year=0, to_year=0),
    make_request("macro", indicator="gdp_growth", from_year=2025),
    make_request("macro", indicator="zinc"),
    make_request("macro", from_year=2026, to_year=2024),
    make_request(
        "watchlist", watchlist=["book", None, "nope", "ab", "BOOK", "", "ABC"]
    ),
    make_request("watchlist", watchlist=[]),
    make_request("watchlist"),
]

PAGE_PAYLOADS = [
    make_payload(
        "card_list",
        """<!-- <article><a href="/hidden">Hidden</a></article> -->
        <article data-note="a > b"><img src="x.png"><h3>Q&amp;A &amp;lt; <b>bold</b>&nbsp;</h3>
        <a name="anchor">no link</a><A HREF="/s?a=1&amp;b=2">more</A>
        <span><span>08.03.2026</span> · 02:30</span></article>
        <article><a href="story">Relative</a><time>31.02.2026 · 10:00</time></article>
        <article><h2></h2><a href="/untitled">x</a></article><article><h2>No link</h2></article>
        <article><a href="http://other.example/1">First</a></article>
        <article><a href="http://other.example/1">Last wins</a></article>""",
    ),
    make_payload(
        "link_list",
        """<ul><li><br><a href="/news/show/1">Outer</a> 09.01.26 15:03
          <ul><li><a href="/news/show/2">Inner</a><span>32.01.26 10:00</span></li>
          <li><b><a href="/news/show/3">No time in its own parent</a></b> 01.01.26 01:01</li></ul>
          <a href="/news/show/2">Outer again</a></li>
        <li><a href="/news/show/4"> </a><a href="/news/all">Other</a>
          <a href="https://x.example/news/show/5">Impossible</a> 09.13.26 10:00</li></ul>""",
    ),
    make_payload(
        "section_list",
        """<article><h3><a href="/0">Before any date</a></h3></article><h2>January 9, 2026</h2>
        <h2>Opinion</h2>
        <article><div class="date">May 1, 2020</div><h2><a href="/1">One</a></h2></article>
        <h2><a href="/x">January 1, 2026</a></h2><h2>February 30, 2026</h2>
        <article><p><a href="/skip">x</a></p><h3><a href="/2">Two</a></h3></article>""",
    ),
    make_payload(
        "section_list",
        """<h2>January 2, 2026</h2><article class="wide paged"><div class="meta">
        <div class="date"><div>January 8,</div> 2025</div></div></article>
        <article><h3><a href="/3">Date of a skipped article</a></h3></article>
        <article class="paged"><div class="date">Yesterday</div>
        <h2><a href="/4">Four</a></h2></article>
        <article class="paged"><div class="update">x</div>
        <h2><a href="/5">Five</a></h2></article>""",
    ),
    make_payload(
        "legal_list",
        """<div class="post_holder"><div class="head"><h4><a href="/d/1"></a></h4></div>
        <span class="status_newer"></span>
        <p>ЗАКОН и Приказ ОТ&nbsp;6 апр 2026, от 7 мая 2026</p></div>
        <div class="x post_holder"><h4><a href="d/2">Two</a></h4><span class="a status_new"></span>
        <p>Кодекс от 31 ноября 2025</p></div>
        <div class="post_holder"><h4><a href="/d/3">Bare</a></h4></div>
        <div class="post_holder"><h4>No link</h4><a href="/d/4">x</a></div>""",
    ),
    make_payload(
        "rate_table",
        """<table><tr><th>Date</th></tr>
        <tr><td>01.12.2024&nbsp;</td><td> </td><td><b>1</b>5,25</td></tr>
        <tr><td>01.12.2024</td><td>15.5</td><td>30.12.2024</td><td>16</td></tr>
        <tr><td>32.12.2024</td><td>1.0</td><td>01.01.2025</td><td>2.0</td>
        <td>31.12.2024</td></tr></table>
        <table><tr><td>31.12.2024</td><td>9.9</td></tr></table>""",
        "2024",
    ),
    make_payload(
        "rss",
        """<rss version="2.0"><channel><link>https://feed.example</link>
        <item><title><![CDATA[<b>A</b> &amp;]]> &amp; B </title>
        <link>https://f.example/1</link></item>
        <item><title>Second copy</title><link>https://f.example/1</link></item>
        <item><link></link></item><item><title/><link>https://f.example/2</link></item>
        </channel></rss>""",
        "AB",
    ),
    make_payload(
        "rss", "<rss><channel><item><link>x</link></item></channel></rss> junk", "AB"
    ),
    make_payload(
        "issuer_page",
        """<a href="/annual_2020.pdf">x</a><a HREF="/Annual_Konsolidirovan_2020.PDF">x</a>
        <a href="/annual_2017.pdf">x</a><a href="/annual_draft_2021.pdf">x</a>
        <a href="https://x.example/120190/annual_2022.pdf">x</a><a href="/annual.pdf">x</a>""",
        "AB",
    ),
]

_CHART = {
    "s": "ok",
    "t": [86399, None],
    "o": [1, None, 3],
    "h": [1, 2],
    "l": [1, 2],
    "c": [1, 2],
}
_AIRCRAFT = {"hex": "a", "lat": 40, "lon": 88.0, "alt_baro": -5, "seen_pos": 60}
_FILING = {"org_code": "AB", "category_id": 3, "date0": "2024-06-30T10:00:00"}
DOCUMENT_PAYLOADS = [
    make_payload("chart", {**_CHART, "v": [1.9, "n/a"]}, "AB"),
    make_payload("chart", {**_CHART, "t": [1767830400], "v": [1]}, "AB"),
    make_payload("chart", {**_CHART, "v": [1]}, "AB"),
    make_payload("chart", _CHART, "AB"),
    make_payload("chart", json.dumps({**_CHART, "v": [1, 2]}) + " junk", "AB"),
    make_payload(
        "quotes",
        {
            "columns": [
                ["B", "Close"],
                ["A", "Volume"],
                ["A", "Close"],
                ["C", "Dividends"],
            ],
            "index": ["2025-12-31 00:00:00", "2026-01-09 00:00:00"],
            "data": [[None, 5, 1.5, 0.1], [2, None, None, None]],
        },
    ),
    make_payload(
        "macro_page",
        [
            {},
            [
                {"country": {}, "countryiso3code": "KAZ"},
                {"country": "x", "value": 1},
                None,
            ],
        ],
        "GDP",
    ),
    make_payload(
        "macro_page",
        [{}, [{"countryiso3code": "KAZ", "date": "2025", "value": 2.5}]],
        "NEW",
    ),
    make_payload("macro_page", [{"message": "none"}], "GDP"),
    make_payload(
        "channel",
        [
            {"id": 1, "date": "2026-01-08T19:00:00+00:00", "message": "я abc"},
            {"id": 2, "date": "2026-01-09T23:59:59+05:00", "message": " яя 📈" * 150},
            {
                "id": 3,
                "date": "2026-01-09T19:00:00+00:00",
                "message": "Tomorrow by the local clock",
            },
            {"id": 4, "date": "2026-01-09T10:00:00+00:00", "message": " \xa0\n"},
            {"id": 5, "message": "No date"},
        ],
        "Desk",
    ),
    make_payload(
        "filings",
        {
            "results": [],
            "data": [
                {
                    **_FILING,
                    "name": "Quarter auditor report 2022",
                    "link": "/taken.pdf",
                },
                {**_FILING, "name": "Auditor report 2022", "link": "/taken.pdf"},
                {**_FILING, "name": "Auditor\xa0 REPORT 2024", "link": "/plain.pdf"},
                {
                    **_FILING,
                    "name": "auditor report EN 2023",
                    "link": "/Консолидированной.PDF",
                },
                {
                    **_FILING,
                    "name": "auditor report 2021г 2020",
                    "link": "http://x/a.pdf",
                    "date0": None,
                },
                {
                    **_FILING,
                    "name": "auditor report 2019",
                    "link": "/b.pdf",
                    "category_id": "3",
                },
                {
                    **_FILING,
                    "name": "auditor report 2018",
                    "link": "/c.pdf",
                    "org_code": "ABC",
                },
            ],
        },
        "AB",
    ),
    make_payload(
        "aircraft",
        {
            "ac": [
                {**_AIRCRAFT, "alt_baro": "ground"},
                {**_AIRCRAFT, "alt_baro": "100"},
                {**_AIRCRAFT, "lat": 39.99},
                {
                    **_AIRCRAFT,
                    "flight": " k cq1 ",
                    "desc": "O'MARA ZR-2neo ÉCLAIR a_b",
                    "squawk": "7700",
                },
                {
                    **_AIRCRAFT,
                    "hex": None,
                    "flight": "KCX1",
                    "desc": "",
                    "baro_rate": -201,
                },
                None,
            ]
        },
    ),
    make_payload(
        "aircraft",
        {"ac": [{**_AIRCRAFT, "hex": "b", "seen_pos": None}]},
        None,
        parse_utc_timestamp("2026-01-10"),
    ),
    make_payload(
        "state_vectors",
        {
            "states": [
                ["a", None, "KZ", 1, 1, 0, 0.0],
                ["b", "X ", "KZ", 1, 1, None, 1.0],
                None,
            ]
        },
    ),
    make_payload(
        "vessels",
        {
            "vessels": [
                {
                    "mmsi": 9,
                    "name": "",
                    "lat": 0,
                    "latitude": 1,
                    "lon": 2,
                    "speed": 0,
                    "sog": 0,
                },
                {"lat": 1, "lon": 2, "type": 0, "ship_type": 70, "heading": 0},
                {"lat": 1, "lon": 0, "longitude": 0},
            ]
        },
    ),
    *[
        make_payload(
            "geo_layer",
            {
                "features": [
                    {
                        "geometry": {
                            "type": "LineString",
                            "coordinates": [[1, 2], [3.5, 4]],
                        }
                    },
                    {
                        "geometry": {"type": "Point", "coordinates": [5, 6]},
                        "properties": {
                            "ticker": "ab",
                            "annual_tonnage_mt": 21,
                            "mineral": "Gold",
                        },
                    },
                    {
                        "geometry": None,
                        "properties": {"ticker": "", "production_tpa": 4000},
                    },
                ]
            },
            layer,
        )
        for layer in ("rail", "mines", "ports", "vessels", None)
    ],
    make_payload(
        "price_file",
        '{"ticker": "NaN", "close": 1, "open": NaN, "date": "b"}\r\n \n[1]\n{"close": "5"}\n'
        '{"ticker": "A", "close": NaN}\n{"ticker": "A", "close": 1} x\n{}\n{"ticker": "A", "clo',
        "raw/local/2026-01-09.json",
    ),
    make_payload(
        "price_file",
        '[{"ticker": "A", "close": 1}, null, 5]',
        "raw/global/backfill/2025.json",
    ),
    make_payload("price_file", "[]", "raw/global/2026-02-30.json"),
    make_payload("price_file", '[{"ticker": ', "cut.json"),
    make_payload("price_file", None, "raw/global/missing.json"),
    make_payload("price_file", "{}", "raw/global/2026-01-09.json.tmp"),
]

_FLOW_LINK = {"source": "A", "target": "B", "value": -1}
REPLY_PAYLOADS = [
    make_payload("statement_reply", {"revenue": 1}, "r1"),
    make_payload(
        "statement_reply",
        ' ```json\n{"revenue": "7", "eps": 2, "capex": true}``` Done.',
        "r1",
    ),
    make_payload("statement_reply", "I cannot read this.", "r1", LATE),
    make_payload("statement_reply", "```{}```", "r3"),
    make_payload(
        "statement_reply", "```\n" + json.dumps(_UNBALANCED_BALANCE_SHEET), "r4"
    ),
    make_payload("statement_reply", {"revenue": 1}, "r2"),
    make_payload("statement_reply", {"revenue": 1}, "unknown"),
    make_payload(
        "flows_reply",
        {
            "flows": [
                {**_FLOW_LINK, "source": ""},
                _FLOW_LINK,
                _FLOW_LINK,
                {**_FLOW_LINK, "value": 0},
                {**_FLOW_LINK, "value": "1"},
            ]
        },
        "r1",
    ),
    make_payload("flows_reply", {"flows": [_FLOW_LINK]}, "r3"),
    make_payload("flows_reply", {"flows": [_FLOW_LINK]}, "r4"),
    make_payload("flows_reply", {"flows": []}, "r4", LATE),
    make_payload("ebitda_reply", {"ebitda": 2, "units": " Billions KZT"}, "r1"),
    make_payload(
        "ebitda_reply", {"ebitda": "n/a", "depreciation_amortization": 3}, "r2"
    ),
    make_payload(
        "briefing_reply",
        {
            "kz_bullets": [
                {"text": "x", "ref": ref} for ref in (0, 0.0, "0", -1, 99, None, False)
            ]
            + [7]
        },
        "en",
        parse_utc_timestamp("2026-01-02T23:59"),
    ),
]

MALFORMED_PAYLOADS = [
    make_payload(kind, body, "AB", parse_utc_timestamp("2026-01-05"))
    for kind in sorted(
        {row["kind"] for row in PAGE_PAYLOADS + DOCUMENT_PAYLOADS + REPLY_PAYLOADS}
    )
    for body in (None, "", "null", '{"ac": [{"hex": "cut', "<html><h1>503</h1></html>")
]
